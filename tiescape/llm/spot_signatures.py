"""Document fingerprinting with spot signatures (SpotSigs) for near-duplicate detection.

Articles and auxiliary verbs are common in prose and rare in boilerplate such as menus and adverts.
A spot signature combines one such antecedent with a chain of the content words that follow it, and
a fingerprint is the set of a text's signatures. A fingerprint depends only on its own text, so
fingerprints are comparable across runs.

See Theobald, Siddharth and Paepcke, "SpotSigs: robust and efficient near duplicate detection in
large web collections", SIGIR 2008.
"""

import math
from base64 import b64decode, b64encode
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tiescape.llm.set_join import exact_threshold, similarity_classes, size_bands
from tiescape.llm.strings import (
    distinct,
    hash_ngrams,
    hash_words,
    mix64,
    split_normalised_words,
)
from tiescape.llm.tasks import make_column_udf, materialize_and_cleanup
from tiescape.runtime import Scratch, temporary_tables

# Articles and auxiliary verbs of English, German, French and Spanish.
ANTECEDENTS = tuple(
    """a an the am is are was were be been can will has have had do does did
    der die das den dem des ein eine einen einem einer ist sind war hat haben wird
    le la les l un une du est sont était ont
    el los las lo una unos unas es son está fue ha han""".split()
)
# Other common function words in those languages, skipped when building a chain.
STOP_WORDS = tuple("""and as at by for from in it not of on or that this to with
    auf für im mit nicht sich und von zu
    à au avec ce d dans de en et par pas pour que qui sur
    al con del no para por se su y""".split())

SIGNATURE_BYTES = 6
_UNUSED_BITS = np.uint64(64 - 8 * SIGNATURE_BYTES)
_PAIR_SCHEMA = "struct<one: string, other: string>"


def _encode_fingerprint(signatures: np.ndarray) -> bytes:
    signature_bytes = signatures.astype(">u8").view(np.uint8).reshape(-1, 8)
    return b64encode(signature_bytes[:, -SIGNATURE_BYTES:].tobytes())


def _decode_fingerprint(fingerprint: str | None) -> np.ndarray:
    """Decode a fingerprint into sorted 64-bit integers, each with a signature in its high bits."""
    packed = b64decode(fingerprint or "")
    count = len(packed) // SIGNATURE_BYTES
    uint64_view = np.ndarray(
        count, ">u8", packed + bytes(8), strides=(SIGNATURE_BYTES,)
    )
    return uint64_view >> _UNUSED_BITS << _UNUSED_BITS


@dataclass(frozen=True)
class SpotSigner:
    """Spot signature extractor.

    Each signature is one of the ``anchors`` (antecedents) plus the next ``chain`` content words,
    taking every ``distance``-th one.
    """

    anchors: tuple[str, ...] = ANTECEDENTS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain: int = 2
    distance: int = 1

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_normalised_words(texts)
        function_word_idx = pc.index_in(
            words, pa.array(self.anchors + self.stop_words, pa.string())
        )
        function_word_idx = function_word_idx.fill_null(-1).to_numpy()
        words = hash_words(words)
        n_content_before = np.append(0, np.cumsum(function_word_idx < 0))
        chain_hashes = hash_ngrams(
            words[function_word_idx < 0], self.chain, self.distance
        )
        anchor_idx = np.flatnonzero(
            (function_word_idx >= 0) & (function_word_idx < len(self.anchors))
        )
        text_end = offsets[np.searchsorted(offsets, anchor_idx, "right")]
        n_content_after = n_content_before[text_end] - n_content_before[anchor_idx]
        anchor_idx = anchor_idx[n_content_after >= self.chain * self.distance]
        spot_hashes = mix64(
            words[anchor_idx]
            + chain_hashes[n_content_before[anchor_idx] + self.distance - 1]
        )
        encoded = []
        for spot_range, text in zip(
            pairwise(np.searchsorted(anchor_idx, offsets)), pairwise(offsets)
        ):
            signatures = spot_hashes[slice(*spot_range)]
            if not len(signatures):
                text = words[slice(*text)]
                signatures = hash_ngrams(text, max(1, min(self.chain + 1, len(text))))
            encoded.append(_encode_fingerprint(distinct(signatures >> _UNUSED_BITS)))
        return pa.array(encoded, pa.string())


def fingerprint(
    spark: SparkSession, text: Column | str, signer: SpotSigner = SpotSigner()
) -> Column:
    """Return a text's fingerprint: its sorted distinct signatures, 8 base64 characters each.

    Words are lower-cased runs of letters and digits. Chains truncated by the end of the text are
    dropped. A text with no spot signatures, such as a list or a text in another language, falls
    back to word n-grams of size ``chain + 1``, or to a single n-gram of all its words if it is
    shorter. Null texts and texts without words return the empty string. Identical texts always
    produce identical fingerprints.
    """
    return make_column_udf(spark, lambda: signer.fingerprints, "string")(text)


def fingerprint_similarity(
    spark: SparkSession, left_col: Column | str, right_col: Column | str
) -> Column:
    """Return the Jaccard similarity of two fingerprints.

    Null is treated as empty, and two empty fingerprints have a similarity of 1.
    """

    def jaccard(left: np.ndarray, right: np.ndarray) -> float:
        union_size = len(distinct(np.concatenate([left, right])))
        return (len(left) + len(right) - union_size) / union_size if union_size else 1.0

    def make_similarity_fn() -> Callable[[pa.StructArray], pa.Array]:
        def compute_similarities(pairs: pa.StructArray) -> pa.Array:
            decoded = (
                map(_decode_fingerprint, column.to_pylist())
                for column in pairs.flatten()
            )
            return pa.array(map(jaccard, *decoded), pa.float64())

        return compute_similarities

    return make_column_udf(spark, make_similarity_fn, "double")(
        struct(left_col, right_col).cast(_PAIR_SCHEMA)
    )


class PrunedIndex:
    """Generates inverted index keys using length filtering and prefix filtering.

    The index is partitioned by fingerprint length: sets whose sizes differ too much can't be
    similar, so they share no partition. Each set is indexed only under its rarest signatures,
    because a candidate that contains none of them can't reach the threshold.
    """

    def __init__(self, threshold: float):
        self.threshold = exact_threshold(threshold)

    def sets(self, fingerprints: pa.Array) -> list[np.ndarray]:
        return [_decode_fingerprint(encoded) for encoded in fingerprints.to_pylist()]

    def signatures(
        self, members: np.ndarray, rarity: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        max_missing = len(members) - math.ceil(self.threshold * len(members))
        prefix_idx = np.argsort(~rarity, kind="stable")[: max_missing + 1]
        upper_bounds = np.array(
            [upper for upper, _ in size_bands(len(members), self.threshold)], np.uint64
        )
        return mix64(members[prefix_idx] + upper_bounds[:, None]).ravel(), np.tile(
            rarity[prefix_idx], len(upper_bounds)
        )


def match_fingerprints(fingerprints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster (doc_id, fingerprint) rows, linking pairs with Jaccard similarity >= ``threshold``.

    Returns one row per document: doc_id, n_signatures, component_id (the smallest id in its
    connected component) and n_links. There are no false negatives. A null or empty fingerprint
    matches nothing. Rows with a null id are dropped, and rows with the same id are deduplicated to
    the smallest fingerprint. Other columns are ignored, and empty input returns no rows. The input
    is scanned several times, so it should be materialized.
    """
    docs = fingerprints.select("doc_id", col("fingerprint").alias("text"))
    components = similarity_classes(docs, PrunedIndex(threshold))
    return components.withColumnRenamed("size", "n_signatures")


def spot_classes(
    docs: DataFrame, threshold: float = 0.8, signer: SpotSigner = SpotSigner()
) -> DataFrame:
    """Fingerprint (doc_id, text) rows and cluster them with ``match_fingerprints``.

    The fingerprints are materialized temporarily. Texts are never truncated, and a null or blank
    text matches nothing. The threshold is inclusive. Null or duplicate ids, extra columns and empty
    input are handled as in ``match_fingerprints``.
    """
    spark = docs.sparkSession
    scratch = Scratch(docs.sparkSession)
    with temporary_tables(spark):
        fingerprints = docs.select(
            "doc_id", fingerprint(spark, "text", signer).alias("fingerprint")
        )
        return scratch.save(
            match_fingerprints(materialize_and_cleanup(fingerprints), threshold)
        )
