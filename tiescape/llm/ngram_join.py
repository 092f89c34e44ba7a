"""Jaccard similarity join on word n-grams, using PartEnum signatures.

Within a size band, similar sets differ in at most k elements. The n-gram domain is split into
partitions, and each partition into ``parts``. A signature is a set's content in one partition with
``errors`` of its parts omitted. All combinations are enumerated, so up to ``errors`` differences in
a partition leave at least one of its signatures intact. There are enough partitions that k
differences cannot invalidate every signature.

A few extra partitions allow prefix filtering: each set emits signatures in a global order and stops
once no similar set could differ in all of those emitted. Signatures that are empty or contain only
boilerplate sort last, since unrelated documents would share them.

See Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", VLDB 2006.
"""

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiescape.llm.documents import deduplicate_by_id, quoted
from tiescape.llm.set_join import (
    TILE_DOCS,
    exact_threshold,
    similarity_classes,
    size_bands,
)
from tiescape.llm.strings import (
    GOLDEN_GAMMA,
    distinct,
    hash_ngrams,
    hash_words,
    split_words,
)
from tiescape.llm.tasks import materialize_with_metrics
from tiescape.runtime import with_lookup_join_hint

PARTITION_HEADROOM = 1.25


class PartEnum:
    """Build ``width``-word shingle sets and their signatures; similar sets share at least one."""

    def __init__(self, width: int, threshold: float, parts: int = 3, errors: int = 1):
        if width < 1 or not 0 <= errors < parts:
            raise ValueError(
                "A shingle needs a word, and a signature at least one part."
            )
        self.width = width
        self.parts = parts
        self.errors = errors
        self.threshold = exact_threshold(threshold)
        self._subsets = np.array(list(combinations(range(parts), parts - errors)))
        n_intact = [
            math.comb(parts - n_diffs, errors - n_diffs)
            for n_diffs in range(errors + 1)
        ]
        # Invalidating a partition's signatures through index _costly[i] takes i + 1 differences.
        self._costly = len(self._subsets) - np.array(n_intact)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        words, offsets = split_words(pc.ascii_lower(texts))
        words = hash_words(words)
        shingles = hash_ngrams(words, self.width)
        return [
            (
                distinct(shingles[start : end - self.width + 1])
                if end - start >= self.width
                else hash_ngrams(words[start:end], max(1, end - start))
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def signatures(
        self, shingles: np.ndarray, rarity: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bands = size_bands(len(shingles), self.threshold)
        signatures, rarities = zip(
            *(self._in_band(shingles, rarity, *band) for band in bands)
        )
        return np.concatenate(signatures), np.concatenate(rarities)

    def _most_differences(self, combined_size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return combined_size * (denominator - numerator) // (denominator + numerator)

    def _in_band(
        self,
        shingles: np.ndarray,
        rarity: np.ndarray,
        band_max: int,
        candidate_size: int,
    ):
        min_partitions = self._most_differences(2 * band_max) // (self.errors + 1) + 1
        n_buckets = self.parts * math.ceil(min_partitions * PARTITION_HEADROOM)
        bucket_ids = (shingles % np.uint64(n_buckets)).view(np.int64)
        bucket_hashes = (
            np.arange(band_max << 32, (band_max << 32) + n_buckets, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        bucket_hashes ^= bucket_hashes >> np.uint64(29)
        np.add.at(bucket_hashes, bucket_ids, shingles)
        signatures, rarities = (
            values.reshape(self.parts, -1)[self._subsets].sum(axis=1)
            for values in (
                bucket_hashes,
                np.bincount(bucket_ids, rarity, n_buckets).astype(np.int64),
            )
        )
        # Sort rarest first and break ties by position, which is consistent across sets.
        position = np.arange(rarities.size).reshape(rarities.shape, order="F")
        sort_key = position - rarities * rarities.size
        max_diffs = self._most_differences(len(shingles) + candidate_size)
        cutoff = np.partition(
            np.sort(sort_key, axis=0)[self._costly], max_diffs, axis=None
        )[max_diffs]
        in_prefix = sort_key <= cutoff
        return signatures[in_prefix], rarities[in_prefix]


def ngram_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, tile_docs: int = TILE_DOCS
) -> DataFrame:
    """Cluster documents (doc_id, text) by linking shingle sets that meet a Jaccard ``threshold``.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width``
    words is a single shingle; a null or blank text has no shingles and matches nothing. Every
    similar pair is found and verified on the full sets of 64-bit shingle hashes. The threshold is
    inclusive.

    Returns doc_id, n_shingles, component_id (the smallest ID in the connected component) and
    n_links for each document. Rows with a null ID are dropped. Rows that share an ID are treated as
    one document, using the smallest text. Other columns are ignored, and empty input produces empty
    output.
    """
    components = similarity_classes(docs, PartEnum(width, threshold), tile_docs)
    return components.withColumnRenamed("size", "n_shingles")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, tile_docs: int = TILE_DOCS
) -> DataFrame:
    """Keep the row with the smallest ID in each ``ngram_classes`` component, with all its columns.
    Rows with a null ID or no words are kept, and empty input produces empty output.

    Links are not counted, so documents already known to be connected are not compared.
    """
    docs = deduplicate_by_id(docs)
    components = similarity_classes(
        docs, PartEnum(width, threshold), tile_docs, count_links=False
    )
    duplicate_ids, metrics = materialize_with_metrics(
        components.filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = docs.join(
        with_lookup_join_hint(duplicate_ids, metrics["rows"]), "doc_id", "left_anti"
    )
    return deduplicated.select(*map(quoted, docs.columns))
