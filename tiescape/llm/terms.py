"""Term extraction, TF-IDF weighting and feature selection for toxicity classification.

Every word is a term. With plain TF-IDF, cosine similarity is dominated by language and topic, and
a few insults barely affect it. *Discriminative* terms, which are far more common in toxic texts,
therefore get a much higher weight. A word prefix (stem) can also be a discriminative term, so that
inflected forms match.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, log, log1p

from tiescape.llm.block_max import Vectors
from tiescape.llm.strings import (
    distinct,
    hash_ngrams,
    hash_words,
    parent_indices_to_offsets,
    offsets_to_parent_indices,
    split_normalised_words,
    value_counts,
)
from tiescape.llm.tasks import (
    make_column_udf,
    chunk_by_weight,
    map_batches,
    materialize_with_metrics,
    split_text_batches,
)
from tiescape.operators.batches import lengths_to_offsets

STEM_LENGTHS = 4, 5
MIN_LIFT = 8
_MINHASH_SHINGLE_SIZE = 4
_COUNTS_PER_BATCH = 1_000_000


class TermCounts(NamedTuple):
    """Term counts in CSR layout: ``terms`` index into ``names`` and ``offsets`` delimit texts."""

    names: pa.Array
    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


class TermWeights(NamedTuple):
    """Sorted 64-bit ``hashes`` of the vocabulary terms and their ``weights``. One extra trailing
    weight applies to all out-of-vocabulary words."""

    hashes: np.ndarray
    weights: np.ndarray

    def scales(self, texts: Vectors) -> np.ndarray:
        """Return the factor that L2-normalizes each sublinear TF vector after term weighting."""
        squares = np.square(texts.weights * self.weights[texts.terms])
        squared_norms = np.bincount(
            offsets_to_parent_indices(texts.offsets), squares, len(texts.offsets) - 1
        )
        return np.where(squared_norms > 0, squared_norms, 1) ** -0.5

    def queries(self, texts: Vectors) -> Vectors:
        """Build query vectors: unit vectors weighted again, since the index omits term weights.

        Out-of-vocabulary words contribute to the norm but cannot match anything.
        """
        scaled = texts.weights * np.repeat(self.scales(texts), np.diff(texts.offsets))
        weights = scaled * self.weights[texts.terms] ** 2
        in_vocab = texts.terms < len(self.hashes)
        return Vectors(
            texts.terms[in_vocab],
            weights[in_vocab],
            lengths_to_offsets(in_vocab)[texts.offsets],
        )


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def lookup_term_indices(hashes: np.ndarray, term_counts: TermCounts) -> np.ndarray:
    """Return each term's index in the sorted ``hashes``, or ``len(hashes)`` if it is missing."""
    term_hashes = hash_words(term_counts.names)
    order = np.argsort(term_hashes)
    indices = np.empty(len(term_hashes), np.int64)
    indices[order] = np.searchsorted(hashes, term_hashes[order])
    in_bounds = np.flatnonzero(indices < len(hashes))
    indices[in_bounds[hashes[indices[in_bounds]] != term_hashes[in_bounds]]] = len(
        hashes
    )
    return indices[term_counts.terms]


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return word prefixes with a trailing dash per stem length; null if a word is too short."""
    return [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), length),
            pc.utf8_replace_slice(words, length, 2**31 - 1, "-"),
            None,
        )
        for length in STEM_LENGTHS
    ]


def count_terms(texts: pa.Array, discriminative_terms: pa.Array) -> TermCounts:
    """Count all words in each text, plus any of their stems in ``discriminative_terms``."""
    words, offsets = split_normalised_words(texts)
    words = words.dictionary_encode()
    doc_keys = offsets_to_parent_indices(offsets) << 32
    word_ids = words.indices.to_numpy()
    keys = [doc_keys | word_ids]
    for stems in _extract_stems(words.dictionary):
        stem_ids = pc.index_in(stems, discriminative_terms).fill_null(-1).to_numpy()
        matches = np.flatnonzero((stem_ids >= 0)[word_ids])
        keys.append(
            doc_keys[matches] | (len(words.dictionary) + stem_ids[word_ids[matches]])
        )
    keys, counts = value_counts(np.concatenate(keys))
    names = pa.concat_arrays([words.dictionary, discriminative_terms])
    return TermCounts(
        names,
        keys & 0xFFFFFFFF,
        counts,
        parent_indices_to_offsets(keys >> 32, len(texts)),
    )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return each text's minimum shingle hash, shared by duplicates and most near-duplicates."""
    words, offsets = split_normalised_words(texts)
    texts = np.split(hash_words(words), offsets[1:])[:-1]
    minhashes = [
        hash_ngrams(text, min(_MINHASH_SHINGLE_SIZE, len(text))).min() for text in texts
    ]
    return pa.array(np.array(minhashes, np.uint64).view(np.int64))


def drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one example per MinHash and label, so that copied words don't look discriminative."""
    minhash = make_column_udf(
        examples.sparkSession, lambda: _compute_minhash, "bigint"
    )("text")
    canonical_ids = examples.select(minhash.alias("family"), "toxic", "doc_id").groupBy(
        "family", "toxic"
    )
    canonical_ids, _ = materialize_with_metrics(
        canonical_ids.agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    )
    return examples.join(broadcast(canonical_ids), "doc_id", "left_semi")


def _count_docs_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the examples that contain each term (``held``) and how many of those are toxic."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words, offsets = split_normalised_words(batch["text"])
        words = words.dictionary_encode()
        vocab = pa.concat_arrays([words.dictionary, *_extract_stems(words.dictionary)])
        vocab = vocab.dictionary_encode()
        term_ids = (
            vocab.indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
        )
        hits = term_ids[:, words.indices.to_numpy()]
        doc_idx, term_idx = np.divmod(
            distinct((offsets_to_parent_indices(offsets) << 32 | hits)[hits >= 0]),
            2**32,
        )
        toxic_freq = np.bincount(term_idx, batch["toxic"].to_numpy()[doc_idx]).astype(
            np.int64
        )
        return pa.table(
            {
                "term": vocab.dictionary,
                "held": np.bincount(term_idx),
                "toxic": toxic_freq,
            }
        )

    for chunk in chunk_by_weight(
        map(count_batch, split_text_batches(batches)), len, _COUNTS_PER_BATCH
    ):
        by_term = pa.concat_tables(chunk).group_by("term", use_threads=False)
        totals = by_term.aggregate([("held", "sum"), ("toxic", "sum")])
        yield from totals.rename_columns(
            {"held_sum": "held", "toxic_sum": "toxic"}
        ).to_batches()


def _log_likelihood(n_toxic: Column, n_examples: Column) -> Column:
    """Return the Bernoulli log-likelihood of the labels at the rate ``n_toxic / n_examples``."""
    signed_counts = (n_toxic, 1), (n_examples - n_toxic, 1), (n_examples, -1)
    return sum(
        sign * coalesce(count * log(count), lit(0.0)) for count, sign in signed_counts
    )


def select_discriminative_terms(examples: DataFrame) -> pa.Table:
    """Select the terms that separate toxic from clean ``examples`` (doc_id, text, toxic).

    Returns each ``term``, sorted, with its ``purity``: the toxic fraction of the examples that
    contain it, smoothed by adding one clean example.

    A term must be at least ``MIN_LIFT`` times as common in toxic examples. Its log-likelihood gain
    must also exceed the log of the number of candidate terms, which rarely happens by chance.
    """
    examples = drop_near_duplicates(examples).select("text", "toxic")
    n_examples, n_toxic = map(lit, examples.agg(F.count("*"), F.sum("toxic")).first())
    counts = map_batches(
        examples, _count_docs_by_class, "term string, held bigint, toxic bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("held").alias("held"), F.sum("toxic").alias("toxic")
    )
    counts, metrics = materialize_with_metrics(counts.filter("held > 1"))
    doc_freq = col("held")
    toxic_freq = col("toxic")
    gain = (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(n_toxic - toxic_freq, n_examples - doc_freq)
        - _log_likelihood(n_toxic, n_examples)
    )
    has_min_lift = (
        toxic_freq * (n_examples - n_toxic)
        >= MIN_LIFT * (doc_freq - toxic_freq) * n_toxic
    )
    selected = counts.filter(has_min_lift & (gain > log1p(lit(metrics["rows"]))))
    return (
        selected.select("term", (toxic_freq / (doc_freq + 1)).alias("purity"))
        .toArrow()
        .sort_by("term")
    )
