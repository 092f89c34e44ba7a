"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Texts are TF-IDF vectors over all their words, with document frequencies from the whole corpus and
boosted weights for discriminative terms. The nearest examples by exact cosine similarity vote,
weighted by inverse distance. Platt scaling, fitted on leave-one-out votes, converts the toxic vote
share into a probability. The index is one memory-mapped file per machine.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, sort_array

from tiescape.functions.draws import scramble
from tiescape.llm.block_max import BlockMaxIndex, Vectors, build_index_arrays
from tiescape.llm.documents import deduplicate_by_id
from tiescape.llm.mapped import MappedArrays
from tiescape.llm.strings import hash_words, to_list_array
from tiescape.llm.tasks import (
    slice_by_bytes,
    make_column_udf,
    map_batches,
    materialize_and_cleanup,
    split_text_batches,
)
from tiescape.llm.terms import (
    TermWeights,
    count_terms,
    sublinear_tf,
    select_discriminative_terms,
    lookup_term_indices,
)
from tiescape.operators.batches import flatten_lists, lengths_to_offsets
from tiescape.runtime import spread, temporary_tables

MAX_EXAMPLES = 50_000
MAX_INDEXED_EXAMPLES = 10_000
# A discriminative term's TF-IDF weight is multiplied by 1 + EMPHASIS * purity ** PURITY_POWER.
EMPHASIS, PURITY_POWER = 30.0, 8
DEFAULT_NEIGHBOURS = 15
MAX_EVIDENCE_DOCS = 3
# Added to every distance, so that one identical example can't outvote all the others.
SMOOTHING = 0.05

_L2_PENALTY = 1e-3
_TOXICITY_SCHEMA = (
    "score double, terms array<string>, "
    "evidence array<struct<doc_id: bigint, cosine: double, toxic: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN toxicity classifier.

    Examples with identical term counts share one index entry, which stores their smallest doc_id
    and their total and toxic counts. ``telling`` holds the discriminative terms.
    """

    telling: pa.Array
    file: MappedArrays
    doc_ids: np.ndarray
    n_examples: np.ndarray
    n_toxic: np.ndarray
    neighbours: int = DEFAULT_NEIGHBOURS
    curve: tuple[float, float] = (0.0, 0.0)

    def open(self) -> tuple[TermWeights, BlockMaxIndex]:
        arrays = self.file.open()
        return TermWeights(arrays["hashes"], arrays["weights"]), BlockMaxIndex(arrays)

    def toxic_share(self, entries, cosines, held_out=0, label: int = 0) -> np.ndarray:
        """Return the toxic vote share for each row of nearest ``entries``; -1 means no neighbour.

        For entries flagged in ``held_out``, one example with ``label`` is excluded from the vote.
        """
        n_voters = np.append(self.n_examples, 0)[entries] - held_out
        toxic_rate = (
            np.append(self.n_toxic, 0)[entries] - held_out * label
        ) / np.maximum(n_voters, 1)
        n_in_top_k = np.diff(
            n_voters.cumsum(axis=1).clip(max=self.neighbours), prepend=0
        )
        votes = n_in_top_k / (1 - cosines + SMOOTHING)
        return (votes * toxic_rate).sum(axis=1) / np.maximum(
            votes.sum(axis=1), np.finfo(float).tiny
        )

    def probability(self, share: np.ndarray) -> np.ndarray:
        return _sigmoid(self.curve[0] * share + self.curve[1])

    def judge(self) -> Callable[[pa.Array], pa.Array]:
        """Return a kernel that maps texts to their score, discriminative terms and evidence."""
        predict = partial(self._verdicts, *self.open())
        return lambda texts: pa.concat_arrays(
            [predict(texts[rows]) for rows in slice_by_bytes(texts)]
        )

    def _verdicts(
        self, weights: TermWeights, index: BlockMaxIndex, texts: pa.Array
    ) -> pa.Array:
        texts = texts.fill_null("").dictionary_encode()
        term_counts = count_terms(texts.dictionary, self.telling)
        term_ids = lookup_term_indices(weights.hashes, term_counts)
        queries = weights.queries(
            Vectors(term_ids, sublinear_tf(term_counts.counts), term_counts.offsets)
        )
        entries, cosines = index.search(queries, self.neighbours)

        is_discriminative = np.asarray(pc.is_in(term_counts.names, self.telling))[
            term_counts.terms
        ]
        terms = term_counts.names.take(term_counts.terms[is_discriminative])
        is_evidence = (entries >= 0) & (np.arange(self.neighbours) < MAX_EVIDENCE_DOCS)
        evidence_idx = entries[is_evidence]
        toxic_rate = self.n_toxic[evidence_idx] / self.n_examples[evidence_idx]
        evidence = pa.StructArray.from_arrays(
            [self.doc_ids[evidence_idx], cosines[is_evidence], toxic_rate],
            ["doc_id", "cosine", "toxic"],
        )
        columns = (
            pa.array(self.probability(self.toxic_share(entries, cosines))),
            to_list_array(
                terms, lengths_to_offsets(is_discriminative)[term_counts.offsets]
            ),
            to_list_array(evidence, lengths_to_offsets(is_evidence.sum(axis=1))),
        )
        predictions = pa.StructArray.from_arrays(
            columns, ["score", "terms", "evidence"]
        )
        return predictions.take(texts.indices)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    """Return (doc_id, text, toxic) for up to ``size`` labelled documents, sampled by id hash."""
    labels = labels.select("doc_id", col("toxic").cast("int")).filter("toxic IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize_and_cleanup(
        labels.orderBy(scramble(seed, "doc_id"), "doc_id").limit(size)
    )
    examples = materialize_and_cleanup(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    return deduplicate_by_id(examples)


def _build_index_entries(
    examples: DataFrame, discriminative_terms: pa.Array, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` examples and aggregate them into one row per distinct term vector.

    Returns (hashes, counts, doc_id, n_examples, n_toxic).
    """

    def vectorise(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts, discriminative_terms)
        hashes = hash_words(term_counts.names).view(np.int64)[term_counts.terms]
        pairs = pa.StructArray.from_arrays(
            [hashes, term_counts.counts.astype(np.int32)], ["hash", "n"]
        )
        return to_list_array(pairs, term_counts.offsets)

    sampled_ids = (
        examples.select("doc_id")
        .orderBy(scramble(seed, "doc_id"), "doc_id")
        .limit(size)
    )
    sampled_examples = examples.join(broadcast(sampled_ids), "doc_id")
    return_type = "array<struct<hash: bigint, n: int>>"
    term_vector = make_column_udf(
        examples.sparkSession, lambda: vectorise, return_type
    )("text")
    entries = (
        sampled_examples.withColumn("cells", sort_array(term_vector))
        .groupBy("cells")
        .agg(
            F.min("doc_id").cast("bigint").alias("doc_id"),
            count("*").alias("n_examples"),
            F.sum("toxic").alias("n_toxic"),
        )
    )
    return materialize_and_cleanup(
        entries.selectExpr("cells.hash hashes", "cells.n counts", "* EXCEPT (cells)")
    )


def _compute_idf(
    docs: DataFrame, hashes: np.ndarray, discriminative_terms: pa.Array
) -> np.ndarray:
    """Return the smoothed IDF over ``docs`` of each vocabulary term, then of an unseen term."""
    hashes_bc = docs.sparkSession.sparkContext.broadcast(hashes)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(hashes_bc.value) + 1, np.int64)
        n_docs = 0
        for batch in split_text_batches(batches):
            np.add.at(
                doc_freqs,
                lookup_term_indices(
                    hashes_bc.value, count_terms(batch["text"], discriminative_terms)
                ),
                1,
            )
            n_docs += len(batch)
        doc_freqs[-1] = (
            n_docs  # Reuse the out-of-vocabulary slot for the document count.
        )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts = map_batches(
        docs.select("text"), count_doc_freqs, "term bigint, holders bigint"
    )
    term_ids, doc_freqs = map(
        np.asarray, counts.groupBy("term").sum("holders").toArrow().columns
    )
    hashes_bc.destroy()
    doc_freqs = np.bincount(term_ids, doc_freqs, len(hashes) + 1)
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 0)))


def _to_tf_vectors(entries: pa.Table | pa.RecordBatch, hashes: np.ndarray) -> Vectors:
    (entry_hashes, sizes), (counts, _) = flatten_lists(
        entries["hashes"]
    ), flatten_lists(entries["counts"])
    term_ids = np.searchsorted(hashes, entry_hashes.view(np.uint64)).astype(np.int32)
    return Vectors(term_ids, sublinear_tf(counts), lengths_to_offsets(sizes))


def _collect_entries(
    entries: DataFrame,
) -> tuple[np.ndarray, Vectors, list[np.ndarray]]:
    """Collect the vocabulary hashes and each entry's TF vector, doc_id and example counts."""
    table = entries.orderBy("doc_id").toArrow()
    hashes = np.sort(
        np.array(pc.list_flatten(table["hashes"]).unique()).view(np.uint64)
    )
    columns = [np.array(table[name]) for name in ("doc_id", "n_examples", "n_toxic")]
    return hashes, _to_tf_vectors(table, hashes), columns


def _build_model(
    entries: DataFrame, docs: DataFrame, discriminative_terms: pa.Array, boosts
) -> ToxicityModel:
    """Build a model from ``entries``, scaling each discriminative term's weight by 1 + boost."""
    hashes, tf_vectors, columns = _collect_entries(entries)
    pa.default_memory_pool().release_unused()
    boost_idx = pc.index_in(
        hashes, pa.array(hash_words(discriminative_terms))
    ).fill_null(-1)
    factors = 1 + np.append(boosts, 0)[np.append(boost_idx, -1)]
    weights = TermWeights(
        hashes, factors * _compute_idf(docs, hashes, discriminative_terms)
    )
    arrays = (
        build_index_arrays(tf_vectors, weights.scales(tf_vectors), len(hashes) + 1)
        | weights._asdict()
    )
    return ToxicityModel(
        discriminative_terms, MappedArrays.publish(docs.sparkSession, arrays), *columns
    )


def _leave_one_out_votes(model: ToxicityModel, batches) -> Iterator[pa.RecordBatch]:
    """Yield each example's toxic vote share, excluding its own vote."""
    weights, index = model.open()
    for batch in batches:
        queries = weights.queries(_to_tf_vectors(batch, weights.hashes))
        nearest = index.search(queries, model.neighbours + 1)
        is_self = nearest[0] == np.searchsorted(model.doc_ids, batch["doc_id"])[:, None]
        n_toxic = batch["n_toxic"].to_numpy()
        for label, n_examples in enumerate(
            [batch["n_examples"].to_numpy() - n_toxic, n_toxic]
        ):
            share = model.toxic_share(*nearest, is_self, label)
            columns = np.stack([share, np.full(len(share), label), n_examples])[
                :, n_examples > 0
            ]
            yield pa.record_batch(list(columns), ["share", "label", "examples"])


def fit_platt_scaling(
    share: np.ndarray, label: np.ndarray, n_examples: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept; smoothed targets keep them finite."""
    n_toxic = n_examples @ label
    n_clean = n_examples @ (1 - label)
    if not n_toxic:
        return 0.0, -np.inf
    target = np.where(label > 0, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([share, np.ones_like(share)], axis=1)
    coef = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (n_examples * (probs - target)) + _L2_PENALTY * coef
        hessian = (
            features.T * n_examples * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef -= step / max(1, np.abs(step).max())
    return tuple(coef.tolist())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_indexed_examples: int = MAX_INDEXED_EXAMPLES,
    emphasis: float = EMPHASIS,
    neighbours: int = DEFAULT_NEIGHBOURS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic) for a subset of them.

    Up to ``max_examples`` labelled documents, sampled by id hash, are used to select discriminative
    terms; an ``emphasis`` of 0 leaves those at plain TF-IDF. The first ``max_indexed_examples`` of
    them are indexed with all their words, which bounds the size of the model sent to each machine.

    Labels other than 0 and 1, or without a matching document, are ignored. An id with conflicting
    labels is treated as toxic, and an id with several texts uses the smallest. If there are no
    toxic examples, for instance because an input is empty, every score is 0.
    """
    with temporary_tables(docs.sparkSession):
        examples = _sample_labelled_docs(docs, labels, max_examples, seed)
        terms, purity = (
            column.combine_chunks()
            for column in select_discriminative_terms(examples).columns
        )
        entries = _build_index_entries(examples, terms, max_indexed_examples, seed)
        model = _build_model(
            entries, docs, terms, emphasis * np.array(purity) ** PURITY_POWER
        )
        model = replace(model, neighbours=neighbours)
        schema = "share double, label double, examples double"
        votes = map_batches(
            spread(entries), partial(_leave_one_out_votes, model), schema
        ).toArrow()
    votes = votes.sort_by([(name, "ascending") for name in votes.column_names])
    return replace(model, curve=fit_platt_scaling(*map(np.asarray, votes.columns)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct column computed from the untruncated ``text``, without a shuffle.

    The struct holds the ``score`` from 0 to 1, the text's discriminative ``terms``, and the nearest
    examples as ``evidence``: doc_id, cosine, and the toxic fraction of the examples with identical
    term counts. Out-of-vocabulary words contribute to the vector norm with the maximum IDF.

    The score depends only on the text, so identical texts and duplicate rows get the same score.
    Ties between neighbours are broken by the smaller id. A null or empty text has no neighbours and
    is scored with a vote share of 0. An empty input returns no rows. An existing ``toxicity``
    column is replaced; all other columns pass through.
    """
    toxicity_udf = make_column_udf(docs.sparkSession, model.judge, _TOXICITY_SCHEMA)
    scored = docs.withColumn("toxicity", toxicity_udf("text"))
    with_sorted_terms = col("toxicity").withField("terms", sort_array("toxicity.terms"))
    return scored.withColumn("toxicity", with_sorted_terms)
