import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import read_rows
from tests.llm import corpus
from tiescape.llm import queries
from tiescape.llm.block_max import BlockMaxIndex, Vectors, build_index_arrays
from tiescape.llm.terms import count_terms, select_discriminative_terms
from tiescape.llm.toxicity import (
    EMPHASIS,
    SMOOTHING,
    fit_platt_scaling,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def to_sparse(dense):
    rows, terms = np.nonzero(dense)
    return Vectors(
        terms, dense[rows, terms], np.searchsorted(rows, np.arange(len(dense) + 1))
    )


@pytest.mark.parametrize("long_lists", [1, 15, 40])
def test_index_finds_exact_nearest_neighbours_and_skips_blocks(monkeypatch, long_lists):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (2000, 40)) * (rng.random((2000, 40)) < 0.06)
    dense = np.unique(dense[dense.any(axis=1)], axis=0)
    scales = 1 / np.linalg.norm(dense, axis=1)
    index = BlockMaxIndex(
        build_index_arrays(to_sparse(dense * 1.0), scales, 40, 8, long_lists)
    )
    scored_counts = []
    dense = dense * scales[:, None]
    original_complete = index._complete
    monkeypatch.setattr(
        index,
        "_complete",
        lambda *args: scored_counts.append(args[2].sum()) or original_complete(*args),
    )
    neighbours, cosines = index.search(to_sparse(dense[::5]), 5)
    exact = (dense[::5] @ dense.T).round(12)
    np.testing.assert_array_equal(neighbours, np.argsort(-exact, kind="stable")[:, :5])
    np.testing.assert_allclose(cosines, np.take_along_axis(exact, neighbours, axis=1))
    assert sum(scored_counts) < exact.size / 8 / 5


def test_counts_all_words_and_discriminative_stems():
    texts = pa.array(["You FOOL, «foolish» fool!", None, "fine"])
    vocabulary, term_ids, counts, offsets = count_terms(
        texts, pa.array(["fool", "fool-"])
    )
    assert vocabulary.take(term_ids).to_pylist() == [
        "you",
        "fool",
        "foolish",
        "fool-",
        "fine",
    ]
    assert counts.tolist() == [1, 2, 1, 3, 1] and offsets.tolist() == [0, 4, 4, 5]


def reference_tfidf_vectors(texts, labelled_ids, discriminative_terms):
    """Yield an L2-normalized TF-IDF vector for each text as a ``{term: weight}`` dict."""
    bags = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        stems = [
            f"{word[:size]}-" for word in words for size in (4, 5) if len(word) >= size
        ]
        bags[doc] = Counter(
            words + [stem for stem in stems if stem in discriminative_terms]
        )
    vocabulary = {term for doc in labelled_ids for term in bags[doc]}
    doc_freq = Counter(
        term for bag in bags.values() for term in bag if term in vocabulary
    )
    for bag in bags.values():
        for term, count in bag.items():
            idf = 1 + math.log((1 + len(texts)) / (1 + doc_freq[term]))
            bag[term] = (
                (1 + math.log(count))
                * idf
                * (1 + EMPHASIS * discriminative_terms.get(term, 0) ** 8)
            )
        norm = math.hypot(*bag.values())
        yield {term: weight / norm for term, weight in bag.items()}


def test_neighbours_votes_and_scores_match_brute_force(frame):
    texts, labels = (
        dict(enumerate(column)) for column in zip(*corpus.generate_labelled_texts(300))
    )
    texts |= {300: "words that nobody has labelled", 301: f"{texts[0]} unheard of"}
    labels = {doc: toxic for doc, toxic in labels.items() if doc < 200}
    docs = frame(list(texts.items()))
    labels_df = frame(list(labels.items()), LABELS_SCHEMA)
    model = fit_toxicity(docs, labels_df)
    discriminative_terms = select_discriminative_terms(docs.join(labels_df, "doc_id"))
    vectors = list(
        reference_tfidf_vectors(
            texts, labels, dict(zip(*discriminative_terms.to_pydict().values()))
        )
    )

    def rank_neighbours(doc, candidates):
        term_weights = vectors[doc].items()
        cosines = [
            (sum(w * vectors[other].get(t, 0) for t, w in term_weights), other)
            for other in candidates
        ]
        return sorted(
            [pair for pair in cosines if pair[0]], key=lambda pair: -round(pair[0], 12)
        )

    def toxic_vote_share(ranked):
        votes = [
            (1 / (1 - cosine + SMOOTHING), labels[neighbour])
            for cosine, neighbour in ranked[:15]
        ]
        return sum(weight * toxic for weight, toxic in votes) / (
            sum(weight for weight, _ in votes) or 1
        )

    leave_one_out = [
        (
            toxic_vote_share(rank_neighbours(doc, sorted(labels.keys() - {doc}))),
            labels[doc],
            1,
        )
        for doc in labels
    ]
    slope, intercept = fit_platt_scaling(*np.array(leave_one_out).T)
    for row in score_toxicity(docs, model).collect():
        ranked, (score, _, evidence) = rank_neighbours(row.doc_id, labels), row.toxicity
        assert [example.doc_id for example in evidence] == [
            neighbour for _, neighbour in ranked[:3]
        ]
        assert [example.cosine for example in evidence] == pytest.approx(
            [c for c, _ in ranked[:3]]
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-slope * toxic_vote_share(ranked) - intercept))
        )


def test_platt_scaling_reproduces_observed_rates():
    slope, intercept = fit_platt_scaling(
        *np.array([[0, 0, 1, 1], [0, 1, 0, 1], [9e4, 1e4, 2e3, 8e3]])
    )
    assert 1 / (1 + np.exp([-intercept, -intercept - slope])) == pytest.approx(
        [0.1, 0.8], abs=1e-3
    )


def test_held_out_documents_are_classified_correctly_without_label_leakage(
    spark, odd_tables
):
    labels = dict(zip(*corpus.tables()["labels"].values()))
    rows = queries.toxicity_scores(spark, odd_tables).collect()
    held_out = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert sorted(row.doc_id for row in rows) == corpus.tables()["documents"]["doc_id"]
    for row in rows:
        assert row.held_out == (row.doc_id in held_out) and 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.5) == (labels.get(row.doc_id) or 0)
        assert not held_out & {example.doc_id for example in row.evidence}
        if row.predicted:
            assert row.terms and labels[row.evidence[0].doc_id] == 1


def test_held_out_accuracy_and_distinct_evidence(spark, larger_tables):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(larger_tables, "labels")}
    rows = queries.toxicity_scores(spark, larger_tables).collect()
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 3
    )
    assert len({tuple(row.evidence) for row in rows}) > 0.8 * len(rows)


def test_max_examples_limit_and_edge_case_rows(frame):
    examples = list(enumerate(corpus.generate_labelled_texts(300)))
    docs = [(doc, text) for doc, (text, _) in examples] + [
        (1, "zzz"),
        (None, "x"),
        (-1, None),
    ]
    labels = [(doc, toxic) for doc, (_, toxic) in examples] + [
        (0, 0),
        (None, 1),
        (-1, 0),
        (-2, 7),
    ]
    model = fit_toxicity(frame(docs), frame(labels, LABELS_SCHEMA), max_examples=200)
    assert model.n_examples.sum() == 200
    toxic_text = "kalomi snarfle blockwit grumbleton"
    texts = [
        toxic_text,
        toxic_text,
        "kalomi " * 100_000 + f"{toxic_text} " * 50,
        *corpus.EDGE_CASE_TEXTS,
    ]
    input_df = frame([(None, text) for text in texts]).selectExpr("*", "0 AS toxicity")
    rows = score_toxicity(input_df, model).collect()
    assert [row.toxicity.score >= 0.5 for row in rows] == [True] * 3 + [False] * (
        len(texts) - 3
    )
    assert rows[0] == rows[1] and rows[0].score == "mine"
    assert score_toxicity(frame([]), model).isEmpty()


def test_empty_training_set_scores_zero(frame):
    model = fit_toxicity(frame([]), frame([], LABELS_SCHEMA))
    assert score_toxicity(frame([(1, "snarfle")]), model).first().toxicity == (
        0,
        [],
        [],
    )
