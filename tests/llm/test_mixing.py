import random
from collections import Counter

import numpy as np
import pytest

from tests.llm import brute_force, corpus
from tiescape.llm import queries
from tiescape.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    dependent_round,
)

DOCS = "doc_id bigint, source string, text string"
WEIGHTS = "source string, weight double"


def test_dependent_rounding_preserves_total_words_and_marginal_probabilities():
    probs = [0.1, 0.5, 0.9, 0.3, 0.3]
    sizes = [100, 7, 30, 1, 55]
    rng = random.Random(0)
    trials = ([rng.random() for _ in probs] for _ in range(20_000))
    rounded = np.array([dependent_round(probs, sizes, uniforms) for uniforms in trials])
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1
    assert rounded @ sizes == pytest.approx(np.dot(probs, sizes))
    assert rounded.mean(axis=0) == pytest.approx(probs, abs=0.015)


def test_sources_meet_target_word_counts(spark, odd_tables):
    docs = corpus.tables()["documents"]
    sizes = {
        doc: len(brute_force.words(text))
        for doc, text in zip(docs["doc_id"], docs["text"])
    }
    weights = dict(zip(["Code", "books", "web", "ältere", None], [3, 1, 2, 3, 1]))
    word_counts, capped = Counter(), set()
    for doc, source in zip(docs["doc_id"], docs["source"]):
        word_counts[source] += sizes[doc]
    for _ in weights:
        remaining = 1.5 * word_counts.total() - sum(
            2 * word_counts[source] for source in capped
        )
        per_weight = remaining / sum(
            weights[source] for source in weights.keys() - capped
        )
        capped |= {
            source
            for source in weights
            if weights[source] * per_weight > 2 * word_counts[source]
        }
    rows = queries.source_mix(spark, odd_tables).collect()
    assert (
        {row.doc_id: row.size for row in rows} == sizes
        and len(rows) == len(sizes)
        and capped
    )
    for source, weight in weights.items():
        source_rows = [row for row in rows if row.source == source]
        target = min(2 * word_counts[source], weight * per_weight)
        assert all(
            row[2:4] == (word_counts[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_multilevel_rounding_is_exact_and_independent_of_partitioning(frame):
    docs = frame([(doc_id, "hot", "a b") for doc_id in range(100)], DOCS)
    weights = frame([("hot", 1.0)], WEIGHTS)
    plans = [
        plan_mix(df, weights, 0.37, fan_in=5) for df in (docs, docs.repartition(7))
    ]
    first, second = (sorted(plan.collect()) for plan in plans)
    assert first == second and sum(row.copies for row in first) == 37


def test_edge_case_rows_and_weights(frame):
    rows = [(1, "a", "x y")] * 2 + [
        (1, "a", "z " * 100_000),
        (None, None, "x"),
        (2, "a", None),
    ]
    docs = frame([*rows, (3, "a", " "), (4, "unlisted", "x"), (5, "broken", "x")], DOCS)
    weights = [
        ("a", 1.0),
        ("a", None),
        (None, 2.0),
        ("broken", float("nan")),
        ("absent", 9.0),
    ]
    mixed = mix_sources(docs, frame(weights, WEIGHTS), budget=100, max_epochs=3)
    assert mixed.columns == docs.columns
    assert Counter(row[:3] for row in mixed.collect()) == Counter(rows[:4] * 3)


def test_empty_input(frame):
    docs = frame([], DOCS)
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).collect() == []
