import random
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql
from tests.llm import brute_force, corpus
from tiescape.llm import queries, set_join
from tiescape.llm.ngram_join import PartEnum, drop_near_duplicates, ngram_classes
from tiescape.llm.spot_signatures import PrunedIndex


@settings(deadline=None, max_examples=600)
@given(
    threshold=st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
    shape=st.sampled_from([(3, 1), (1, 0), (2, 1), (5, 2)]),
    shared=st.integers(1, 300),
    seed=st.integers(0, 2**32),
)
def test_sets_at_similarity_threshold_share_a_signature(threshold, shape, shared, seed):
    rng = np.random.default_rng(seed)
    union_size = shared // Fraction(str(threshold))
    elements = np.sort(rng.integers(2**64, size=union_size, dtype=np.uint64))
    owner = rng.choice([1, 2], len(elements), p=rng.dirichlet([0.3, 0.3]))
    owner[rng.permutation(len(elements))[:shared]] = 0
    # Worst case: elements outside the intersection are the rarest, so they look most selective.
    rarity = np.where(owner, set_join.RARE, rng.choice([0, 1], len(elements))).astype(
        np.uint8
    )
    for scheme in PartEnum(3, threshold, *shape), PrunedIndex(threshold):
        left, right = (
            scheme.signatures(elements[owner != n], rarity[owner != n]) for n in (1, 2)
        )
        assert set(zip(*left)) & set(zip(*right))


def test_unrelated_sets_rarely_share_a_signature():
    rng = np.random.default_rng(0)
    scheme = PartEnum(5, 0.8)
    sets = [
        np.sort(rng.integers(2**64, size=1 + n % 90, dtype=np.uint64))
        for n in range(900)
    ]
    signatures = [scheme.signatures(s, np.full(len(s), set_join.RARE))[0] for s in sets]
    _, counts = np.unique(np.concatenate(signatures), return_counts=True)
    assert counts[counts > 1].sum() < len(sets) / 50


def test_query_matches_sql(spark, odd_tables):
    actual = queries.trigram_classes(spark, odd_tables)
    assert_matches_sql(actual, odd_tables, queries.TRIGRAM_CLASSES_SQL)


def test_tiling_a_large_near_duplicate_cluster_loses_no_matches(frame, monkeypatch):
    monkeypatch.setattr(set_join, "CROWD", 20)
    rng = random.Random(3)
    hot_text = corpus.generate_text(rng, 100)
    long_text = corpus.generate_text(rng, 30_000)
    texts = corpus.generate_texts(2) + [
        corpus.apply_random_edits(rng, hot_text, rng.randrange(4)) for _ in range(80)
    ]
    rows = list(
        enumerate(
            [*texts, long_text, corpus.apply_random_edits(rng, long_text, 50)], -50
        )
    )
    expected = brute_force.find_similarity_classes(
        {doc: brute_force.shingles(text, 5) for doc, text in rows}, 0.8
    )
    assert sorted(ngram_classes(frame(rows), tile_docs=16).collect()) == expected


def test_keeps_one_row_per_duplicate_group(frame):
    rows = [(5, "a b c")] * 2 + [
        (5, "z"),
        (7, "A  b c"),
        (None, "a b c"),
        (8, None),
        (9, ""),
    ]
    deduped = drop_near_duplicates(frame(rows))
    assert deduped.columns == frame(rows).columns
    assert sorted(map(repr, (row[:2] for row in deduped.collect()))) == sorted(
        map(repr, [(5, "a b c"), (None, "a b c"), (8, None), (9, "")])
    )


def test_empty_input(frame):
    assert ngram_classes(frame([])).collect() == []


def test_query_matches_brute_force(spark, odd_tables):
    docs = corpus.tables()["documents"]
    sets = {
        doc: brute_force.shingles(text, 3)
        for doc, text in zip(docs["doc_id"], docs["text"])
    }
    actual = queries.trigram_classes(spark, odd_tables).collect()
    assert sorted(actual) == brute_force.find_similarity_classes(sets, 0.9)
