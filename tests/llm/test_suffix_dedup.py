import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpus
from tiescape.llm import queries, suffix_dedup
from tiescape.llm.suffix_dedup import remove_duplicate_substrings
from tiescape.llm.suffix_sort import multikey_quicksort


def results(df):
    return sorted((r.doc_id, r.n_bytes, r.removed, bytes(r.kept)) for r in df.collect())


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**64 - 1])] * 3)), st.integers(2, 12)
)
def test_multikey_quicksort_returns_sort_order_and_common_prefix_lengths(
    strings, cutoff
):
    order, lcp = multikey_quicksort(
        np.array(strings, np.uint64).reshape(-1, 3).T.copy(), cutoff
    )
    expected = sorted(strings)
    assert [strings[i] for i in order] == expected and sorted(order) == list(
        range(len(strings))
    )
    for previous, current, prefix_length in zip(expected, expected[1:], lcp[1:]):
        assert prefix_length == max(
            size for size in range(4) if previous[:size] == current[:size]
        )


def test_query_digests_match_brute_force(spark, odd_tables):
    docs = corpus.tables()["documents"]
    expected = brute_force.remove_repeated_substrings(
        dict(zip(docs["doc_id"], docs["text"])), 50
    )
    assert sorted(queries.repeated_passage_removal(spark, odd_tables).collect()) == [
        (doc, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc, size, spans, retained in expected
    ]


@pytest.mark.parametrize("length, max_ranges", [(50, 100), (21, 3), (4, 100)])
def test_frequent_passage_is_matched_across_bucket_boundaries(
    frame, monkeypatch, length, max_ranges
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", max_ranges)
    monkeypatch.setattr(suffix_dedup, "_RUN_BYTES_AT_ONCE", 100_000)
    rng = random.Random(length)
    passage = corpus.generate_text(rng, 40)
    long_text = corpus.generate_text(rng, 15_000)
    texts = [
        corpus.generate_text(rng, 4)
        + passage[rng.randrange(90) : -rng.randint(1, 90)]
        + str(i)
        for i in range(400)
    ]
    texts += [
        long_text,
        long_text[60_000:70_000],
        "".join(rng.choices("ab", k=4000)),
        *corpus.EDGE_CASE_TEXTS,
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    actual = remove_duplicate_substrings(frame(rows), length, bucket_suffixes=15_000)
    assert results(actual) == brute_force.remove_repeated_substrings(dict(rows), length)


def test_null_and_duplicate_ids_and_match_at_minimum_length(frame):
    rows = [
        (None, "abcde"),
        (2, "abcd"),
        (3, "abcde"),
        (3, "abcde"),
        (3, "vwxyz"),
        (4, "vwxyz"),
    ]
    assert results(
        remove_duplicate_substrings(frame([*rows, (5, "abcde-abcd")]), 5)
    ) == [
        (2, 4, [], b"abcd"),
        (3, 5, [], b"abcde"),
        (4, 5, [], b"vwxyz"),
        (5, 10, [(0, 5)], b"-abcd"),
    ]


def test_empty_input(frame):
    assert remove_duplicate_substrings(frame([])).collect() == []
