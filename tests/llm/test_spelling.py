"""All words in these tests, including the misspellings, are synthetic."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpus
from tiescape.llm import queries, spelling
from tiescape.llm.bit_slices import PositionIndex, RangeQueries
from tiescape.llm.spelling import group_variants, extract_words


def assert_matches_brute_force(
    frame, occurrences, group_words=spelling.GROUP_WORDS, **options
):
    df = frame([(word,) for word in occurrences], "word string").selectExpr(
        "*", "1 n", "2 form"
    )
    actual = group_variants(df, group_words=group_words, **options).collect()
    assert sorted(map(tuple, actual)) == brute_force.find_spelling_variants(
        occurrences, **options
    )


@settings(deadline=None)
@given(st.sets(st.text("aé😀", min_size=1, max_size=6), min_size=1, max_size=200))
def test_position_index_finds_exactly_the_words_at_edit_distance_one(vocabulary):
    words = sorted(vocabulary)
    bounds = (np.full(len(words), value) for value in (0, len(words), 0, 7))
    counts, first_match = PositionIndex(pa.array(words)).near(
        RangeQueries(np.arange(len(words)), *bounds)
    )
    expected = brute_force.find_spelling_variants(words, min_length=1, min_count=1)
    assert counts.tolist() == [row[4] for row in expected]
    for word, row in zip(words, np.where(counts > 0, first_match, -1)):
        assert (
            row < 0
            or brute_force.find_spelling_variants([word, words[row]], 1, 1)[0][4] == 1
        )


@pytest.mark.parametrize("group_words", [20, 10_000])
def test_dense_vocabulary_matches_brute_force_for_any_group_size(frame, group_words):
    rng = random.Random(0)
    words = {"".join(rng.choices("abñ", k=rng.randint(1, 8))) for _ in range(1500)}
    occurrences = [
        word for word in sorted(words) for _ in range(rng.choice([1, 2, 2, 4, 9, 20]))
    ]
    assert_matches_brute_force(
        frame, occurrences, group_words, min_length=1, min_count=2, ratio=2
    )


def test_words_with_common_prefix_are_split_into_bounded_groups(frame):
    words = [
        "overunder" + "".join(suffix) for suffix in itertools.product("abcd", repeat=5)
    ]
    vocabulary = frame([(word, 5) for word in words], "word string, n bigint")
    sizes = spelling._assign_groups(vocabulary, 100).groupBy("group").count().collect()
    assert max(size for _, size in sizes) <= 100


def test_variant_chains_ties_and_thresholds(frame):
    counts = {"aaaaaa": 5, "aaaaab": 25, "aaaabb": 125, "aaabbb": 625, "aabbbb": 3125}
    counts |= {"tieone": 5, "tiéone": 30, "tizone": 30, "almost": 5, "almosts": 24}
    counts |= {
        "rarely": 4,
        "short": 99,
        "shorts": 5,
        "x" * 3000: 5,
        "x" * 3001: 25,
        "": 9,
        None: 9,
    }
    assert_matches_brute_force(
        frame, [word for word, n in counts.items() for _ in range(n)]
    )


def test_extract_words_handles_edge_case_rows(frame):
    rows = [
        (1, "Éa×B, o'Neil_2x İK ÿĀz"),
        (None, "Hi"),
        (None, "Hi"),
        (2, None),
        (3, ""),
    ]
    actual = [tuple(row) for row in extract_words(frame(rows)).collect()]
    assert (
        actual
        == [(1, word) for word in "Éa×b o neil x k ÿ z".split()] + [(None, "hi")] * 2
    )
    assert extract_words(frame([(1, "Ab " * 300_000)])).count() == 300_000


def test_accepts_empty_input_and_rejects_ratio_that_allows_cycles(frame):
    assert group_variants(extract_words(frame([]))).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        group_variants(extract_words(frame([])), ratio=1)


def test_query_matches_brute_force(spark, odd_tables):
    text = b" ".join(
        map(b" ".join, map(brute_force.words, corpus.tables()["documents"]["text"]))
    )
    expected = brute_force.find_spelling_variants(
        re.findall("[a-zÀ-ÿ]+", text.decode())
    )
    assert (
        sorted(map(tuple, queries.spelling_variants(spark, odd_tables).collect()))
        == expected
    )
