import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql
from tests.llm import brute_force, corpus
from tiescape.llm import queries, substring_dedup
from tiescape.llm.stretches import find_candidate_segments
from tiescape.llm.strings import split_words
from tiescape.llm.substring_dedup import remove_repeated_windows
from tiescape.llm.suffix_automaton import SuffixAutomaton

TEXT_STRATEGY = st.text("abc", max_size=12)


def assert_matches_brute_force(frame, texts, window, **options):
    docs = {5 * i - 40: text for i, text in enumerate(texts)}
    actual = remove_repeated_windows(
        frame(list(docs.items())), window, **options
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force.without_repeated_windows(
        docs, window
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(TEXT_STRATEGY, st.integers(1, 2)), max_size=5),
    st.lists(st.text("abcd")),
)
def test_matching_statistics_give_longest_repeated_suffix_lengths(shard, texts):
    def chars_to_words(strings):
        return pa.array([" ".join(string) for string in strings], pa.string())

    def count_occurrences(substring):
        return sum(
            n * text.startswith(substring, i)
            for text, n in shard
            for i in range(len(text))
        )

    counts = np.array([count for _, count in shard], np.int64)
    automaton = SuffixAutomaton.of_repeats(
        chars_to_words(text for text, _ in shard), counts
    )
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for text in texts
        for end in range(1, len(text) + 1)
    ]
    assert (
        automaton.matching_statistics(*split_words(chars_to_words(texts))).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("window", "broadcast_words"), [(35, 10**6), (35, 0), (8, 1500), (1, 100)]
)
def test_matches_brute_force_for_any_mix_of_broadcast_and_shuffled_shards(
    frame, window, broadcast_words
):
    options = {"shard_words": 1000, "broadcast_words": broadcast_words}
    assert_matches_brute_force(frame, corpus.generate_texts(), window, **options)


def test_repeats_within_a_document_at_window_threshold_and_in_long_texts(frame):
    rng = random.Random(3)
    exact = corpus.generate_text(rng, 35)
    short = corpus.generate_text(rng, 34)
    long = corpus.generate_text(rng, 400_000)
    texts = [
        f"{exact} x {exact.replace(' ', '\t\n')}",
        f"{short} y {short}",
        short,
        short,
    ]
    texts += [
        "ha " * 36,
        "ho " * 35,
        "to and fro " * 5000,
        long,
        long[1_000_000:1_000_900],
    ]
    assert_matches_brute_force(frame, texts, 35)


def test_periodic_text_yields_few_candidate_segments(frame):
    texts = ["ha " * 12_834, "to and fro " * 4278]
    assert find_candidate_segments(frame(list(enumerate(texts))), 35).count() == 200


def test_line_shared_by_all_documents_does_not_skew_shards(frame):
    rng = random.Random(4)
    line = corpus.generate_text(rng, 30)
    texts = [
        f"{corpus.generate_text(rng, 6)} {line} {corpus.generate_text(rng, 6)}"
        for _ in range(400)
    ]
    texts += [f"{text} again" for text in texts[:20]]
    segments = find_candidate_segments(frame(list(enumerate(texts))), 35)
    assert (
        max(row[1] for row in segments.groupBy("anchor").sum("n_words").collect())
        > 5000
    )
    loads = substring_dedup._build_reference(segments, 35, anchor_words=500).loads
    assert max(row.words for row in loads.collect()) <= 500
    assert_matches_brute_force(frame, texts, 35, shard_words=2000, broadcast_words=2000)


def test_null_and_duplicate_ids(frame):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x y z"),
        (2, None),
        (3, "x y z"),
    ]
    actual = remove_repeated_windows(frame(rows), 2).select("doc_id", "kept").collect()
    assert sorted(map(tuple, actual)) == [(1, "a b c"), (2, ""), (3, "x y z")]


def test_accepts_empty_input_and_rejects_zero_window(frame):
    assert remove_repeated_windows(frame([])).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeated_windows(frame([]), 0)


def test_query_matches_sql(spark, sample_tables):
    actual = queries.repeated_window_removal(spark, sample_tables)
    assert_matches_sql(actual, sample_tables, queries.REPEATED_WINDOW_REMOVAL_SQL)
