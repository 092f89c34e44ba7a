import itertools
import sys

import pytest

from tests.brute_force import create_df, create_pairs_df
from tiescape.operators.denoise import (
    EmptyGraphError,
    denoise,
    keep_giant_component,
    min_degree,
    prune,
)
from tiescape.operators.graph import (
    materialize_pair_counts,
    count_pairs_and_malformed_lines,
)
from tiescape.operators.pairs import parse_pairs


def make_clique(names, weight):
    return dict.fromkeys(itertools.combinations(names, 2), weight)


def test_counts_unordered_pairs_and_reports_malformed_lines(spark):
    lines = [
        "0 2",
        "ant bee",
        "  bee\tant  ",
        "ant bee 7",
        "Ant bee",
        "# note",
        "elk elk",
    ]
    lines += ["", "cat", "cat"]
    counts_df, malformed_df = count_pairs_and_malformed_lines(
        create_df(spark, file_name=["a.txt"] * len(lines), line=lines)
    )
    assert sorted(counts_df.collect()) == [
        ("#", "note", 1),
        ("0", "2", 1),
        ("Ant", "bee", 1),
        ("ant", "bee", 3),
        ("elk", "elk", 1),
    ]
    assert sorted(malformed_df.collect()) == [
        ("a.txt", "", 1, "blank"),
        ("a.txt", "cat", 2, "one_token"),
    ]


def test_delimiters_match_unicode_whitespace(spark):
    code_points = [
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ][:70_000]
    lines_df = create_df(
        spark, code=code_points, line=[f"a{chr(code)}b" for code in code_points]
    )
    separators = {row.code for row in parse_pairs(lines_df).collect()}
    assert separators == {code for code in code_points if chr(code).isspace()}


def test_each_stage_filters_expected_nodes_and_edges(spark):
    pair_counts = make_clique("abcde", 10) | make_clique("xyz", 11)
    pair_counts |= {"ef": 6, "fe": 4, "fg": 12, "aw": 9, "ss": 20}
    graph, stages = denoise(create_pairs_df(spark, pair_counts))
    assert stages == [
        ("weighted", 12, 16),
        ("strong", 12, 15),
        ("pruned", 9, 14),
        ("giant", 6, 11),
    ]
    # Node f is retained with degree 1 because pruning runs only once.
    assert sorted(graph.nodes.collect()) == list(
        zip("abcdef", range(6), [4, 4, 4, 4, 5, 1])
    )
    assert max(graph.edges.collect()) == (4, 5, 10)


def test_keeps_all_components_tied_for_largest(spark):
    pair_counts = make_clique("abc", 10) | make_clique("xyz", 10) | {"mn": 10}
    assert denoise(create_pairs_df(spark, pair_counts)).stages[-1] == ("giant", 6, 6)


@pytest.mark.parametrize(
    ("factor", "survivors"), [(0, "abcd"), (1, "abcd"), (2, "abc")]
)
def test_degree_threshold_is_inclusive(spark, factor, survivors):
    counts = materialize_pair_counts(
        create_pairs_df(spark, make_clique("abc", 10) | {"cd": 10})
    )
    nodes = prune(counts, factor=factor).graph.nodes
    assert sorted(row.node for row in nodes.collect()) == list(survivors)


def test_min_degree_is_exact_beyond_float_precision():
    assert min_degree(n_nodes=10**17, n_edges=3 * 10**17 + 1) == 4


@pytest.mark.parametrize("counted", [{}, {"ab": 9}])
def test_empty_graph_fails_denoise_but_still_yields_stage_counts(spark, counted):
    with pytest.raises(EmptyGraphError, match="No edge survives"):
        denoise(create_pairs_df(spark, counted))
    stages = keep_giant_component(
        prune(materialize_pair_counts(create_pairs_df(spark, counted)))
    ).stages
    assert stages[-1] == ("giant", 0, 0)
