from collections import Counter, defaultdict

import pytest

from tests.brute_force import count_edge_pairs, read_rows
from tiescape.queries import edge_lists


@pytest.fixture(params=["awkward_tables", "sample_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_graph_growth_is_close_to_exact_counts(spark, folder):
    lines_by_file = defaultdict(list)
    for row in sorted(read_rows(folder, "edge_lines"), key=lambda row: row["line_id"]):
        lines_by_file[row["file_name"]].append((row["line"] or "").split()[:2])
    actual = {
        row.file_name: row
        for row in edge_lists.approx_graph_growth(spark, folder).collect()
    }
    assert actual.keys() == lines_by_file.keys()
    n_lines, names, edges = 0, set(), set()
    for file_name, lines in lines_by_file.items():
        n_lines += len(lines)
        names |= {name for pair in lines if len(pair) == 2 for name in pair}
        edges |= {frozenset(pair) for pair in lines if len(set(pair)) == 2}
        assert actual[file_name].n_lines == n_lines
        assert actual[file_name][2:] == pytest.approx(
            (len(names), len(edges)), rel=0.05
        )


def test_approx_degrees_are_close_and_interaction_counts_are_exact(spark, folder):
    neighbours_by_node = defaultdict(list)
    for row in {
        row["interaction_id"]: row for row in read_rows(folder, "interactions")
    }.values():
        if None not in (row["src"], row["dst"]) and row["src"] != row["dst"]:
            neighbours_by_node[row["src"]].append(row["dst"])
            neighbours_by_node[row["dst"]].append(row["src"])
    actual = edge_lists.approx_node_degrees(spark, folder).collect()
    assert {row[:2] for row in actual} == {
        (name, len(neighbours)) for name, neighbours in neighbours_by_node.items()
    }
    for name, count, estimate in actual:
        assert 1 <= estimate <= count
        assert estimate == pytest.approx(len(set(neighbours_by_node[name])), rel=0.1)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    counts = count_edge_pairs(folder)
    degrees = Counter()
    for a, b in counts:
        degrees.update({a: a != b, b: a != b})
    values = {
        "weight": sorted(weight for (a, b), weight in counts.items() if a != b),
        "degree": sorted(degrees.values()),
    }
    actual = edge_lists.approx_weight_degree_quantiles(spark, folder).collect()
    assert len(actual) == 12
    for measure, pct, count, value in actual:
        assert count == len(values[measure])
        ranks = [rank for rank, x in enumerate(values[measure], 1) if x == value]
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 0.001 * count + 1
