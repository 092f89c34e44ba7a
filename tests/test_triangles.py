import random

import pytest

from tests.brute_force import create_graph
from tests.test_walks import build_adjacency
from tiescape.operators.graph import compute_degrees, join_endpoints
from tiescape.operators.triangles import (
    compute_colour_count,
    replicate_by_colour_triple,
    compute_near_weights,
)


def make_skewed_graph():
    rng = random.Random(0)
    pairs = {(a, b) for b in range(90) for a in range(b) if rng.random() < 0.6}
    pairs |= {(rng.randrange(leaf), leaf) for leaf in range(90, 600) for _ in range(3)}
    return {
        pair: rng.randint(1, 99) for pair in pairs | {(-7, node) for node in range(600)}
    }


@pytest.mark.parametrize("group_edges", [300, 500_000])
def test_each_triangle_is_counted_once_regardless_of_colour_count(spark, group_edges):
    weights = make_skewed_graph()
    adjacency = build_adjacency(weights)
    edges = create_graph(spark, weights).edges
    actual = compute_near_weights(
        join_endpoints(edges, compute_degrees(edges), "degree"), group_edges
    ).collect()
    assert sorted(actual) == [
        (
            a,
            b,
            sum(adjacency[a][c] for c in common_nbrs),
            sum(adjacency[b][c] for c in common_nbrs),
        )
        for a, b in sorted(weights)
        if (common_nbrs := adjacency[a].keys() & adjacency[b].keys())
    ]


def test_edge_replication_and_group_sizes_are_bounded_for_a_clique(spark):
    edges = create_graph(spark, {(a, b): 1 for b in range(300) for a in range(b)}).edges
    groups = (
        replicate_by_colour_triple(edges, compute_colour_count(44_850, 10_000))
        .groupBy("triple")
        .count()
    )
    sizes = [row["count"] for row in groups.collect()]
    assert sum(sizes) == 6 * 44_850 and max(sizes) < 12_000
