import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.brute_force import create_df
from tiescape.operators.components import connected_components, find_component_roots


def flood_fill_components(edges):
    """Map each node to the set of nodes in its connected component."""
    component = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        small, large = sorted([component[a], component[b]], key=len)
        if small is not large:
            large |= small
            component.update(dict.fromkeys(small, large))
    return component


def sorted_chain():
    return [(node, node + 1) for node in range(3000)]


def hub_and_islands():
    rng = random.Random(1)
    random_edges = [
        (f"n{rng.randrange(3000)}", f"n{rng.randrange(3000)}") for _ in range(1400)
    ]
    return random_edges + [("hub", f"leaf{leaf}") for leaf in range(1500)]


@pytest.mark.parametrize("make", [sorted_chain, hub_and_islands])
def test_finds_components_across_many_small_blocks(spark, make):
    edges = make()
    random.Random(0).shuffle(edges)
    src, dst = zip(*edges)
    actual = connected_components(
        create_df(spark, src=src, dst=dst), block_edges=400
    ).collect()
    assert sorted(actual) == sorted(
        (n, min(c), len(c)) for n, c in flood_fill_components(edges).items()
    )


@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=1))
def test_component_root_is_minimum_reachable_node(edges):
    roots = find_component_roots(26, *np.array(edges).T)
    assert all(
        roots[node] == min(members)
        for node, members in flood_fill_components(edges).items()
    )
