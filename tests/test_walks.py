import math
from collections import Counter, defaultdict

import pytest

from tests.brute_force import create_df, create_graph, read_rows
from tiescape.operators.skipgram import node2vec
from tiescape.operators.transitions import (
    biased_step_probabilities,
    next_step_probabilities,
)

KITE_GRAPH = {(0, 1): 10, (0, 2): 10, (1, 2): 20, (1, 3): 30}


def build_adjacency(weights):
    neighbours = defaultdict(dict)
    for (a, b), weight in weights.items():
        neighbours[a][b] = neighbours[b][a] = weight
    return neighbours


def classify_transition(neighbours, prev, node):
    if prev is None:
        return "first"
    return "back" if node == prev else "near" if node in neighbours[prev] else "far"


def assert_transition_probabilities(walks, weights, p, q, classify):
    """Assert that each transition class occurs within four standard deviations of its expected count."""
    neighbours = build_adjacency(weights)
    divisor = {"first": 1, "back": p, "near": 1, "far": q}
    transitions = Counter(
        transition
        for walk in walks
        for transition in zip([None, *walk], walk, walk[1:])
    )
    state_counts = Counter()
    observed = Counter()
    expected = Counter()
    variance = Counter()
    for (prev, node, next_node), count in transitions.items():
        assert next_node in neighbours[node]
        state_counts[prev, node] += count
        observed[classify(neighbours, prev, node, next_node)] += count
    for (prev, node), count in state_counts.items():
        class_scores = Counter()
        for candidate, weight in neighbours[node].items():
            score = weight / divisor[classify_transition(neighbours, prev, candidate)]
            class_scores[classify(neighbours, prev, node, candidate)] += score
        for label, score in class_scores.items():
            probability = score / class_scores.total()
            expected[label] += count * probability
            variance[label] += count * probability * (1 - probability)
    for label, count in expected.items():
        assert abs(observed[label] - count) <= 4 * math.sqrt(variance[label]) + 1, label


def test_step_probabilities_of_a_known_state(spark):
    state = create_df(spark, prev_node=[0], cur_node=[1])
    actual = next_step_probabilities(
        create_graph(spark, KITE_GRAPH).edges, state, p=2, q=0.5
    ).collect()
    assert {row.next_node: row.prob for row in actual} == pytest.approx(
        {0: 1 / 17, 2: 4 / 17, 3: 12 / 17}
    )


def test_stitching_rejects_biased_walks(spark):
    with pytest.raises(ValueError, match="without a bias"):
        node2vec(create_graph(spark, KITE_GRAPH), q=2, stitch=True)


def test_biased_step_probabilities_in_large_clique_with_hub(spark):
    weights = {(a, b): 1 for b in range(120) for a in range(b)}
    weights |= {(0, leaf): 3 for leaf in range(120, 3000)}
    actual = biased_step_probabilities(
        create_graph(spark, weights).edges, p=2, q=0.5
    ).collect()
    assert len(actual) == 2 * len(weights)
    for prev, cur, total, _, near_prob, _ in actual:
        if max(prev, cur) < 120:
            assert (
                total == 0.5 + 118 + (cur == 0) * 2880 * 6 and near_prob == 118 / total
            )
        else:
            assert near_prob == 0
