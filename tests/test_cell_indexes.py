"""Test the per-cell nearest-neighbour indexes against a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import (
    SET_DISTANCES,
    generate_clustered_vectors,
    pairwise_distances,
)
from tiescape.operators.ball_tree import compute_ball_centres, search_ball_tree
from tiescape.operators.batches import to_list_array
from tiescape.operators.metrics import METRICS
from tiescape.operators.multi_index import search_multi_index
from tiescape.operators.shortlists import Shortlists

UNPROJECTED_METRICS = "euclidean", "manhattan", "chebyshev", "canberra", "braycurtis"


def measure_compared_fraction(search_fn, matrix, k, metric, decimals=9):
    """Run a k-NN self-search, verify the result and return the fraction of pairs compared."""
    vectors = pa.table(
        {"node": np.arange(len(matrix)), "vector": to_list_array(matrix.astype(float))}
    )
    shortlists = Shortlists(vectors, vectors, METRICS[metric], k, decimals)
    search_fn(shortlists)
    distances = pairwise_distances(matrix, metric)
    sorted_indices = np.argsort(
        distances.round(decimals) if decimals else distances, axis=1, kind="stable"
    )
    expected = sorted_indices[:, : min(k, len(matrix) - 1)].ravel()
    np.testing.assert_array_equal(shortlists.table()["nbr"], expected)
    return shortlists.compared / len(matrix) ** 2


@st.composite
def coarse_matrices(draw):
    """Generate low-cardinality matrices to produce duplicate rows and tied distances."""
    shape = draw(st.integers(1, 150)), draw(st.integers(1, 24))
    rng = np.random.default_rng(draw(st.integers(0, 99)))
    return rng.integers(draw(st.integers(1, 4)), size=shape)


@settings(deadline=None, max_examples=150)
@given(
    coarse_matrices(),
    st.integers(1, 6),
    st.sampled_from([*UNPROJECTED_METRICS, *SET_DISTANCES]),
)
def test_ball_tree_matches_brute_force_with_tied_distances(matrix, k, metric):
    measure_compared_fraction(
        search_ball_tree, matrix > 0 if metric in SET_DISTANCES else matrix, k, metric
    )


@settings(deadline=None, max_examples=100)
@given(coarse_matrices(), st.integers(1, 6))
def test_multi_index_matches_brute_force_with_tied_distances(matrix, k):
    measure_compared_fraction(search_multi_index, matrix, k, "hamming")


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "chebyshev"])
def test_ball_tree_prunes_distant_clusters(metric):
    assert (
        measure_compared_fraction(
            search_ball_tree, generate_clustered_vectors(1200, 8), 3, metric
        )
        < 0.25
    )


def test_multi_index_skips_most_distant_pairs():
    rng = np.random.default_rng(0)
    matrix = rng.integers(8, size=(100, 20)).repeat(10, axis=0)
    noise_mask = rng.random(matrix.shape) < 0.2
    matrix = np.where(noise_mask, rng.integers(8, size=matrix.shape), matrix)
    assert measure_compared_fraction(search_multi_index, matrix, 3, "hamming") < 0.05


def test_ball_tree_does_not_degenerate_on_exponentially_spaced_points():
    measure_compared_fraction(
        search_ball_tree, 3.0 ** np.arange(-300, 300)[:, None], 2, "manhattan", None
    )


def test_identical_vectors_yield_single_centre():
    assert compute_ball_centres(METRICS["euclidean"], np.ones((50, 3)), 8).tolist() == [
        [1, 1, 1]
    ]
