import numpy as np
import pytest

from tests.brute_force import (
    pairwise_distances,
    layout_score,
    get_positions,
    principal_components,
    read_rows,
    create_vectors_df,
)
from tiescape.operators.neighbours import nearest_neighbours
from tiescape.operators.pca import pca_layout
from tiescape.runtime import materialize


def assert_beats_principal_components(matrix, positions):
    assert positions.shape == (len(matrix), 2) and np.isfinite(positions).all()
    pca_score = layout_score(matrix, principal_components(matrix))
    assert layout_score(matrix, positions) > 1.2 * pca_score


def test_pca_is_invariant_to_large_constant_offset(spark):
    matrix = np.random.default_rng(0).integers(0, 50, (200, 5)) * np.arange(1.0, 6.0)
    actual = get_positions(
        pca_layout(create_vectors_df(spark, matrix + 2**23)).collect()
    )
    np.testing.assert_allclose(actual, principal_components(matrix), atol=1e-6)


@pytest.mark.parametrize(("shape", "decay"), [((600, 4096), 0.5), ((2000, 300), 0.0)])
def test_pca_does_not_collect_covariance_matrix_for_high_dimensional_vectors(
    spark, monkeypatch, shape, decay
):
    matrix = (
        np.random.default_rng(0).normal(size=shape)
        * np.arange(1, shape[1] + 1) ** -decay
    )
    matrix = matrix.astype(np.float32)
    collected_tables = []
    vectors_df = materialize(create_vectors_df(spark, matrix))
    original_to_arrow = type(vectors_df).toArrow
    monkeypatch.setattr(
        type(vectors_df),
        "toArrow",
        lambda df: collected_tables.append(original_to_arrow(df))
        or collected_tables[-1],
    )
    actual = get_positions(pca_layout(vectors_df).collect())
    np.testing.assert_allclose(
        actual, principal_components(matrix.astype(float)), atol=1e-6
    )
    assert 0 < max(map(len, collected_tables)) < 150


@pytest.mark.parametrize("shape", [(1, 5), (2, 1), (3, 100)])
def test_pca_preserves_distances_for_degenerate_inputs(spark, shape):
    matrix = np.random.default_rng(0).integers(9, size=shape) * 1.0
    actual = get_positions(pca_layout(create_vectors_df(spark, matrix)).collect())
    np.testing.assert_allclose(
        pairwise_distances(actual), pairwise_distances(matrix), atol=1e-9
    )
