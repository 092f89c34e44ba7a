"""Tests for exact kNN search across stored regions and the prefilters that prune its candidates."""

import numpy as np
import pytest

from tests.brute_force import (
    generate_clustered_vectors,
    pairwise_distances,
    create_vectors_df,
)
from tests.stage_metrics import measure_shuffle_bytes
from tests.test_neighbours import assert_exact_neighbours
from tiescape.operators import cells
from tiescape.operators.metrics import METRICS, Metric
from tiescape.operators.neighbours import nearest_neighbours

PREFILTERED_METRICS = (
    "euclidean",
    "manhattan",
    "chebyshev",
    "canberra",
    "hamming",
    "braycurtis",
)


def test_vectors_are_not_shuffled_once_per_probed_cell(spark):
    matrix = np.random.default_rng(0).normal(size=(4000, 64)).astype(np.float32)
    vectors = create_vectors_df(spark, matrix)
    assert (
        measure_shuffle_bytes(spark, lambda: nearest_neighbours(vectors, 3).count())
        < 5 * matrix.nbytes
    )


@pytest.mark.parametrize("metric", PREFILTERED_METRICS)
def test_prefiltered_regions_match_brute_force(spark, metric):
    matrix = generate_clustered_vectors(300, 6)
    matrix[::25] = matrix[1]
    assert_exact_neighbours(spark, matrix, 4, metric, block_rows=100)


@pytest.mark.parametrize("metric", ["euclidean", "manhattan", "chebyshev"])
def test_each_pair_is_prefiltered_once_on_unclustered_data(spark, monkeypatch, metric):
    monkeypatch.setattr(cells, "block_count", lambda *_: 8)
    matrix = np.random.default_rng(0).normal(size=(12_000, 40))
    comparisons = spark.sparkContext.accumulator(0)
    nearest_neighbours(
        create_vectors_df(spark, matrix), 3, metric, compared=comparisons
    ).count()
    assert comparisons.value < 0.7 * len(matrix) ** 2


@pytest.mark.parametrize("metric", PREFILTERED_METRICS)
def test_random_vectors_with_dense_cluster_and_outliers_match_brute_force(
    spark, metric
):
    matrix = np.random.default_rng(0).normal(size=(500, 24)).astype(np.float32)
    matrix[:20] = matrix[20] + matrix[:20] / 1000
    matrix[30:36], matrix[40], matrix[41] = matrix[29], 0, 1000 * matrix[41]
    assert_exact_neighbours(spark, matrix, 3, metric, block_rows=100)


def test_duplicate_rows_count_twice_across_regions(spark):
    matrix = np.random.default_rng(0).normal(size=(400, 24)).astype(np.float32)
    vectors = create_vectors_df(spark, matrix)
    multiplicity = 1 + (np.arange(400) % 10 == 0)
    vectors = vectors.union(vectors.filter("node % 10 = 0"))
    actual = sorted(
        nearest_neighbours(vectors, 3, "manhattan", block_rows=100).collect()
    )
    nearest = np.argsort(pairwise_distances(matrix, "manhattan"), axis=1)[:, :3]
    expected = [
        nbrs.repeat(multiplicity[nbrs] * multiplicity[node])[:3]
        for node, nbrs in enumerate(nearest)
    ]
    assert [row.nbr for row in actual] == np.ravel(expected).tolist()


def test_distance_to_each_pivot_is_computed_once():
    matrix = np.random.default_rng(0).normal(size=(200, 8))
    computed = []

    def record_distances(a, b):
        computed.append(METRICS["manhattan"].between(a, b))
        return computed[-1]

    cell_ids, _ = cells._find_nearest_pivots(
        matrix[20:], matrix[:20], Metric(record_distances)
    )
    assert (
        cell_ids.tolist()
        == pairwise_distances(matrix, "manhattan")[20:, :20].argmin(axis=1).tolist()
    )
    assert sum(distances.size for distances in computed) <= 180 * 21


@pytest.mark.parametrize("metric", PREFILTERED_METRICS)
@pytest.mark.parametrize("scale", [1e-40, 1e-20, 1, 1e12, 1e25])
@pytest.mark.parametrize("offset", [0, 1e4])
@pytest.mark.parametrize("decimals", [0, 6])
def test_prefilter_keeps_all_pairs_within_inclusive_bound(
    metric, scale, offset, decimals
):
    matrix = (
        np.random.default_rng(0).normal(size=(200, 12)).round(decimals) - offset
    ) * scale
    vectors, targets = matrix[:120], matrix[100:]
    distances = METRICS[metric].between(targets[:, None], vectors)
    for bounds in np.sort(distances, axis=0)[[0, 5, -1]]:
        assert (
            METRICS[metric].screen(vectors, targets, bounds)[distances <= bounds].all()
        )
