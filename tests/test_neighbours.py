import numpy as np
import pytest

from tests.brute_force import (
    SET_DISTANCES,
    generate_clustered_vectors,
    pairwise_distances,
    find_nearest_neighbours,
    read_valid_vectors,
    create_vectors_df,
)
from tiescape.operators.metrics import METRICS
from tiescape.operators.neighbours import knn_join, nearest_neighbours
from tiescape.queries.vectors import (
    approx_nearest_neighbours,
    nearest_neighbours_more_metrics,
)

COLLINEAR_POINTS = [[x, 0] for x in (0, 1, 3, 7, 15)]


def as_matrices(neighbours_df, n_nodes):
    table = neighbours_df.toArrow().sort_by(
        [("node", "ascending"), ("nbr_rank", "ascending")]
    )
    return (table[name].to_numpy().reshape(n_nodes, -1) for name in ("nbr", "dist"))


def assert_exact_neighbours(spark, matrix, k, metric="euclidean", **options):
    result = nearest_neighbours(create_vectors_df(spark, matrix), k, metric, **options)
    indices, distances = as_matrices(result, len(matrix))
    expected_indices, expected_distances = find_nearest_neighbours(matrix, k, metric)
    np.testing.assert_allclose(distances, expected_distances, rtol=1e-9)
    np.testing.assert_array_equal(indices, expected_indices)


@pytest.mark.parametrize("metric", METRICS)
def test_each_metric_matches_brute_force(spark, metric):
    matrix = generate_clustered_vectors(300, 6)
    matrix[::25] = matrix[1]
    if metric in SET_DISTANCES:
        matrix = np.hstack([matrix, generate_clustered_vectors(300, 18)]).clip(min=0)
    assert_exact_neighbours(spark, matrix, 4, metric)


def test_handles_many_duplicate_vectors_and_split_cells(spark):
    matrix = generate_clustered_vectors(600, 8)
    matrix[::3] = matrix[1]
    assert_exact_neighbours(spark, matrix, 5, block_rows=60)


@pytest.mark.parametrize("metric", ["hamming", "mahalanobis", "canberra", "braycurtis"])
def test_fraction_of_pairs_compared_is_small_and_decreases_with_size(
    spark, larger_tables, metric
):
    matrix = read_valid_vectors(larger_tables, "coarse_vectors", 20)[1]
    fractions = []
    for sample in (matrix[::4], matrix):
        comparisons = spark.sparkContext.accumulator(0)
        nearest_neighbours(
            create_vectors_df(spark, sample), 3, metric, 9, compared=comparisons
        ).count()
        fractions.append(comparisons.value / len(sample) ** 2)
    assert fractions[1] < 0.25 and fractions[1] < 0.7 * fractions[0], fractions


def test_distance_ties_are_broken_by_smaller_node_id(spark):
    lattice = np.random.default_rng(0).permutation(
        np.indices((20, 20)).reshape(2, -1).T
    )
    assert_exact_neighbours(spark, lattice, 6)


def test_preserves_precision_with_large_offset_and_extreme_outliers(spark):
    matrix = generate_clustered_vectors(300, 5) + np.float32(1e4)
    matrix[:3] *= np.array([[1e20], [-1e8], [1e-30]], np.float32)
    result = nearest_neighbours(create_vectors_df(spark, matrix), 3)
    np.testing.assert_allclose(
        list(as_matrices(result, 300))[1],
        find_nearest_neighbours(matrix, 3)[1],
        rtol=1e-12,
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_other_vectors_when_fewer_than_k(spark, count):
    result = nearest_neighbours(create_vectors_df(spark, np.ones((count, 4))), 15)
    assert result.count() == count * max(count - 1, 0)


def test_rejects_unknown_metric(spark):
    with pytest.raises(ValueError, match="Unknown metric 'crow'"):
        nearest_neighbours(create_vectors_df(spark, COLLINEAR_POINTS), 2, "crow")


def test_approximate_search_has_exact_distances_and_high_recall(spark, sample_tables):
    ids, matrix = read_valid_vectors(sample_tables, "node_vectors", 20)
    neighbour_ids, distances = as_matrices(
        approx_nearest_neighbours(spark, sample_tables), len(ids)
    )
    expected = np.take_along_axis(
        pairwise_distances(matrix), np.searchsorted(ids, neighbour_ids), axis=1
    )
    np.testing.assert_allclose(distances, expected, rtol=1e-9)
    assert (
        distances <= find_nearest_neighbours(matrix, 15)[1][:, -1:] + 1e-9
    ).mean() > 0.95


def test_additional_metrics_rank_coarse_vectors_by_rounded_distance(
    spark, awkward_tables
):
    ids, matrix = read_valid_vectors(awkward_tables, "coarse_vectors", 20)
    rows = sorted(nearest_neighbours_more_metrics(spark, awkward_tables).collect())
    for metric in ("canberra", "hamming", "braycurtis", "seuclidean", "mahalanobis"):
        distances, metric_rows = pairwise_distances(matrix, metric), [
            row for row in rows if row.metric == metric
        ]
        nearest = np.argsort(distances.round(9), axis=1, kind="stable")[:, :3]
        assert [row.nbr for row in metric_rows] == np.take(
            ids, nearest
        ).ravel().tolist(), metric
        expected = np.take_along_axis(distances, nearest, axis=1).ravel()
        np.testing.assert_allclose(
            [row.dist for row in metric_rows], expected, rtol=1e-9
        )


def test_knn_join_finds_neighbours_in_another_table(spark):
    matrix = generate_clustered_vectors(400, 5)
    vectors = create_vectors_df(spark, matrix)
    result = knn_join(vectors.filter("node >= 90"), vectors.filter("node < 90"), 4)
    indices, _ = as_matrices(result, 310)
    np.testing.assert_array_equal(
        indices, np.argsort(pairwise_distances(matrix)[90:, :90], axis=1)[:, :4]
    )
    assert knn_join(vectors, vectors.limit(0), 4).isEmpty()
