"""Tests for vector stores shared between searches and for neighbour lists of duplicate vectors."""

import numpy as np
import pytest

from tests.brute_force import generate_clustered_vectors, create_vectors_df
from tests.test_neighbours import assert_exact_neighbours
from tiescape.operators import neighbours
from tiescape.queries.vectors import ADDITIONAL_METRICS, _top3_neighbours_by_metric


@pytest.fixture
def with_copies():
    matrix = generate_clustered_vectors(120, 5)
    matrix[::3] = matrix[1]
    return matrix


@pytest.fixture(params=["few copies", "many copies"])
def either_join(request, monkeypatch):
    if request.param == "many copies":
        monkeypatch.setattr(neighbours, "MAX_BROADCAST_ROWS", 0)


def test_metrics_share_input_scans(spark, with_copies):
    rows_read = spark.sparkContext.accumulator(0)
    vectors = create_vectors_df(spark, with_copies)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result = _top3_neighbours_by_metric(
        vectors.mapInArrow(count_rows, vectors.schema), ADDITIONAL_METRICS, 9
    )
    assert result.count() == 5 * 3 * len(with_copies)
    assert rows_read.value <= 8 * len(with_copies)


def test_neighbour_lists_are_not_materialized_for_few_duplicates(
    spark, with_copies, monkeypatch
):
    monkeypatch.setattr(
        neighbours, "materialize", lambda _: pytest.fail("The lists were stored.")
    )
    assert_exact_neighbours(spark, with_copies, 3)


def test_duplicate_vectors_with_repeated_ids_get_one_list_per_extra_row(
    spark, either_join
):
    rows = [(node, [1.0, 1.0]) for node in (0, 1, 2, 2, 3, 4, 4)] + [(9, [1.0, 3.0])]
    vectors = spark.createDataFrame(rows, "node bigint, vector array<float>")
    neighbour_lists = [
        (0, 1, 2),
        (1, 0, 2),
        (2, 0, 1),
        (3, 0, 1),
        (4, 0, 1),
        (4, 0, 1),
        (9, 0, 1),
    ]
    expected = [
        (ids[0], rank, ids[rank], 2 * (ids[0] == 9))
        for ids in neighbour_lists
        for rank in (1, 2)
    ]
    assert sorted(neighbours.nearest_neighbours(vectors, 2).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("count", [0, 1, 2])
def test_every_metric_returns_all_other_vectors_when_fewer_than_k(spark, count):
    result = _top3_neighbours_by_metric(
        create_vectors_df(spark, generate_clustered_vectors(2, 4)[:count]),
        ADDITIONAL_METRICS,
        9,
    )
    assert result.count() == 5 * count * (count - 1)


def test_rejects_unknown_metric_and_mismatched_k(spark, with_copies):
    vectors = create_vectors_df(spark, with_copies)
    with pytest.raises(ValueError, match="Unknown metric 'crow'"):
        neighbours.build_vector_stores(vectors, 3, ["l1", "crow"])
    with pytest.raises(ValueError, match="serves 3 neighbours"):
        neighbours.nearest_neighbours(
            neighbours.build_vector_stores(vectors, 3, ["l1"])["l1"], 4, "l1"
        )
