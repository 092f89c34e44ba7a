"""Test analysis queries on small tables against hand-computed results."""

import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tiescape.queries import communities, denoising, maps, saved_graph


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write tables for a triangle abc, a path c-d-e and an isolated node f.

    Only d and e interact in February.
    """
    interactions = [(*pair, 1) for pair in ("ab", "bc", "ac") * 20 + ("cd",) * 10] + [
        ("d", "e", 2)
    ] * 10
    src, dst, months = zip(*interactions)
    timestamps = [datetime(2024, month, 15, tzinfo=UTC) for month in months]
    tables = {
        "graph_nodes": {
            "node": range(6),
            "name": list("abcdef"),
            "community": [7, 7, 7, 8, 8, None],
        },
        "graph_edges": {
            "src": [0, 1, 0, 2, 3, 4],
            "dst": [1, 2, 2, 3, 4, 4],
            "weight": [10] * 6,
        },
        "map_nodes": {
            "node": [10, 11, 12],
            "name": list("abc"),
            "community": [1, 2, 2],
            "degree": [1, 2, 3],
            "colour": ["#111111", "#222222", "#222222"],
        },
        "community_labels": {
            "line_no": [2, 3],
            "community": [2, 2],
            "community_label": ["x", "y"],
        },
        "map_layout": {
            "node": [10, 11, 12, 13],
            "x": [0, 0, 0.001, 1],
            "y": [0.0, 0, 0, 1],
        },
        "edge_lines": {
            "line_id": range(len(interactions)),
            "file_name": ["all.txt"] * len(interactions),
            "line": [f"{a} {b}" for a, b, _ in interactions],
        },
        "interactions": {
            "interaction_id": range(len(interactions)),
            "src": src,
            "dst": dst,
            "happened_at": timestamps,
            "received_at": timestamps,
        },
    }
    folder = tmp_path_factory.mktemp("paper")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_labels_transfer_to_community_with_largest_name_overlap(spark, folder):
    actual = sorted(maps.carry_labels_to_new_communities(spark, folder).collect())
    assert actual == [(7, 3, 2, 2, "y"), (8, 2, None, 0, None)]


def test_coverage_counts_inter_community_edge_once_both_communities_are_kept(
    spark, folder
):
    actual = sorted(communities.keep_coverage_curve(spark, folder).collect())
    assert actual == [(1, 7, 3, 3), (2, 8, 5, 5)]


def test_raster_cell_uses_most_frequent_colour(spark, folder):
    assert sorted(maps.map_raster(spark, folder).collect()) == [
        (0, 0, 3, "#222222", pytest.approx(60 * math.log(2 * 3))),
        (159, 119, 1, None, 0),
    ]


def test_network_cores_are_computed_per_month(spark, folder):
    actual = sorted(denoising.monthly_network_cores(spark, folder).collect())
    assert [
        (month_start.month, name, degree) for month_start, name, degree in actual
    ] == [
        *[(1, "a", 2), (1, "b", 2), (1, "c", 3), (1, "d", 1)],
        *[(2, "d", 1), (2, "e", 1)],
    ]


def test_threshold_sweep_counts_remaining_nodes_and_edges(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in denoising.denoise_threshold_sweep(spark, folder).collect()
    }
    assert actual[1, 0] == actual[10, 1] == (5, 5, True)
    assert actual[10, 2] == (4, 4, True)
    assert (actual[20, 0], actual[20, 1]) == ((5, 3, True), (3, 3, True))
    assert actual[50, 2] == (5, 0, False)


def test_audit_writes_each_violation_with_its_reason(spark, folder, tmp_path):
    saved_graph.saved_graph_audit(spark, folder, str(tmp_path))
    violations_df = spark.read.parquet(f"{tmp_path}/reports/offenders").select(
        "problem", "src", "node"
    )
    expected = [("isolated", None, 5), ("loop", 4, None), ("no_community", None, 5)]
    assert sorted(violations_df.collect()) == expected
