import pytest

from tiescape.operators import bloom
from tiescape.operators.bloom import bloom_filter_edges, compute_page_count
from tiescape.operators.graph import induced_edges


@pytest.fixture(autouse=True)
def small_filters_pay(monkeypatch):
    monkeypatch.setattr(bloom, "MIN_NODES", 100)


@pytest.fixture
def edges(spark):
    endpoint_exprs = [
        f"concat('n', pmod(xxhash64(id, '{endpoint}'), 20000)) AS {endpoint}"
        for endpoint in ("src", "dst")
    ]
    return spark.range(100_000).selectExpr(*endpoint_exprs, "id AS weight")


def create_nodes_df(spark, count):
    return spark.range(count).selectExpr("concat('n', id) AS node")


@pytest.mark.parametrize("kept", [2000, 10_000])
def test_filtered_edge_count_scales_with_kept_node_fraction(spark, edges, kept):
    nodes = create_nodes_df(spark, kept)
    expected = sorted(induced_edges(edges, nodes).collect())
    assert sorted(induced_edges(edges, nodes, kept).collect()) == expected
    assert (
        bloom_filter_edges(edges, nodes, kept).count()
        < 100_000 * (kept / 20_000 + 0.03) ** 2
    )


def test_filter_is_applied_before_edge_shuffle(spark, edges, with_settings, capsys):
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        induced_edges(edges, create_nodes_df(spark, 500), 500).explain()
    downstream_plan, _, upstream_plan = capsys.readouterr().out.partition(
        "BroadcastHashJoin"
    )
    assert downstream_plan.count("SortMergeJoin") == 2
    assert (
        "Exchange hashpartitioning"
        not in upstream_plan.partition("Range (0, 100000")[0]
    )


def test_filter_is_capped_at_max_bytes_and_skipped_for_too_many_nodes(spark, edges):
    nodes = create_nodes_df(spark, 8000)
    filtered_df = bloom_filter_edges(edges, nodes, 8000, max_bytes=4096)
    assert (
        induced_edges(filtered_df, nodes).count() == induced_edges(edges, nodes).count()
    )
    assert filtered_df.count() < 30_000
    assert [compute_page_count(count, 4096) for count in (99, 1000, 8000, 12_000)] == [
        0,
        3,
        8,
        0,
    ]
    assert bloom_filter_edges(edges, nodes, 12_000, max_bytes=4096) is edges
