"""Tests for intermediate table storage and query plan properties that must hold at any scale."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tiescape import runtime
from tiescape.operators.communities import contract
from tiescape.operators.graph import Graph
from tiescape.operators.transitions import first_step_probabilities
from tiescape.queries import edge_lists, maps

# Disable auto-broadcast and lower the skew thresholds so a few thousand rows act like large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    shared_folder = Path(urlparse(runtime.get_shared_folder(spark)).path)
    with runtime.Scratch(spark) as scratch:
        table, totals = scratch.measure(spark.range(5), total=F.sum("id"))
        file = Path(urlparse(table.inputFiles()[0]).path)
        assert totals == {"rows": 5, "total": 10} and file.is_relative_to(shared_folder)
    assert shared_folder.exists() and not file.exists()


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    existing_df = runtime.materialize(spark.range(3))
    with runtime.temporary_tables(spark):
        file = Path(urlparse(runtime.materialize(existing_df).inputFiles()[0]).path)
    assert not file.exists()
    assert runtime.materialize(existing_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_is_broadcast_only_up_to_row_threshold(spark, capsys):
    def get_join_plan(n_rows):
        return get_query_plan(
            spark.range(9).join(
                runtime.with_lookup_join_hint(spark.range(9), n_rows), "id"
            ),
            capsys,
        )

    assert "Broadcast" in get_join_plan(runtime.MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(runtime.MAX_BROADCAST_ROWS + 1)


def test_node_degrees_prunes_columns_tokenizes_once_and_partially_aggregates(
    spark, sample_tables, capsys
):
    plan = get_query_plan(edge_lists.node_degrees(spark, sample_tables), capsys)
    assert "ReadSchema: struct<line:string>" in plan and "partial_count" in plan
    assert plan.count("regexp_extract_all") == 1


def test_top_members_are_limited_before_the_shuffle(spark, sample_tables, capsys):
    plan = get_query_plan(maps.community_key_members(spark, sample_tables), capsys)
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "operator", [contract, lambda graph: first_step_probabilities(graph.edges)]
)
def test_skew_join_splits_hub_partition(spark, with_settings, capsys, operator):
    ids = spark.range(1, 60_000, numPartitions=8)
    nodes = spark.range(60_001).selectExpr("id AS node", "id % 5 AS community")
    edges = ids.selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id + 1 AS dst", "id AS weight"
    )
    with with_settings(LARGE_DATA_CONF):
        result = operator(Graph(nodes, edges))
        result.collect()
        assert "skew=true" in get_query_plan(result, capsys)
