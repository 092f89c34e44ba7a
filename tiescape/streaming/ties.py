"""Streaming jobs that detect strong ties and maintain node degrees and connected components.

Pair counts only increase, so a strong tie never drops below the threshold. Degrees and components
can therefore be updated incrementally from each batch's new ties.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tiescape.operators.components import connected_components
from tiescape.operators.denoise import min_degree
from tiescape.operators.graph import (
    DEFAULT_MIN_WEIGHT,
    explode_endpoints,
    count_pairs,
    compute_degrees,
    counts_to_edges,
    is_self_loop,
    join_endpoints,
)
from tiescape.operators.pairs import deduplicate_interactions, parse_pairs
from tiescape.runtime import materialize, measure
from tiescape.streaming.batch_table import BatchTable
from tiescape.streaming.job import StreamJob, foreach_materialized_batch


class _StrongTiesTable:
    """An append-only table that records each tie in the batch where it first becomes strong."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "src string, dst string, weight_seen bigint"
        self.table = BatchTable(spark, f"{folder}/strong_ties", schema)

    def announce(self, strong_ties: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the ``strong_ties`` not already recorded by an earlier batch."""
        # Semi-join on this batch's ties first so Spark can scan the table without a shuffle.
        existing_ties = self.table.read(before=batch_id).join(
            strong_ties, ["src", "dst"], "left_semi"
        )
        unmatched_ties = strong_ties.join(existing_ties, ["src", "dst"], "left_anti")
        new_ties = materialize(
            unmatched_ties.withColumnRenamed("weight", "weight_seen")
        )
        self.table.write(new_ties, batch_id)
        return new_ties


def _count_strong_ties(interactions: DataFrame, min_weight: int) -> DataFrame:
    return counts_to_edges(
        count_pairs(deduplicate_interactions(interactions)), min_weight
    )


def follow_strong_ties(
    interactions: DataFrame, folder: str, min_weight: int = DEFAULT_MIN_WEIGHT
) -> StreamJob:
    """Emit (src, dst, weight_seen) once per pair, as soon as its count reaches ``min_weight``."""
    ties = _StrongTiesTable(interactions.sparkSession, folder)
    writer = foreach_materialized_batch(
        _count_strong_ties(interactions, min_weight), folder, ties.announce
    )
    return StreamJob([writer], ties.table.read)


def follow_degrees(
    lines: DataFrame, folder: str, min_weight: int = DEFAULT_MIN_WEIGHT
) -> StreamJob:
    """Maintain (name, degree, survives) from a stream of edge-list lines.

    The pruning threshold depends on the whole graph, so ``survives`` is computed at read time.
    """
    spark = lines.sparkSession
    ties = _StrongTiesTable(spark, folder)
    schema = "name string, degree bigint"
    table = BatchTable(
        spark, f"{folder}/degrees", schema, ["name"], additive=True, tidy=True
    )

    def process_batch(pair_counts: DataFrame, batch_id: int) -> None:
        degree_increments = compute_degrees(
            ties.announce(counts_to_edges(pair_counts, min_weight), batch_id)
        )
        node_updates = pair_counts.select(
            explode_endpoints(), lit(0).alias("degree")
        ).unionByName(degree_increments)
        table.write(
            node_updates.groupBy("node").sum("degree").toDF("name", "degree"), batch_id
        )

    def read_result() -> DataFrame:
        degrees, metrics = measure(table.read(), ends=F.sum("degree"))
        threshold = min_degree(metrics["rows"], (metrics["ends"] or 0) // 2)
        return degrees.withColumn("survives", col("degree") >= threshold)

    return StreamJob(
        [
            foreach_materialized_batch(
                count_pairs(parse_pairs(lines)), folder, process_batch
            )
        ],
        read_result,
    )


def _compute_component_updates(history: DataFrame, new_ties: DataFrame) -> DataFrame:
    """Return the (node, component) rows to upsert for ``new_ties``.

    Each existing component is contracted to a single node, so only new edges are processed.
    ``history`` is filtered without being deduplicated: component IDs only decrease, so a node's
    minimum ID is its current one, and superseded rows never reference an active component.
    """
    endpoint_history = history.join(
        new_ties.select(explode_endpoints()), "node", "left_semi"
    )
    assignments = materialize(
        endpoint_history.groupBy("node").agg(F.min("component").alias("component"))
    )
    endpoint_cols = [
        coalesce(f"{endpoint}_component", endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    ]
    contracted_edges = (
        join_endpoints(new_ties, assignments, "component", how="left")
        .select(*endpoint_cols)
        .filter(~is_self_loop())
    )
    merged_components = materialize(
        connected_components(contracted_edges).select("node", "component")
    )
    component_mapping = merged_components.filter("node != component").toDF(
        "component", "successor"
    )
    reassigned_nodes = history.filter("node != component").join(
        component_mapping, "component"
    )
    return merged_components.union(reassigned_nodes.select("node", "successor"))


def follow_components(
    interactions: DataFrame, folder: str, min_weight: int = DEFAULT_MIN_WEIGHT
) -> StreamJob:
    """Maintain (name, component, n_nodes) over the strong ties in an interaction stream.

    Sizes are computed at read time; storing them would rewrite the giant component in every batch.
    """
    spark = interactions.sparkSession
    ties = _StrongTiesTable(spark, folder)
    schema = "name string, component string"
    table = BatchTable(spark, f"{folder}/components", schema, ["name"], tidy=True)

    def process_batch(strong_ties: DataFrame, batch_id: int) -> None:
        history = table.unmerged(before=batch_id).toDF("node", "component")
        updates = _compute_component_updates(
            history, ties.announce(strong_ties, batch_id)
        )
        table.write(updates.toDF("name", "component"), batch_id)

    def read_result() -> DataFrame:
        assignments = materialize(table.read())
        sizes = materialize(
            assignments.groupBy("component").agg(count("*").alias("n_nodes"))
        )
        return assignments.join(sizes, "component").select(
            "name", "component", "n_nodes"
        )

    writer = foreach_materialized_batch(
        _count_strong_ties(interactions, min_weight), folder, process_batch
    )
    return StreamJob([writer], read_result)
