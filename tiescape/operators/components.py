"""Connected components by iterative graph contraction.

Each task finds the local components of its partition, every node takes the lowest-ranked
representative proposed by any task, and the edges between representatives form the next, smaller
graph. Representatives are ranked by a new hash at each level, which removes a constant fraction of
the nodes even from a sorted path, so the number of levels is logarithmic. Edges are never grouped
by endpoint, so a high-degree node's edges stay spread across tasks and do not cause skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from tiescape.functions.draws import scramble
from tiescape.operators.batches import rebatch_by_rows
from tiescape.operators.graph import (
    Graph,
    alias_for_endpoint,
    is_self_loop,
    ordered_endpoints,
)
from tiescape.runtime import materialize, measure

EDGES_PER_BLOCK = 2_000_000


def find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in the component of each node from 0 to ``count - 1``."""
    parent = np.arange(count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _link_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable from it within the block."""
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    rank_order = np.argsort(rank)
    root = find_component_roots(len(rank), *np.split(np.argsort(rank_order)[codes], 2))
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "offer": nodes.take(root), "rank": rank[rank_order][root]}
    )


def _propose_representatives(
    edges: DataFrame, count: int | None, level: int, block_edges: int
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_link_local_components, rebatch_by_rows(batches, block_edges))

    key_type = edges.schema["src"].dataType.simpleString()
    rank_cols = [
        scramble(level, endpoint).alias(f"{endpoint}_rank")
        for endpoint in ("src", "dst")
    ]
    # Larger blocks contract more nodes, so first merge the small partitions left by filtering.
    blocks = edges.select("src", "dst")
    if count is None:
        blocks = blocks.hint("rebalance")
    else:
        blocks = blocks.repartition(max(1, math.ceil(count / EDGES_PER_BLOCK)))
    blocks = blocks.select("src", "dst", *rank_cols)
    return blocks.mapInArrow(
        link_partition, f"node {key_type}, offer {key_type}, rank bigint"
    )


def _find_representatives(
    edges: DataFrame, block_edges: int, count: int | None = None, level: int = 0
) -> DataFrame:
    """Return (node, group), where ``group`` is an arbitrary representative of the component."""
    candidates, candidate_metrics = measure(
        _propose_representatives(edges, count, level, block_edges)
    )
    groups, group_metrics = measure(
        candidates.groupBy("node").agg(min_by("offer", "rank").alias("group"))
    )
    if candidate_metrics["rows"] == group_metrics["rows"]:
        return (
            groups  # No node appears in multiple blocks, so no component spans blocks.
        )
    group_edges = (
        candidates.join(groups, "node")
        .selectExpr("group AS src", "offer AS node")
        .distinct()
        .join(groups.toDF("node", "dst"), "node")
    )
    group_edges, edge_metrics = measure(
        group_edges.filter(~is_self_loop()).select(*ordered_endpoints()).distinct()
    )
    if not edge_metrics["rows"]:
        return groups
    merged = _find_representatives(
        group_edges, block_edges, edge_metrics["rows"], level + 1
    ).toDF("group", "merged")
    joined = groups.join(merged, "group", "left")
    return materialize(joined.selectExpr("node", "coalesce(merged, group) AS group"))


def connected_components(
    edges: DataFrame, block_edges: int = EDGES_PER_BLOCK, count: int | None = None
) -> DataFrame:
    """Return (node, component, n_nodes) per non-isolated node; ``component`` is the minimum node.

    ``block_edges`` limits how many edges a task holds in memory at once. Pass the edge ``count``,
    if known, to get full blocks even when the session doesn't coalesce small partitions.
    """
    groups = _find_representatives(edges, block_edges, count)
    summary = groups.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("n_nodes")
    )
    return groups.join(materialize(summary), "group").drop("group")


def label_components(graph: Graph) -> DataFrame:
    """Return (node, component) for every node; an isolated node is its own component."""
    labelled = graph.nodes.join(connected_components(graph.edges), "node", "left")
    return labelled.select("node", coalesce("component", "node").alias("component"))


def giant_component(edges: DataFrame) -> Graph:
    """Return the largest component by node count, including ties."""
    groups = _find_representatives(edges, EDGES_PER_BLOCK)
    sizes, metrics = measure(groups.groupBy("group").count(), largest=F.max("count"))
    largest = sizes.filter(col("count") == metrics["largest"])
    nodes = groups.join(largest, "group", "left_semi").select("node")
    return Graph(
        nodes, edges.join(alias_for_endpoint(nodes, "src"), "src", "left_semi")
    )


def component_sizes(graph: Graph) -> DataFrame:
    """Count nodes and edges per component, and flag the largest components with ``is_giant``."""
    edges = materialize(graph.edges)
    edge_counts = edges.groupBy(col("src").alias("node")).count()
    members = label_components(Graph(graph.nodes, edges)).join(
        edge_counts, "node", "left"
    )
    sizes = members.groupBy("component").agg(
        F.count("*").alias("n_nodes"), coalesce(F.sum("count"), lit(0)).alias("n_edges")
    )
    sizes, metrics = measure(sizes, largest=F.max("n_nodes"))
    return sizes.withColumn("is_giant", col("n_nodes") == metrics["largest"])
