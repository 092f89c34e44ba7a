"""Build a denoised, connected graph from raw pairs.

The stages, in order: count each unordered pair; drop self-loops and low-weight edges; drop, in a
single pass, nodes whose degree is below the edges-per-node ratio; keep the largest component;
assign node ids. The ratio counts every name in any pair, including those that the weight filter
leaves isolated.
"""

import logging
import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_if,
    inline,
    instr,
    least,
    lit,
    struct,
    substr,
    substring_index,
    try_divide,
    when,
)

from tiescape.operators.components import connected_components, giant_component
from tiescape.operators.graph import (
    DEFAULT_MIN_WEIGHT,
    Graph,
    explode_endpoints,
    degree_profile,
    compute_degrees,
    induced_edges,
    counts_to_edges,
    is_self_loop,
    materialize_pair_counts,
    join_endpoints,
)
from tiescape.operators.ordering import add_row_numbers
from tiescape.runtime import materialize, measure

log = logging.getLogger(__name__)


class EmptyGraphError(ValueError):
    """Raised when denoising removes every edge, leaving nothing to cluster or map."""


class StageStats(NamedTuple):
    """Node and edge counts after one denoising stage."""

    stage: str
    n_nodes: int
    n_edges: int


class DenoiseResult(NamedTuple):
    graph: Graph
    stages: list[StageStats]


def min_degree(n_nodes: int, n_edges: int, factor: float = 1) -> int:
    """Return the ceiling of ``factor * n_edges / n_nodes``, using exact arithmetic."""
    return math.ceil(Fraction(str(factor)) * n_edges / n_nodes) if n_nodes else 0


def prune(
    counts: DataFrame, min_weight: int = DEFAULT_MIN_WEIGHT, factor: float = 1
) -> DenoiseResult:
    """Drop low-weight edges and then low-degree nodes from materialized pair counts.

    Nodes are still keyed by name and keep their ``degree`` from before pruning. Edges per node is
    half the mean degree, so a ``factor`` of 2 prunes at the mean, and 0 prunes no nodes.
    """
    nodes, node_metrics = measure(
        degree_profile(counts, min_weight),
        ends=F.sum("raw_degree"),
        strong_ends=F.sum("degree"),
    )
    weighted_stats = StageStats(
        "weighted", node_metrics["rows"], (node_metrics["ends"] or 0) // 2
    )
    strong_stats = StageStats(
        "strong", node_metrics["rows"], (node_metrics["strong_ends"] or 0) // 2
    )
    threshold = min_degree(strong_stats.n_nodes, strong_stats.n_edges, factor)
    retained_nodes = nodes.filter(col("degree") >= threshold).select("node", "degree")
    edges = counts_to_edges(counts, min_weight)
    n_retained = retained_nodes.count()
    edges, edge_metrics = measure(
        induced_edges(edges, retained_nodes, n_retained) if threshold > 1 else edges
    )
    pruned_stats = StageStats("pruned", n_retained, edge_metrics["rows"])
    return DenoiseResult(
        Graph(retained_nodes, edges), [weighted_stats, strong_stats, pruned_stats]
    )


def keep_giant_component(pruned: DenoiseResult) -> DenoiseResult:
    """Keep the largest component, including ties, and recompute node degrees."""
    nodes, edges = giant_component(pruned.graph.edges)
    nodes, metrics = measure(
        compute_degrees(pruned.graph.edges).join(nodes, "node"), ends=F.sum("degree")
    )
    giant_stats = StageStats("giant", metrics["rows"], (metrics["ends"] or 0) // 2)
    return DenoiseResult(Graph(nodes, edges), [*pruned.stages, giant_stats])


def index_nodes(graph: Graph) -> Graph:
    """Rekey a graph with sequential ids from 0 in name order; the old key becomes ``name``.

    Edges with an endpoint missing from the node table are dropped.
    """
    named_nodes = graph.nodes.withColumnRenamed("node", "name")
    nodes = add_row_numbers(named_nodes, ["name"], "node")
    id_lookup = nodes.selectExpr("name AS node", "node AS number")
    edges = join_endpoints(graph.edges, id_lookup, "number")
    return Graph(
        nodes, edges.selectExpr("src_number AS src", "dst_number AS dst", "weight")
    )


def denoise_counts(
    counts: DataFrame, min_weight: int = DEFAULT_MIN_WEIGHT, factor: float = 1
) -> DenoiseResult:
    """Run the same stages as ``denoise``, starting from materialized pair counts."""
    pruned = prune(counts, min_weight, factor)
    weighted_stats, strong_stats, pruned_stats = pruned.stages
    if not pruned_stats.n_edges:
        raise EmptyGraphError(
            f"No edge survives pruning: {strong_stats.n_edges} of {weighted_stats.n_edges} pairs were seen at "
            f"least {min_weight} times, and none joins two well-connected nodes. "
            "Lower the minimum weight or the degree factor."
        )
    giant = keep_giant_component(pruned)
    for stage in giant.stages:
        log.info("After stage '%s': %d nodes and %d edges", *stage)
    nodes, edges = index_nodes(Graph(giant.graph.nodes, pruned.graph.edges))
    return DenoiseResult(
        Graph(nodes.select("name", "node", "degree"), edges), giant.stages
    )


def denoise(
    pairs: DataFrame, min_weight: int = DEFAULT_MIN_WEIGHT, factor: float = 1
) -> DenoiseResult:
    """Run all stages. Nodes are (name, node, degree). Raises ``EmptyGraphError``."""
    return denoise_counts(materialize_pair_counts(pairs), min_weight, factor)


def build_stage_table(spark: SparkSession, stages: Sequence[StageStats]) -> DataFrame:
    """Return the stage statistics as a DataFrame, with an added ``edges_per_node`` column."""
    stats_df = spark.createDataFrame(
        pa.Table.from_pylist([stage._asdict() for stage in stages])
    )
    return stats_df.withColumn("edges_per_node", try_divide("n_edges", "n_nodes"))


def sweep_thresholds(
    pairs: DataFrame, min_weights: Sequence[int], factors: Sequence[int]
) -> DataFrame:
    """Count the nodes and edges that ``prune`` would retain for each combination of thresholds.

    All combinations share one degree table and one join; rows are not duplicated per combination.
    """
    counts = materialize_pair_counts(pairs)
    endpoints = counts.select(
        explode_endpoints(), when(~is_self_loop(), col("weight")).alias("weight")
    )
    degree_cols = {weight: f"degree_{weight}" for weight in min_weights}
    nodes, metrics = measure(
        endpoints.groupBy("node").agg(
            *[
                count_if(col("weight") >= w).alias(degree_col)
                for w, degree_col in degree_cols.items()
            ]
        ),
        **{degree_col: F.sum(degree_col) for degree_col in degree_cols.values()},
    )
    param_grid = [
        (
            weight,
            factor,
            min_degree(metrics["rows"], (metrics[degree_col] or 0) // 2, factor),
        )
        for weight, degree_col in degree_cols.items()
        for factor in factors
    ]
    # Give each edge its minimum endpoint degree, so one threshold filters both nodes and edges.
    min_endpoint_degrees = [
        when(
            col("weight") >= weight, least(f"src_{degree_col}", f"dst_{degree_col}")
        ).alias(degree_col)
        for weight, degree_col in degree_cols.items()
    ]
    edges = join_endpoints(
        counts_to_edges(counts, min(min_weights)), nodes, *degree_cols.values()
    )
    nodes_and_edges = nodes.select(
        lit(False).alias("is_edge"), *degree_cols.values()
    ).unionByName(edges.select(lit(True).alias("is_edge"), *min_endpoint_degrees))

    def count_retained(weight: int, factor: int, threshold: int):
        is_retained = col(degree_cols[weight]) >= threshold
        return struct(
            lit(weight).alias("min_weight"),
            lit(factor).alias("factor"),
            count_if(is_retained & ~col("is_edge")).alias("n_nodes"),
            count_if(is_retained & col("is_edge")).alias("n_edges"),
        )

    results = nodes_and_edges.agg(
        array(*[count_retained(*params) for params in param_grid]).alias("outcomes")
    )
    return results.select(inline("outcomes")).withColumn(
        "has_edges", col("n_edges") > 0
    )


def denoise_by_period(
    pairs: DataFrame, period: str, min_weight: int = DEFAULT_MIN_WEIGHT
) -> DataFrame:
    """Denoise one graph per value of the date column ``period``; return (period, name, degree).

    Each name is prefixed with its period, so the periods form disjoint subgraphs of one graph.
    A single pass then processes all of them, and no period is confined to a single task.
    """
    prefix = concat(col(period).cast("string"), lit(" "))
    prefixed_pairs = pairs.withColumns(
        {endpoint: concat(prefix, endpoint) for endpoint in ("src", "dst")}
    )
    node_period = substring_index("node", " ", 1).cast("date")
    node_name = substr("node", instr("node", " ") + 1)

    counts = materialize_pair_counts(prefixed_pairs)
    nodes = materialize(
        degree_profile(counts, min_weight).withColumn(period, node_period)
    )
    thresholds = nodes.groupBy(period).agg((avg("degree") / 2).alias("edges_per_node"))
    retained_nodes = nodes.join(materialize(thresholds), period).filter(
        "degree >= edges_per_node"
    )
    edges = materialize(
        induced_edges(counts_to_edges(counts, min_weight), retained_nodes)
    )

    components = connected_components(edges).withColumn(period, node_period)
    max_sizes = materialize(
        components.groupBy(period).agg(F.max("n_nodes").alias("n_nodes"))
    )
    giant_nodes = components.join(max_sizes, [period, "n_nodes"]).join(
        compute_degrees(edges), "node"
    )
    return giant_nodes.select(period, node_name.alias("name"), "degree")
