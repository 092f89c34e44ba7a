"""The undirected, weighted graph type and its basic operations."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    posexplode,
    struct,
    when,
)

from tiescape.operators.bloom import bloom_filter_edges
from tiescape.operators.ordering import add_row_numbers
from tiescape.operators.pairs import has_both_endpoints, malformed_lines, split_lines
from tiescape.runtime import materialize

DEFAULT_MIN_WEIGHT = 10


class Graph(NamedTuple):
    """Nodes keyed by ``node``, and edges (src, dst, weight) stored once, with ``src < dst``.

    Nodes have their own table because a node remains in the graph when its edges are removed.
    """

    nodes: DataFrame
    edges: DataFrame


def is_self_loop() -> Column:
    return col("src") == col("dst")


def ordered_endpoints() -> list[Column]:
    """Return ``src`` and ``dst`` columns in canonical order, with the smaller value as ``src``."""
    return [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]


def explode_endpoints(name: str = "node") -> Column:
    """Return a generator column that explodes each edge into one row per endpoint."""
    return explode(array("src", "dst")).alias(name)


def count_pairs(pairs: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count each unordered pair as ``weight``. Self-pairs are kept because they define a node."""
    grouped = pairs.filter(has_both_endpoints()).groupBy(
        *group_cols, *ordered_endpoints()
    )
    return grouped.agg(count("*").alias("weight"))


def materialize_pair_counts(pairs: DataFrame) -> DataFrame:
    """Materialize ``count_pairs`` so that reusing the counts does not rescan the raw input."""
    return materialize(count_pairs(pairs))


def count_pairs_and_malformed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized pair counts of (file_name, line) rows, and the malformed lines with
    their occurrence count per file (``n_lines``). Both are computed in a single pass.
    """
    source_cols = [
        when(~has_both_endpoints(), col(name)).alias(name)
        for name in ("file_name", "line")
    ]
    all_counts = materialize(
        split_lines(lines).groupBy(*ordered_endpoints(), *source_cols).count()
    )
    counts = all_counts.filter(has_both_endpoints()).selectExpr(
        "src", "dst", "count AS weight"
    )
    skipped = all_counts.filter(~has_both_endpoints()).selectExpr(
        "file_name", "line", "count AS n_lines"
    )
    return counts, malformed_lines(skipped)


def counts_to_edges(counts: DataFrame, min_weight: int = 1) -> DataFrame:
    """Filter pair counts to edges, dropping self-loops and weights below ``min_weight``."""
    return counts.filter(~is_self_loop() & (col("weight") >= min_weight))


def degree_profile(
    counts: DataFrame, min_weight: int = DEFAULT_MIN_WEIGHT
) -> DataFrame:
    """Return every node in the pair counts with its neighbour count (``raw_degree``), its number
    of edges with at least ``min_weight`` (``degree``) and their total weight (``strength``).
    """
    is_strong_edge = ~col("loop") & (col("weight") >= min_weight)
    endpoints = counts.select(
        explode_endpoints(), "weight", is_self_loop().alias("loop")
    )
    return endpoints.groupBy("node").agg(
        count_if(~col("loop")).alias("raw_degree"),
        count_if(is_strong_edge).alias("degree"),
        F.sum(when(is_strong_edge, col("weight")).otherwise(0)).alias("strength"),
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the degree of each node that has at least one edge."""
    return (
        edges.select(explode_endpoints())
        .groupBy("node")
        .agg(count("*").alias("degree"))
    )


def with_degrees(graph: Graph) -> DataFrame:
    """Return the graph's nodes with a ``degree`` column, which is 0 for isolated nodes."""
    return graph.nodes.join(compute_degrees(graph.edges), "node", "left").fillna(
        {"degree": 0}
    )


def edges_to_arcs(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed arcs in a single pass."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(forward, backward)), *other_cols)


def alias_for_endpoint(nodes: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    """Select and rename node columns for a join on one endpoint, such as (src, src_name)."""
    return nodes.select("node", *columns).toDF(
        endpoint, *[f"{endpoint}_{name}" for name in columns]
    )


def join_endpoints(
    edges: DataFrame, nodes: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Add node ``columns`` for both endpoints. An inner join drops edges with an unmatched one."""
    for endpoint in ("src", "dst"):
        edges = edges.join(alias_for_endpoint(nodes, endpoint, *columns), endpoint, how)
    return edges


def induced_edges(edges: DataFrame, nodes: DataFrame, n_nodes: int = 0) -> DataFrame:
    """Return the edges of the subgraph induced by ``nodes``.

    If ``n_nodes`` is given, a Bloom filter drops most other edges before the joins shuffle them.
    """
    candidate_edges = bloom_filter_edges(edges, nodes, n_nodes)
    return join_endpoints(candidate_edges, nodes, how="left_semi").select(
        *edges.columns
    )


def simplify_graph(nodes: DataFrame, raw_edges: DataFrame) -> Graph:
    """Clean an edited graph: merge duplicate edges by summing their weights, and drop self-loops,
    weights below 1 and edges that reference a deleted node."""
    valid_edges = induced_edges(counts_to_edges(raw_edges), nodes)
    return Graph(
        nodes,
        valid_edges.groupBy(*ordered_endpoints()).agg(F.sum("weight").alias("weight")),
    )


def assign_ids_by_first_appearance(pairs: DataFrame) -> DataFrame:
    """Assign dense ids in ``line_id`` order, so existing ids are stable when lines are appended."""
    occurrences = pairs.select(
        "line_id", posexplode(array("src", "dst")).alias("place", "name")
    )
    first_seen = occurrences.groupBy("name").agg(
        F.min("line_id").alias("first_line_id"),
        F.min(when(col("place") == 0, col("line_id"))).alias("first_lead"),
    )
    first_seen_as_dst = ~col("first_lead").eqNullSafe(col("first_line_id"))
    numbered = add_row_numbers(first_seen, ["first_line_id", first_seen_as_dst], "node")
    return numbered.select("name", "node", "first_line_id")
