"""Rank, filter and summarise the communities of a clustered graph.

The nodes of a clustered graph have a ``community`` column, which is null when unknown.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from tiescape.functions.style import rank_colour
from tiescape.operators.bloom import bloom_filter_edges
from tiescape.operators.graph import Graph, with_degrees, join_endpoints
from tiescape.operators.ordering import add_row_numbers, running_totals, top_n_per_group
from tiescape.runtime import materialize, measure

DEFAULT_TOP_COMMUNITIES = 16


def _size_desc_order():
    return [desc("n_nodes"), "community"]


def with_communities(graph: Graph, membership: DataFrame) -> Graph:
    """Join (node, community) assignments to the graph's nodes, replacing any existing ones."""
    return Graph(
        graph.nodes.drop("community").join(membership, "node", "left"), graph.edges
    )


def community_sizes(nodes: DataFrame) -> DataFrame:
    return (
        nodes.filter(isnotnull("community"))
        .groupBy("community")
        .agg(F.count("*").alias("n_nodes"))
    )


def largest_communities(
    nodes: DataFrame, keep: int = DEFAULT_TOP_COMMUNITIES
) -> DataFrame:
    """Return (community, n_nodes, size_rank) for the ``keep`` largest; ties go to the lower id."""
    if keep < 1:
        raise ValueError(f"At least one community must be kept, got {keep}.")
    top = community_sizes(nodes).orderBy(*_size_desc_order()).limit(keep)
    entry = struct((-col("n_nodes")).alias("order"), "community", "n_nodes")
    ranked = top.select(
        posexplode(sort_array(collect_list(entry))).alias("size_rank", "top")
    )
    return ranked.select("top.community", "top.n_nodes", "size_rank")


def filter_communities(graph: Graph, top_communities: DataFrame) -> Graph:
    """Return the subgraph induced by ``top_communities``, which may be disconnected.

    Adds the community's ``colour`` to each node and both endpoints' communities to each edge.
    """
    palette = top_communities.select(
        "community", rank_colour("size_rank").alias("colour")
    )
    nodes, metrics = measure(graph.nodes.join(palette, "community"))
    edges = join_endpoints(
        bloom_filter_edges(graph.edges, nodes, metrics["rows"]), nodes, "community"
    )
    return Graph(
        nodes, edges.select("src", "dst", "weight", "src_community", "dst_community")
    )


def node_table(subgraph: Graph) -> DataFrame:
    """(node, name, community, degree, colour), with degrees measured after the cut."""
    nodes = with_degrees(Graph(subgraph.nodes.drop("degree"), subgraph.edges))
    return nodes.select("node", "name", "community", "degree", "colour")


def community_pair():
    """Return columns for the communities of an edge's endpoints, in ascending order."""
    endpoint_cols = "src_community", "dst_community"
    return [
        least(*endpoint_cols).alias("community_a"),
        greatest(*endpoint_cols).alias("community_b"),
    ]


def contract(graph: Graph) -> DataFrame:
    """Aggregate the edge count and weight within each community and between each pair."""
    edges = join_endpoints(
        graph.edges, graph.nodes.filter(isnotnull("community")), "community"
    )
    return edges.groupBy(*community_pair()).agg(
        F.count("*").alias("n_edges"), F.sum("weight").alias("weight")
    )


def profile_communities(graph: Graph) -> DataFrame:
    """Compute each community's size, internal and boundary edge counts, and the fraction of
    random walk steps that start in it (``flow``) and that exit it (``exit_flow``)."""
    endpoints = join_endpoints(graph.edges, graph.nodes, "community").select(
        explode(array("src_community", "dst_community")).alias("community"),
        equal_null("src_community", "dst_community").alias("inside"),
    )
    flows, metrics = measure(
        endpoints.groupBy("community").agg(
            F.count("*").alias("volume"),
            count_if(~col("inside")).alias("leaving_edges"),
        ),
        volume=F.sum("volume"),
    )
    n_arcs = lit(metrics["volume"] or 0)
    community_stats = (
        community_sizes(graph.nodes).join(flows, "community", "left").fillna(0)
    )
    return community_stats.select(
        "community",
        "n_nodes",
        expr("(volume - leaving_edges) div 2").alias("inner_edges"),
        "leaving_edges",
        try_divide("volume", n_arcs).alias("flow"),
        try_divide("leaving_edges", n_arcs).alias("exit_flow"),
    )


def coverage_curve(graph: Graph) -> DataFrame:
    """Count the nodes and edges that remain when the ``n_kept`` largest communities are kept.

    Each edge is counted once, at the later-ranked of its two communities, before the running total.
    """
    ranked = add_row_numbers(
        community_sizes(graph.nodes), _size_desc_order(), "n_kept", first=1
    )
    node_ranks = materialize(
        graph.nodes.join(ranked, "community").select("node", "n_kept")
    )
    edges_per_rank = (
        join_endpoints(graph.edges, node_ranks, "n_kept")
        .groupBy(greatest("src_n_kept", "dst_n_kept").alias("n_kept"))
        .agg(F.count("*").alias("n_edges"))
    )
    increments = ranked.join(edges_per_rank, "n_kept", "left").fillna({"n_edges": 0})
    return running_totals(increments, ["n_kept"], ["n_nodes", "n_edges"])


def top_members_by_degree(nodes: DataFrame, count: int = 10) -> DataFrame:
    """Return each community's ``count`` highest-degree nodes, to help choose its label."""
    top_members = top_n_per_group(
        nodes, ["community"], [desc("degree"), "node"], count, "member_rank"
    )
    return top_members.join(community_sizes(nodes), "community").select(
        "community", "member_rank", "node", "name", "degree", "n_nodes"
    )
