"""The two-level map equation (Rosvall and Bergstrom, 2008) for undirected, unweighted graphs.

It is the number of bits per step needed to describe a random walk with one codebook per community
and one for moving between them. With f(x) = x log2 x, and all counts divided by twice the edges:

    L = f(sum of cuts) - 2 sum f(cut) + sum f(cut + volume) - sum f(degree)

A community's ``volume`` is the sum of its degrees, and its ``cut`` is the number of edges that
leave it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from tiescape.functions.entropy import module_cost, plogp
from tiescape.operators.graph import Graph, explode_endpoints, join_endpoints
from tiescape.runtime import materialize


def _node_flows(graph: Graph) -> DataFrame:
    """Return each node's ``degree`` and the number of its edges ``leaving`` its community."""
    is_internal = coalesce(col("src_community") == col("dst_community"), lit(False))
    endpoints = join_endpoints(graph.edges, graph.nodes, "community").select(
        explode_endpoints(), is_internal.alias("inside")
    )
    flows = endpoints.groupBy("node").agg(
        count("*").alias("degree"), count_if(~col("inside")).alias("leaving")
    )
    return (
        graph.nodes.select("node", "community")
        .join(flows, "node", "left")
        .fillna({"degree": 0, "leaving": 0})
    )


def _compute_codelength(
    flows: DataFrame, community: Column, external_degree: Column
) -> DataFrame:
    singleton_key = when(community.isNull(), col("node"))
    modules = flows.groupBy(
        community.alias("module"), singleton_key.alias("alone")
    ).agg(
        F.sum(external_degree).alias("cut"),
        F.sum("degree").alias("volume"),
        F.sum(plogp(col("degree"))).alias("node_terms"),
    )
    module_terms = module_cost(col("cut"), col("volume")) - col("node_terms")
    bits = try_divide(plogp(F.sum("cut")) + F.sum(module_terms), F.sum("volume"))
    return modules.agg(count("*").alias("n_communities"), bits.alias("bits"))


def codelength(graph: Graph) -> DataFrame:
    """Return one (n_communities, bits) row. Nodes with a null ``community`` count as singletons."""
    return _compute_codelength(_node_flows(graph), col("community"), col("leaving"))


def compare_codelengths(graph: Graph) -> DataFrame:
    """Return the codelengths of the stored clustering and two trivial baselines it should beat."""
    flows = materialize(_node_flows(graph))
    clusterings = {
        "stored": (col("community"), col("leaving")),
        "one_community": (lit("all"), lit(0)),
        "singletons": (col("node"), col("degree")),
    }
    scores = [
        _compute_codelength(flows, *columns).select(lit(name).alias("clustering"), "*")
        for name, columns in clusterings.items()
    ]
    return reduce(DataFrame.unionByName, scores)
