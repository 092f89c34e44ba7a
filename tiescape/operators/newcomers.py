"""Propagate attributes from the nodes of an existing map to the new nodes connected to them.

Attributes propagate breadth-first from the anchor nodes, one hop at a time. A new node's parents
are its neighbours one hop closer to an anchor. Each hop joins only the current frontier with the
arcs, and all aggregation is sum-based, so a new node connected to many anchors needs no special
skew handling.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, min_by, struct

from tiescape.runtime import materialize, measure

_HOPS_PER_TABLE = 32


def _aggregate_parent_attributes(parents: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate one row per arc into each name's highest-weight community and weighted means."""
    value_exprs = ["x", "y", *[f"vector[{i}]" for i in range(dimensions)]]
    weighted_sums = [
        expr(f"sum(weight * {value}) AS sum_{n}") for n, value in enumerate(value_exprs)
    ]
    weight = F.sum("weight").alias("weight")
    by_community = parents.groupBy("name", "community").agg(weight, *weighted_sums)
    x, y, *vector = (
        F.sum(f"sum_{n}") / F.sum("weight") for n in range(len(value_exprs))
    )
    return by_community.groupBy("name").agg(
        min_by("community", struct(-col("weight"), "community")).alias("community"),
        array(*vector).alias("vector"),
        x.alias("x"),
        y.alias("y"),
    )


def propagate_to_new_nodes(
    anchors: DataFrame, arcs: DataFrame, dimensions: int
) -> DataFrame:
    """Return (name, community, vector, x, y, hops) for every name reachable through ``arcs``.

    ``anchors`` has the first five of those columns. ``arcs`` holds the materialized arcs
    (src, dst, weight) that end at a new node. Ties between communities go to the smaller ID.
    """
    frontier = anchors.withColumn("vector", col("vector").cast("array<double>"))
    recent_frontiers, results = [], []
    for hops in itertools.count(1):
        parents = arcs.join(frontier.withColumnRenamed("name", "src"), "src")
        parents = parents.withColumnRenamed("dst", "name")
        # Edges are undirected, so any visited neighbour is in one of the last two frontiers.
        for visited in recent_frontiers:
            parents = parents.join(visited.select("name"), "name", "left_anti")
        frontier, stats = measure(
            _aggregate_parent_attributes(parents, dimensions).withColumn(
                "hops", lit(hops)
            )
        )
        recent_frontiers = [*recent_frontiers[-1:], frontier]
        results = [*results, frontier]
        if not stats["rows"]:
            return reduce(DataFrame.union, results)
        if len(results) == _HOPS_PER_TABLE:
            results = [materialize(reduce(DataFrame.union, results))]
