"""Transition probabilities for weighted and biased random walks (Grover and Leskovec, 2016)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tiescape.operators.graph import (
    edges_to_arcs,
    alias_for_endpoint,
    explode_endpoints,
    join_endpoints,
)
from tiescape.operators.triangles import compute_near_weights
from tiescape.runtime import materialize


def validate_bias_params(p: float, q: float, stitch: bool = False) -> None:
    if stitch and (p, q) != (1, 1):
        raise ValueError(
            "Only walks without a bias can be stitched; p and q must be 1."
        )
    if not (p > 0 and q > 0):
        raise ValueError(
            f"The return and in-out parameters must be positive, got p={p}, q={q}."
        )


def node_totals(edges: DataFrame) -> DataFrame:
    """Return each node's edge count (``degree``) and total edge weight (``strength``)."""
    endpoints = edges.select(explode_endpoints(), "weight")
    return endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )


def first_step_probabilities(edges: DataFrame) -> DataFrame:
    """Return (cur_node, next_node, prob): each edge's weight divided by the node's total weight."""
    edges = materialize(edges)
    arcs = edges_to_arcs(edges).join(
        alias_for_endpoint(materialize(node_totals(edges)), "src", "strength"), "src"
    )
    return arcs.select(
        col("src").alias("cur_node"),
        col("dst").alias("next_node"),
        (col("weight") / col("src_strength")).alias("prob"),
    )


def biased_step_probabilities(edges: DataFrame, p: float, q: float) -> DataFrame:
    """For each step from ``prev_node`` to ``cur_node``, compute the probabilities of returning
    (back), moving to a neighbour of ``prev_node`` (near) and moving further out (far).

    The far weight is the node's total minus back and near, which avoids enumerating two-hop paths.
    """
    validate_bias_params(p, q)
    edges = materialize(edges)
    edges = materialize(
        join_endpoints(edges, materialize(node_totals(edges)), "degree", "strength")
    )

    def build_scores(prev: str, cur: str):
        near_weight = coalesce(f"{cur}_near", lit(0))
        return struct(
            col(prev).alias("prev_node"),
            col(cur).alias("cur_node"),
            (col("weight") / p).alias("back"),
            near_weight.alias("near"),
            ((col(f"{cur}_strength") - col("weight") - near_weight) / q).alias("far"),
        )

    transitions = edges.join(
        compute_near_weights(edges), ["src", "dst"], "left"
    ).select(inline(array(build_scores("src", "dst"), build_scores("dst", "src"))))
    total = col("back") + col("near") + col("far")
    prob_cols = [
        (col(kind) / total).alias(f"prob_{kind}") for kind in ("back", "near", "far")
    ]
    return transitions.select(
        "prev_node", "cur_node", total.alias("total_score"), *prob_cols
    )


def next_step_probabilities(
    edges: DataFrame, walkers: DataFrame, p: float, q: float
) -> DataFrame:
    """Expand each (prev_node, cur_node) row with every ``next_node``, its ``move`` and ``prob``.

    A null ``prev_node`` marks an unbiased first step. Walkers whose two nodes are not adjacent are
    dropped. Each distinct state is computed once, however many walkers share it.
    """
    validate_bias_params(p, q)
    arcs = materialize(edges_to_arcs(edges))
    # Wrap the join key in a struct to make the join null-safe.
    walkers = walkers.withColumn("state", struct("prev_node", "cur_node"))
    states = walkers.select("state", "prev_node", "cur_node").distinct()
    incoming = arcs.selectExpr(
        "src AS prev_node", "dst AS cur_node", "true AS possible"
    )
    adjacent = arcs.selectExpr("src AS prev_node", "dst AS next_node", "true AS near")
    candidates = (
        states.join(incoming, ["prev_node", "cur_node"], "left")
        .filter("possible OR prev_node IS NULL")
        .join(
            arcs.selectExpr("src AS cur_node", "dst AS next_node", "weight"), "cur_node"
        )
        .join(adjacent, ["prev_node", "next_node"], "left")
    )
    move = (
        when(isnull("prev_node"), "first")
        .when(expr("next_node = prev_node"), "back")
        .when(col("near"), "near")
        .otherwise("far")
    )
    score = col("weight") / when(move == "back", p).when(move == "far", q).otherwise(1)
    candidates = candidates.withColumns({"move": move, "score": score})
    scored = materialize(candidates.select("state", "next_node", "move", "score"))
    totals = materialize(scored.groupBy("state").agg(F.sum("score").alias("total")))
    transitions = walkers.join(totals, "state").join(scored, "state")
    return transitions.withColumn("prob", expr("score / total")).drop(
        "state", "score", "total"
    )
