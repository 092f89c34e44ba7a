"""Upsert new pairs into a saved graph while keeping its node ids stable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from tiescape.operators.graph import (
    DEFAULT_MIN_WEIGHT,
    Graph,
    explode_endpoints,
    count_pairs,
    counts_to_edges,
    ordered_endpoints,
    join_endpoints,
)
from tiescape.operators.ordering import add_row_numbers
from tiescape.runtime import materialize


def get_next_node_id(nodes: DataFrame, edge_rows: DataFrame) -> int:
    """Return the next unused node id. Edges are included as they may reference deleted nodes."""
    used_ids = nodes.select("node").union(edge_rows.select(greatest("src", "dst")))
    return used_ids.select(coalesce(F.max("node") + 1, lit(0))).first()[0]


def compute_graph_delta(
    graph: Graph, pairs: DataFrame, first_id: int, min_weight: int = DEFAULT_MIN_WEIGHT
) -> Graph:
    """Return the new nodes and edge ``weight`` increments that name pairs add to a graph. Each edge
    has the ``status`` inserted or updated. The input graph may contain several rows per edge.

    A pair updates its edge if one exists, and is otherwise inserted if it reaches ``min_weight``.
    New names on inserted edges get ids starting at ``first_id`` and a null community.
    """
    counts = materialize(counts_to_edges(count_pairs(pairs)))
    new_nodes = (
        counts_to_edges(counts, min_weight)
        .select(explode_endpoints("name"))
        .distinct()
        .join(graph.nodes, "name", "left_anti")
    )
    new_nodes = add_row_numbers(new_nodes, ["name"], "node", first_id)
    new_nodes = new_nodes.selectExpr("node", "name", "bigint(NULL) AS community")
    id_lookup = graph.nodes.unionByName(new_nodes).selectExpr(
        "name AS node", "node AS id"
    )
    deltas = join_endpoints(counts, id_lookup, "id").selectExpr(
        "src_id AS src", "dst_id AS dst", "weight"
    )
    deltas = materialize(deltas.select(*ordered_endpoints(), "weight"))
    # Semi-join first so that Spark can scan the edges without a shuffle when the batch is small.
    existing = graph.edges.join(deltas, ["src", "dst"], "left_semi")
    existing = existing.selectExpr("src", "dst", "'updated' AS status").distinct()
    deltas = deltas.join(existing, ["src", "dst"], "left")
    edges = deltas.filter(col("status").isNotNull() | (col("weight") >= min_weight))
    return Graph(new_nodes, materialize(edges.fillna({"status": "inserted"})))
