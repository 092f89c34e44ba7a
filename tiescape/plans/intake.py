"""The intake job: add new names to a saved map based on their strong ties, without retraining.

The extended map is built as a new version that atomically replaces the old one, so an interrupted
run leaves either the old map or the extended one.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, mode

from tiescape.functions.plane import has_position
from tiescape.functions.vectors import is_valid_vector
from tiescape.operators.graph import edges_to_arcs, counts_to_edges
from tiescape.operators.newcomers import propagate_to_new_nodes
from tiescape.operators.ordering import add_row_numbers
from tiescape.operators.skipgram import DIMENSIONS
from tiescape.plans.options import IntakeOptions, StyleOptions
from tiescape.plans.restyle import restyle
from tiescape.plans.train import count_interactions
from tiescape.runtime import materialize
from tiescape.sources.folders import copy_file, exists
from tiescape.sources.graph_store import read_graph, write_graph
from tiescape.sources.map_folder import MapFolder, resolve_current_map, next_map
from tiescape.sources.reports import quarantine, save_table


def _load_anchors(folder: MapFolder) -> DataFrame:
    """Return the nodes that have both a valid vector and a valid position."""
    vectors = folder.vectors.read().filter(is_valid_vector("vector", DIMENSIONS))
    placed = vectors.join(folder.layout.read().filter(has_position()), "node")
    anchors = folder.node_table.read().join(placed, "node")
    return anchors.select("name", "community", "vector", "x", "y")


def _get_next_node_id(folder: MapFolder) -> int:
    tables = folder.node_table, folder.vectors, folder.layout
    ids = reduce(DataFrame.union, [table.read().select("node") for table in tables])
    return ids.selectExpr("coalesce(max(node) + 1, 0)").first()[0]


def _save_extended_map(
    old_map: MapFolder, new_map: MapFolder, new_nodes: DataFrame, style: StyleOptions
) -> None:
    colours = (
        old_map.node_table.read()
        .groupBy("community")
        .agg(mode("colour", True).alias("colour"))
    )
    new_nodes = new_nodes.join(materialize(colours), "community")
    for name in ("node_table", "vectors", "layout"):
        existing = getattr(old_map, name).read()
        getattr(new_map, name).write(
            existing.union(new_nodes.select(*existing.columns).to(existing.schema))
        )
    if old_map.kept.exists():
        new_map.kept.write(old_map.kept.read())
    if exists(old_map.spark, old_map.graph_path):
        write_graph(read_graph(old_map.spark, old_map.graph_path), new_map.graph_path)
    if exists(old_map.spark, old_map.label_path):
        copy_file(old_map.spark, old_map.label_path, new_map.label_path)
        restyle(new_map, style)


def add_newcomers(
    interactions: DataFrame,
    path: str,
    options: IntakeOptions = IntakeOptions(),
    style: StyleOptions = StyleOptions(),
) -> DataFrame:
    """Extend the map at ``path``. Returns (name, node, hops, community, degree, vector, x, y).

    A new node is added if it is reachable from an anchor node over strong ties, through new nodes
    only. It gets the highest-weight community and the weighted mean vector and position of its
    neighbours one hop closer, and the next free id in name order. Unreachable new nodes are
    quarantined. Existing rows are unchanged, and a rerun adds no nodes.
    """
    old_map = resolve_current_map(interactions.sparkSession, path)
    with next_map(old_map.spark, path) as new_map:
        arcs = edges_to_arcs(
            counts_to_edges(
                count_interactions(interactions, new_map), options.min_weight
            )
        )
        existing_names = old_map.node_table.read().selectExpr("name AS dst")
        arcs = materialize(arcs.join(existing_names, "dst", "left_anti"))
        candidates = arcs.groupBy(col("dst").alias("name")).agg(
            count("*").alias("degree")
        )
        reachable = propagate_to_new_nodes(
            _load_anchors(old_map), arcs, DIMENSIONS
        ).join(candidates, "name")
        new_nodes = add_row_numbers(
            materialize(reachable), ["name"], "node", _get_next_node_id(old_map)
        )
        new_nodes = new_nodes.select(
            "name", "node", "hops", "community", "degree", "vector", "x", "y"
        )
        new_nodes = save_table(new_nodes, new_map.report_path("newcomers"))
        unreachable = candidates.join(new_nodes, "name", "left_anti")
        quarantine(
            unreachable,
            new_map.report_path("stranded_newcomers"),
            "newcomers that reach no node",
        )
        _save_extended_map(old_map, new_map, new_nodes, style)
    return new_nodes
