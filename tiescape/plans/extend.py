"""The extension job: add new nodes to a saved map without moving existing points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from tiescape.functions.plane import has_position
from tiescape.operators.labels import get_latest_labels
from tiescape.operators.neighbours import knn_join
from tiescape.operators.points import style_points
from tiescape.plans.labelling import checked_label_lines
from tiescape.plans.options import StyleOptions
from tiescape.plans.reduce import validate_vectors
from tiescape.runtime import create_empty_df, materialize
from tiescape.sources.folders import exists
from tiescape.sources.map_folder import MapFolder
from tiescape.sources.reports import quarantine, save_table
from tiescape.sources.tables import SCHEMAS

ANCHORS_PER_NODE = 4


def place_by_anchors(vectors: DataFrame, layout: DataFrame) -> DataFrame:
    """Return (node, x, y) for vectors missing from ``layout``, using the mean position of their
    nearest neighbours in it (the anchors). The result is empty if there are no anchors.
    """
    anchors, new_vectors = (
        vectors.join(layout, "node", how) for how in ("left_semi", "left_anti")
    )
    neighbours = knn_join(new_vectors, anchors, ANCHORS_PER_NODE)
    positions = neighbours.join(layout.withColumnRenamed("node", "nbr"), "nbr")
    return positions.groupBy("node").agg(avg("x").alias("x"), avg("y").alias("y"))


def extend(folder: MapFolder, options: StyleOptions = StyleOptions()) -> DataFrame:
    """Save the extended layout and its points, and return the points with the ``origin`` of each
    position. Nodes that still have no position are quarantined. The job is idempotent.
    """
    spark = folder.spark
    nodes = folder.node_table.read()
    layout = materialize(folder.layout.read())
    vectors, invalid_vectors = validate_vectors(folder.vectors.read(), folder)
    saved = layout.filter(has_position())
    placed = place_by_anchors(vectors, saved).withColumn("origin", lit("placed"))
    extended = saved.withColumn("origin", lit("saved")).unionByName(placed)
    extended = save_table(extended, folder.report_path("position_origins"))
    all_nodes = (
        layout.select("node")
        .union(nodes.select("node"))
        .union(invalid_vectors.select("node"))
    )
    unplaced = all_nodes.subtract(extended.select("node"))
    quarantine(
        unplaced,
        folder.report_path("unplaced_nodes"),
        "nodes without a usable position",
    )
    has_label_file = exists(spark, folder.label_path)
    empty_labels = create_empty_df(spark, SCHEMAS["community_labels"])
    labels = get_latest_labels(
        checked_label_lines(folder)[0] if has_label_file else empty_labels
    )
    points = style_points(
        folder.layout.write(extended), nodes, labels, options.size, options.alpha
    )
    return folder.points.write(points).join(extended.select("node", "origin"), "node")
