"""Build map tables: styled points, and a raster grid for maps too large to draw point by point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tiescape.functions.plane import bounding_box, grid_index, has_position
from tiescape.functions.style import DEFAULT_ALPHA, DEFAULT_SIZE, marker_size


def style_points(
    layout: DataFrame,
    nodes: DataFrame,
    labels: DataFrame,
    size: float = DEFAULT_SIZE,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Return one row per positioned node, with its marker style and community label.

    ``labels`` has at most one row per community. Nodes missing from ``nodes`` are kept, unstyled.
    """
    labelled = nodes.join(
        labels.select("community", "community_label"), "community", "left"
    )
    return (
        layout.filter(has_position())
        .join(labelled, "node", "left")
        .withColumns({"size": marker_size("degree", size), "alpha": lit(float(alpha))})
        .select(
            "node",
            "x",
            "y",
            "name",
            "community",
            "colour",
            "size",
            "alpha",
            "community_label",
        )
    )


def rasterize_layout(
    layout: DataFrame, nodes: DataFrame, width: int = 160, height: int = 120
) -> DataFrame:
    """Return the point count, most common colour and total marker size per non-empty grid cell."""
    layout = layout.filter(has_position())
    bbox = layout.agg(*bounding_box().values()).first()
    cell_cols = {
        "cell_x": grid_index("x", bbox, width),
        "cell_y": grid_index("y", bbox, height),
    }
    by_colour = (
        layout.join(nodes, "node", "left")
        .withColumns(cell_cols)
        .groupBy("cell_x", "cell_y", "colour")
        .agg(count("*").alias("n"), F.sum(marker_size("degree")).alias("size"))
    )
    sort_key = when(isnotnull("colour"), struct(-col("n"), "colour"))
    return by_colour.groupBy("cell_x", "cell_y").agg(
        F.sum("n").alias("n_points"),
        min_by("colour", sort_key).alias("colour"),
        coalesce(F.sum("size"), lit(0.0)).alias("total_size"),
    )
