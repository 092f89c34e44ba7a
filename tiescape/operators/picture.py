"""Render the map on the cluster, so that image generation scales to any number of points."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from tiescape.functions.plane import bounding_box, grid_index
from tiescape.functions.style import SILVER, marker_size

WIDTH, HEIGHT = 1600, 1200
MARGIN = 60
# Marker size is the squared diameter in points (72 per inch), rendered at 100 DPI.
PIXELS_PER_POINT = 100 / 72
CHANNELS = "red", "green", "blue"


def background_value(dark: bool) -> int:
    """Return the background value shared by all colour channels."""
    return 0 if dark else 255


def _aggregate_markers(points: DataFrame, bbox: Row) -> DataFrame:
    """Group points by pixel and radius, returning the count ``n`` and per-channel sums."""
    geometry_cols = {
        "centre_x": MARGIN + grid_index("x", bbox, WIDTH - 2 * MARGIN + 1),
        "centre_y": HEIGHT - MARGIN - grid_index("y", bbox, HEIGHT - 2 * MARGIN + 1),
        "radius": F.round(sqrt("size") * PIXELS_PER_POINT / 2).cast("int"),
    }
    colour = coalesce("colour", lit(SILVER))
    channel_sums = [
        F.sum(conv(colour.substr(2 + 2 * i, 2), 16, 10).cast("int")).alias(name)
        for i, name in enumerate(CHANNELS)
    ]
    # Nodes missing from the node table have a null size; default to the smallest visible size.
    sized = points.withColumn("size", coalesce("size", marker_size(lit(2))))
    visible = sized.filter("size > 0").withColumns(geometry_cols)
    return visible.groupBy(*geometry_cols).agg(count("*").alias("n"), *channel_sums)


def render_pixel_runs(points: DataFrame, dark: bool = False) -> DataFrame:
    """Render styled points as a run-length encoded image: (pixel_y, from_x, to_x, red, green,
    blue), where ``to_x`` is exclusive and rows are numbered from the top.

    Blending is order-independent: a pixel takes the mean colour of the overlapping markers at
    their combined opacity. Each marker emits only a start and an end delta per pixel row, and a
    running sum along the row, over at most 1,601 entries, gives the coverage of each run.
    """
    stats = points.agg(F.max("alpha").alias("alpha"), *bounding_box().values()).first()
    half_width = floor(sqrt(col("radius") ** 2 - col("rise") ** 2))
    boundary_x = col("centre_x") + when(col("sign") > 0, -half_width).otherwise(
        half_width + 1
    )
    deltas = (
        _aggregate_markers(points, stats)
        .withColumn("rise", explode(sequence(-col("radius"), "radius")))
        .withColumn("sign", explode(lit([1, -1])))
        .groupBy(
            (col("centre_y") + col("rise")).cast("int").alias("pixel_y"),
            least(greatest(boundary_x, lit(0)), lit(WIDTH)).cast("int").alias("from_x"),
        )
        .agg(*[F.sum(col("sign") * col(name)).alias(name) for name in ("n", *CHANNELS)])
        .filter(col("pixel_y").between(0, HEIGHT - 1))
    )
    row_window = Window.partitionBy("pixel_y").orderBy("from_x")
    running_sums = {name: F.sum(name).over(row_window) for name in ("n", *CHANNELS)}
    runs = deltas.withColumns(
        running_sums | {"to_x": lead("from_x").over(row_window)}
    ).filter("n > 0")
    transparency = F.pow(1.0 - (stats["alpha"] or 0), "n")
    blended = [
        F.round(
            transparency * background_value(dark)
            + (1 - transparency) * col(name) / col("n")
        ).cast("int")
        for name in CHANNELS
    ]
    return runs.select("pixel_y", "from_x", "to_x", *blended).toDF(
        "pixel_y", "from_x", "to_x", *CHANNELS
    )
