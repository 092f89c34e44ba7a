"""Count the markers drawn over each point of a map, without an all-pairs comparison.

Nodes with higher IDs are drawn later. Points are partitioned by node ID into equal-sized *bands*,
which spreads a dense region across all of them. Each band is rasterized to a canvas of marker
counts per pixel. A prefix sum per pixel row gives each band the coverage of the bands above it.
Each band then processes its own points from the top down, reading the canvas before drawing on it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit, sqrt, zeroifnull

from tiescape.functions.plane import bounding_box, grid_index
from tiescape.operators.batches import (
    repartition_by_block,
    in_blocks,
    concat_ranges,
    to_list_array,
    to_matrix,
)
from tiescape.operators.ordering import add_row_numbers
from tiescape.operators.picture import HEIGHT, WIDTH
from tiescape.runtime import block_count, measure

POINTS_PER_BAND = 2_000_000
MIN_POINTS_PER_BAND = 4_000

_POINTS_PER_CHUNK = 256
_CANVAS_ROW_SCHEMA = "block int, pixel_y int, covers array<bigint>"
_OVERLAP_COUNT_SCHEMA = "node bigint, n_above bigint"


def _get_marker_geometry(band: pa.Table) -> np.ndarray:
    """Return three rows: each marker's pixel x, pixel y and largest covered squared distance."""
    radius = band["radius"].to_numpy()
    max_sq_dist = np.ceil(np.square(radius))
    while (
        too_far := (max_sq_dist >= 0) & (np.sqrt(max_sq_dist.clip(min=0)) >= radius)
    ).any():
        max_sq_dist -= too_far
    return np.array([band["pixel_x"], band["pixel_y"], max_sq_dist], np.int64)


def _rasterize_markers(canvas: np.ndarray, markers: np.ndarray) -> None:
    x, y, max_sq_dist = markers[:, markers[2] >= 0]

    def clip_span(
        centre: np.ndarray, sq_radius: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        half_span = np.sqrt(sq_radius).astype(np.int64)
        start = np.maximum(centre - half_span, 0)
        return start, np.minimum(centre + half_span + 1, size) - start

    top, height = clip_span(y, max_sq_dist, HEIGHT)
    row, (x, y, max_sq_dist) = concat_ranges(top, height), np.repeat(
        [x, y, max_sq_dist], height, axis=1
    )
    left, width = clip_span(x, max_sq_dist - np.square(row - y), WIDTH)
    np.add.at(canvas.reshape(-1), concat_ranges(row * WIDTH + left, width), 1)


def _chunk_markers(band: pa.Table) -> list[np.ndarray]:
    return np.hsplit(
        _get_marker_geometry(band),
        range(_POINTS_PER_CHUNK, len(band), _POINTS_PER_CHUNK),
    )


def _rasterize_band(band: pa.Table) -> pa.Table:
    """Rasterize a band and return the canvas rows that it draws on or reads."""
    canvas = np.zeros((HEIGHT, WIDTH), np.int64)
    for markers in _chunk_markers(band):
        _rasterize_markers(canvas, markers)
    used_rows = np.union1d(np.flatnonzero(canvas.any(axis=1)), band["pixel_y"]).astype(
        np.int32
    )
    block = pa.repeat(band["block"][0], len(used_rows))
    return pa.table(
        {
            "block": block,
            "pixel_y": used_rows,
            "covers": to_list_array(canvas[used_rows]),
        }
    )


def _accumulate_coverage(canvas_rows: pa.Table) -> pa.Table:
    canvas_rows = canvas_rows.sort_by("block")
    coverage = to_matrix(canvas_rows["covers"], np.int64)
    return canvas_rows.set_column(
        2, "covers", to_list_array(coverage.cumsum(axis=0) - coverage)
    )


def _count_band_overlaps(_block: int, band: pa.Table, above: pa.Table) -> pa.Table:
    band = band.sort_by([("node", "descending")])
    canvas = np.zeros((HEIGHT, WIDTH), np.int64)
    canvas[above["pixel_y"].to_numpy()], counts = (
        to_matrix(above["covers"], np.int64),
        [],
    )
    for markers in _chunk_markers(band):
        x, y, max_sq_dist = markers
        covered = np.square(x[:, None] - x) + np.square(y[:, None] - y) <= max_sq_dist
        counts.append(canvas[y, x] + np.tril(covered, -1).sum(axis=1))
        _rasterize_markers(canvas, markers)
    return pa.table({"node": band["node"], "n_above": np.concatenate(counts)})


def with_overlap(
    points: DataFrame, points_per_band: int = POINTS_PER_BAND
) -> DataFrame:
    """Add ``n_above`` and ``hidden_share`` columns to styled points.

    ``n_above`` counts the markers of higher node IDs that cover the point's pixel. ``hidden_share``
    is the fraction occluded by that many layers of opacity ``alpha``. Points are scaled to fill an
    image of 1,600 by 1,200 pixels. A marker of null or zero size covers no pixels.
    """
    positions, bbox = measure(points.select("node", "x", "y", "size"), **bounding_box())
    # Marker size is the squared diameter in points (72 per inch), rendered at 100 DPI.
    radius = least(sqrt(zeroifnull("size")) * 100 / 144, lit(WIDTH + HEIGHT))
    pixel_cols = {
        "pixel_x": grid_index("x", bbox, WIDTH),
        "pixel_y": grid_index("y", bbox, HEIGHT),
    }
    markers = positions.withColumns(pixel_cols).select(
        "node", *pixel_cols, radius.alias("radius")
    )
    n_points = bbox["rows"]
    n_blocks = block_count(
        points.sparkSession, n_points, points_per_band, n_points // MIN_POINTS_PER_BAND
    )
    block = expr(f"int(rank * {n_blocks} DIV {max(n_points, 1)})")
    ranked = add_row_numbers(markers, [desc("node")], "rank")
    bands = repartition_by_block(ranked.withColumn("block", block), n_blocks)
    canvas_rows = bands.groupBy("block").applyInArrow(
        lambda band: _rasterize_band(band), _CANVAS_ROW_SCHEMA
    )
    above = canvas_rows.groupBy("pixel_y").applyInArrow(
        lambda group: _accumulate_coverage(group), _CANVAS_ROW_SCHEMA
    )
    counts = in_blocks(
        bands,
        repartition_by_block(above, n_blocks),
        _count_band_overlaps,
        _OVERLAP_COUNT_SCHEMA,
    )
    hidden_share = 1 - F.pow(1 - col("alpha"), "n_above")
    return points.join(counts.hint("merge"), "node").withColumn(
        "hidden_share", hidden_share
    )
