"""Column expressions on the ``x`` and ``y`` coordinates of a layout."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, least, lit

from tiescape.functions.vectors import is_finite


def has_position() -> Column:
    return is_finite("x") & is_finite("y")


def bounding_box() -> dict[str, Column]:
    """Return the min_x, min_y, max_x and max_y aggregate expressions, keyed by name."""
    agg_specs = [(agg, axis) for agg in ("min", "max") for axis in "xy"]
    return {
        f"{agg}_{axis}": expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg, axis in agg_specs
    }


def grid_index(axis: str, bbox: Mapping[str, float], n_cells: int) -> Column:
    """Return a point's equal-width cell index along ``axis``, or 0 if ``bbox`` has no extent on it."""
    low = bbox[f"min_{axis}"]
    high = bbox[f"max_{axis}"]
    fraction = (col(axis) - low) / (high - low) if low != high else lit(0)
    return least(floor(fraction * n_cells), lit(n_cells - 1)).cast("int")
