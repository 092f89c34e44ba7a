"""Colours, labels and marker sizes for communities and nodes on the map."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    regexp_like,
    when,
)

# Colours of the 16 largest communities, largest first. All others fall back to SILVER.
PALETTE = (
    "#2f4f4f #7f0000 #191970 #006400 #bdb76b #ff0000 #ffa500 #ffff00 "
    "#0000cd #00ff00 #00fa9a #00ffff #ff00ff #1e90ff #ff69b4 #e6e6fa"
).split()
SILVER = "#c0c0c0"

DEFAULT_SIZE = 60.0
DEFAULT_ALPHA = 0.6


def rank_colour(size_rank: Column | str) -> Column:
    return coalesce(get(lit(PALETTE), size_rank), lit(SILVER))


def rank_label(size_rank: Column | str) -> Column:
    """Return a community's default label, used until one is assigned manually."""
    return format_string("label%d", size_rank)


def is_default_label(label: Column | str) -> Column:
    return regexp_like(label, lit(r"^label\d+$"))


def marker_size(degree: Column | str, size: float = DEFAULT_SIZE) -> Column:
    """Return the marker area, log-scaled by degree so that hubs don't cover the map."""
    return when(isnotnull(degree), size * log(greatest(degree, lit(1))))
