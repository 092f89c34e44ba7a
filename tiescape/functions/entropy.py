"""Terms of the two-level map equation, expressed in edge endpoint counts."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log2


def plogp(count: Column) -> Column:
    """Return ``count * log2(count)`` for an integer count, or 0 if the count is 0."""
    return count * log2(greatest(count, lit(1.0)))


def module_cost(cut: Column, volume: Column) -> Column:
    """Return a community's codelength contribution from its cut size and volume (degree sum)."""
    return plogp(cut + volume) - 2.0 * plogp(cut)
