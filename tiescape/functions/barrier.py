"""Optimiser barrier that prevents an expensive expression from being re-evaluated within a row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Spark can't inline it into downstream expressions."""
    return explode(array(expr))
