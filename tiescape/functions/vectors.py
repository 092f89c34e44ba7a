"""Validation and arithmetic for vector columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    forall,
    isnull,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def vector_status(vector: Column | str, dimensions: int) -> Column:
    """Return 'ok', or the status code of the first failed validation check."""
    return (
        when(isnull(vector), "missing")
        .when(size(vector) != dimensions, "wrong_length")
        .when(~forall(vector, is_finite), "not_finite")
        .otherwise("ok")
    )


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    return vector_status(vector, dimensions) == "ok"


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Compute the Euclidean distance in double precision."""
    return norm(zip_with(left, right, lambda a, b: a.cast("double") - b))


def mean_vector(vector: str, dimensions: int) -> Column:
    """Return an element-wise mean aggregate that supports partial aggregation before the shuffle."""
    return array(*[avg(col(vector)[i]) for i in range(dimensions)])
