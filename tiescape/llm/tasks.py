"""Helpers for running Arrow kernels on Spark in size-bounded batches and materializing results."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count, desc

from tiescape.operators.batches import lengths_to_offsets, find_run_starts
from tiescape.runtime import measure
from tiescape.session import borrowed_settings, apply_default_settings

MAX_BATCH_BYTES = 2 << 20

# Rows are whole documents, so batches must be limited by bytes as well as by row count.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Split a column into slices that exceed ``max_bytes`` by at most their last value."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(offsets // max_bytes), len(texts)])
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches so that each holds a bounded number of ``text`` bytes."""
    return (batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"]))


def chunk_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group ``items`` into chunks whose weight exceeds ``limit`` by at most their last item."""
    chunk, weight = [], 0
    for item in items:
        chunk.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield chunk
            chunk, weight = [], 0
    if chunk:
        yield chunk


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterable], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with batch size defaults suited to large rows."""
    apply_default_settings(df.sparkSession, _SMALL_BATCH_CONF)
    return df.mapInArrow(lambda batches: iter(func(batches)), schema)


def make_column_udf(
    spark: SparkSession,
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create a single-column Arrow UDF. ``kernel_factory`` builds its kernel once per task.

    Unlike iterator UDFs, several of these in one projection share a Python worker.
    """
    apply_default_settings(spark, _SMALL_BATCH_CONF)
    kernel = None

    @arrow_udf(return_type)
    def apply(column: pa.Array) -> pa.Array:
        nonlocal kernel
        kernel = kernel or kernel_factory()
        return kernel(column)

    return apply


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_cloudpickle(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` together with its classes, which executors may not be able to import."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` with ``runtime.measure`` and clean up its shuffle files to free disk."""
    apply_default_settings(df.sparkSession, _SMALL_BATCH_CONF)
    with borrowed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return measure(df, **metrics)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    return materialize_with_metrics(df)[0]


def get_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, dropping ties that span the cutoff.

    Only the histogram of counts is sorted, so no single task has to gather all candidate rows.
    """
    counts, metrics = materialize_with_metrics(counts)
    if metrics["rows"] <= limit:
        return counts
    histogram = counts.groupBy("count").agg(count("*")).orderBy(desc("count"))
    for cutoff, n_rows in histogram.limit(limit + 1).collect():
        limit -= n_rows
        if limit < 0:
            break
    return counts.filter(col("count") > cutoff)
