"""Spark session configuration tuned for skewed graphs with high-degree nodes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Split skewed join partitions even if that introduces an extra shuffle.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Pair counts never expire, so streaming state must be kept off the JVM heap.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every expression slows down jobs that build many plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs cycle through more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE numbers stages in completion order, which would give identical code different class names.
    "spark.sql.codegen.useIdInClassName": "false",
    # Spark regenerates the plan description after every stage, even if it is never read.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation zeroes an initial page (up to 64 MB by default), even for few rows.
    "spark.buffer.pageSize": "4m",
    **SKEW_JOIN_SETTINGS,
    **STREAM_SETTINGS,
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tiescape").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the ``settings`` that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def borrowed_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Like ``apply_default_settings``, but unset the applied keys when the ``with`` block exits."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
