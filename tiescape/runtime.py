"""Lineage truncation and partition sizing utilities shared by all operators.

Lineage is truncated by writing Parquet tables under ``spark.checkpoint.dir``. These tables survive
executor loss and have accurate size statistics, so Spark broadcasts them only when they are small.
They also carry no partitioning, so adaptive query execution (AQE) can split skewed join keys.
"""

import logging
import math
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count

from tiescape.session import SKEW_JOIN_SETTINGS, apply_default_settings
from tiescape.sources.folders import resolve_hadoop_path

log = logging.getLogger(__name__)

MAX_BROADCAST_ROWS = 500_000
# Jobs shorter than this many seconds leave too few shuffle files to justify a driver GC.
LONG_JOB = 8.0
# Parquet v2 encodings bit-pack integers to their minimum width.
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.writer.version": "v2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiescape-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/tiescape-{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Log and return the output folder, defaulting to a new scratch path."""
    folder = output or new_scratch_path(spark, "output")
    log.info("Saving to %s", folder)
    return folder


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a driver GC so that Spark removes the shuffle files of finished jobs.

    Spark cleans them up only after a driver GC, which may otherwise not run for half an hour.
    Until then, an iterative job would keep every iteration's shuffle files on executor disks.
    """
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Stores intermediate tables in a dedicated temporary folder.

    The folder is deleted when the ``with`` block exits, or otherwise when the application ends.
    Every multi-step job starts here, so this also applies the default skew join settings.
    """

    def __init__(self, spark: SparkSession):
        apply_default_settings(spark, SKEW_JOIN_SETTINGS)
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._system, self._location = resolve_hadoop_path(spark, self._folder)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        start = time.monotonic()
        df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        if time.monotonic() - start >= LONG_JOB:
            clean_up_shuffle_files(self._spark)
        return self._spark.read.schema(df.schema).parquet(path)

    def measure(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Save ``df``, collecting ``metrics`` and a ``rows`` count in the same pass."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        saved_df = self.save(
            df.observe(observation, count("*").alias("rows"), *metric_cols)
        )
        return saved_df, observation.get


_active_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, on exit, all tables written by ``materialize`` and ``measure`` inside the block."""
    with Scratch(spark) as scratch:
        token = _active_scratch.set(scratch)
        try:
            yield
        finally:
            _active_scratch.reset(token)


def get_scratch(df: DataFrame) -> Scratch:
    """Return the active ``Scratch``, or a new one if none is active."""
    return _active_scratch.get() or Scratch(df.sparkSession)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it until ``temporary_tables`` or the application exits."""
    return get_scratch(df).save(df)


def measure(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df``, collecting ``metrics`` and a ``rows`` count in the same pass."""
    return get_scratch(df).measure(df, **metrics)


def with_lookup_join_hint(table: DataFrame, rows: int) -> DataFrame:
    """Add a join hint to a narrow numeric lookup table based on its row count.

    Small tables are broadcast and larger ones use a sort-merge join. Use this when the other side
    comes from a generator: Spark underestimates that side's size and would broadcast it.
    """
    return broadcast(table) if rows <= MAX_BROADCAST_ROWS else table.hint("merge")


def block_count(
    spark: SparkSession, load: float, block_load: int, useful: float = math.inf
) -> int:
    """Return a block count that keeps each within ``block_load`` and divides evenly across cores.

    ``useful`` caps the parallelism so that small workloads use fewer cores.
    """
    cores = max(2, min(spark.sparkContext.defaultParallelism, useful))
    return cores * max(1, math.ceil(load / block_load / cores))


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it has fewer input files than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if len(df.inputFiles()) < cores else df


def run_parallel_and_union(
    spark: SparkSession, run: Callable, settings: Sequence
) -> DataFrame:
    """Run an iterative job concurrently for each setting and union the results."""
    with ThreadPoolExecutor(len(settings)) as pool:
        target = inheritable_thread_target(spark)(run)
        futures = [
            pool.submit(copy_context().run, target, setting) for setting in settings
        ]
        return reduce(DataFrame.unionByName, [future.result() for future in futures])


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)
