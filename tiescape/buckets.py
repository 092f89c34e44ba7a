"""Co-bucketed intermediate tables for jobs that join the same rows repeatedly.

Every table is bucketed by its ``slot`` column, so joins, unions and aggregations on slot need no
shuffle. These plans are static and gain nothing from adaptive query execution (AQE), so each runs
as a single Spark job in a dedicated session with AQE disabled.

Each bucket holds only a few slots, and many keys map to each slot. The column therefore adds little
to the size of a shuffled row, and lookup data is fetched once per slot rather than once per row.

Without AQE, hot keys must be salted manually. A key whose ``volume`` exceeds the bucket size gets
several salt values (*lanes*), each mapped to a different bucket. Its rows are distributed across
the lanes, and its single lookup row is replicated to all of them.
"""

import math
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
)

from tiescape.functions.barrier import evaluate_once
from tiescape.runtime import Scratch, block_count, get_shared_folder
from tiescape.sources.folders import resolve_hadoop_path

ROWS_PER_BUCKET = 2_000_000
MIN_ROWS_PER_BUCKET = 30_000
MIN_SLOTS = 64

_MAX_SIZE_ESTIMATE_BITS = 2_000  # Maximum bit length of a plan's sizeInBytes estimate.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Otherwise executors would recompile all generated code for each new session.
    "spark.sql.artifact.isolation.enabled": "false",
}


class Slots(NamedTuple):
    """The possible slot ``values``, ordered round-robin over the buckets for an even distribution."""

    values: list[int]

    @classmethod
    def over(cls, spark: SparkSession, n_buckets: int) -> "Slots":
        slots_per_bucket = math.ceil(MIN_SLOTS / n_buckets)
        candidates = spark.range(32 * slots_per_bucket * n_buckets, numPartitions=1)
        by_bucket = candidates.groupBy(pmod(F.hash("id"), n_buckets).alias("bucket"))
        by_bucket = by_bucket.agg(
            F.slice(sort_array(collect_list("id")), 1, slots_per_bucket)
        ).collect()
        return cls(
            [
                slot
                for cycle in zip(*[slots for _, slots in sorted(by_bucket)])
                for slot in cycle
            ]
        )

    def of(self, key: str, salt: str = "0") -> str:
        """Return the SQL expression that maps ``key`` and ``salt`` to a slot."""
        literals = ", ".join(f"{slot}L" for slot in self.values)
        n_slots = len(self.values)
        return f"array({literals})[int((pmod(xxhash64(bigint({key})), {n_slots}) + {salt}) % {n_slots})]"


class BucketedStore(Scratch):
    """A ``Scratch`` whose tables are bucketed by ``slot``; the largest has about ``rows`` rows."""

    def __init__(
        self, spark: SparkSession, rows: int, bucket_rows: int = ROWS_PER_BUCKET
    ):
        super().__init__(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
        self.bucket_rows = bucket_rows
        self._checkpoints = []
        self._count = block_count(
            spark, rows, bucket_rows, math.ceil(rows / MIN_ROWS_PER_BUCKET)
        )
        self._spark = spark.newSession()
        conf_overrides = dict(
            spark.conf.getAll.items() - self._spark.conf.getAll.items()
        )
        bucket_count_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        for name, value in (
            conf_overrides
            | _STATIC_PLAN_CONF
            | dict.fromkeys(bucket_count_keys, self._count)
        ).items():
            self._spark.conf.set(name, value)
        self.slots = Slots.over(self._spark, self._count)

    def __exit__(self, *exc_info) -> None:
        for path in self._checkpoints:
            fs, hadoop_path = resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
        super().__exit__(*exc_info)

    def table(self, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Write large, frequently read data as a bucketed Parquet table sorted by ``sort_cols``.

        Only the catalog can hold bucketing metadata, so the table is registered there temporarily.
        A union preserves bucketing only if the bucket column has been renamed, so ``slot`` is
        stored as ``filed`` and renamed back on read.
        """
        name = f"tiescape_{uuid.uuid4().hex}"
        partitioned = df.repartition(self._count, "slot").withColumnRenamed(
            "slot", "filed"
        )
        writer = partitioned.write.bucketBy(self._count, "filed")
        writer = writer.sortBy(*sort_cols) if sort_cols else writer
        writer.saveAsTable(name, "parquet", path=f"{self._folder}/{name}")
        try:
            return self._spark.table(name).withColumnRenamed("filed", "slot")
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def save(self, df: DataFrame, *sort_cols: str) -> DataFrame:
        """Write a reliable checkpoint, which preserves bucketing and is far cheaper to plan than a table.

        A checkpoint also retains Spark's size estimate, and each join multiplies the estimates of
        its inputs. Before that number grows too large to compute with, fall back to writing a
        table, which resets the estimate to the actual size.
        """
        size_estimate = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        if size_estimate.bit_length() > _MAX_SIZE_ESTIMATE_BITS:
            return self.table(df, *sort_cols)
        partitioned = df.repartition(self._count, "slot")
        checkpointed = (
            partitioned.sortWithinPartitions(*sort_cols) if sort_cols else partitioned
        ).checkpoint()
        self._checkpoints.append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        return checkpointed

    def adopted(self, df: DataFrame) -> DataFrame:
        """Rebind a DataFrame from the caller's session to this store's session."""
        name = f"tiescape_{uuid.uuid4().hex}"
        df.createGlobalTempView(name)
        try:
            database = self._spark.conf.get("spark.sql.globalTempDatabase")
            return self._spark.table(f"{database}.{name}")
        finally:
            self._spark.catalog.dropGlobalTempView(name)


class ModuleVolumes(NamedTuple):
    """A materialized ``table`` of the ``volume`` of each ``module``, stored in its unsalted slot.

    ``n_heavy`` counts the hot modules, which are salted across several lanes. There are fewer of
    them than buckets, so they are safe to broadcast.
    """

    table: DataFrame
    n_heavy: int
    bucket_rows: int
    slots: Slots

    @property
    def _last_lane(self) -> str:
        return f"int((volume - 1) DIV {self.bucket_rows})"

    def dealt(
        self, rows: DataFrame, key: str, salt_by: str, output_col: str = "slot"
    ) -> DataFrame:
        """Assign each row a slot for the module in ``key``, salting hot modules by a hash of ``salt_by``."""
        if not self.n_heavy:
            return rows.withColumn(output_col, expr(self.slots.of(key)))
        salt_counts = self.table.selectExpr(
            f"module AS {key}", f"{self._last_lane} + 1 AS lanes"
        )
        salt = f"int(pmod(xxhash64({salt_by}), coalesce(lanes, 1)))"
        rows = rows.join(broadcast(salt_counts.filter("lanes > 1")), key, "left")
        return rows.withColumn(output_col, expr(self.slots.of(key, salt))).drop("lanes")

    def copied(self, rows: DataFrame, key: str) -> DataFrame:
        """Replicate each row to every salt value (``lane``) of its module.

        ``rows`` must contain the module's ``volume`` and its unsalted ``slot``.
        """
        if not self.n_heavy:
            return rows.withColumn("lane", lit(0))
        rows = rows.withColumn("lane", expr(f"explode(sequence(0, {self._last_lane}))"))
        return rows.withColumn("slot", expr(self.slots.of(key, "lane"))).repartition(
            "slot"
        )

    def fetched(self, rows: DataFrame, key: str) -> DataFrame:
        """Look up the module row for each distinct (``slot``, ``key``) in ``rows``, placed in that slot."""
        # Sorted rows compress better. The generator stops Spark from optimizing the sort away.
        requests = rows.select("slot", key).distinct().sortWithinPartitions("slot")
        requests = requests.select("slot", evaluate_once(col(key))).toDF(
            "reader", "module"
        )
        slot = expr(self.slots.of("module"))
        joined = hash_join_bucketed(
            requests.repartition(slot).withColumn("slot", slot), self.table, "module"
        )
        return (
            joined.drop("slot").withColumnRenamed("reader", "slot").repartition("slot")
        )


def hash_join_bucketed(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on ``slot`` and ``key``, using a hash join because each bucket of ``table`` is bounded."""
    return rows.join(table.hint("shuffle_hash"), ["slot", key], how)
