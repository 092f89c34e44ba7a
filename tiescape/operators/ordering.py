"""Numbering and running totals in a global order, without moving the rows into one task.

Rows are cut into sorted ranges. Only one summary row per range is ordered globally, so that table
is bounded by ``spark.sql.shuffle.partitions`` and safe to fetch or broadcast.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    hll_union,
    hll_union_agg,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tiescape.runtime import materialize


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition, sort and materialize ``df``.

    Range boundaries are sampled, so the result must be materialized before two consumers read it.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = (
        monotonically_increasing_id() % 2**33
    )  # Low bits: row index within the partition.
    return materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_place": row_index})
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``. ``order_by`` must have no ties."""
    partitioned = _materialize_range_partitions(df, order_by)
    offsets = []
    for partition_id, count in sorted(partitioned.groupBy("_range").count().collect()):
        offsets += [f"{first}L"] * (partition_id + 1 - len(offsets))
        first += count
    row_number = expr(f"array({', '.join(offsets) or '0L'})[_range] + _place")
    return partitioned.select(*df.columns, row_number.alias(output_col))


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
    sketches: Sequence[str] = (),
) -> DataFrame:
    """Replace ``sum_cols`` with their cumulative sums and HyperLogLog ``sketches`` with their
    cumulative unions, including the current row."""
    agg_fns = dict.fromkeys(sum_cols, F.sum) | dict.fromkeys(sketches, hll_union_agg)
    merge_fns = dict.fromkeys(sum_cols, operator.add) | dict.fromkeys(
        sketches, hll_union
    )
    partitioned = _materialize_range_partitions(df, order_by)
    partition_totals = partitioned.groupBy("_range").agg(
        *[agg(name).alias(name) for name, agg in agg_fns.items()]
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = struct(
        *[agg(name).over(preceding_window).alias(name) for name, agg in agg_fns.items()]
    )
    offsets = when(F.count("*").over(preceding_window) > 0, offsets)
    local_window = Window.partitionBy("_range").orderBy("_place")
    local_totals = partitioned.withColumns(
        {name: agg(name).over(local_window) for name, agg in agg_fns.items()}
    )
    joined = local_totals.join(
        broadcast(partition_totals.select("_range", offsets.alias("_before"))), "_range"
    )
    global_totals = {
        name: coalesce(merge(col(name), col("_before")[name]), name)
        for name, merge in merge_fns.items()
    }
    return joined.withColumns(global_totals).select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies the limit in each map task before the shuffle, so skewed groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
