import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hll_sketch_agg, hll_sketch_estimate

from tests.brute_force import create_df
from tiescape.operators.ordering import add_row_numbers, running_totals

KEYS = np.random.default_rng(0).permutation(300)


@pytest.fixture(autouse=True)
def several_ranges(with_settings):
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    numbered = add_row_numbers(
        create_df(spark, key=KEYS), [desc("key")], "place", first=2**40
    )
    assert dict(numbered.collect()) == {key: 2**40 + 299 - key for key in range(300)}


def test_sums_and_sketches_accumulate_across_range_partitions(spark):
    df = (
        create_df(spark, key=KEYS)
        .groupBy("key")
        .agg(
            F.sum("key").alias("total"),
            hll_sketch_agg(col("key") % 50, 14).alias("seen"),
        )
    )
    totals = running_totals(df, ["key"], ["total"], sketches=["seen"])
    actual = totals.withColumn("seen", hll_sketch_estimate("seen")).collect()
    assert sorted(actual) == [
        (key, key * (key + 1) // 2, min(key + 1, 50)) for key in range(300)
    ]
