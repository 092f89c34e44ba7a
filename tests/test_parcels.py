import numpy as np
import pyarrow as pa
import pytest

from tiescape.functions.draws import (
    bucket,
    bucket_array,
    get_seed_states,
    uniform,
    uniform_array,
)
from tiescape.operators.parcels import (
    chunk_packed_records,
    unpack_records,
    pack_records,
)

RECORD_DTYPE = np.dtype([("node", "i8"), ("flag", "?"), ("values", "f4", (3,))])


@pytest.mark.parametrize("count", [0, 1, 500])
def test_packed_records_round_trip_grouped_by_block(count):
    records = np.zeros(count, RECORD_DTYPE)
    rng = np.random.default_rng(0)
    records["node"][1:] = rng.integers(-(2**62), 2**62, count)[1:]
    records["values"][1:] = rng.normal(size=(count, 3))[1:]
    blocks = np.arange(count) % 7
    packed = pack_records(records, blocks)
    assert packed["block"].to_pylist() == sorted(set(blocks))
    unpacked = np.concatenate(
        [
            unpack_records(chunk, RECORD_DTYPE)
            for chunk in chunk_packed_records(packed, 100)
        ]
    )
    np.testing.assert_array_equal(unpacked, records[np.argsort(blocks, kind="stable")])


def test_numpy_random_draws_match_spark_column_draws(spark):
    keys = {
        "wide": np.int64([0, -1, 7, 2**62]),
        "narrow": np.int32([5, -3, 0, 2**31 - 1]),
    }
    draws_df = spark.createDataFrame(pa.table(keys)).select(
        uniform("s", *keys), bucket(11, *keys)
    )
    (state,) = get_seed_states(spark, "s")
    expected = zip(
        uniform_array(state, *keys.values()), bucket_array(11, *keys.values())
    )
    assert list(map(tuple, draws_df.collect())) == list(expected)


def test_packing_compresses_float_exponents_separately_from_mantissas():
    records = np.zeros(1000, [("values", "f4", (40,))])
    records["values"] = np.random.default_rng(0).normal(size=(1000, 40))
    packed = pack_records(records, 0)
    np.testing.assert_array_equal(unpack_records(packed, records.dtype), records)
    assert len(packed["content"][0].as_py()) / records.nbytes < 0.86
