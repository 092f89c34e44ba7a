import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql
from tests.llm import corpus
from tiescape.llm import queries
from tiescape.llm.top_products import quantize, top_k_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def test_query_matches_sql(spark, odd_tables):
    actual = queries.largest_inner_products(spark, odd_tables)
    assert_matches_sql(actual, odd_tables, queries.LARGEST_INNER_PRODUCTS_SQL)


def test_query_matches_brute_force(spark, odd_tables):
    table = corpus.tables()["embeddings"]
    vectors = {
        key: [math.floor(1024 * value) for value in vector]
        for key, vector in zip(
            table["vec_id"], pa.array(table["embedding"]).to_pylist()
        )
        if vector is not None
        and all(v is not None and math.isfinite(v) for v in vector)
    }
    expected = brute_force_top_k(
        vectors, [key for key in vectors if key % 100 == 0], 10
    )
    assert (
        sorted(queries.largest_inner_products(spark, odd_tables).collect()) == expected
    )


def test_includes_vector_with_large_norm(frame):
    rows = [(0, [1.0, 0.0]), (1, [3e6, 0.0]), (2, [0.5, 0.5]), (3, [0.1, 0.1])]
    df = frame(rows, "vec_id bigint, vector array<double>")
    df = df.withColumn("vector", quantize("vector", 1024))
    actual = top_k_inner_products(df, df.filter("vec_id = 0")).collect()
    assert sorted(actual) == [
        (0, 1, 1, 3 * 10**6 * 2**20),
        (0, 2, 2, 2**19),
        (0, 3, 3, 102 * 1024),
    ]


def test_overflow_raises_only_for_scores_in_top_k(frame):
    vectors = {1: [2**40, 2**40], 2: [2**40, 1 - 2**40], 3: [-(2**40), 0]}
    df = frame(list(vectors.items()), VECTORS_SCHEMA)
    assert top_k_inner_products(df, df.filter("vec_id = 1"), 1).collect() == [
        (1, 1, 2, 2**40)
    ]
    with pytest.raises(Exception, match="product of 1 and 3 overflows"):
        top_k_inner_products(df, df.filter("vec_id = 1"), 2).collect()


@pytest.mark.parametrize(
    "spread, scale", [(0.02, 2**29), (0.7, 3)], ids=["even", "uneven"]
)
def test_coordinate_and_norm_pruning_preserve_exact_results(frame, spread, scale):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(900, 3))
    values *= (
        scale
        * rng.lognormal(0, spread, (900, 1))
        / np.linalg.norm(values, axis=1)[:, None]
    )
    values[:300] = values[300]
    vectors = dict(enumerate(values.astype(int).tolist()))
    df = frame(list(vectors.items()), VECTORS_SCHEMA)
    query_df = df.filter("vec_id % 10 = 0")
    actual = top_k_inner_products(df, query_df, 4, bucket_rows=150, block_queries=7)
    assert sorted(actual.collect()) == brute_force_top_k(vectors, range(0, 900, 10), 4)


def test_edge_case_rows(frame):
    valid = {1: [1, 2], 2: [-3], 3: [], 4: [-1, -1, 5], 7: [2**40]}
    invalid = [(None, [9]), (5, None), (6, [None, 1]), (1, [1, 2]), (2, [8])]
    df = frame([*valid.items(), *invalid], VECTORS_SCHEMA)
    assert sorted(top_k_inner_products(df, df).collect()) == brute_force_top_k(
        valid, valid, 10
    )


def test_empty_input(frame):
    assert (
        top_k_inner_products(
            frame([], VECTORS_SCHEMA), frame([(1, [1])], VECTORS_SCHEMA)
        ).collect()
        == []
    )
