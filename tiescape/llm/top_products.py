"""Exact top-k maximum inner product search over vectors bucketed by norm.

Each query is first scored against the bucket with the largest norms, and its k-th best score
becomes its threshold (the ``floor`` column). For every other bucket, that threshold implies a
minimum cosine with the query. If it is above 1, the bucket is skipped. A high minimum cosine bounds
each coordinate to a narrow interval, which is looked up in sorted lists. A low one allows pruning
by norm only. The remaining candidates are verified with exact integer inner products.

Queries are shuffled in blocks and vectors in buckets, so neither side is collected or broadcast.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product",
SIGMOD 2015.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    raise_error,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tiescape.llm.tasks import (
    map_batches,
    materialize_with_metrics,
    materialize_and_cleanup,
)
from tiescape.operators.batches import flatten_lists, argsmallest_per_row
from tiescape.operators.ordering import add_row_numbers, top_n_per_group

BUCKET_ROWS, BLOCK_QUERIES = 2048, 1024
FOCUS_COORDINATES = 3
# Below this cosine, coordinate pruning leaves so many candidates that a matrix product is cheaper.
COORDINATE_PRUNING_MIN_COSINE = 0.9

# Scores that overflow 64 bits are clamped to this magnitude and only raise if they reach the top k.
_INT64_MAX = 2**63 - 1
_NO_THRESHOLD = -_INT64_MAX
_ROUNDING_TOLERANCE = 1e-6
_QUERIES_PER_BATCH = 128
_MAX_SPAN = 64


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; null and non-finite values become null.

    Raises an error if a result overflows 64 bits.
    """

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        overflow_error = raise_error(
            format_string("The component %s overflows 64 bits.", value)
        )
        scaled = when(F.abs(value * scale) < 2.0**63, floor(value * scale))
        return scaled.when(F.abs(value) < float("inf"), overflow_error)

    return transform(vector, quantize_component)


class _VectorBlock:
    """A packed vector bucket or query block as NumPy arrays, in rank order."""

    def __init__(self, packed: pa.StructArray, width: int):
        self.ids = packed.field("id").to_numpy()
        self.lengths = packed.field("length").to_numpy()
        values, sizes = flatten_lists(packed.field("vector"))
        self.values = np.zeros((len(packed), width), np.int64)
        self.values[np.arange(width) < sizes[:, None]] = values

    def angles(self) -> np.ndarray:
        """Return the angle between each vector and each coordinate axis."""
        return np.arccos(
            (self.values / np.maximum(self.lengths, 1)[:, None]).clip(-1, 1)
        )


def _prune_by_length(
    bucket: _VectorBlock, query_idx: np.ndarray, min_norm: np.ndarray
) -> Iterator[tuple]:
    """Yield groups of queries with the vectors whose norm is large enough for at least one."""
    for start in range(0, len(query_idx), _QUERIES_PER_BATCH):
        group = query_idx[start : start + _QUERIES_PER_BATCH]
        yield group, np.flatnonzero(bucket.lengths >= min_norm[group].min())


def _prune_by_coordinates(
    bucket: _VectorBlock,
    queries: _VectorBlock,
    query_idx: np.ndarray,
    min_cosine: np.ndarray,
) -> Iterator[tuple]:
    """Yield each query with the vectors within its angular bounds on its dominant axes."""
    if not len(query_idx):
        return
    angles = bucket.angles().T
    order = np.argsort(angles)
    sorted_angles = np.sort(angles)
    for query, query_angles in zip(query_idx, queries.angles()[query_idx]):
        radius = np.arccos(min_cosine[query]) + _ROUNDING_TOLERANCE
        top_axis, *other_axes = np.argsort(-np.abs(query_angles - np.pi / 2))[
            :FOCUS_COORDINATES
        ]
        low, high = np.searchsorted(
            sorted_angles[top_axis],
            [query_angles[top_axis] - radius, query_angles[top_axis] + radius],
        )
        candidates = order[top_axis, low:high]
        for axis in other_axes:
            candidates = candidates[
                np.abs(angles[axis, candidates] - query_angles[axis]) <= radius
            ]
        yield np.array([query]), candidates


def _compute_inner_products(
    queries: _VectorBlock,
    query_idx: np.ndarray,
    bucket: _VectorBlock,
    candidates: np.ndarray,
):
    """Compute exact inner products using the fastest numeric type that loses no precision."""
    left = queries.values[query_idx]
    right = bucket.values[candidates]
    norms = queries.lengths[query_idx], bucket.lengths[candidates]
    if norms[0].max() * norms[1].max(initial=0) < 2**52:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    scores, (row, column) = left @ right.T, np.nonzero(np.outer(*norms) >= 2**62)
    exact_scores = (left[row].astype(object) * right[column].astype(object)).sum(axis=1)
    scores[row, column] = exact_scores.clip(-_INT64_MAX, _INT64_MAX)
    return scores


def _search_bucket(
    query_block: pa.StructArray, packed_bucket: pa.StructArray, k: int, width: int
) -> Iterator:
    """Yield query ids, vector ids and scores of each query's top k that meet its threshold."""
    queries = _VectorBlock(query_block, width)
    bucket = _VectorBlock(packed_bucket, width)
    thresholds = query_block.field("floor").to_numpy()
    min_norm = thresholds / np.maximum(queries.lengths, 1) * (1 - _ROUNDING_TOLERANCE)
    min_cosine = min_norm / max(bucket.lengths[0], 1)
    low_cosine_idx = np.flatnonzero(min_cosine < COORDINATE_PRUNING_MIN_COSINE)
    high_cosine_idx = np.flatnonzero(
        (min_cosine >= COORDINATE_PRUNING_MIN_COSINE) & (min_cosine <= 1)
    )
    for query_idx, candidates in (
        *_prune_by_length(bucket, low_cosine_idx, min_norm),
        *_prune_by_coordinates(bucket, queries, high_cosine_idx, min_cosine),
    ):
        scores = _compute_inner_products(queries, query_idx, bucket, candidates)
        min_scores = thresholds[query_idx]
        scores[queries.ids[query_idx, None] == bucket.ids[candidates]] = (
            _NO_THRESHOLD - 1
        )
        if len(candidates) > k:
            min_scores = np.maximum(min_scores, np.partition(scores, -k)[:, -k])
        row, column = np.nonzero(scores >= min_scores[:, None])
        ids = queries.ids[query_idx[row]], bucket.ids[candidates[column]]
        matches = np.stack([*ids, scores[row, column]])
        yield matches[:, argsmallest_per_row(row, -matches[2], matches[1], k)]


def _search_partition(
    k: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, bucket in zip(batch["queries"], batch["vectors"]):
            if matches := list(_search_bucket(block.values, bucket.values, k, width)):
                yield pa.record_batch(
                    list(np.hstack(matches)), ["query_id", "vec_id", "score"]
                )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    """Return (id, vector, length) deduplicated by id, and its metrics.

    A null component makes the norm null, which filters out the row.
    """
    df = vectors.selectExpr(
        "bigint(vec_id) AS id", "cast(vector AS array<bigint>) AS vector"
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    df = df.filter(col("id").isNotNull() & norm.isNotNull())
    df = df.groupBy("id").agg(F.min("vector").alias("vector"))
    return materialize_with_metrics(
        df.withColumn("length", norm), width=F.max(F.size("vector"))
    )


def _pack_rows(
    df: DataFrame, sort_key: Column, size: int, output_col: str
) -> DataFrame:
    """Pack every ``size`` sorted rows into the array ``output_col``, keyed by block ``number``."""
    ranked = add_row_numbers(df, [sort_key, "id"], "rank")
    packed = sort_array(collect_list(struct("rank", *df.columns))).alias(output_col)
    return ranked.groupBy(expr(f"rank DIV {size}").alias("number")).agg(packed)


def _cross_join_blocks(
    blocks: DataFrame, n_blocks: int, buckets: DataFrame, bucket_ids: range
) -> DataFrame:
    """Cross join the query blocks with the buckets in ``bucket_ids`` using grid partitioning.

    Each side is replicated once per grid row or column rather than once per pair.
    """
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    span = max(1, min(_MAX_SPAN, math.isqrt(n_blocks * len(bucket_ids) // parallelism)))

    def add_grid_keys(
        df: DataFrame, key_col: str, other_col: str, other_ids: range
    ) -> DataFrame:
        other_keys = sequence(lit(other_ids[0] // span), lit(other_ids[-1] // span))
        df = df.withColumn(key_col, expr(f"number DIV {span}")).drop("number")
        return df.withColumn(other_col, explode(other_keys))

    buckets = buckets.filter(col("number").between(bucket_ids[0], bucket_ids[-1]))
    buckets = add_grid_keys(buckets, "column", "row", range(n_blocks))
    return add_grid_keys(blocks, "row", "column", bucket_ids).join(
        buckets.hint("merge"), ["row", "column"]
    )


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bucket_rows: int = BUCKET_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return up to ``k`` vectors with the largest inner product for each query.

    Both inputs need vec_id and an integer ``vector``, such as the output of ``quantize``. Returns
    query_id, rank (1-based), vec_id and score. Ties are broken by the smaller vec_id, and a query
    never matches the vector with its own id. Vectors with fewer dimensions are zero-padded. Rows
    with a null id, vector or component are dropped. For duplicate ids, the smallest vector is kept.
    Other columns are ignored, and an empty input returns no rows. Vectors may have any norm; a
    64-bit overflow raises an error only if that score belongs in the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    (vectors, vector_stats), (queries, query_stats) = _prepare_vectors(
        vectors
    ), _prepare_vectors(queries)
    bucket_rows = max(bucket_rows, k + 1)
    buckets = _pack_rows(vectors, desc("length"), bucket_rows, "vectors")
    search = partial(
        _search_partition, k, max(vector_stats["width"] or 1, query_stats["width"] or 1)
    )
    min_norm = col("floor") / greatest("length", lit(1.0)) * (1 - _ROUNDING_TOLERANCE)

    def search_buckets(query_df: DataFrame, bucket_ids: range) -> DataFrame:
        query_df = query_df.withColumn("needed", min_norm)
        blocks = _pack_rows(query_df, col("needed"), block_queries, "queries")
        pairs = _cross_join_blocks(
            blocks, query_stats["rows"] // block_queries + 1, buckets, bucket_ids
        )
        pairs = pairs.filter("vectors[0].length >= queries[0].needed")
        return map_batches(
            pairs, search, "query_id bigint, vec_id bigint, score bigint"
        )

    matches = materialize_and_cleanup(
        search_buckets(queries.withColumn("floor", lit(_NO_THRESHOLD)), range(1))
    )
    if vector_stats["rows"] > bucket_rows:
        thresholds = matches.groupBy(col("query_id").alias("id")).agg(
            F.min("score").alias("floor")
        )
        remaining_ids = range(1, math.ceil(vector_stats["rows"] / bucket_rows))
        matches = matches.union(
            search_buckets(queries.join(thresholds, "id"), remaining_ids)
        )
    top_k = top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    message = format_string(
        "The product of %d and %d overflows 64 bits.", "query_id", "vec_id"
    )
    score = when(F.abs("score") < _INT64_MAX, col("score")).otherwise(
        raise_error(message)
    )
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))
