"""Exact k-nearest-neighbour search without an all-pairs comparison.

Each vector is routed only to the cells that can contain one of its neighbours, an index finds the
best candidates in each cell, and the results are merged. Skewed cells are split on both the query
and member sides. Among duplicate vectors, only those that can win a tie are searched, and the rest
reuse a neighbour list. Task size therefore does not grow with the data, and the result stays exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    rint,
    size,
    xxhash64,
)

from tiescape.operators.cells import (
    CANDIDATE_SCHEMA,
    KnnSearch,
    find_knn_candidates,
    select_pivots,
    sample_pivot_candidates,
)
from tiescape.operators.metrics import Metric, get_metric, prepare_for_metrics
from tiescape.operators.ordering import top_n_per_group
from tiescape.operators.shortlists import Shortlists
from tiescape.runtime import (
    MAX_BROADCAST_ROWS,
    with_lookup_join_hint,
    create_empty_df,
    materialize,
    measure,
)

ROWS_PER_BLOCK = 20_000
LOWEST_ID_SAMPLE_SIZE = 256
NEIGHBOUR_SCHEMA = "node bigint, nbr_rank int, nbr bigint, dist double"


class VectorStore(NamedTuple):
    """Preprocessed vectors, materialised for reuse across searches for ``k`` neighbours.

    Among duplicate vectors, only the k + 1 lowest node IDs can be neighbours, and ``points`` keeps
    those. Each remaining duplicate (``further``) reuses the neighbour list of the last one kept,
    since both are preceded by the same k duplicates.
    """

    k: int
    points: DataFrame
    n_members: int = 0
    sample: np.ndarray | None = None
    further: DataFrame | None = None
    n_further: int = 0


def brute_force_knn(
    queries: pa.Table, members: pa.Table, metric: Metric, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours by scanning a small table of ``members``."""
    shortlists = Shortlists(queries, members, metric, k)
    shortlists.compare_all(np.arange(len(queries)), np.arange(len(members)))
    return shortlists.table()


def _add_opposite_pairs(candidates: DataFrame, points: DataFrame) -> DataFrame:
    """Add pairs of opposite vectors, whose distance is 0 because its denominator is zero."""
    negate_expr = "transform(vector, value -> 0 - value) AS vector"
    negated = points.filter("answers").selectExpr("node AS nbr", negate_expr)
    opposites = points.filter("asks").join(negated, "vector")
    return candidates.union(
        opposites.filter("node != nbr").selectExpr("node", "nbr", "0D")
    ).distinct()


def _find_zero_distance_lists(
    earliest: pa.Table, search: KnnSearch, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        search.compared.add(len(batch) * len(earliest))
        candidates = brute_force_knn(pa.table(batch), earliest, search.metric, search.k)
        nodes = candidates["node"].to_numpy()
        query_ids, zero_counts = np.unique(
            nodes[candidates["dist"].to_numpy() == 0], return_counts=True
        )
        yield from candidates.filter(
            np.isin(nodes, query_ids[zero_counts == search.k])
        ).to_batches()


def _resolve_from_lowest_ids(points: DataFrame, search: KnnSearch) -> DataFrame:
    """Return the neighbour lists that the lowest node IDs fill at distance 0, which are final.

    This resolves most queries for metrics with ``subsets_coincide``, where no cell can be pruned.
    """
    lowest_id_members = (
        points.filter("answers")
        .orderBy("node")
        .limit(LOWEST_ID_SAMPLE_SIZE + search.k)
        .toArrow()
    )
    resolve_batches = partial(_find_zero_distance_lists, lowest_id_members, search)
    return materialize(
        points.filter("asks").mapInArrow(resolve_batches, CANDIDATE_SCHEMA)
    )


def _expand_duplicates(neighbours: DataFrame, store: VectorStore) -> DataFrame:
    """Copy neighbour lists to the duplicates that were excluded from the search.

    Many duplicates use an inner join, which Spark can split on a skewed key. Few duplicates use a
    single-pass broadcast join, which avoids materialising the lists.
    """
    if store.n_further > MAX_BROADCAST_ROWS:
        neighbours = materialize(neighbours)
        copied = store.further.join(
            neighbours.withColumnRenamed("node", "last"), "last"
        )
        return neighbours.union(
            copied.withColumnRenamed("copy", "node").select(*neighbours.columns)
        )
    # Emit each row twice: with a null ``last`` for its own node, and keyed to match its duplicates.
    exploded = neighbours.withColumn("last", explode(array(lit(None), "node")))
    joined = exploded.join(broadcast(store.further), "last", "left")
    filtered = joined.filter("last IS NULL OR copy IS NOT NULL")
    return filtered.withColumn("node", coalesce("copy", "node")).select(
        *neighbours.columns
    )


def _build_vector_store(all_points: DataFrame, k: int) -> VectorStore:
    """Build a store from rows flagged as queries (``asks``) or searchable members (``answers``)."""
    if k < 1:
        raise ValueError(f"At least one neighbour is needed, got {k}.")
    # Put a hash first in the sort key so that the sort rarely has to compare full vectors.
    hashed = all_points.withColumn("hash", xxhash64("vector"))
    is_last_copy = col("asks") & (col("copy") > k)
    first_copies, stats = measure(
        top_n_per_group(
            hashed, ["hash", "vector", "asks"], ["node"], k + 1, "copy"
        ).drop("hash"),
        dimensions=F.max(size("vector")),
        members=count_if("answers"),
        crowds=count_if(is_last_copy),
    )
    points = first_copies.drop("copy")
    n_members = stats["members"]
    if not n_members:
        return VectorStore(k, points)
    sample = sample_pivot_candidates(
        points.filter("answers"), n_members, stats["dimensions"], k
    )
    if not stats["crowds"]:
        return VectorStore(k, points, n_members, sample)
    last_copies = with_lookup_join_hint(
        first_copies.filter(is_last_copy), stats["crowds"] * stats["dimensions"]
    )
    duplicates = all_points.filter("asks").join(
        last_copies.selectExpr("vector", "node AS last"), "vector"
    )
    excluded, excluded_stats = measure(
        duplicates.filter("node > last").selectExpr("node AS copy", "last")
    )
    return VectorStore(k, points, n_members, sample, excluded, excluded_stats["rows"])


def build_vector_stores(
    vectors: DataFrame, k: int, metrics: Sequence[str]
) -> dict[str, VectorStore]:
    """Build a store of (node, vector) rows per metric, shared where preprocessing is identical."""
    metrics_by_name = {name: get_metric(name) for name in metrics}
    prepared = prepare_for_metrics(
        vectors.select("node", "vector"), metrics_by_name.values()
    )
    columns = "node", "vector", "true AS asks", "true AS answers"
    stores = {
        prepare: _build_vector_store(df.selectExpr(*columns), k)
        for prepare, df in prepared.items()
    }
    return {name: stores[metric.prepare] for name, metric in metrics_by_name.items()}


def _run_knn_search(
    store: VectorStore, search: KnnSearch, block_rows: int
) -> DataFrame:
    (metric, k, decimals, _), spark = search, store.points.sparkSession
    if k != store.k:
        raise ValueError(f"The stock serves {store.k} neighbours, not {k}.")
    if not store.n_members:
        return create_empty_df(spark, NEIGHBOUR_SCHEMA)
    points = store.points
    candidates = create_empty_df(spark, CANDIDATE_SCHEMA)
    pivots = select_pivots(store.sample, store.n_members, search)
    if metric.subsets_coincide:
        candidates = _resolve_from_lowest_ids(points, search)
        points = points.join(candidates.groupBy("node").count(), "node", "left")
        points = points.selectExpr(
            "node", "vector", "asks AND count IS NULL AS asks", "answers"
        )

    candidates = candidates.union(
        find_knn_candidates(points, pivots, search, block_rows)
    )
    if metric.opposites_coincide:
        candidates = _add_opposite_pairs(candidates, points)
    output_dist = metric.report(col("dist"))
    sort_key = output_dist if decimals is None else rint(col("dist") * 10.0**decimals)
    ranked = top_n_per_group(candidates, ["node"], [sort_key, "nbr"], k, "nbr_rank")
    neighbours = ranked.select("node", "nbr_rank", "nbr", output_dist.alias("dist"))
    return _expand_duplicates(neighbours, store) if store.n_further else neighbours


def nearest_neighbours(
    vectors: DataFrame | VectorStore,
    k: int,
    metric: str = "euclidean",
    decimals: int | None = None,
    block_rows: int = ROWS_PER_BLOCK,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return (node, nbr_rank, nbr, dist) for the exact ``k`` nearest neighbours of each
    (node, vector) row, excluding itself.

    Vectors must be finite and have the same dimension. Ties go to the smaller ``nbr``. With
    ``decimals``, distances equal to that many places are tied, which suits vectors with few distinct
    values. Once the result is computed, ``compared`` holds the number of distance evaluations.

    To search one table with several metrics, pass each metric's store from ``build_vector_stores``.
    """
    store = (
        vectors
        if isinstance(vectors, VectorStore)
        else build_vector_stores(vectors, k, [metric])[metric]
    )
    compared = compared or store.points.sparkSession.sparkContext.accumulator(0)
    return _run_knn_search(
        store, KnnSearch(get_metric(metric), k, decimals, compared), block_rows
    )


def knn_join(queries: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest ``members`` by Euclidean distance.

    The output is as for ``nearest_neighbours``. The two tables must have disjoint node IDs.
    """
    points = queries.selectExpr("node", "vector", "true AS asks", "false AS answers")
    points = points.union(members.selectExpr("node", "vector", "false", "true"))
    compared = points.sparkSession.sparkContext.accumulator(0)
    search = KnnSearch(get_metric("euclidean"), k, None, compared)
    return _run_knn_search(_build_vector_store(points, k), search, ROWS_PER_BLOCK)
