"""Voronoi partitioning and pruning for k-nearest-neighbour search.

A bounded number of *pivots* partitions the space into cells (Lu, Shen, Chen and Ooi, 2012), and
large cells are split into *parts* of bounded size. Each query first searches its own part to get an
upper bound on the distance to its k-th neighbour. The triangle inequality then prunes every cell
beyond that bound. Within a part, an index prunes most members as well.

Nearby parts are grouped into a *region*, which fits in one task. Each region is searched internally
and materialized once. A task then reads two materialized regions and runs the queries of one
against the parts of the other, so vectors are not replicated on disk for each cell they probe. A
cross-region pair is screened only from the endpoint with the larger bound, and is emitted as a
candidate for both endpoints.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, when

from tiescape.functions.draws import bucket, uniform
from tiescape.operators.ball_tree import (
    compute_ball_centres,
    compute_centre,
    ball_tree_order,
    search_ball_tree,
)
from tiescape.operators.batches import (
    lengths_to_offsets,
    serialize_table,
    concat_ranges,
    iter_row_slices,
    find_run_starts,
    argsmallest_per_row,
    to_matrix,
    unpacked,
)
from tiescape.operators.metrics import (
    ROUNDING_TOLERANCE,
    Metric,
    DistanceBounds,
    bisector_lower_bound,
)
from tiescape.operators.multi_index import search_multi_index
from tiescape.operators.shortlists import CANDIDATES_PER_NEIGHBOUR, Shortlists
from tiescape.operators.sieve import CandidatePrefilter
from tiescape.runtime import block_count, materialize

MIN_CELLS = 8
MAX_CELLS = 200_000
MAX_PIVOT_VALUES = 4_000_000
MIN_CELL_ROWS = 160
SAMPLES_PER_CELL = 64
# Number of Lloyd iterations that recentre the pivots on the sample, and the work budget for them.
RECENTRINGS = 5
MAX_RECENTRING_WORK = 2_000_000_000
# Per-region limits on rows, total vector values and total shortlist entries.
REGION_ROWS = 200_000
REGION_VALUES = 2_000_000
REGION_ENTRIES = 1_500_000
MIN_REGION_ROWS = 2000
# In smaller tables, too few queries probe each part for screening to be worthwhile.
MIN_SCREENED_ROWS = 8000
# If more than this fraction of two regions' pairs survives pruning by part, group the members into
# bands of similar bounds instead.
MOST_IN_REACH, MIN_BANDS = 0.9, 16

CANDIDATE_SCHEMA = "node bigint, nbr bigint, dist double"
_REGION_RESULT_SCHEMA = (
    f"{CANDIDATE_SCHEMA}, region int, reaches array<int>, content binary"
)


class KnnSearch(NamedTuple):
    """Parameters of a k-NN search. ``compared`` counts distance computations across all tasks."""

    metric: Metric
    k: int
    decimals: int | None
    compared: Accumulator

    @property
    def guide(self) -> Metric:
        return self.metric.guide or self.metric

    def visit(
        self, shortlists: Shortlists, rows: np.ndarray, columns: np.ndarray, bulk: bool
    ) -> None:
        """Search one part with the index suited to the metric, screening first in ``bulk`` mode."""
        if bulk and self.metric.screen:
            rows = shortlists.sift(rows, columns)
        if not len(rows):
            return
        if (
            bulk and self.metric.is_euclidean
        ):  # Matrix multiplication is faster than a tree search.
            shortlists.compare_all(rows, columns)
        else:
            search_fn = (
                search_multi_index if self.metric.counts_unequal else search_ball_tree
            )
            shortlists.search(rows, columns, search_fn)


def _choose_cell_count(rows: int, dimensions: int, k: int) -> int:
    """Return roughly ``sqrt(rows)``, which balances cell lookup cost against cell search cost."""
    cell_rows = max(MIN_CELL_ROWS, 8 * k, math.isqrt(rows))
    return max(
        MIN_CELLS, min(rows // cell_rows, MAX_CELLS, MAX_PIVOT_VALUES // dimensions)
    )


def sample_pivot_candidates(
    members: DataFrame, rows: int, dimensions: int, k: int
) -> np.ndarray:
    """Sample the vectors from which pivots are selected. The sample is independent of the metric.

    The limits cap the sample and broadcast sizes. They never affect which neighbours are found.
    """
    n_cells = _choose_cell_count(rows, dimensions, k)
    sample_size = max(
        n_cells, min(SAMPLES_PER_CELL * n_cells, MAX_PIVOT_VALUES // dimensions)
    )
    random_key = uniform("pivot", "node")
    sample = (
        members.filter(random_key < (2 * sample_size + 64) / rows)
        .orderBy(random_key)
        .limit(sample_size)
    )
    return to_matrix(sample.toArrow()["vector"])


def select_pivots(sample: np.ndarray, rows: int, search: KnnSearch) -> np.ndarray:
    """Select pivots for a table of ``rows`` rows from the output of ``sample_pivot_candidates``.

    Pivots are initialized to the centres of similarly sized balls in the sample, so few cell
    boundaries cut through a cluster.
    """
    n_cells = _choose_cell_count(rows, sample.shape[1], search.k)
    pivots = compute_ball_centres(search.guide, sample, n_cells)
    for _ in range(min(RECENTRINGS, MAX_RECENTRING_WORK // (sample.size * n_cells))):
        search.compared.add(len(sample) * len(pivots))
        cell, _ = _find_nearest_pivots(sample, pivots, search.guide)
        pivots = np.array(
            [
                compute_centre(search.guide, sample[cell == cell_id])
                for cell_id in np.unique(cell)
            ]
        )
    return np.unique(pivots, axis=0)


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, guide: Metric
) -> tuple:
    """Return the index of each vector's nearest pivot and the distance to it."""
    dist_bounds = DistanceBounds(guide, pivots)
    cell = np.empty(len(vectors), np.int32)
    offset = np.empty(len(vectors))
    for row_slice in iter_row_slices(len(vectors), len(pivots)):
        chunk = vectors[row_slice]
        row, column = np.nonzero(dist_bounds.may_be_nearest(chunk))
        exact_dists = guide.between(chunk[row], pivots[column])
        nearest = argsmallest_per_row(row, exact_dists, column, 1)
        cell[row_slice], offset[row_slice] = column[nearest], exact_dists[nearest]
    return cell, offset


def _place(pivots: np.ndarray, search: KnnSearch, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        search.compared.add(len(batch) * len(pivots))
        cell, offset = _find_nearest_pivots(
            to_matrix(batch["vector"]), pivots, search.guide
        )
        yield batch.append_column("cell", pa.array(cell)).append_column(
            "offset", pa.array(offset)
        )


def _runs(values: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each run of consecutive equal ``values``."""
    return np.split(np.arange(len(values)), find_run_starts(values))[1:]


class _CellIndex(NamedTuple):
    """The pivot and covering radius of each cell, and the cell and region of each part."""

    pivots: np.ndarray
    radii: np.ndarray
    cells: np.ndarray
    regions: np.ndarray
    n_rows: int
    bulk: bool

    def _around(
        self, queries: pa.Table, shortlists: Shortlists, cells: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each cell's query rows, which ``cells`` they may reach, and the pivot distances."""
        guide = shortlists.metric.guide or shortlists.metric
        query_cells = queries["cell"].to_numpy()
        pivots = self.pivots[cells]
        extents = queries["offset"].to_numpy() + shortlists.metric.to_guide(
            shortlists.bounds
        )
        for rows in _runs(query_cells):
            pivot_dists = guide.between(self.pivots[query_cells[rows[0]]], pivots)
            nearby = pivot_dists * (1 - ROUNDING_TOLERANCE) <= 2 * extents[
                rows
            ].max() * (1 + ROUNDING_TOLERANCE)
            if len(nearby := np.flatnonzero(nearby & (self.radii[cells] >= 0))):
                yield rows, nearby, pivot_dists[nearby]

    def regions_in_reach(self, queries: pa.Table, shortlists: Shortlists) -> list[int]:
        region_ids = [
            self.regions[nearby]
            for _, nearby, _ in self._around(queries, shortlists, self.cells)
        ]
        return np.unique(np.concatenate(region_ids)).tolist() if region_ids else []

    def in_reach(
        self, queries: pa.Table, shortlists: Shortlists, parts: np.ndarray
    ) -> np.ndarray:
        """Return a (parts, queries) mask of which parts are within each query's distance bound."""
        guide = shortlists.metric.guide or shortlists.metric
        cells = self.cells[parts]
        search_radii = shortlists.metric.to_guide(shortlists.bounds)
        offsets = queries["offset"].to_numpy()
        probe_mask = np.zeros((len(parts), len(queries)), bool)
        for rows, nearby, pivot_dists in self._around(queries, shortlists, cells):
            dist_bounds = DistanceBounds(guide, self.pivots[cells[nearby]])
            radii = self.radii[cells[nearby]]
            shortlists.compared += len(rows) * len(nearby)
            for row_slice in iter_row_slices(len(rows), len(nearby)):
                query_slice = slice(rows[row_slice][0], rows[row_slice][-1] + 1)
                min_dists = np.sqrt(
                    np.maximum(dist_bounds.at_least(shortlists.vectors[query_slice]), 0)
                )
                # A cell's members lie beyond the two pivots' bisector and within the cell's radius.
                lower_bounds = np.maximum(
                    bisector_lower_bound(
                        guide, min_dists, offsets[query_slice, None], pivot_dists
                    ),
                    min_dists - radii,
                )
                probe_mask[nearby, query_slice] = (
                    lower_bounds.T <= search_radii[query_slice]
                )
        return probe_mask


def _build_prefilter(
    shortlists: Shortlists, probe_mask: np.ndarray
) -> CandidatePrefilter | None:
    rows = np.flatnonzero(probe_mask.any(axis=0))
    return (
        CandidatePrefilter(
            shortlists.vectors, rows, CANDIDATES_PER_NEIGHBOUR * shortlists.k
        )
        if len(rows)
        else None
    )


def _search_other_parts(
    atlas: _CellIndex,
    search: KnnSearch,
    shortlists: Shortlists,
    queries: pa.Table,
    members: pa.Table,
) -> None:
    """Search the parts of ``members`` within each query's bound, excluding the query's own part."""
    query_parts = queries["part"].to_numpy()
    parts = members["part"].to_numpy()
    probe_mask = atlas.in_reach(queries, shortlists, parts[find_run_starts(parts)])
    prefilter = (
        _build_prefilter(shortlists, probe_mask)
        if atlas.bulk and search.metric.is_euclidean
        else None
    )
    for columns, query_mask in zip(_runs(parts), probe_mask):
        rows = np.flatnonzero(query_mask & (query_parts != parts[columns[0]]))
        if not prefilter:
            search.visit(shortlists, rows, columns, atlas.bulk)
        elif len(rows):
            candidates = prefilter.pairs(
                rows, shortlists.bounds[rows], shortlists.targets[columns], 0 * columns
            )
            for row, column_idx, fallback_rows in candidates:
                shortlists.compare(row, columns[column_idx])
                if len(fallback_rows):
                    search.visit(shortlists, fallback_rows, columns, True)
    search.compared.add(prefilter.compared if prefilter else 0)


def _plan_probes(
    probe_mask: np.ndarray, parts: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple]:
    """Yield groups of members sorted by ``bounds``, each with a mask of the queries that probe it.

    Members are grouped by part, unless nearly every query reaches every part. In that case they are
    grouped into bands of similar bounds. Only queries with larger bounds need to probe a band,
    which is half of them on average.
    """
    runs = _runs(parts)
    run_ids = np.unique(parts, return_inverse=True)[1]
    if probe_mask.mean(axis=1)[run_ids].mean() <= MOST_IN_REACH:
        return (
            (run[np.argsort(bounds[run])], query_mask)
            for run, query_mask in zip(runs, probe_mask)
        )
    bands = np.array_split(
        np.argsort(bounds), max(len(runs), min(MIN_BANDS, len(bounds)))
    )
    return ((band, probe_mask[np.unique(run_ids[band])].any(axis=0)) for band in bands)


def _search_region_pair(
    atlas: _CellIndex, search: KnnSearch, left: pa.Table, right: pa.Table
) -> Iterator[pa.Table]:
    """Yield candidates in both directions for pairs whose ``left`` endpoint has the larger bound.

    Every relevant pair lies within the larger of its two bounds. The call with the regions swapped
    finds the remaining pairs.
    """
    forward = Shortlists(left, right, search.metric, search.k, search.decimals)
    left_bounds, right_bounds, parts = (
        c.to_numpy() for c in (left["bound"], right["bound"], right["part"])
    )
    probe_mask = atlas.in_reach(left, forward, parts[find_run_starts(parts)])
    if not probe_mask.any():
        search.compared.add(forward.compared)
        return
    prefilter = (
        _build_prefilter(forward, probe_mask) if search.metric.is_euclidean else None
    )
    reverse = forward.turned_round(right_bounds)
    bound_order = np.argsort(left_bounds)
    for columns, query_mask in _plan_probes(probe_mask, parts, right_bounds):
        rows = bound_order[query_mask[bound_order]]
        starts = np.searchsorted(left_bounds[rows], right_bounds[columns])
        if not len(rows := rows[starts[0] :]):
            continue
        filter_args = rows, left_bounds[rows], forward.targets[columns]
        candidates = (
            prefilter.pairs(*filter_args, starts - starts[0])
            if prefilter
            else forward.passing(*filter_args)
        )
        for row, column_idx, fallback_rows in candidates:
            column = columns[column_idx]
            forward.compare(row, column)
            reverse.compare(column, row)
            if len(fallback_rows):
                search.visit(forward, fallback_rows, columns, prefilter is not None)
                search.visit(reverse, columns, fallback_rows, True)
    search.compared.add(
        forward.compared + reverse.compared + (prefilter.compared if prefilter else 0)
    )
    is_larger = np.greater_equal if left["part"][0].as_py() < parts[0] else np.greater
    yield forward.table(
        lambda row, column: is_larger(left_bounds[row], right_bounds[column])
    )
    yield reverse.table(
        lambda column, row: is_larger(left_bounds[row], right_bounds[column])
    )


def _search_region(atlas: _CellIndex, search: KnnSearch, rows: pa.Table) -> pa.Table:
    """Return the candidates within a region, followed by one row describing the region.

    That row's ``content`` holds the region's serialized rows along with their distance bounds.
    """
    rows = rows.sort_by("part")
    queries = rows.filter(rows["asks"])
    members = rows.filter(rows["answers"])
    shortlists = Shortlists(queries, members, search.metric, search.k, search.decimals)
    query_parts = queries["part"].to_numpy()
    parts = members["part"].to_numpy()
    for columns in _runs(parts):
        search.visit(
            shortlists,
            np.flatnonzero(query_parts == parts[columns[0]]),
            columns,
            atlas.bulk,
        )
    shortlists.rank()
    _search_other_parts(atlas, search, shortlists, queries, members)
    candidates = shortlists.table()
    bounds = np.zeros(len(rows))
    search.compared.add(shortlists.compared)
    bounds[rows["asks"].to_numpy()] = shortlists.bounds
    region_row = {
        "region": rows["region"][:1],
        "reaches": pa.array(
            [atlas.regions_in_reach(queries, shortlists)], pa.list_(pa.int32())
        ),
        "content": [
            serialize_table(
                rows.drop_columns("region").append_column("bound", pa.array(bounds))
            )
        ],
    }
    return pa.concat_tables(
        [candidates, pa.table(region_row)], promote_options="default"
    )


def _search_across_regions(
    atlas: _CellIndex, search: KnnSearch, batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(*batch.columns):
            left, right = map(unpacked, pair)
            role_masks = (
                side[role].to_numpy()
                for side in (left, right)
                for role in ("asks", "answers")
            )
            if atlas.bulk and search.metric.screen and all(map(np.all, role_masks)):
                for candidates in _search_region_pair(atlas, search, left, right):
                    yield from candidates.to_batches()
                continue
            queries = left.filter(left["asks"])
            members = right.filter(right["answers"])
            shortlists = Shortlists(
                queries, members, search.metric, search.k, search.decimals
            )
            _search_other_parts(atlas, search, shortlists, queries, members)
            search.compared.add(shortlists.compared)
            yield from shortlists.table().to_batches()


def _build_cell_index(
    assigned: DataFrame,
    pivots: np.ndarray,
    search: KnnSearch,
    part_rows: int,
    region_rows: int,
) -> _CellIndex:
    """Order cells by proximity, split them into parts, and group those into balanced regions."""
    radius = F.max(when(col("answers"), col("offset")).otherwise(-1))
    summary = (
        assigned.groupBy("cell").agg(radius, count("*")).toArrow()
    )  # At most MAX_CELLS rows.
    cell, radius, rows = map(np.asarray, summary.sort_by("cell").columns)
    radii = np.full(len(pivots), -1.0)
    total_rows = int(rows.sum())
    radii[cell] = radius * (1 + ROUNDING_TOLERANCE)
    order = ball_tree_order(search.guide, pivots[cell])
    n_parts = -(-rows[order] // part_rows)
    max_useful_regions = total_rows // min(MIN_REGION_ROWS, part_rows)
    n_regions = block_count(
        assigned.sparkSession, total_rows, region_rows, max_useful_regions
    )
    part_offsets = lengths_to_offsets(np.repeat(-(-rows[order] // n_parts), n_parts))
    regions = (part_offsets[:-1] * n_regions // part_offsets[-1]).astype(np.int32)
    bulk = total_rows > min(part_rows, MIN_SCREENED_ROWS)
    return _CellIndex(
        pivots, radii, np.repeat(cell[order], n_parts), regions, total_rows, bulk
    )


def assign_regions(
    points: DataFrame,
    pivots: np.ndarray,
    search: KnnSearch,
    part_rows: int,
    region_rows: int,
) -> tuple[DataFrame, _CellIndex]:
    """Add ``cell``, ``offset``, ``part`` and ``region`` columns to (node, vector, answers) rows.

    ``offset`` is the distance to the cell's pivot. ``part_rows`` and ``region_rows`` are
    approximate upper limits on the size of a part and a region.
    """
    schema = f"{points.schema.toDDL()}, cell int, offset double"
    assigned = materialize(points.mapInArrow(partial(_place, pivots, search), schema))
    atlas = _build_cell_index(
        assigned, pivots, search, min(part_rows, region_rows), region_rows
    )
    cell_starts = find_run_starts(atlas.cells)
    cells = {
        "cell": atlas.cells[cell_starts],
        "n_parts": np.diff(cell_starts, append=len(atlas.cells)),
    }
    parts = {
        "cell": atlas.cells,
        "share": concat_ranges(0 * cell_starts, cells["n_parts"]),
        "part": np.arange(len(atlas.cells), dtype=np.int32),
        "region": atlas.regions,
    }
    cells, parts = (
        points.sparkSession.createDataFrame(pa.table(data)) for data in (cells, parts)
    )
    salted = assigned.join(broadcast(cells), "cell")
    salted = salted.withColumn("share", bucket(col("n_parts"), "node"))
    return (
        salted.join(broadcast(parts), ["cell", "share"]).drop("n_parts", "share"),
        atlas,
    )


def find_knn_candidates(
    points: DataFrame, pivots: np.ndarray, search: KnnSearch, part_rows: int
) -> DataFrame:
    """Return ``CANDIDATE_SCHEMA`` rows that include the nearest neighbours of each query.

    ``points`` holds (node, vector, asks, answers) rows, where ``asks`` marks the queries and
    ``answers`` marks the eligible neighbours.
    """
    region_rows = max(
        1,
        min(REGION_ROWS, REGION_VALUES // pivots.shape[1], REGION_ENTRIES // search.k),
    )
    assigned, atlas = assign_regions(points, pivots, search, part_rows, region_rows)
    by_region = assigned.repartitionById(int(atlas.regions[-1]) + 1, "region").groupBy(
        "region"
    )
    region_results = materialize(
        by_region.applyInArrow(
            lambda table: _search_region(atlas, search, table), _REGION_RESULT_SCHEMA
        )
    )

    regions = region_results.filter("region IS NOT NULL")
    other_regions = regions.selectExpr("region AS other", "content AS members")
    other_regions = other_regions.coalesce(math.ceil(2 * atlas.n_rows / region_rows))
    join_condition = expr("region != other AND array_contains(reaches, other)")
    region_pairs = regions.join(
        other_regions.hint("shuffle_replicate_nl"), join_condition
    ).select("content", "members")
    cross_region_candidates = region_pairs.mapInArrow(
        partial(_search_across_regions, atlas, search), CANDIDATE_SCHEMA
    )
    return (
        region_results.filter("region IS NULL")
        .select("node", "nbr", "dist")
        .union(cross_region_candidates)
    )
