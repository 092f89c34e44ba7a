"""Track each query's k nearest neighbours so far while an index searches one block.

The index selects candidate pairs. This module computes their distances, ranks and counts them, and
tightens each query's distance bound as its top-k list improves.
"""

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from tiescape.operators.batches import (
    sparse_flatnonzero,
    argnearest_per_row,
    iter_row_slices,
    find_run_starts,
    to_matrix,
)
from tiescape.operators.metrics import ROUNDING_TOLERANCE, Metric, DistanceBounds

PAIRS_PER_SCREEN = 4_000_000
# If the prefilter leaves more candidates than this per requested neighbour, an index is cheaper.
CANDIDATES_PER_NEIGHBOUR = 16

_EMPTY_PAIRS = np.empty(0, int), np.empty(0, int), np.empty(0)


class Shortlists:
    """Top-k neighbour lists, with queries as *rows* and members as *columns*.

    Both tables have a node and a vector column. No member beyond a query's entry in ``bounds`` can
    be among its ``k`` nearest, and queries may supply an initial ``bound`` column. ``compared``
    counts distance computations, including those that an index makes internally.
    """

    def __init__(
        self,
        queries: pa.Table,
        members: pa.Table,
        metric: Metric,
        k: int,
        decimals: int | None = None,
    ):
        self.metric = metric
        self.k = k
        self._decimals = decimals
        self.compared = 0
        self.vectors, self.targets = (
            to_matrix(side["vector"]) if len(side) else np.empty((0, 0))
            for side in (queries, members)
        )
        has_bounds = "bound" in queries.column_names
        self.bounds = np.full(
            len(queries), queries["bound"].to_numpy() if has_bounds else np.inf
        )
        self._asker_ids = queries["node"].to_numpy()
        self._member_ids = members["node"].to_numpy()
        self._held, self._unranked = [_EMPTY_PAIRS], 0

    @property
    def guide(self) -> Metric:
        """The true metric that an index can prune with, wrapped to count distance computations."""
        pruning_metric = self.metric.guide or self.metric

        def compute_and_count(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            distances = pruning_metric.between(a, b)
            self.compared += distances.size
            return distances

        return pruning_metric._replace(between=compute_and_count)

    def compare_all(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Compare each of ``rows`` with all ``columns`` by brute force."""
        self.compared += len(rows) * len(columns)
        estimator = DistanceBounds(self.metric, self.targets[columns])
        for chunk in iter_row_slices(len(rows), len(columns)):
            chunk_rows = rows[chunk]
            vectors = self.vectors[rows[chunk]]
            sq_lower_bounds = estimator.at_least(vectors)
            in_bounds = sq_lower_bounds <= np.square(self.bounds[chunk_rows, None])
            if (is_loose := np.count_nonzero(in_bounds, axis=1) > 2 * self.k).any():
                self._tighten(
                    chunk_rows[is_loose],
                    np.sqrt(estimator.kth(vectors[is_loose], self.k)),
                )
                in_bounds = sq_lower_bounds <= np.square(self.bounds[chunk_rows, None])
            row, column = np.divmod(sparse_flatnonzero(in_bounds), len(columns))
            self._hold(chunk_rows[row], columns[column])

    def passing(
        self, rows: np.ndarray, bounds: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of the rows and target indices of pairs that pass the metric's prefilter,
        along with the rows skipped because their ``bounds`` are too loose."""
        is_finite = np.isfinite(bounds)
        if not is_finite.all():
            yield rows[:0], rows[:0], rows[~is_finite]
        bounded = np.flatnonzero(is_finite)
        batch_size = max(1, PAIRS_PER_SCREEN // len(targets))
        self.compared += len(bounded) * len(targets)
        for batch in (
            np.array_split(bounded, -(-len(bounded) // batch_size))
            if len(bounded)
            else ()
        ):
            batch_rows = rows[batch]
            row, target_idx, is_loose = self._screened(
                batch_rows, bounds[batch], targets
            )
            yield batch_rows[row], target_idx, batch_rows[is_loose]

    def sift(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compare ``rows`` with the ``columns`` that pass the metric's prefilter. Return the rows
        skipped because their bounds are too loose."""
        skipped = [rows[:0]]
        for row, target_idx, loose_rows in self.passing(
            rows, self.bounds[rows], self.targets[columns]
        ):
            skipped.append(loose_rows)
            self._hold(row, columns[target_idx])
        return np.concatenate(skipped)

    def turned_round(self, bounds: np.ndarray) -> "Shortlists":
        """Return empty lists with queries and members swapped, using the given ``bounds``.

        Vectors are not copied.
        """
        swapped = copy.copy(self)
        swapped.vectors, swapped.targets, swapped.bounds = (
            self.targets,
            self.vectors,
            bounds.copy(),
        )
        swapped._asker_ids, swapped._member_ids = self._member_ids, self._asker_ids
        swapped._held, swapped._unranked, swapped.compared = [_EMPTY_PAIRS], 0, 0
        return swapped

    def search(self, rows: np.ndarray, columns: np.ndarray, index: Callable) -> None:
        """Use ``index`` to find the nearest ``columns`` for ``rows``, and merge in the results."""
        subset = copy.copy(self)
        subset.vectors, subset.bounds = self.vectors[rows], self.bounds[rows]
        subset._asker_ids, subset._member_ids = (
            self._asker_ids[rows],
            self._member_ids[columns],
        )
        subset.targets, subset._held, subset._unranked = (
            self.targets[columns],
            [_EMPTY_PAIRS],
            0,
        )
        index(subset)
        row, column, distances = subset.rank()
        self.bounds[rows], self.compared = subset.bounds, subset.compared
        self._held.append((rows[row], columns[column], distances))
        self._unranked += len(row)
        self._rank_if_full()

    def compare(self, row: np.ndarray, column: np.ndarray) -> None:
        """Compare each ``row`` with the corresponding ``column``, element-wise."""
        self.compared += len(row)
        self._hold(row, column)

    def rank(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate the candidate pairs and keep the ``k`` nearest for each query."""
        row, column, distances = map(np.concatenate, zip(*self._held))
        unique_idx = np.argsort(keys := row * len(self.targets) + column)
        unique_idx = unique_idx[find_run_starts(keys[unique_idx])]
        sort_key = (
            distances
            if self._decimals is None
            else np.rint(distances * 10.0**self._decimals)
        )
        top_k = argnearest_per_row(
            row[unique_idx],
            sort_key[unique_idx],
            self._member_ids[column[unique_idx]],
            self.k,
        )
        row = row[unique_idx[top_k]]
        column = column[unique_idx[top_k]]
        distances = distances[unique_idx[top_k]]
        is_kth = np.arange(len(row)) - np.searchsorted(row, row) == self.k - 1
        self._tighten(row[is_kth], distances[is_kth])
        self._held, self._unranked = [(row, column, distances)], 0
        return row, column, distances

    def table(self, predicate: Callable | None = None) -> pa.Table:
        """Return (node, nbr, dist) in rank order per query, filtered by ``predicate(row, column)``."""
        row, column, distances = self.rank()
        columns = [self._asker_ids[row], self._member_ids[column], distances]
        neighbours = pa.table(columns, ["node", "nbr", "dist"])
        return neighbours.filter(predicate(row, column)) if predicate else neighbours

    def _screened(
        self, rows: np.ndarray, bounds: np.ndarray, targets: np.ndarray
    ) -> tuple:
        """Return the indices of pairs that pass the prefilter, and a mask of the *loose* rows.

        Loose rows have too many candidates, so their pairs are excluded. When many pairs pass,
        these rows are detected first to avoid materializing their pairs.
        """
        mask = self.metric.screen(self.vectors.take(rows, axis=0), targets, bounds)
        max_candidates = CANDIDATES_PER_NEIGHBOUR * self.k
        is_loose = np.zeros(len(rows), bool)
        if np.count_nonzero(mask) > max_candidates * len(rows) // 2:
            is_loose = np.count_nonzero(mask, axis=0) > max_candidates
            mask &= ~is_loose
        order = "F" if mask.flags.f_contiguous else "C"
        target_idx, row = np.unravel_index(
            sparse_flatnonzero(mask.ravel(order)), mask.shape, order
        )
        is_loose |= np.bincount(row, minlength=len(rows)) > max_candidates
        return row[~is_loose[row]], target_idx[~is_loose[row]], is_loose

    def _hold(self, row: np.ndarray, column: np.ndarray) -> None:
        not_self_pair = self._asker_ids[row] != self._member_ids[column]
        row = row[not_self_pair]
        column = column[not_self_pair]
        for chunk in iter_row_slices(len(row), self.targets.shape[1]):
            pair_vectors = self.vectors.take(row[chunk], axis=0), self.targets.take(
                column[chunk], axis=0
            )
            distances = self.metric.between(*pair_vectors)
            in_bounds = distances <= self.bounds[row[chunk]]
            self._held.append(
                (row[chunk][in_bounds], column[chunk][in_bounds], distances[in_bounds])
            )
            self._unranked += np.count_nonzero(in_bounds)
        self._rank_if_full()

    def _rank_if_full(self) -> None:
        if self._unranked > self.k * len(self.vectors):
            self.rank()

    def _tighten(self, rows: np.ndarray, kth_distances: np.ndarray) -> None:
        """Tighten bounds, leaving slack for ties after rounding and for floating-point error."""
        slack = 0.0 if self._decimals is None else 2 * 10.0**-self._decimals
        self.bounds[rows] = np.minimum(
            self.bounds[rows], kth_distances * (1 + ROUNDING_TOLERANCE) + slack
        )
