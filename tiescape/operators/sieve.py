"""Euclidean prefilter for queries that probe many partitions, where nearly all pairs are pruned.

Query vectors are cast to float32 once. Their products with each partition are then computed in
tiles that fit in the CPU cache, and only the few pairs that pass are materialized. As in
``screens``, a pair within its bound always passes.
"""

from collections.abc import Iterator

import numpy as np

from tiescape.operators.batches import sparse_flatnonzero
from tiescape.operators.screens import HUGE, FLOAT32_TOLERANCE, TINY

TILE_ROWS, TILE_COLUMNS = 256, 128
ROWS_PER_BATCH = 4096
_CACHE_LINE_BYTES = 64


def _allocate_aligned(size: int, dtype: type) -> np.ndarray:
    raw = np.empty(size * np.dtype(dtype).itemsize + _CACHE_LINE_BYTES, np.uint8)
    return raw[-raw.ctypes.data % _CACHE_LINE_BYTES :][
        : len(raw) - _CACHE_LINE_BYTES
    ].view(dtype)


class CandidatePrefilter:
    """Prefilter for ``rows`` of ``vectors``, allowing each ``max_candidates`` per partition."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray, max_candidates: int):
        sample = vectors[rows[:: len(rows) // 64 + 1]]
        n_dims = vectors.shape[1]
        self._origin = np.median(sample, axis=0)
        self._most = max_candidates
        self._error = FLOAT32_TOLERANCE * (n_dims + 4)
        self.compared = 0
        self._terms = np.ones((len(vectors), n_dims + 2), np.float32)
        self._lengths = np.full(len(vectors), np.inf)
        self._terms[rows, :n_dims], self._lengths[rows] = self._narrowed(vectors[rows])
        self._tile = _allocate_aligned(TILE_ROWS * TILE_COLUMNS, np.float32)
        self._passed = _allocate_aligned(ROWS_PER_BATCH * TILE_COLUMNS, bool)

    def _narrowed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = vectors - self._origin
        sq_norms = np.einsum("ij,ij->i", centred, centred) * (1 - self._error)
        return centred.clip(-HUGE, HUGE, out=centred), sq_norms

    def _within(
        self, queries: np.ndarray, target_tile: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_targets = target_tile.shape[1]
        output_tile = self._tile[: TILE_ROWS * n_targets].reshape(-1, n_targets)
        mask = self._passed[: len(queries) * n_targets].reshape(-1, n_targets)
        for start in range(0, len(queries), TILE_ROWS):
            query_tile = queries[start : start + TILE_ROWS]
            excess = np.matmul(
                query_tile, target_tile, out=output_tile[: len(query_tile)]
            )
            np.less_equal(excess, TINY, out=mask[start : start + TILE_ROWS])
        self.compared += mask.size
        return np.divmod(sparse_flatnonzero(mask), n_targets)

    def pairs(
        self,
        rows: np.ndarray,
        bounds: np.ndarray,
        targets: np.ndarray,
        row_offsets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of the rows and target indices of pairs that may lie within the row's
        bound, along with the rows skipped because their bounds are too loose.

        Each target may skip the ``rows`` before its entry in ``row_offsets``, which must be
        non-decreasing.
        """
        centred, sq_norms = self._narrowed(targets)
        if not sq_norms.max() < HUGE:
            yield rows[:0], rows[:0], rows
            return
        target_terms = np.vstack([-2 * centred.T, np.ones(len(targets)), sq_norms])
        target_tiles = {}
        for col_start in range(0, len(targets), TILE_COLUMNS):
            tile_terms = target_terms[:, col_start : col_start + TILE_COLUMNS]
            target_tiles[col_start] = _allocate_aligned(
                tile_terms.size, np.float32
            ).reshape(tile_terms.shape)
            target_tiles[col_start][:] = tile_terms
        sq_bounds = np.square(bounds) * (1 + self._error)
        fits_float32 = (self._lengths[rows] < HUGE) & (sq_bounds < HUGE)
        bias = np.where(fits_float32, self._lengths[rows], 1) - np.where(
            fits_float32, sq_bounds, 0
        )
        for start in range(0, len(rows), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            queries = self._terms.take(rows[batch], axis=0)
            is_loose = ~fits_float32[batch]
            queries[is_loose] = 0
            queries[:, -2], counts = bias[batch], np.zeros(len(queries), int)
            candidates = [(rows[:0], rows[:0])]
            for col_start, target_tile in target_tiles.items():
                if (first_row := max(row_offsets[col_start] - start, 0)) >= len(
                    queries
                ):
                    break
                row, column = self._within(queries[first_row:], target_tile)
                candidates.append((row + first_row, column + col_start))
                counts[first_row:] += np.bincount(
                    row, minlength=len(queries) - first_row
                )
                if counts.max() > self._most:
                    is_loose |= counts > self._most
                    queries[is_loose], queries[is_loose, -2], counts[is_loose] = 0, 1, 0
            row, column = map(np.concatenate, zip(*candidates))
            yield rows[batch][row[~is_loose[row]]], column[~is_loose[row]], rows[batch][
                is_loose
            ]
