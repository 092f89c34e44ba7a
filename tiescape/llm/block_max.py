"""Exact top-k cosine search over sparse vectors, with a block-max inverted index.

Search cost is dominated by the few longest posting lists. These are split at shared block
boundaries, and each list stores its maximum weight per block. A query first scores its short lists
in full, then adds the block maxima of its long lists to get an upper bound per block. The blocks
with the highest bounds are fully scored first; the rest are pruned unless they can still reach the
k-th best score.

Weights are dictionary-encoded and multiplied by a per-row scale, so a posting takes about four
bytes with no loss of precision.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tiescape.llm.strings import (
    distinct,
    parent_indices_to_offsets,
    offsets_to_parent_indices,
)
from tiescape.operators.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    argsmallest_per_row,
)

BLOCK_ROWS = 128
NUM_LONG_POSTING_LISTS = 256

_DIGITS = 12
_INITIAL_BLOCKS = 4
# Batch sizes: few enough postings to fit in CPU cache, enough queries for an efficient matmul.
_POSTINGS_AT_ONCE, _QUERIES_AT_ONCE = 16_000, 64


class Vectors(NamedTuple):
    """Sparse vectors in CSR format: ``offsets`` delimit each row's ``terms`` and positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def rows(self, start: int, stop: int) -> "Vectors":
        """Return a view of the rows in [``start``, ``stop``)."""
        span = slice(*self.offsets[[start, stop]])
        offsets = self.offsets[start : stop + 1]
        return Vectors(self.terms[span], self.weights[span], offsets - span.start)


def _frequent_term_weights(
    vectors: Vectors, long_list_ids: np.ndarray, n_long: int
) -> np.ndarray:
    """Return a dense matrix of the weights of the terms that have long posting lists."""
    column = long_list_ids[vectors.terms]
    long_entries = np.flatnonzero(column >= 0)
    row = np.searchsorted(vectors.offsets, long_entries, "right") - 1
    matrix = np.zeros((len(vectors.offsets) - 1, n_long), vectors.weights.dtype)
    matrix[row, column[long_entries]] = vectors.weights[long_entries]
    return matrix


def _narrowed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def build_index_arrays(
    vectors: Vectors,
    scales: np.ndarray,
    n_terms: int,
    block_rows: int = BLOCK_ROWS,
    n_long_lists: int = NUM_LONG_POSTING_LISTS,
) -> dict[str, np.ndarray]:
    """Build the inverted index of ``vectors`` as flat arrays. Each row is weighted by its scale."""
    levels = np.append(0, distinct(vectors.weights))
    encoded = vectors._replace(
        weights=_narrowed(np.searchsorted(levels, vectors.weights))
    )
    top_terms = np.argsort(
        -np.bincount(vectors.terms, minlength=n_terms), kind="stable"
    )[:n_long_lists]
    long_list_ids = np.full(n_terms, -1, np.int16)
    long_list_ids[top_terms] = np.arange(len(top_terms))

    # Sort rows by dominant frequent term, then total frequent-term weight, to keep block maxima tight.
    long_codes = _frequent_term_weights(encoded, long_list_ids, len(top_terms))
    row_order = np.lexsort(
        (levels[long_codes].sum(axis=1) * scales, long_codes.argmax(axis=1))
    )
    padding = 0, block_rows - len(row_order) % block_rows

    short_entries = np.flatnonzero(long_list_ids[vectors.terms] < 0)
    short_entries = short_entries[
        np.argsort(vectors.terms[short_entries], kind="stable")
    ]
    return {
        "block_shape": np.array([block_rows, len(top_terms)]),
        "levels": levels,
        "long_number": long_list_ids,
        "row_at": row_order,
        "scales": np.pad(scales[row_order], padding),
        "cuts": np.pad(long_codes[row_order], (padding, (0, 0))).ravel(),
        "starts": _narrowed(
            parent_indices_to_offsets(vectors.terms[short_entries], n_terms)
        ),
        "places": np.repeat(_narrowed(np.argsort(row_order)), np.diff(vectors.offsets))[
            short_entries
        ],
        "codes": encoded.weights[short_entries],
    }


class BlockMaxIndex:
    """Top-k search over the output of ``build_index_arrays``, which may be memory-mapped."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._levels, self._codes, self._places = (
            arrays[n] for n in ("levels", "codes", "places")
        )
        self._starts = arrays["starts"]
        self._long_number = arrays["long_number"]
        self._row_at, (block_rows, n_long) = arrays["row_at"], arrays["block_shape"]
        self._scales = arrays["scales"].reshape(-1, block_rows)
        self._cuts = self._levels[arrays["cuts"].reshape(-1, block_rows, n_long)]
        self._cuts *= self._scales[..., None]
        self._maxima = self._cuts.max(axis=1).T

    def search(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows by positive cosine similarity, and their scores.

        Ties are broken by lowest row index. Shorter results are padded with row -1 and score 0.
        """
        n_queries = len(queries.offsets) - 1
        rows = np.full((n_queries, k), -1)
        cosines = np.zeros((n_queries, k))
        for start, stop in pairwise(
            [*range(0, n_queries, _QUERIES_AT_ONCE), n_queries]
        ):
            query, row, cosine = self._best(queries.rows(start, stop), k)
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            rows[start + query, rank], cosines[start + query, rank] = row, cosine
        return rows, cosines

    def _from_short_lists(self, queries: Vectors) -> np.ndarray:
        """Return partial scores from the short posting lists, indexed by (query, block, offset)."""
        scores = np.zeros((len(queries.offsets) - 1, *self._cuts.shape[:2]))
        starts = self._starts[queries.terms].astype(np.int64)
        query = offsets_to_parent_indices(queries.offsets)
        lengths = self._starts[queries.terms + 1] - starts
        chunk_starts = find_run_starts(
            query, lengths_to_offsets(lengths)[:-1] // _POSTINGS_AT_ONCE
        )
        for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
            postings = concat_ranges(starts[chunk], lengths[chunk])
            products = np.repeat(queries.weights[chunk], lengths[chunk])
            products *= self._levels.take(self._codes.take(postings))
            np.add.at(
                scores[query[chunk.start]].reshape(-1),
                self._places.take(postings),
                products,
            )
        scores *= self._scales
        return scores

    def _complete(
        self, scores: np.ndarray, long_weights: np.ndarray, block_mask: np.ndarray
    ) -> None:
        """Add the long posting lists' scores in place, for each query's blocks in ``block_mask``."""
        for block in np.flatnonzero(block_mask.any(axis=0)):
            query_ids = np.flatnonzero(block_mask[:, block])
            scores[query_ids, block] += long_weights[query_ids] @ self._cuts[block].T

    def _best(
        self, queries: Vectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = self._from_short_lists(queries)
        long_weights = _frequent_term_weights(
            queries, self._long_number, len(self._maxima)
        )

        def compute_threshold() -> np.ndarray:
            """Return a positive pruning threshold: the k-th largest per-offset maximum over blocks."""
            sorted_maxima = np.sort(
                np.pad(scores.max(axis=1), ((0, 0), (k, 0))), axis=1
            )
            return np.maximum(
                sorted_maxima[:, -k, None] - 10.0**-_DIGITS, np.finfo(float).tiny
            )

        upper_bounds = scores.max(axis=2) + long_weights @ self._maxima
        initial_mask = np.argsort(np.argsort(-upper_bounds)) < _INITIAL_BLOCKS
        self._complete(scores, long_weights, initial_mask)
        self._complete(
            scores, long_weights, ~initial_mask & (upper_bounds >= compute_threshold())
        )
        flat_scores = scores.reshape(len(scores), -1)
        query, position = np.divmod(
            np.flatnonzero(flat_scores >= compute_threshold()), flat_scores.shape[1]
        )
        row = self._row_at[position]
        cosine = flat_scores[query, position].round(_DIGITS)
        top_k = argsmallest_per_row(query, -cosine, row, k)
        return query[top_k], row[top_k], cosine[top_k]
