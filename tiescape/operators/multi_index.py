"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for Hamming-distance search.

The positions are split into m *substrings*. Two vectors that differ in r positions differ in at
most r // m positions of one of the first r % m + 1 substrings, or in fewer of another. Step r of
the search therefore probes only one more substring, with every combination of r // m positions
omitted. A query terminates as soon as the search radius reaches its distance bound.
"""

from itertools import combinations

import numpy as np

from tiescape.operators.batches import (
    MATRIX_ENTRIES_PER_SLICE,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from tiescape.operators.shortlists import Shortlists

SUBSTRING_LENGTH = 5
# With more positions omitted, a key is not selective enough to be worth probing.
MAX_OMITTED_SUBSTRINGS = 2


def _encode_symbols(matrix: np.ndarray) -> np.ndarray:
    """Encode values as random integers, one row per position, so that rows sum to hash keys."""
    values, codes = np.unique(matrix.T, return_inverse=True)
    rng = np.random.default_rng(0)
    value_hashes = rng.integers(2**64, size=len(values), dtype=np.uint64)
    multipliers = rng.integers(
        2**64, size=(len(codes), 1), dtype=np.uint64
    ) | np.uint64(1)
    return value_hashes[codes] * multipliers


def _split_into_substrings(symbols: np.ndarray) -> list[np.ndarray]:
    """Split the non-constant positions round-robin, since adjacent ones tend to be correlated."""
    varying_positions = np.flatnonzero((symbols != symbols[:, :1]).any(axis=1))
    n_substrings = max(1, round(len(varying_positions) / SUBSTRING_LENGTH))
    return [varying_positions[offset::n_substrings] for offset in range(n_substrings)]


def _probe_hash_tables(
    lists: Shortlists, keys: np.ndarray, query_rows: np.ndarray
) -> None:
    """Compare each query with the targets that share one of its hash keys.

    ``keys`` has one row per hash table: the targets' keys, followed by those of ``query_rows``.
    """
    n_targets = len(lists.targets)
    target_keys = keys[:, :n_targets].ravel()
    query_keys = keys[:, n_targets:].T
    order = np.argsort(target_keys)
    starts, ends = (
        np.searchsorted(target_keys[order], query_keys, side)
        for side in ("left", "right")
    )
    hit_counts = (ends - starts).sum(axis=1)
    split_points = find_run_starts(
        lengths_to_offsets(hit_counts)[:-1] // (8 * MATRIX_ENTRIES_PER_SLICE)
    )[1:]
    for chunk in np.split(np.arange(len(query_rows)), split_points):
        target_rows = (
            order[concat_ranges(starts[chunk].ravel(), (ends - starts)[chunk].ravel())]
            % n_targets
        )
        pairs = np.sort(
            np.repeat(query_rows[chunk], hit_counts[chunk]) * n_targets + target_rows
        )
        lists.compare(*np.divmod(pairs[find_run_starts(pairs)], n_targets))


def search_multi_index(lists: Shortlists) -> None:
    """Compare each query with every target that could be among its nearest by Hamming distance.

    Queries that are far from all targets fall back to a brute-force scan.
    """
    (n_targets, dimensions), active_rows = lists.targets.shape, np.arange(
        len(lists.vectors)
    )
    symbols = _encode_symbols(np.vstack([lists.targets, lists.vectors]))
    substrings = _split_into_substrings(symbols)
    n_rounds = min(MAX_OMITTED_SUBSTRINGS + 1, *map(len, substrings))
    for radius in range(n_rounds * len(substrings)):
        n_omitted = radius // len(substrings)
        substring = substrings[radius % len(substrings)]
        substring_symbols = symbols[substring][
            :, np.concatenate([np.arange(n_targets), n_targets + active_rows])
        ]
        key_positions = list(
            combinations(range(len(substring)), len(substring) - n_omitted)
        )
        _probe_hash_tables(
            lists, substring_symbols[key_positions].sum(axis=1), active_rows
        )
        lists.rank()
        active_rows = active_rows[lists.bounds[active_rows] * dimensions > radius + 0.5]
        if not len(active_rows):
            return
    lists.compare_all(active_rows, np.arange(n_targets))
