"""Multikey quicksort (Bentley and Sedgewick, 1997) for strings of 64-bit characters."""

import numpy as np

from tiescape.operators.batches import concat_ranges, find_run_starts

# Quicksort cutoff: partitions below this size are not worth the overhead of pivoting.
SMALL_PARTITION_SIZE = 200
_PIVOT_SAMPLE_SIZE = 15


def to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode rows of bytes as order-preserving 64-bit characters, one string per column."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view(">u8").T.astype(np.uint64, order="C")


def multikey_quicksort(
    keys: np.ndarray, cutoff: int = SMALL_PARTITION_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings stored as the columns of ``keys``.

    Returns the sort order and the longest common prefix (LCP) length, in characters, of each string
    with its predecessor. Each step partitions three ways on one character of a pivot, and only the
    equal partition advances to the next character.
    """
    width, count = keys.shape
    order = np.arange(count)
    lcp = np.full(count, width)
    lcp[:1] = 0
    stack, small_partitions = [(0, count, 0)], []
    while stack:
        start, size, depth = partition = stack.pop()
        if depth == width or size < 2:
            continue
        if size < cutoff:
            small_partitions.append(partition)
            continue
        rows = order[start : start + size].copy()
        chars = keys[depth].take(rows)
        sample = np.sort(chars[:: size // _PIVOT_SAMPLE_SIZE + 1])
        pivot, offset = sample[len(sample) // 2], start
        for mask, step in ((chars < pivot, 0), (chars == pivot, 1), (chars > pivot, 0)):
            members = rows.compress(mask)
            order[offset : offset + len(members)] = members
            if offset > start and len(members):
                lcp[offset] = depth
            stack.append((offset, len(members), depth + step))
            offset += len(members)
    _sort_small_partitions(
        keys, order, lcp, *np.array(sorted(small_partitions), np.int64).reshape(-1, 3).T
    )
    return order, lcp


def _sort_small_partitions(
    keys, order, lcp, starts: np.ndarray, sizes: np.ndarray, depths: np.ndarray
) -> None:
    """Sort all small partitions together and in place, one character per vectorized pass."""
    positions = concat_ranges(starts, sizes)
    partition = np.repeat(starts, sizes)
    depth = np.repeat(depths, sizes)
    while len(positions):
        rows = order[positions]
        chars = keys[depth, rows]
        sort_idx = np.argsort(chars)
        sort_idx = sort_idx[
            np.sort(partition[sort_idx] << 32 | np.arange(len(sort_idx))) & 0xFFFFFFFF
        ]
        order[positions] = rows[sort_idx]
        run_starts = find_run_starts(partition, chars[sort_idx])
        splits = run_starts[positions[run_starts] > partition[run_starts]]
        lcp[positions[splits]] = depth[splits]
        sizes = np.diff(run_starts, append=len(positions))
        tied = np.repeat((sizes > 1) & (depth[run_starts] + 1 < len(keys)), sizes)
        positions, partition, depth = (
            positions[tied],
            np.repeat(positions[run_starts], sizes)[tied],
            depth[tied] + 1,
        )
