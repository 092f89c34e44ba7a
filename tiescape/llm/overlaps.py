"""All-pairs comparison of a bounded block of sets by multiplying their membership matrix."""

from fractions import Fraction

import numpy as np

from tiescape.llm.strings import offsets_to_parent_indices
from tiescape.operators.batches import lengths_to_offsets, find_run_starts

_MATMUL_BLOCK_COLUMNS = 4096


def pairwise_intersection_sizes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of concatenated sets; the diagonal is undefined."""
    order = np.argsort(values)
    counts = np.diff(find_run_starts(values[order]), append=len(values))
    set_idx = offsets_to_parent_indices(lengths_to_offsets(lengths))[
        order[np.repeat(counts > 1, counts)]
    ]
    offsets = lengths_to_offsets(counts[counts > 1])
    col_idx = offsets_to_parent_indices(offsets)
    intersections = np.zeros((len(lengths), len(lengths)), np.int64)
    for start in range(0, len(offsets) - 1, _MATMUL_BLOCK_COLUMNS):
        end = min(start + _MATMUL_BLOCK_COLUMNS, len(offsets) - 1)
        block = slice(offsets[start], offsets[end])
        membership = np.zeros((len(lengths), end - start), np.float32)
        membership[set_idx[block], col_idx[block] - start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections


def pairwise_is_similar(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return whether each pair meets the Jaccard ``threshold``; the diagonal is undefined."""
    sizes = np.array([len(values) for values in sets])
    intersections = pairwise_intersection_sizes(np.concatenate(sets), sizes)
    unions = sizes[:, None] + sizes - intersections
    return intersections * threshold.denominator >= unions * threshold.numerator
