"""Cheap prefilters that prune most pairs of two vector sets before exact distances are computed.

Each prefilter takes ``vectors``, ``targets`` and a finite distance bound per vector, and returns a
boolean mask, with one row per target, of the pairs that may lie within the bound. Prefilters use
low-precision types and allow for the resulting error, so they can return false positives but never
false negatives.
"""

from collections.abc import Callable

import numpy as np

from tiescape.operators.batches import iter_row_slices

FLOAT32_TOLERANCE = 2.0**-21
MAX_DISCRETE_LEVELS = 32
# Between these magnitudes, float32 sums neither underflow nor overflow.
TINY, HUGE = 1e-30, 1e30


def euclidean(
    vectors: np.ndarray, targets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Prefilter with one matrix product that gives squared distance minus squared bound."""
    origin = targets[len(targets) // 2]
    n_dims = targets.shape[1]
    vectors, targets, tolerance = (
        vectors - origin,
        targets - origin,
        FLOAT32_TOLERANCE * (n_dims + 4),
    )
    vector_sq_norms, target_sq_norms = (
        np.einsum("ij,ij->i", side, side) * (1 - tolerance)
        for side in (vectors, targets)
    )
    sq_bounds = np.square(bounds) * (1 + tolerance)
    dtype = (
        np.float32
        if max(vector_sq_norms.max(), target_sq_norms.max(), sq_bounds.max()) < HUGE
        else np.float64
    )
    target_terms, vector_terms = (
        np.ones((len(side), n_dims + 2), dtype) for side in (targets, vectors)
    )
    target_terms[:, :n_dims], target_terms[:, -1] = -2 * targets, target_sq_norms
    vector_terms[:, :n_dims], vector_terms[:, -2] = vectors, vector_sq_norms - sq_bounds
    mask = np.empty((len(vectors), len(targets)), bool)
    target_terms = np.ascontiguousarray(target_terms.T)
    for chunk in iter_row_slices(len(vectors), len(targets) // 2 + 1):
        np.less_equal(vector_terms[chunk] @ target_terms, TINY, out=mask[chunk])
    return mask.T


def _screen_by_dimension(
    vectors: np.ndarray,
    targets: np.ndarray,
    limits: np.ndarray,
    term_fn: Callable,
    reduce_fn=np.add,
) -> np.ndarray:
    """Return a mask of pairs whose ``term_fn``, reduced over all dimensions, is within ``limits``."""
    mask = np.empty((len(targets), len(vectors)), bool)
    values_by_dim = np.ascontiguousarray(vectors.T)
    for chunk in iter_row_slices(len(targets), len(vectors) * limits.itemsize // 2 + 1):
        total = np.zeros(mask[chunk].shape, limits.dtype)
        for vector_values, target_values in zip(
            values_by_dim, targets[chunk].T[:, :, None]
        ):
            reduce_fn(total, term_fn(vector_values, target_values), out=total)
        np.less_equal(total, limits, out=mask[chunk])
    return mask


def _abs_diff(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    diff = own - other
    return np.abs(diff, out=diff)


def _quantize_to_grid(vectors, targets, bounds, dtype: type, n_terms: int) -> tuple:
    """Quantize vectors, targets and bounds, allowing one step of error for each of ``n_terms``.

    Vectors are first clipped to the targets' bounding box, which can only reduce their distances.
    """
    low = targets.min(axis=0)
    high = targets.max(axis=0)
    dtype_max = np.iinfo(dtype).max
    step = max((high - low).max(), TINY) / (dtype_max // n_terms)
    quantized = [
        np.rint((side - low) / step) for side in (vectors.clip(low, high), targets)
    ]
    limits = np.minimum(np.ceil(bounds / step) + n_terms, dtype_max)
    return tuple(values.astype(dtype) for values in (*quantized, limits))


def manhattan(
    vectors: np.ndarray, targets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    n_dims = targets.shape[1]
    dtype = np.int16 if n_dims <= 256 else np.int32
    return _screen_by_dimension(
        *_quantize_to_grid(vectors, targets, bounds, dtype, n_dims), _abs_diff
    )


def chebyshev(
    vectors: np.ndarray, targets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    return _screen_by_dimension(
        *_quantize_to_grid(vectors, targets, bounds, np.int8, 1), _abs_diff, np.maximum
    )


def bray_curtis(
    vectors: np.ndarray, targets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Prefilter by Manhattan distance, as the denominator is at most the sum of the two L1 norms.

    The caller must handle opposite vectors.
    """
    max_denominators = np.abs(vectors).sum(axis=1) + np.abs(targets).sum(axis=1).max()
    return manhattan(vectors, targets, bounds * max_denominators)


def canberra(
    vectors: np.ndarray, targets: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    def relative_diff(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        diff = _abs_diff(own, other)
        return np.divide(diff, np.abs(own) + (np.abs(other) + TINY), out=diff)

    sides = vectors, targets
    fits_float32 = all(
        np.abs(side).max() < HUGE and (np.float32(side) == side).all() for side in sides
    )
    limits = bounds * (1 + FLOAT32_TOLERANCE * (targets.shape[1] + 4)) + TINY
    dtype = np.float32 if fits_float32 else np.float64
    vectors, targets, limits = (values.astype(dtype) for values in (*sides, limits))
    levels = [np.unique(column) for column in targets.T]
    if sum(map(len, levels)) > min(MAX_DISCRETE_LEVELS * len(levels), targets.size / 2):
        return _screen_by_dimension(vectors, targets, limits, relative_diff)
    # For low-cardinality data, compute each distinct value's term once and sum by matrix product.
    one_hot = np.hstack(
        [column[:, None] == distinct for column, distinct in zip(targets.T, levels)]
    ).astype(dtype)
    level_dims = np.repeat(np.arange(len(levels)), list(map(len, levels)))
    levels, mask = np.concatenate(levels)[:, None], np.empty(
        (len(targets), len(vectors)), bool
    )
    for chunk in iter_row_slices(len(vectors), len(levels)):
        mask[:, chunk] = (
            one_hot @ relative_diff(vectors[chunk].T[level_dims], levels)
            <= limits[chunk]
        )
    return mask


def hamming(vectors: np.ndarray, targets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Prefilter on one-byte hashes of the values; collisions can only lower the distance."""

    def hash_to_byte(values: np.ndarray) -> np.ndarray:
        bits = (values + 0.0).view(np.uint64)  # Adding 0.0 normalizes -0.0 to 0.0.
        return ((bits ^ bits >> 32) * np.uint64(0x9E3779B97F4A7C15) >> 56).astype(
            np.uint8
        )

    def differs(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (own != other).view(np.uint8)

    n_dims = targets.shape[1]
    limits = np.rint(np.minimum(bounds, 1) * n_dims).astype(np.min_scalar_type(n_dims))
    return _screen_by_dimension(
        hash_to_byte(vectors), hash_to_byte(targets), limits, differs
    )
