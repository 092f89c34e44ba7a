"""Distance metrics for nearest-neighbour search.

The search prunes regions using the triangle inequality, so each distance is backed by a true
metric. Cosine and correlation are not metrics, but they rank like the Euclidean distance between
unit vectors and are derived from it. The standardised Euclidean and Mahalanobis distances are
Euclidean after a change of basis. Bray-Curtis and Dice are pruned using metrics that bound them.

Set distances depend only on which positions are non-zero. Yule is the exception to all of the
above: it is 0 whenever one set contains the other, so no metric bounds it.
"""

from collections.abc import Callable, Iterable
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    col,
    expr,
    lit,
    size,
    transform,
    zip_with,
)

from tiescape.functions.barrier import evaluate_once
from tiescape.functions.vectors import norm
from tiescape.operators import screens
from tiescape.operators.batches import MATRIX_ENTRIES_PER_SLICE
from tiescape.operators.pca import map_vectors, mean_and_covariance

ROUNDING_TOLERANCE = 1e-12


def _euclidean(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    diff = a - b
    return np.sqrt(np.einsum("...i,...i", diff, diff))


def _manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.abs(a - b).sum(axis=-1)


def _chebyshev(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.abs(a - b).max(axis=-1)


def _canberra(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _safe_divide(np.abs(a - b), np.abs(a) + np.abs(b)).sum(axis=-1)


def _hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b).mean(axis=-1)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.inf)


def _bray_curtis(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _safe_divide(_manhattan(a, b), _manhattan(a, -b))


def _steinhaus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Steinhaus transform of the Manhattan distance, a true metric.

    It is at most 2d / (1 + d) for a Bray-Curtis distance d, except between opposite vectors.
    """
    l1_dist = _manhattan(a, b)
    return _safe_divide(2 * l1_dist, l1_dist + _manhattan(a, 0) + _manhattan(b, 0))


def _contingency_counts(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the positions set in both binary vectors, only in ``a`` and only in ``b``."""
    both = np.einsum("...i,...i", a, b)
    return both, a.sum(axis=-1) - both, b.sum(axis=-1) - both


def _jaccard(a: np.ndarray, b: np.ndarray, shared_weight: int = 1) -> np.ndarray:
    both, only_a, only_b = _contingency_counts(a, b)
    return _safe_divide(only_a + only_b, shared_weight * both + only_a + only_b)


def _russell_rao(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both, only_a, only_b = _contingency_counts(a, b)
    return (only_a + only_b > 0) * (a.shape[-1] - both) / a.shape[-1]


def _yule(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    both, only_a, only_b = _contingency_counts(a, b)
    neither = a.shape[-1] - both - only_a - only_b
    return _safe_divide(2 * only_a * only_b, both * neither + only_a * only_b)


def _binarize(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn(
        "vector", expr("transform(vector, value -> float(value != 0))")
    )


def _estimate_covariance(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the first vector and the sample covariance, or None for fewer than two vectors."""
    if len(first_rows := vectors.select("vector").head(2)) < 2:
        return None
    origin = np.array(first_rows[0].vector, np.float64)
    _, covariance, count = mean_and_covariance(vectors, origin)
    return origin, covariance * count / (count - 1)


def _whiten(
    vectors: DataFrame, correlated: bool, spread_of: Callable = _estimate_covariance
) -> DataFrame:
    """Scale each dimension, or each principal axis if ``correlated``, to unit sample variance.

    Those with no variance are set to zero.
    """
    if (estimate := spread_of(vectors)) is None:
        return vectors
    origin, covariance = estimate
    variances = covariance.diagonal()
    axes = np.eye(len(origin))
    if correlated:
        variances, axes = np.linalg.eigh(covariance)
        variances[variances <= variances.max() * len(origin) * np.finfo(float).eps] = 0
    basis = _safe_divide(axes, np.sqrt(variances.clip(min=0)))
    # Unlike a matrix product, this rounds every row identically, so duplicates stay exactly equal.
    return map_vectors(
        vectors, lambda rows: sum(map(np.outer, (rows - origin).T, basis))
    )


def _identity(value):
    return value


def _l2_normalize(vectors: DataFrame) -> DataFrame:
    """Scale each vector to unit length. Zero vectors have no direction and are dropped."""
    with_norm = vectors.withColumn("_length", evaluate_once(norm("vector"))).filter(
        "_length > 0"
    )
    scaled = transform("vector", lambda value: value / col("_length"))
    return with_norm.withColumn("vector", scaled).drop("_length")


def _standardize(vectors: DataFrame) -> DataFrame:
    """Centre each vector on its own mean and L2-normalise it. Constant vectors are dropped."""
    non_constant = vectors.filter(array_min("vector") < array_max("vector"))
    mean = aggregate("vector", lit(0.0), lambda acc, value: acc + value) / size(
        "vector"
    )
    centred = zip_with("vector", array_repeat(mean, size("vector")), lambda v, m: v - m)
    return _l2_normalize(non_constant.withColumn("vector", centred))


def _chord_to_cosine_distance(chord: Column) -> Column:
    return chord * chord / 2


def _steinhaus_upper_bound(apart: np.ndarray) -> np.ndarray:
    return 2 - 2 / (1 + apart) + ROUNDING_TOLERANCE


class Metric(NamedTuple):
    """A distance function (``between``) with its preprocessing (``prepare``) and output transform
    (``report``).

    If the distance violates the triangle inequality, ``guide`` is a true metric to prune with, and
    ``to_guide`` converts a distance to an upper bound in that metric. ``counts_unequal`` selects
    multi-index hashing. ``screen`` is a vectorised prefilter for candidate pairs. ``whitens`` means
    that ``prepare`` uses the table's covariance matrix. The last two fields flag distances that are
    0 between some distinct vectors.
    """

    between: Callable[[np.ndarray, np.ndarray], np.ndarray]
    prepare: Callable[[DataFrame], DataFrame] = _identity
    report: Callable[[Column], Column] = _identity
    is_euclidean: bool = False
    guide: "Metric | None" = None
    to_guide: Callable[[np.ndarray], np.ndarray] = _identity
    counts_unequal: bool = False
    screen: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None
    whitens: bool = False
    opposites_coincide: bool = False
    subsets_coincide: bool = False


def bisector_lower_bound(
    metric: Metric, dist_a: np.ndarray, dist_b: np.ndarray, pivot_dist
) -> np.ndarray:
    """Return a lower bound on how far a point lies past the bisector of pivots a and b, towards b.

    Takes the point's distance to each pivot and the distance between the pivots. The results for
    any two points differ by no more than the distance between those points.
    """
    dist_a = dist_a * (1 - ROUNDING_TOLERANCE)
    dist_b = dist_b * (1 + ROUNDING_TOLERANCE)
    scale = _safe_divide(dist_a + dist_b, pivot_dist) if metric.is_euclidean else 1
    return (dist_a - dist_b) / 2 * scale


class DistanceBounds:
    """Bounds on the squared distances from query vectors to a fixed set of ``targets``.

    Euclidean bounds use a matrix product. That is fast but loses precision in proportion to the
    vector norms, so the norms are scaled slightly down or up to compensate.
    """

    def __init__(self, metric: Metric, targets: np.ndarray):
        self._metric, self._targets = metric, targets
        if metric.is_euclidean:
            sorted_sample = np.sort(targets[:: len(targets) // 16 + 1], axis=0)
            self._origin = sorted_sample[len(sorted_sample) // 2]
            shifted = targets - self._origin
            sq_norms = np.square(shifted).sum(axis=1)
            self._terms = np.vstack([-2 * shifted.T, np.ones(len(shifted)), sq_norms])

    def at_least(self, vectors: np.ndarray) -> np.ndarray:
        return self._squared(vectors, 1 - ROUNDING_TOLERANCE)

    def kth(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return an upper bound on each vector's squared distance to its ``k``-th nearest target,
        skipping one target as a possible self-match."""
        if len(self._targets) <= k:
            return np.full(len(vectors), np.inf)
        sq_dists = self._squared(vectors, 1 + ROUNDING_TOLERANCE)
        return np.partition(sq_dists, k, axis=1)[:, k] if k else sq_dists.min(axis=1)

    def may_be_nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the targets that could be each vector's nearest.

        Only Euclidean bounds need a second pass.
        """
        lower_bounds = self.at_least(vectors)
        threshold = (
            self.kth(vectors, 0)
            if self._metric.is_euclidean
            else lower_bounds.min(axis=1)
        )
        return lower_bounds <= threshold[:, None]

    def _squared(self, vectors: np.ndarray, scale: float) -> np.ndarray:
        if not self._metric.is_euclidean:
            n_blocks = min(
                len(vectors),
                1 + len(vectors) * self._targets.size // MATRIX_ENTRIES_PER_SLICE,
            )
            blocks = np.array_split(vectors[:, None], n_blocks)
            dists = np.vstack(
                [self._metric.between(block, self._targets) for block in blocks]
            )
            return scale * np.square(dists)
        shifted = vectors - self._origin
        sq_norms = np.square(shifted).sum(axis=1)
        query_terms = np.column_stack(
            [shifted, scale * sq_norms, np.full_like(sq_norms, scale)]
        )
        return query_terms @ self._terms


_euclidean_metric = partial(
    Metric, _euclidean, is_euclidean=True, screen=screens.euclidean
)

METRICS = {
    "euclidean": _euclidean_metric(),
    "manhattan": Metric(_manhattan, screen=screens.manhattan),
    "chebyshev": Metric(_chebyshev, screen=screens.chebyshev),
    "canberra": Metric(_canberra, screen=screens.canberra),
    "hamming": Metric(_hamming, counts_unequal=True, screen=screens.hamming),
    "cosine": _euclidean_metric(_l2_normalize, _chord_to_cosine_distance),
    "correlation": _euclidean_metric(_standardize, _chord_to_cosine_distance),
    "seuclidean": _euclidean_metric(partial(_whiten, correlated=False), whitens=True),
    "mahalanobis": _euclidean_metric(partial(_whiten, correlated=True), whitens=True),
    "braycurtis": Metric(
        _bray_curtis,
        guide=Metric(_steinhaus),
        to_guide=_steinhaus_upper_bound,
        screen=screens.bray_curtis,
        opposites_coincide=True,
    ),
    "jaccard": Metric(_jaccard, _binarize),
    "dice": Metric(
        partial(_jaccard, shared_weight=2),
        _binarize,
        guide=Metric(_jaccard),
        to_guide=_steinhaus_upper_bound,
    ),
    "matching": Metric(_hamming, _binarize),
    "russellrao": Metric(_russell_rao, _binarize),
    "yule": Metric(
        _yule,
        _binarize,
        guide=Metric(_hamming),
        to_guide=partial(np.full_like, fill_value=np.inf),
        subsets_coincide=True,
    ),
}
METRIC_ALIASES = {
    "l2": "euclidean",
    "minkowski": "euclidean",
    "l1": "manhattan",
    "taxicab": "manhattan",
    "linf": "chebyshev",
}


def get_metric(name: str) -> Metric:
    try:
        return METRICS[METRIC_ALIASES.get(name, name)]
    except KeyError:
        raise ValueError(
            f"Unknown metric {name!r}; choose from {', '.join(METRICS)}."
        ) from None


def prepare_for_metrics(
    vectors: DataFrame, metrics: Iterable[Metric]
) -> dict[Callable, DataFrame]:
    """Apply each distinct ``prepare`` function to ``vectors``, sharing one covariance estimate."""
    cached_covariance = cache(_estimate_covariance)
    prepared = {}
    for metric in metrics:
        options = {"spread_of": cached_covariance} if metric.whitens else {}
        if metric.prepare not in prepared:
            prepared[metric.prepare] = metric.prepare(vectors, **options)
    return prepared
