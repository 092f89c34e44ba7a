"""Batched ball tree search (Omohundro, 1989) over the members of one cell.

Each ball has a centre and a radius covering all its members, and is split around two pivots. A
query descends into a child only if its distance bound reaches both the child's radius and the
child's side of the bisector. Pruning relies only on the triangle inequality, so it works for any
true metric. Balls are split lazily, once enough queries reach them.
"""

import heapq
from functools import cached_property

import numpy as np

from tiescape.operators.metrics import ROUNDING_TOLERANCE, Metric, bisector_lower_bound
from tiescape.operators.shortlists import Shortlists

# Maximum leaf sizes. The larger one applies when most query bounds exceed the ball's radius.
LEAF_ROWS, TIGHT_LEAF_ROWS = 6, 64
# Splitting a ball costs about as many distance computations as scanning it for this many queries.
_MIN_QUERIES_TO_SPLIT = 8
# Split at the median from this depth on, so vectors of widely varying scale can't degenerate the
# tree into a chain.
_MAX_UNBALANCED_DEPTH = 24


def compute_centre(guide: Metric, members: np.ndarray) -> np.ndarray:
    """Return the mean for Euclidean distance, otherwise the per-dimension upper median.

    For non-Euclidean metrics, each coordinate should be a value that occurs in ``members``.
    """
    if guide.is_euclidean:
        return members.sum(axis=0) / len(members)
    return np.partition(members, len(members) // 2, axis=0)[len(members) // 2]


class _Ball:
    """A tree node covering the rows of ``targets`` indexed by ``columns``."""

    def __init__(
        self, guide: Metric, targets: np.ndarray, columns: np.ndarray, depth: int = 0
    ):
        self._guide = guide
        self._targets = targets
        self.columns = columns
        self._depth = depth
        members = targets[columns]
        self.centre = compute_centre(guide, members)
        self._offsets = self.away(members)
        self.radius = self._offsets.max() * (1 + ROUNDING_TOLERANCE)

    def away(self, vectors: np.ndarray) -> np.ndarray:
        return self._guide.between(vectors, self.centre)

    @cached_property
    def halves(self) -> list["_Ball"]:
        """The two child balls. Members are assigned to the nearer of two pivots (the outermost
        member and the member farthest from it), then reassigned to the nearer group centre.
        """
        members = self._targets[self.columns]
        distance = self._guide.between
        first_pivot_dists = distance(members, members[self._offsets.argmax()])
        margin = first_pivot_dists - distance(
            members, members[first_pivot_dists.argmax()]
        )
        if margin.min() < 0 <= margin.max():
            left_centre, right_centre = (
                compute_centre(self._guide, members[mask])
                for mask in (margin < 0, margin >= 0)
            )
            margin = distance(members, left_centre) - distance(members, right_centre)
        split = np.count_nonzero(margin < 0)
        if split in (0, len(members)) or self._depth >= _MAX_UNBALANCED_DEPTH:
            split = len(members) // 2
        columns = self.columns[np.argsort(margin)]
        child_columns = columns[:split], columns[split:]
        return [
            _Ball(self._guide, self._targets, indices, self._depth + 1)
            for indices in child_columns
        ]

    @cached_property
    def _border(self) -> tuple[float, list[float]]:
        """The distance between the child centres, and each child's overlap past the bisector."""
        centre_dist = self._guide.between(*[child.centre for child in self.halves])
        overlaps = []
        for child, sibling in zip(self.halves, self.halves[::-1]):
            sibling_dists = sibling.away(self._targets[child.columns])
            overlaps.append(
                -bisector_lower_bound(
                    self._guide, sibling_dists, child._offsets, centre_dist
                ).min()
            )
        return centre_dist, overlaps

    def gaps(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per child, a lower bound on each vector's distance to the child's members."""
        dists, (centre_dist, overlaps) = [
            child.away(vectors) for child in self.halves
        ], self._border
        return [
            np.maximum(
                child_dists * (1 - ROUNDING_TOLERANCE) - child.radius,
                bisector_lower_bound(
                    self._guide, child_dists, sibling_dists, centre_dist
                )
                - overlap,
            )
            for child, child_dists, sibling_dists, overlap in zip(
                self.halves, dists, dists[::-1], overlaps
            )
        ]


def _init_search_bounds(lists: Shortlists, ball: _Ball, rows: np.ndarray) -> None:
    """Initialize each query's bound from the nearest ball large enough to fill its shortlist."""
    min_members = 2 * lists.k + 8
    if len(ball.columns) <= 2 * min_members or len(rows) < _MIN_QUERIES_TO_SPLIT:
        lists.compare_all(rows, ball.columns)
        return
    large_children = [
        child for child in ball.halves if len(child.columns) >= min_members
    ]
    nearest = np.argmin(
        [child.away(lists.vectors[rows]) for child in large_children], axis=0
    )
    for child_idx in np.unique(nearest):
        _init_search_bounds(
            lists, large_children[child_idx], rows[nearest == child_idx]
        )


def _search_subtree(
    lists: Shortlists, ball: _Ball, rows: np.ndarray, lower_bounds: np.ndarray | float
) -> None:
    search_radii = lists.metric.to_guide(lists.bounds[rows])
    rows = rows[lower_bounds <= search_radii]
    search_radii = search_radii[lower_bounds <= search_radii]
    is_tight = 2 * np.count_nonzero(search_radii >= ball.radius) > len(rows)
    leaf_rows = TIGHT_LEAF_ROWS + 4 * lists.k if is_tight else LEAF_ROWS
    if len(ball.columns) > leaf_rows and len(rows) >= _MIN_QUERIES_TO_SPLIT:
        for child, child_lower_bounds in zip(
            ball.halves, ball.gaps(lists.vectors[rows])
        ):
            _search_subtree(lists, child, rows, child_lower_bounds)
    elif len(rows):
        lists.compare_all(rows, ball.columns)


def search_ball_tree(lists: Shortlists) -> None:
    """Compare each query with every target that could be among its nearest neighbours."""
    root = _Ball(lists.guide, lists.targets, np.arange(len(lists.targets)))
    if len(unbounded := np.flatnonzero(np.isinf(lists.bounds))):
        _init_search_bounds(lists, root, unbounded)
    _search_subtree(lists, root, np.arange(len(lists.vectors)), 0.0)


def ball_tree_order(guide: Metric, vectors: np.ndarray) -> np.ndarray:
    """Return indices that order ``vectors`` so that each ball's members are contiguous."""
    stack = [_Ball(guide, vectors, np.arange(len(vectors)))]
    order = []
    while stack:
        ball = stack.pop()
        if len(ball.columns) > 2:
            stack += ball.halves
        else:
            order.append(ball.columns)
    return np.concatenate(order)


def compute_ball_centres(guide: Metric, sample: np.ndarray, count: int) -> np.ndarray:
    """Return the distinct centres of up to ``count`` balls, always splitting the largest first."""
    heap = [(-len(sample), 0, _Ball(guide, sample, np.arange(len(sample))))]
    while len(heap) < min(count, len(sample)):
        for child in heapq.heappop(heap)[2].halves:
            heapq.heappush(heap, (-len(child.columns), child.columns[0], child))
    return np.unique([ball.centre for *_, ball in heap], axis=0)
