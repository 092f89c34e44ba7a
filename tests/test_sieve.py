"""Tests for the tiled Euclidean prefilter and the symmetric search that runs it once per pair."""

import numpy as np
import pytest

from tests.brute_force import create_vectors_df
from tests.test_neighbours import assert_exact_neighbours
from tiescape.operators.batches import (
    sparse_flatnonzero,
    argnearest_per_row,
    argsmallest_per_row,
)
from tiescape.operators.metrics import METRICS
from tiescape.operators.neighbours import nearest_neighbours
from tiescape.operators.sieve import CandidatePrefilter


def test_cross_region_pairs_are_not_prefiltered_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr("tiescape.operators.cells.MIN_CELL_ROWS", 2000)
    monkeypatch.setattr("tiescape.operators.cells.block_count", lambda *_: 8)
    matrix = np.random.default_rng(0).normal(size=(12_000, 40))
    comparisons = spark.sparkContext.accumulator(0)
    nearest_neighbours(
        create_vectors_df(spark, matrix), 3, compared=comparisons
    ).count()
    assert comparisons.value < 0.8 * len(matrix) ** 2


def test_equal_bounds_across_regions_do_not_drop_or_duplicate_pairs(spark):
    lattice = np.random.default_rng(0).permutation(
        np.indices((20, 20)).reshape(2, -1).T
    )
    assert_exact_neighbours(
        spark, np.vstack([lattice, [[500, 9], [-70, -70]]]), 3, block_rows=50
    )


@pytest.mark.parametrize("scale", [1e-40, 1e-20, 1, 1e12, 1e25])
@pytest.mark.parametrize("offset", [0, 1e4])
def test_prefilter_returns_all_pairs_within_bound_or_reports_row_as_skipped(
    scale, offset
):
    matrix = np.random.default_rng(0).normal(size=(2600, 12)).round(1)
    matrix[::9] += offset
    vectors = scale * matrix[:2100]
    targets = scale * matrix[2000:]
    rows = np.arange(2100)
    distances = METRICS["euclidean"].between(vectors[:, None], targets)
    bounds = np.sort(distances, axis=1)[rows, rows % 50]
    bounds[::100], start_rows = np.inf, 3 * np.arange(len(targets))
    missing = (distances <= bounds[:, None]) & (rows[:, None] >= start_rows)
    for row_idx, target_idx, skipped_rows in CandidatePrefilter(
        vectors, rows, 40
    ).pairs(rows, bounds, targets, start_rows):
        assert np.bincount(row_idx, minlength=1).max() <= 40
        missing[row_idx, target_idx] = missing[skipped_rows] = False
    assert not missing.any()


@pytest.mark.parametrize("count", [0, 5, 3001])
def test_optimized_selections_match_reference_implementations(count):
    rng = np.random.default_rng(0)
    row_idx = np.sort(rng.integers(-30, 30, count))
    tiebreaker = rng.integers(9, size=count)
    distances = rng.integers(20, size=count) * (1 + 1e-12 * rng.integers(3, size=count))
    expected = argsmallest_per_row(row_idx, distances, tiebreaker, 7)
    np.testing.assert_array_equal(
        argnearest_per_row(row_idx, distances, tiebreaker, 7), expected
    )
    np.testing.assert_array_equal(
        sparse_flatnonzero(tiebreaker == 0), np.flatnonzero(tiebreaker == 0)
    )
