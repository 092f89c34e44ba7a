import numpy as np
import pytest

from tiescape.operators import skipgram


def plain_step(table, rows, error, curvature, partners, rate, **_):
    squared_norms = np.einsum("wpd,wpd->wp", partners, partners)[..., None]
    total_curvature = np.bincount(
        rows.ravel(), (curvature @ (squared_norms + skipgram.DAMPING)).ravel()
    )
    np.add.at(
        table,
        rows,
        (error @ partners) * np.float32(rate / total_curvature[rows])[..., None],
    )


@pytest.mark.parametrize("dimensions", [1, 7, 20])
def test_training_matches_reference_step_without_sorting_nodes(monkeypatch, dimensions):
    rng = np.random.default_rng(0)
    walks, negative_samples = rng.integers(
        30, size=(2, 64, skipgram.NOISE_SAMPLES_PER_WALK)
    )
    actual = rng.normal(0, 0.1, (2, 30, dimensions)).astype(np.float32)
    expected = actual.copy()
    probabilities = np.linspace(0.2, 1, 30, dtype=np.float32)
    with monkeypatch.context() as patch:
        patch.setattr(
            np, "unique", lambda *_, **__: pytest.fail("A step sorted its nodes.")
        )
        skipgram._train_epoch(walks, negative_samples, *actual, probabilities, 10, 2.0)
    monkeypatch.setattr(skipgram, "_descend", plain_step)
    skipgram._train_epoch(walks, negative_samples, *expected, probabilities, 10, 2.0)
    np.testing.assert_array_equal(actual, expected)
