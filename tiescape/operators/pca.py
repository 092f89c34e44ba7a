"""Project vectors onto their first two principal components."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiescape.functions.draws import scramble
from tiescape.operators.batches import to_list_array, to_matrix
from tiescape.operators.range_finder import principal_axes

OUTLIER_SAMPLE_SIZE = 1024
# Distances from the centre are capped at the smallest of these multiples of their quantiles.
CLIP_FACTOR_BY_QUANTILE = {0.9: 2.0, 0.5: 20.0}


def mean_and_covariance(
    vectors: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Compute the mean, covariance and vector count in one pass. Sums are taken relative to
    ``origin`` so that a large common offset causes no loss of precision."""
    size = len(origin) + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), to_matrix(batch["vector"]) - origin]
            )
            sums += rows.T @ rows
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_moments, "entry bigint, value double"
    )
    entries = partial_sums.groupBy("entry").sum("value").toArrow().sort_by("entry")
    sums = entries.column(1).to_numpy().reshape(size, size)
    count = int(sums[0, 0])
    sums = sums / count
    return (
        origin + sums[0, 1:],
        sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]),
        count,
    )


def map_vectors(
    vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return (node, vector) after applying ``transform`` to matrices with one vector per row."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transformed = to_list_array(transform(to_matrix(batch["vector"])))
            yield pa.record_batch({"node": batch["node"], "vector": transformed})

    return vectors.select("node", "vector").mapInArrow(
        transform_batches, "node bigint, vector array<double>"
    )


def clip_outliers(vectors: DataFrame) -> DataFrame:
    """Clip outliers towards the median vector so that they can't dominate the principal
    components. The median and clipping radius are estimated from a bounded sample, and the result
    is centred and scaled by them."""
    sample = (
        vectors.orderBy(scramble("typical", "node"))
        .limit(OUTLIER_SAMPLE_SIZE)
        .toArrow()
    )
    if not len(sample):
        return vectors
    sample = to_matrix(sample["vector"])
    centre = np.median(sample, axis=0)
    quantiles = np.quantile(
        np.linalg.norm(sample - centre, axis=1), list(CLIP_FACTOR_BY_QUANTILE)
    )
    radius = (quantiles * list(CLIP_FACTOR_BY_QUANTILE.values())).min() or 1.0

    def clip_and_scale(rows: np.ndarray) -> np.ndarray:
        distances = np.linalg.norm(rows - centre, axis=1, keepdims=True)
        return (rows - centre) / np.maximum(distances, radius)

    return map_vectors(vectors, clip_and_scale)


def pca_layout(vectors: DataFrame, scaled: bool = False) -> DataFrame:
    """Project finite, equal-length vectors of any dimensionality to (node, x, y).

    If ``scaled``, both axes are divided by the standard deviation of x.
    """
    first_row = vectors.select("vector").first()
    if first_row is None:
        return vectors.select("node", lit(0.0).alias("x"), lit(0.0).alias("y"))
    mean, axes, stddev, _ = principal_axes(
        vectors, np.array(first_row.vector, np.float64)
    )
    if scaled and stddev > 0:
        axes /= stddev

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = axes.T @ (to_matrix(batch["vector"]) - mean).T
            yield pa.record_batch({"node": batch["node"], "x": x, "y": y})

    return vectors.select("node", "vector").mapInArrow(
        project, "node bigint, x double, y double"
    )
