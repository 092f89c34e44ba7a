"""Compute, for each edge, the total weight from each endpoint to their common neighbours.

No adjacency lists are shuffled. A triangle with a low-degree node is found from its lowest-degree
node, by pairing that node's few edges and joining on the closing edge. The dense core of
high-degree nodes is partitioned as in Park and Chung (2013): each node gets one of c colours, and
each edge is replicated to the c groups whose three colours include those of its endpoints. Each
group fits in one task and handles the triangles of its colours. The degree threshold is about 2c,
so an edge costs about c rows either way.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, sort_array

from tiescape.functions.draws import bucket
from tiescape.operators.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from tiescape.operators.graph import ordered_endpoints
from tiescape.runtime import block_count, measure

EDGES_PER_GROUP = 500_000
MIN_COLOURS = 3
MIN_HEAVY_DEGREE = 32

_WEDGE_BATCH_SIZE = 1_000_000
_NEAR_WEIGHTS_SCHEMA = "src bigint, dst bigint, src_near double, dst_near double"


def compute_colour_count(n_edges: int, edges_per_group: int) -> int:
    """Return the colour count c, given that a group holds three of the c * c / 2 colour pairs."""
    return max(MIN_COLOURS, math.ceil(math.sqrt(6 * n_edges / edges_per_group)))


def _orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Orient each edge away from its lower-degree endpoint and keep that endpoint's ``degree``."""
    src_is_lower = "src_degree < dst_degree OR src_degree = dst_degree AND src < dst"
    return edges.selectExpr(
        f"if({src_is_lower}, src, dst) AS src",
        f"if({src_is_lower}, dst, src) AS dst",
        "double(weight) AS weight",
        "least(src_degree, dst_degree) AS degree",
    )


def _low_degree_triangle_weights(low_degree: DataFrame, edges: DataFrame) -> DataFrame:
    low_degree = low_degree.select("src", "dst", "weight")
    left = low_degree.toDF("corner", "a", "to_a")
    right = low_degree.toDF("corner", "b", "to_b")
    closing = edges.selectExpr(
        "least(src, dst) AS a", "greatest(src, dst) AS b", "weight"
    )
    return (
        left.join(right, "corner")
        .filter("a < b")
        .join(closing, ["a", "b"])
        .selectExpr(
            "stack(3, corner, a, to_b, weight, corner, b, to_a, weight, a, b, to_a, to_b)"
            " AS (src, dst, src_near, dst_near)"
        )
    )


def replicate_by_colour_triple(edges: DataFrame, n_colours: int) -> DataFrame:
    """Replicate each edge once per colour ``triple`` it belongs to, with the ``third`` colour."""
    endpoint_colours = [bucket(n_colours, endpoint) for endpoint in ("src", "dst")]
    replicated = edges.withColumn(
        "third", explode(sequence(lit(0), lit(n_colours - 1)))
    )
    triple = sort_array(array(*endpoint_colours, "third")).alias("triple")
    return replicated.select(
        "src", "dst", "weight", "third", endpoint_colours[0].alias("src_colour"), triple
    )


def _enumerate_triangles(src: np.ndarray, dst: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of triangles as three rows of edge indices: apex to smaller neighbour, apex to
    larger neighbour, and the closing edge. The edges must be sorted by (src, dst)."""
    keys = np.minimum(src, dst) << 32 | np.maximum(src, dst)
    key_order = np.argsort(keys)
    indices = np.arange(len(src))
    sorted_keys = np.append(keys[key_order], -1)
    n_wedges = np.searchsorted(src, src, "right") - indices - 1
    for batch in np.split(
        indices,
        find_run_starts(lengths_to_offsets(n_wedges)[:-1] // _WEDGE_BATCH_SIZE)[1:],
    ):
        left = np.repeat(batch, n_wedges[batch])
        right = concat_ranges(batch + 1, n_wedges[batch])
        closing_keys = dst[left] << 32 | dst[right]
        positions = np.searchsorted(sorted_keys[:-1], closing_keys)
        is_closed = sorted_keys[positions] == closing_keys
        yield np.stack(
            [left[is_closed], right[is_closed], key_order[positions[is_closed]]]
        )


def _compute_group_near_weights(group: pa.Table) -> pa.Table:
    group = group.sort_by([("src", "ascending"), ("dst", "ascending")])
    src, dst = np.unique([group["src"], group["dst"]], return_inverse=True)[1]
    weight, third_colour, src_colour = (
        group[name].to_numpy() for name in ("weight", "third", "src_colour")
    )
    src_near, dst_near = np.zeros((2, len(group)))
    for triangles in _enumerate_triangles(src, dst):
        left, right, closing = triangles[
            :, third_colour[triangles[2]] == src_colour[triangles[0]]
        ]
        is_left_to_right = src[closing] == dst[left]
        to_closing_src, to_closing_dst = np.where(
            is_left_to_right, (left, right), (right, left)
        )
        edge_indices = np.concatenate([left, right, closing])
        np.add.at(
            src_near,
            edge_indices,
            weight[np.concatenate([right, left, to_closing_src])],
        )
        np.add.at(
            dst_near,
            edge_indices,
            weight[np.concatenate([closing, closing, to_closing_dst])],
        )
    columns = [group["src"], group["dst"], src_near, dst_near]
    return pa.table(columns, ["src", "dst", "src_near", "dst_near"]).filter(
        src_near > 0
    )


def compute_near_weights(
    edges: DataFrame, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return (src, dst, src_near, dst_near) for each edge in a triangle, with src < dst.

    ``edges`` must have (src, dst, weight) with positive weights, and the degrees of both endpoints.
    """
    oriented, stats = measure(_orient_edges_by_degree(edges))
    min_core_degree = max(
        MIN_HEAVY_DEGREE, 2 * compute_colour_count(stats["rows"], edges_per_group)
    )
    core = oriented.filter(col("degree") >= min_core_degree)
    n_colours = compute_colour_count(n_core := core.count(), edges_per_group)
    n_partitions = block_count(edges.sparkSession, n_colours * n_core, edges_per_group)
    groups = (
        replicate_by_colour_triple(core, n_colours)
        .repartition(n_partitions, "triple")
        .groupBy("triple")
    )
    partials = groups.applyInArrow(
        lambda group: _compute_group_near_weights(group), _NEAR_WEIGHTS_SCHEMA
    )
    partials = partials.union(
        _low_degree_triangle_weights(
            oriented.filter(col("degree") < min_core_degree), oriented
        )
    )
    return partials.groupBy(*ordered_endpoints()).agg(
        expr("sum(if(src < dst, src_near, dst_near))").alias("src_near"),
        expr("sum(if(src < dst, dst_near, src_near))").alias("dst_near"),
    )
