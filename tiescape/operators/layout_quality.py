"""Quantitative quality metrics for embeddings and layouts, in place of visual inspection."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    log,
    sequence,
)

from tiescape.functions.plane import bounding_box
from tiescape.functions.vectors import distance, mean_vector
from tiescape.operators.affinities import joint_probabilities, tsne_neighbour_count
from tiescape.operators.graph import join_endpoints
from tiescape.operators.neighbours import nearest_neighbours
from tiescape.runtime import (
    with_lookup_join_hint,
    materialize,
    measure,
    run_parallel_and_union,
)

# The Student-t kernel is nearly linear across a cell of this width.
MIN_CELL_WIDTH = 0.25


def community_cohesion(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Return each community's mean distance to its centroid (``spread``) and its nearest centroid.

    Takes (community, vector) rows. Communities that overlap here will also overlap in the layout.
    """
    centroids = materialize(
        vectors.groupBy("community").agg(
            mean_vector("vector", dimensions).alias("centre")
        )
    )
    spreads = (
        vectors.join(centroids, "community")
        .groupBy("community")
        .agg(
            count("*").alias("n_vectors"),
            avg(distance("vector", "centre")).alias("spread"),
        )
    )
    nearest = nearest_neighbours(centroids.toDF("node", "vector"), 1).selectExpr(
        "node AS community", "nbr AS nearest_community", "dist AS nearest_dist"
    )
    return spreads.join(nearest, "community", "left")


def neighbour_preservation(points: DataFrame, k: int = 10) -> DataFrame:
    """Count how many of each node's ``k`` nearest neighbours in the embedding are also among its
    ``k`` nearest in the layout (``n_shared``). Takes (node, vector, x, y) rows."""
    points = materialize(points)
    spaces = [points, points.withColumn("vector", array("x", "y"))]
    neighbours = run_parallel_and_union(
        points.sparkSession, lambda space: nearest_neighbours(space, k), spaces
    )
    duplicate_count = count("*") - count_distinct("nbr")
    shared_counts = neighbours.groupBy("node").agg(
        duplicate_count.cast("int").alias("n_shared")
    )
    return (
        points.select("node")
        .join(shared_counts, "node", "left")
        .fillna({"n_shared": 0})
    )


def _cell_moments(layout: DataFrame, bbox: dict) -> DataFrame:
    """Compute point count, mean and covariance per grid cell, doubling the cell width per level."""
    extent = max(
        bbox["max_x"] - bbox["min_x"], bbox["max_y"] - bbox["min_y"], MIN_CELL_WIDTH
    )
    levels = explode(
        sequence(lit(0), lit(math.floor(math.log2(extent / MIN_CELL_WIDTH))))
    )
    shifted = layout.select(
        (col("x") - bbox["min_x"]).alias("x"),
        (col("y") - bbox["min_y"]).alias("y"),
        levels.alias("level"),
    ).withColumn("width", MIN_CELL_WIDTH * F.pow(2.0, "level"))
    binned = shifted.selectExpr(
        "level",
        "width",
        "x % width AS u",
        "y % width AS v",
        "(x - x % width) / width AS i",
        "(y - y % width) / width AS j",
    )
    moments = """named_struct(
        'n', double(count(*)), 'x', i * width + avg(u), 'y', j * width + avg(v),
        'xx', var_pop(u), 'yy', var_pop(v), 'xy', covar_pop(u, v))"""
    return binned.groupBy("level", "width", "i", "j").agg(expr(moments).alias("cell"))


def _estimate_normalizer(layout: DataFrame, bbox: dict) -> DataFrame:
    """Estimate the sum of 1 / (1 + d^2) over all ordered pairs of distinct points, as one value.

    Each pair of points is counted through its cells, at the one grid level where the cells are not
    adjacent but their parents are, or else at the finest level. Each cell therefore joins at most
    36 cells. A cell pair contributes a second-order expansion around its mean squared distance.
    """
    cells, stats = measure(_cell_moments(layout, bbox).drop("width"))
    interaction_lists = (
        cells.selectExpr("level", "i AS own_i", "j AS own_j", "cell AS own")
        .withColumn("place", explode(sequence(lit(0), lit(35))))
        .withColumn("i", expr("own_i - own_i % 2 + (place div 6 - 2)"))
        .withColumn("j", expr("own_j - own_j % 2 + (place % 6 - 2)"))
        .filter("level = 0 OR abs(i - own_i) > 1 OR abs(j - own_j) > 1")
    )
    pairs = interaction_lists.join(
        with_lookup_join_hint(cells, stats["rows"]), ["level", "i", "j"]
    ).selectExpr(
        "own.n * cell.n AS n",
        "if(i = own_i AND j = own_j, own.n, 0) AS with_itself",
        *[f"own.{name} - cell.{name} AS {name}" for name in ("x", "y")],
        *[f"own.{name} + cell.{name} AS {name}" for name in ("xx", "yy", "xy")],
    )
    kernel = expr("1 / (1 + x * x + y * y + xx + yy)")
    variance = expr(
        "4 * (x * x * xx + 2 * x * y * xy + y * y * yy) + (xx + yy) * (xx + yy)"
    )
    contribution = col("n") * (kernel + variance * kernel**3) - col("with_itself")
    return pairs.select(F.sum(contribution))


def tsne_kl_divergence(points: DataFrame, perplexity: float = 5) -> DataFrame:
    """Return the t-SNE loss of (node, vector, x, y) rows as one (n_nodes, kl_divergence) row.

    The neighbour terms are exact; the normalising sum is accurate to about 0.1%.
    """
    points, bbox = measure(points, **bounding_box())
    n_nodes = lit(bbox["rows"]).cast("long").alias("n_nodes")
    if bbox["rows"] < 2:
        return points.agg(n_nodes, lit(None).cast("double").alias("kl_divergence"))
    neighbours = nearest_neighbours(points, tsne_neighbour_count(perplexity))
    pairs = joint_probabilities(neighbours, perplexity, bbox["rows"])
    pairs = join_endpoints(pairs, points, "x", "y")
    neg_log_kernel = expr("log1p(pow(src_x - dst_x, 2) + pow(src_y - dst_y, 2))")
    neighbour_terms = 2 * F.sum(col("prob") * (log("prob") + neg_log_kernel))
    divergence = col("local") + log(_estimate_normalizer(points, bbox).scalar())
    return pairs.agg(neighbour_terms.alias("local")).select(
        n_nodes, divergence.alias("kl_divergence")
    )
