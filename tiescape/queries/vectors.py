"""Validating saved embeddings and building the nearest-neighbour graphs used for layouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiescape.functions.vectors import is_valid_vector, norm
from tiescape.operators import neighbours
from tiescape.operators.affinities import fuzzy_graph, joint_probabilities
from tiescape.operators.layout_quality import community_cohesion
from tiescape.operators.neighbour_descent import approximate_neighbours
from tiescape.operators.skipgram import DIMENSIONS
from tiescape.plans.reduce import validate_vectors
from tiescape.queries.inputs import results, load_valid_embeddings, load_valid_vectors
from tiescape.queries.shared_sql import (
    VALID_VECTORS_CTE,
    bisection_weights_sql,
    knn_sql,
    valid_vector_sql,
)
from tiescape.runtime import run_parallel_and_union
from tiescape.sources.tables import read_table

COMPARED_METRICS = "euclidean", "manhattan", "chebyshev", "cosine", "correlation"
ADDITIONAL_METRICS = "canberra", "hamming", "braycurtis", "seuclidean", "mahalanobis"
SET_METRICS = "jaccard", "dice", "matching", "russellrao", "yule"


def load_node_vectors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save valid embeddings, quarantine invalid ones, and return each node's status."""
    map_folder = results(spark, output)
    valid_vectors, invalid_vectors = validate_vectors(
        read_table(spark, folder, "node_vectors"), map_folder
    )
    saved_vectors = map_folder.vectors.write(valid_vectors).select(
        "node", lit("ok").alias("status"), "vector", norm("vector").alias("norm")
    )
    return saved_vectors.unionByName(
        invalid_vectors.select("node", "status"), allowMissingColumns=True
    )


VECTOR_STATUS_SQL = f"""
SELECT node, status, if(status = 'ok', vector, NULL) AS vector,
       if(status = 'ok', sqrt(list_sum([v::DOUBLE * v FOR v IN vector])), NULL) AS norm
FROM (
    SELECT *, CASE WHEN vector IS NULL THEN 'missing' WHEN len(vector) <> 20 THEN 'wrong_length'
                   WHEN {valid_vector_sql("vector", 20)} THEN 'ok' ELSE 'not_finite' END AS status
    FROM node_vectors
)"""


def community_vector_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the embeddings separate communities, as a check before running a layout."""
    members = load_valid_vectors(spark, folder).join(
        read_table(spark, folder, "map_nodes"), "node"
    )
    return community_cohesion(members.select("community", "vector"), DIMENSIONS)


COHESION_SQL = f"""WITH {VALID_VECTORS_CTE},
members AS (FROM vectors JOIN map_nodes USING (node)),
entries AS (SELECT community, unnest(vector) AS v, unnest(range(20)) AS i FROM members),
centres AS (
    SELECT community AS node, list(v ORDER BY i) AS vector
    FROM (SELECT community, i, avg(v) AS v FROM entries GROUP BY 1, 2) GROUP BY 1
),
closest AS ({knn_sql("centres", 1)})
SELECT community, count(*) AS n_vectors, avg(list_distance(m.vector, c.vector)) AS spread,
       nbr AS nearest_community, dist AS nearest_dist
FROM members m JOIN centres c ON c.node = community LEFT JOIN closest ON closest.node = community
GROUP BY ALL"""


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's 15 exact nearest neighbours in embedding space."""
    return neighbours.nearest_neighbours(load_valid_vectors(spark, folder), 15)


NEAREST_NEIGHBOURS_SQL = f"WITH {VALID_VECTORS_CTE} {knn_sql('vectors', 15)}"


def approx_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return 15 approximate nearest neighbours per node, with high recall in near-linear time."""
    return approximate_neighbours(load_valid_vectors(spark, folder), 15)


def _top3_neighbours_by_metric(
    vectors: DataFrame, metrics: Sequence[str], decimals: int | None
) -> DataFrame:
    vector_stores = neighbours.build_vector_stores(vectors, 3, metrics)

    def find_neighbours(metric: str) -> DataFrame:
        knn = neighbours.nearest_neighbours(vector_stores[metric], 3, metric, decimals)
        return knn.select(lit(metric).alias("metric"), "*")

    return run_parallel_and_union(
        vectors.sparkSession, find_neighbours, metrics
    ).withColumnRenamed("node", "vec_id")


def _load_quantized_vectors(spark: SparkSession, folder: str) -> DataFrame:
    vectors = read_table(spark, folder, "coarse_vectors").toDF("node", "vector")
    return vectors.filter(is_valid_vector("vector", DIMENSIONS))


def nearest_neighbours_more_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quantized vector's three nearest neighbours under five additional metrics."""
    return _top3_neighbours_by_metric(
        _load_quantized_vectors(spark, folder), ADDITIONAL_METRICS, 9
    )


def nearest_neighbours_set_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each quantized vector's three nearest neighbours under five set metrics.

    Vectors are compared as sets of their non-zero indices.
    """
    return _top3_neighbours_by_metric(
        _load_quantized_vectors(spark, folder), SET_METRICS, None
    )


SET_NEIGHBOURS_SQL = f"""WITH sets AS (
    SELECT vec_id, list_sum([(vector[i + 1] <> 0)::INT << i FOR i IN range(20)])::INT AS bits
    FROM coarse_vectors WHERE {valid_vector_sql("vector", 20)}
),
pairs AS (
    SELECT one.vec_id, other.vec_id AS nbr, bit_count(one.bits & other.bits)::DOUBLE AS t,
           bit_count(one.bits) - t AS a, bit_count(other.bits) - t AS b, 20 - t - a - b AS z
    FROM sets one JOIN sets other ON one.vec_id <> other.vec_id
),
distances AS (
    SELECT metric, vec_id, nbr,
           CASE WHEN a + b = 0 THEN 0
                WHEN metric = 'jaccard' THEN (a + b) / (t + a + b)
                WHEN metric = 'dice' THEN (a + b) / (2 * t + a + b)
                WHEN metric = 'matching' THEN (a + b) / 20
                WHEN metric = 'russellrao' THEN (20 - t) / 20
                WHEN a * b = 0 THEN 0 ELSE 2 * a * b / (t * z + a * b) END AS dist
    FROM pairs, unnest({list(SET_METRICS)}) m(metric)
)
SELECT metric, vec_id,
       row_number() OVER (PARTITION BY metric, vec_id ORDER BY dist, nbr)::INT AS nbr_rank,
       nbr, dist
FROM distances QUALIFY nbr_rank <= 3"""


def nearest_neighbours_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three nearest neighbours of each ``embeddings`` row under five metrics."""
    return _top3_neighbours_by_metric(
        load_valid_embeddings(spark, folder), COMPARED_METRICS, None
    )


NEIGHBOURS_BY_METRIC_SQL = f"""WITH plain AS (
    SELECT vec_id, embedding::DOUBLE[] AS v, list_avg(embedding::DOUBLE[]) AS mean
    FROM embeddings WHERE {valid_vector_sql("embedding", 64)}
),
vectors AS (
    SELECT metric, vec_id, if(metric = 'correlation', [x - mean FOR x IN v], v) AS v
    FROM plain, unnest({list(COMPARED_METRICS)}) m(metric)
    WHERE CASE metric WHEN 'cosine' THEN list_dot_product(v, v) > 0
                      WHEN 'correlation' THEN list_min(v) < list_max(v) ELSE true END
),
distances AS (
    SELECT metric, a.vec_id, b.vec_id AS nbr,
           CASE WHEN a.v = b.v THEN 0
                WHEN metric = 'euclidean' THEN list_distance(a.v, b.v)
                WHEN metric = 'manhattan'
                    THEN list_sum([abs(z[1] - z[2]) FOR z IN list_zip(a.v, b.v)])
                WHEN metric = 'chebyshev'
                    THEN list_max([abs(z[1] - z[2]) FOR z IN list_zip(a.v, b.v)])
                ELSE greatest(list_cosine_distance(a.v, b.v), 0) END AS dist
    FROM vectors a JOIN vectors b USING (metric) WHERE a.vec_id <> b.vec_id
)
SELECT metric, vec_id,
       row_number() OVER (PARTITION BY metric, vec_id ORDER BY dist, nbr)::INT AS nbr_rank,
       nbr, dist
FROM distances QUALIFY nbr_rank <= 3"""


def umap_fuzzy_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Build the calibrated, symmetric UMAP fuzzy graph with the default of four neighbours."""
    return fuzzy_graph(
        neighbours.nearest_neighbours(load_valid_vectors(spark, folder), 3), 4
    )


FUZZY_GRAPH_SQL = f"""WITH RECURSIVE {VALID_VECTORS_CTE},
gaps AS (
    SELECT node, nbr,
           greatest(dist - min(nullif(dist, 0)) OVER (PARTITION BY node), 0) AS gap
    FROM ({knn_sql("vectors", 3)})
),
{bisection_weights_sql("sum(w)", 2)}
SELECT least(node, nbr) AS src, greatest(node, nbr) AS dst, 1 - product(1 - w) AS strength
FROM weights GROUP BY ALL"""


def tsne_affinities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the t-SNE joint probabilities with the default perplexity of five."""
    return joint_probabilities(nearest_neighbours(spark, folder), 5)


JOINT_PROBABILITIES_SQL = f"""WITH RECURSIVE {VALID_VECTORS_CTE},
gaps AS (
    SELECT node, nbr, dist * dist - min(dist * dist) OVER (PARTITION BY node) AS gap
    FROM ({knn_sql("vectors", 15)})
),
{bisection_weights_sql("sum(w) * exp(-sum(w * ln(greatest(w, 1e-300))) / sum(w))", 5)}
SELECT least(node, nbr) AS src, greatest(node, nbr) AS dst,
       sum(share) / (SELECT 2 * count(*) FROM vectors) AS prob
FROM (SELECT *, w / sum(w) OVER (PARTITION BY node) AS share FROM weights) GROUP BY 1, 2"""
