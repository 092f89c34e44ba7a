"""Brute-force reference implementations and helpers for building small test inputs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tiescape.operators.graph import Graph


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def create_pairs_df(spark, pair_counts):
    """Create a (src, dst) DataFrame from {"ab": count} or {(a, b): count}."""
    rows = [tuple(pair) for pair, count in pair_counts.items() for _ in range(count)]
    endpoints = (pa.array([row[i] for row in rows], pa.string()) for i in (0, 1))
    return create_df(spark, src=next(endpoints), dst=next(endpoints))


def create_graph(spark, weights, isolated=()):
    """Create a graph from {(smaller_id, larger_id): weight}."""
    nodes = sorted({node for edge in weights for node in edge} | set(isolated))
    src, dst = (pa.array([edge[i] for edge in weights], pa.int64()) for i in (0, 1))
    edges = create_df(
        spark, src=src, dst=dst, weight=pa.array(weights.values(), pa.int64())
    )
    return Graph(create_df(spark, node=pa.array(nodes, pa.int64())), edges)


def create_vectors_df(spark, matrix):
    vectors = pa.array(np.asarray(matrix).tolist(), pa.list_(pa.float32()))
    return create_df(spark, node=np.arange(len(matrix)), vector=vectors)


def generate_clustered_vectors(count, dimensions, seed=0):
    """Generate float32 vectors in clusters of about twenty."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(count // 20 + 1, dimensions))
    assigned_centres = centres[rng.integers(len(centres), size=count)]
    return (assigned_centres + 0.15 * rng.normal(size=assigned_centres.shape)).astype(
        np.float32
    )


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_edge_pairs(data_dir):
    """Count the occurrences of each sorted name pair in the ``edge_lines`` table."""
    split_lines = [
        (row["line"] or "").split() for row in read_rows(data_dir, "edge_lines")
    ]
    return Counter(tuple(sorted(names[:2])) for names in split_lines if len(names) >= 2)


def read_edge_weights(data_dir):
    """Return the saved graph as {(smaller_id, larger_id): total weight}, skipping invalid edges."""
    node_ids = {row["node"] for row in read_rows(data_dir, "graph_nodes")}
    weights = Counter()
    for row in read_rows(data_dir, "graph_edges"):
        endpoints = {row["src"], row["dst"]}
        if len(endpoints) == 2 and endpoints <= node_ids and row["weight"] >= 1:
            weights[min(endpoints), max(endpoints)] += row["weight"]
    return weights


def read_valid_vectors(data_dir, table, dimensions):
    """Return the ids of valid vectors in ascending order, and those vectors as a matrix."""
    rows = sorted(tuple(row.values())[:2] for row in read_rows(data_dir, table))
    rows = [(key, np.array(v, float)) for key, v in rows if v and len(v) == dimensions]
    ids, vectors = zip(*[(key, v) for key, v in rows if np.isfinite(v).all()])
    return list(ids), np.array(vectors)


# (numerator, denominator) of each set distance, given the number of dimensions that are nonzero
# in both vectors (tt), in only one (tf, ft) or in neither (ff).
SET_DISTANCES = {
    "jaccard": lambda tt, tf, ft, ff: (tf + ft, tt + tf + ft),
    "dice": lambda tt, tf, ft, ff: (tf + ft, 2 * tt + tf + ft),
    "matching": lambda tt, tf, ft, ff: (tf + ft, tt + tf + ft + ff),
    "russellrao": lambda tt, tf, ft, ff: (tf + ft + ff, tt + tf + ft + ff),
    "yule": lambda tt, tf, ft, ff: (2 * tf * ft, tt * ff + tf * ft),
}


def pairwise_distances(matrix, metric="euclidean"):
    """Return the pairwise distance matrix with infinity on the diagonal."""
    matrix = np.asarray(matrix, float)
    abs_diffs = np.abs(matrix[:, None] - matrix[None])
    if metric in ("cosine", "correlation"):
        centred = matrix - matrix.mean(axis=1, keepdims=True) * (
            metric == "correlation"
        )
        unit = centred / np.linalg.norm(centred, axis=1, keepdims=True)
        result = np.where(
            abs_diffs.any(axis=2), 1 - (unit[:, None] * unit[None]).sum(axis=2), 0
        )
    elif metric == "canberra":
        result = (
            abs_diffs / np.maximum(np.abs(matrix[:, None]) + np.abs(matrix), 1e-300)
        ).sum(axis=2)
    elif metric == "braycurtis":
        sums = np.abs(matrix[:, None] + matrix).sum(axis=2)
        result = np.divide(
            abs_diffs.sum(axis=2), sums, out=np.zeros_like(sums), where=sums > 0
        )
    elif metric in ("seuclidean", "mahalanobis"):
        covariance = np.cov(matrix.T)
        diffs = matrix[:, None] - matrix
        covariance = (
            covariance if metric == "mahalanobis" else np.diag(covariance.diagonal())
        )
        result = np.sqrt(
            (diffs @ np.linalg.pinv(covariance, 1e-13) * diffs).sum(axis=2)
        )
    elif metric == "hamming":
        result = (abs_diffs > 0).mean(axis=2)
    elif metric in SET_DISTANCES:
        match_codes = 2 * (matrix[:, None] != 0) + (matrix != 0)
        tt, tf, ft, ff = ((match_codes == code).sum(axis=2) for code in (3, 2, 1, 0))
        numerator, denominator = SET_DISTANCES[metric](tt, tf, ft, ff)
        result = np.where(tf + ft > 0, numerator / np.maximum(denominator, 1), 0)
    else:
        order = {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}[metric]
        result = np.linalg.norm(abs_diffs, order, axis=2)
    np.fill_diagonal(result, np.inf)
    return result


def find_nearest_neighbours(matrix, k, metric="euclidean"):
    """Return indices and distances of each row's ``k`` nearest neighbours; lower index wins ties."""
    distances = pairwise_distances(matrix, metric)
    indices = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(matrix) - 1)]
    return indices, np.take_along_axis(distances, indices, axis=1)


def principal_components(matrix):
    centred = matrix - matrix.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2].T
    return centred @ (axes * np.sign(axes[np.abs(axes).argmax(axis=0), [0, 1]]))


def layout_score(matrix, positions):
    """Return the mean fraction of each vector's ten nearest neighbours preserved in the layout."""
    neighbours = zip(
        find_nearest_neighbours(matrix, 10)[0],
        find_nearest_neighbours(positions, 10)[0],
    )
    return (
        np.mean([len(set(high_dim) & set(low_dim)) for high_dim, low_dim in neighbours])
        / 10
    )


def sampled_layout_score(matrix, positions):
    """Estimate ``layout_score`` by comparing every eighth row against all other rows."""

    def ten_nearest(rows, query_index):
        squared_distances = np.square(rows - rows[query_index]).sum(axis=1)
        squared_distances[query_index] = np.inf
        return set(np.argpartition(squared_distances, 10)[:10])

    sample = range(0, len(matrix), 8)
    return (
        np.mean(
            [len(ten_nearest(matrix, n) & ten_nearest(positions, n)) for n in sample]
        )
        / 10
    )


def get_positions(rows, key="node"):
    """Return the (x, y) coordinates of collected rows, sorted by ``key``."""
    return np.array([(row.x, row.y) for row in sorted(rows, key=lambda row: row[key])])


def edge_similarity_auc(edges, node_vectors, similarity_fn):
    """Estimate the probability that an edge's endpoints are more similar than a random pair."""
    node_index = {node: index for index, node in enumerate(node_vectors)}
    matrix = np.array(list(node_vectors.values()), float)
    endpoints = np.array([(node_index[a], node_index[b]) for a, b in edges]).T
    random_pairs = np.random.default_rng(0).integers(len(matrix), size=(2, 20_000))
    random_pairs = random_pairs[:, random_pairs[0] != random_pairs[1]]
    baseline = np.sort(similarity_fn(*matrix[random_pairs]))
    return np.searchsorted(baseline, similarity_fn(*matrix[endpoints])).mean() / len(
        baseline
    )


def cosine(left, right):
    return (
        (left * right).sum(axis=1)
        / np.linalg.norm(left, axis=1)
        / np.linalg.norm(right, axis=1)
    )


def nearness(left, right):
    return -np.linalg.norm(left - right, axis=1)
