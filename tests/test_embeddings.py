import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.brute_force import cosine, edge_similarity_auc, create_df, read_rows
from tests.stage_metrics import measure_shuffle_bytes
from tiescape.operators import skipgram
from tiescape.operators.skipgram import train_skipgram
from tiescape.queries.communities import KEPT_NODES_SQL
from tiescape.runtime import measure


def assert_embedding_quality(vectors, edges):
    matrix = np.array(list(vectors.values()))
    assert (
        matrix.shape[1] == 20 and np.isfinite(matrix).all() and matrix.any(axis=1).all()
    )
    embedded_edges = [edge for edge in edges if set(edge) <= vectors.keys()]
    assert edge_similarity_auc(embedded_edges, vectors, cosine) > 0.9


def test_variable_length_walks_yield_deterministic_vectors_for_all_nodes(spark):
    walks = create_df(spark, walk=[[1, 2, 3, 2], [3, 1], [2**62], [], None, [3, 1]])
    first_run = dict(train_skipgram(walks, dimensions=3, epochs=2).collect())
    assert {node: len(vector) for node, vector in first_run.items()} == {
        1: 3,
        2: 3,
        3: 3,
        2**62: 3,
    }
    second_run = dict(
        train_skipgram(walks.repartition(3), dimensions=3, epochs=2).collect()
    )
    np.testing.assert_allclose(
        [second_run[node] for node in first_run], list(first_run.values()), rtol=1e-5
    )


@pytest.fixture(scope="module")
def heavy_hub_tables(sample_tables, tmp_path_factory):
    """Write the sample graph plus a hub connected to every node at 50 times the typical weight."""
    folder = tmp_path_factory.mktemp("hub")
    nodes, edges = (
        read_rows(sample_tables, name) for name in ("graph_nodes", "graph_edges")
    )
    edges += [{"src": -1, "dst": row["node"], "weight": 1000} for row in nodes]
    communities = [row["community"] for row in nodes]
    nodes.append(
        {
            "node": -1,
            "name": "hub",
            "community": max(communities, key=communities.count),
        }
    )
    for name, rows in (("graph_nodes", nodes), ("graph_edges", edges)):
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return str(folder)


def test_epoch_does_not_shuffle_cached_walks(spark, monkeypatch):
    plans, original_in_blocks = [], skipgram.in_blocks

    def spy_in_blocks(*args):
        trained_df = original_in_blocks(*args)
        plans.append(trained_df._jdf.queryExecution().executedPlan().toString())
        return trained_df

    monkeypatch.setattr(skipgram, "in_blocks", spy_in_blocks)
    train_skipgram(create_df(spark, walk=[[1, 2, 3, 2], [3, 1]]), epochs=2)
    for plan in plans:
        downstream_plan, cache_scan, _ = plan.partition("InMemoryTableScan")
        assert cache_scan and "Exchange" not in downstream_plan


def test_shuffle_bytes_per_model_row_are_close_to_vector_size(spark):
    walks = create_df(
        spark, walk=np.random.default_rng(0).integers(5000, size=(2500, 4)).tolist()
    )
    one_epoch_bytes, three_epoch_bytes = (
        measure_shuffle_bytes(spark, lambda: train_skipgram(walks, epochs=epochs))
        for epochs in (1, 3)
    )
    # Each of the two blocks covers about 63% of the nodes, and each epoch shuffles their model
    # rows to the block and back.
    assert (three_epoch_bytes - one_epoch_bytes) / (2 * 2 * 2 * 0.63 * 5000) < 165
