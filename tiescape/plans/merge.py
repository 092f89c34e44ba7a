"""A versioned graph that is updated incrementally from batches of interactions.

Each batch writes only its delta, as a *layer* of new nodes and edge weight increments. The graph is
the sum of its layers, which are periodically compacted into a single new layer.

A version is defined by a small commit file that lists its layers. That file is written last, so a
reader sees the old graph or the new one but never a mix. Versions also track the interactions they
have ingested, so a fully or partially replayed batch is not counted twice. A single writer is
assumed.
"""

import json
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from tiescape.operators.graph import (
    DEFAULT_MIN_WEIGHT,
    Graph,
    simplify_graph,
    join_endpoints,
)
from tiescape.operators.pairs import deduplicate_interactions
from tiescape.operators.upsert import compute_graph_delta, get_next_node_id
from tiescape.runtime import measure
from tiescape.sources.folders import list_folder, read_small_file, write_small_file
from tiescape.sources.graph_store import read_graph, write_graph

MAX_LAYERS = 16


class _GraphVersion(NamedTuple):
    layers: list[str]
    deliveries: list[
        str
    ]  # Layers, active or compacted, that store ingested interaction ids.
    next_id: int


def _union_layers(layers: list[Graph]) -> Graph:
    """Union the rows of all layers. An edge may appear more than once."""
    return Graph(*(reduce(DataFrame.unionByName, tables) for tables in zip(*layers)))


def _aggregate_edge_weights(rows: Graph) -> Graph:
    return Graph(
        rows.nodes,
        rows.edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
    )


class IncrementalGraph:
    def __init__(self, spark: SparkSession, folder: str, max_layers: int = MAX_LAYERS):
        self._spark = spark
        self._folder = folder
        self._max_layers = max_layers

    def start_from(self, nodes: DataFrame, edge_rows: DataFrame) -> None:
        """Commit a cleaned copy of a saved graph as the first version, unless one exists."""
        if not self._commit_names():
            layer = self._write_layer(simplify_graph(nodes, edge_rows))
            self._commit(_GraphVersion([layer], [], get_next_node_id(nodes, edge_rows)))

    def current(self) -> Graph:
        latest = self._latest()
        return (
            _aggregate_edge_weights(self._rows(latest))
            if len(latest.layers) > 1
            else self._rows(latest)
        )

    def merge(
        self, interactions: DataFrame, min_weight: int = DEFAULT_MIN_WEIGHT
    ) -> DataFrame:
        """Upsert a batch of interactions. Returns all edges with their endpoint names and merge
        ``status``; the result is lazy and costs nothing unless it is used."""
        latest = self._latest()
        nodes, edges = base_graph = self._rows(latest)
        edges = edges.selectExpr("*", "string(NULL) AS status")
        new_interactions, stats = measure(
            self._unseen(deduplicate_interactions(interactions), latest)
        )
        if stats["rows"]:
            delta = compute_graph_delta(
                base_graph, new_interactions, latest.next_id, min_weight
            )
            self._append(
                latest, Graph(delta.nodes, delta.edges.drop("status")), new_interactions
            )
            nodes, edges = _union_layers([Graph(nodes, edges), delta])
        edges = edges.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight"),
            bool_or(col("status") == "inserted").alias("is_new"),
        )
        is_new = col("is_new")
        status = (
            when(is_new, "inserted").when(~is_new, "updated").otherwise("unchanged")
        )
        named_edges = join_endpoints(edges, nodes, "name")
        return named_edges.select(
            "src", "dst", "src_name", "dst_name", "weight", status.alias("status")
        )

    def _unseen(self, interactions: DataFrame, version: _GraphVersion) -> DataFrame:
        if not version.deliveries:
            return interactions
        paths = [f"{self._data(layer)}/interactions" for layer in version.deliveries]
        ingested_ids = self._spark.read.schema("interaction_id bigint").parquet(*paths)
        duplicate_ids = ingested_ids.join(interactions, "interaction_id", "left_semi")
        return interactions.join(duplicate_ids, "interaction_id", "left_anti")

    def _append(self, latest: _GraphVersion, delta: Graph, ingested: DataFrame) -> None:
        base_layers = latest.layers
        next_id = latest.next_id + delta.nodes.count()
        if len(base_layers) >= self._max_layers:
            base_layers = []
            delta = _aggregate_edge_weights(_union_layers([self._rows(latest), delta]))
        layer = self._write_layer(delta)
        ingested.select("interaction_id").write.parquet(
            f"{self._data(layer)}/interactions"
        )
        self._commit(
            _GraphVersion([*base_layers, layer], [*latest.deliveries, layer], next_id)
        )

    def _data(self, layer: str) -> str:
        return f"{self._folder}/layers/{layer}"

    def _rows(self, version: _GraphVersion) -> Graph:
        return _union_layers(
            [read_graph(self._spark, self._data(layer)) for layer in version.layers]
        )

    def _write_layer(self, graph: Graph) -> str:
        layer = f"{len(self._commit_names()):08d}-{uuid.uuid4().hex}"
        write_graph(graph, self._data(layer))
        return layer

    def _commit_names(self) -> list[str]:
        names = list_folder(self._spark, f"{self._folder}/commits")
        return [name for name in names if name.endswith(".json")]

    def _latest(self) -> _GraphVersion:
        if not (names := self._commit_names()):
            raise FileNotFoundError(f"No graph has been stored in {self._folder}.")
        commit_json = read_small_file(
            self._spark, f"{self._folder}/commits/{names[-1]}"
        )
        return _GraphVersion(**json.loads(commit_json))

    def _commit(self, version: _GraphVersion) -> None:
        path = f"{self._folder}/commits/{len(self._commit_names()):08d}.json"
        write_small_file(self._spark, path, json.dumps(version._asdict()).encode())
