"""Read and write graphs stored as a folder with ``nodes`` and ``edges`` Parquet tables."""

from pyspark.sql import SparkSession

from tiescape.operators.graph import Graph
from tiescape.sources.tables import SCHEMAS


def write_graph(graph: Graph, folder: str) -> Graph:
    """Write the graph, overwriting any existing one, and read it back."""
    node_cols = [
        name for name in ("node", "name", "community") if name in graph.nodes.columns
    ]
    graph.nodes.select(*node_cols).write.parquet(f"{folder}/nodes", mode="overwrite")
    graph.edges.select("src", "dst", "weight").write.parquet(
        f"{folder}/edges", mode="overwrite"
    )
    return read_graph(graph.nodes.sparkSession, folder)


def read_graph(spark: SparkSession, folder: str) -> Graph:
    """Read a graph. Nodes are (node, name, community); community is null before clustering."""
    return Graph(
        spark.read.schema(SCHEMAS["graph_nodes"]).parquet(f"{folder}/nodes"),
        spark.read.schema(SCHEMAS["graph_edges"]).parquet(f"{folder}/edges"),
    )
