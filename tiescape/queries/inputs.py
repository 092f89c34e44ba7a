"""Input loaders shared by the analyses."""

from pyspark.sql import DataFrame, SparkSession

from tiescape.functions.vectors import is_valid_vector
from tiescape.operators.graph import Graph, simplify_graph, materialize_pair_counts
from tiescape.operators.pairs import deduplicate_interactions, parse_pairs
from tiescape.operators.skipgram import DIMENSIONS
from tiescape.runtime import resolve_output_folder
from tiescape.sources.map_folder import MapFolder
from tiescape.sources.tables import read_table

EMBEDDING_DIMENSIONS = 64


def load_line_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return parse_pairs(read_table(spark, folder, "edge_lines"))


def load_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_pair_counts(load_line_pairs(spark, folder))


def load_interaction_pairs(
    spark: SparkSession, folder: str, *extra_cols: str
) -> DataFrame:
    return deduplicate_interactions(
        read_table(spark, folder, "interactions"), *extra_cols
    )


def load_saved_graph(spark: SparkSession, folder: str) -> Graph:
    """Load the saved graph and simplify it, as edits may have left invalid or duplicate edges."""
    nodes, raw_edges = (
        read_table(spark, folder, name) for name in ("graph_nodes", "graph_edges")
    )
    return simplify_graph(nodes, raw_edges)


def load_valid_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "node_vectors").filter(
        is_valid_vector("vector", DIMENSIONS)
    )


def load_valid_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid rows of the ``embeddings`` table as (node, vector, label)."""
    embeddings = read_table(spark, folder, "embeddings").toDF("node", "vector", "label")
    return embeddings.filter(is_valid_vector("vector", EMBEDDING_DIMENSIONS))


def results(spark: SparkSession, output: str | None) -> MapFolder:
    return MapFolder(spark, resolve_output_folder(spark, output))
