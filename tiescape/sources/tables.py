"""Parquet readers for the built-in analyses. Schemas list only the columns that are used."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "edge_lines": "line_id bigint, file_name string, line string",
    "interactions": (
        "interaction_id bigint, src string, dst string, "
        "happened_at timestamp, received_at timestamp"
    ),
    "graph_nodes": "node bigint, name string, community bigint",
    "graph_edges": "src bigint, dst bigint, weight bigint",
    "map_nodes": "node bigint, name string, community bigint, degree bigint, colour string",
    "node_vectors": "node bigint, vector array<float>",
    "map_layout": "node bigint, x double, y double",
    "kept_communities": "community bigint, size_rank int",
    "community_labels": "line_no bigint, community bigint, community_label string",
    "walk_states": "walker_id bigint, prev_node bigint, cur_node bigint",
    "coarse_vectors": "vec_id bigint, vector array<float>",
    "documents": "doc_id bigint, text string",
    "events": "user_id bigint, event_type string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream_interactions(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream interactions from Parquet files as they arrive in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS["interactions"])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)
