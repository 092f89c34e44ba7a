"""Readers for edge-list text files: one pair of names per line, with no header or comments."""

from pyspark.sql import DataFrame, SparkSession


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_name AS file_name", "value AS line")


def read_edge_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (file_name, line) from a file, folder or glob, decompressing files as needed."""
    return _select_lines_with_file_name(spark.read.text(path))


def stream_edge_lines(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream (file_name, line) from files as they arrive in ``folder``."""
    return _select_lines_with_file_name(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(folder)
    )
