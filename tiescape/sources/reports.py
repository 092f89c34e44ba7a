"""Save reports and quarantine rejected rows so that no data is dropped silently."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def save_table(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing output, and read it back.

    If ``by`` is given, the output is partitioned by that column.
    """
    df.write.parquet(path, mode="overwrite", partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def quarantine(rejected_df: DataFrame, path: str, description: str) -> DataFrame:
    """Like ``save_table``, but log a warning with the row count and ``description`` if non-empty."""
    observation = Observation()
    saved_df = save_table(
        rejected_df.observe(observation, F.count("*").alias("rows")), path
    )
    if count := observation.get["rows"]:
        log.warning("Found %d %s; see %s", count, description, path)
    return saved_df
