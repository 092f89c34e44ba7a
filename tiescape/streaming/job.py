"""Helpers for building a job's streaming queries and running them together."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiescape.runtime import materialize, temporary_tables
from tiescape.session import STREAM_SETTINGS, apply_default_settings


class StreamJob(NamedTuple):
    """Configured stream writers and a callable that reads their current output.

    Offsets and state are checkpointed in the job's folder, so a job recreated with the same
    folder resumes where the previous run stopped.
    """

    writers: list[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries in the background with ``every`` as the trigger interval."""
        return [writer.trigger(processingTime=every).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all available input in micro-batches, then stop and return the result."""
        queries = []
        try:
            for writer in self.writers:
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def foreach_update_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with new or updated rows and the batch ID."""
    apply_default_settings(stream.sparkSession, STREAM_SETTINGS)
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoints/main")


def foreach_materialized_batch(
    stream: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Like ``foreach_update_batch``, for callbacks that join the batch or read it more than once.

    Each batch is materialized first, so state is updated exactly once. It is read back through the
    job's own session because AQE is disabled in a stateful query's session.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(stream.sparkSession):
            process_batch(materialize(batch_df), batch_id)

    return foreach_update_batch(stream, folder, materialize_and_process)


def write_to_quarantine(
    rejected_df: DataFrame, folder: str, batch_id: int | None = None
) -> DataStreamWriter | None:
    """Quarantine rejected rows. For a stream, return a writer for a separate query. With
    ``batch_id``, write immediately, overwriting any output from an earlier attempt of that batch.
    """
    if batch_id is not None:
        rejected_df.write.parquet(
            f"{folder}/quarantine/batch={batch_id}", mode="overwrite"
        )
        return None
    writer = rejected_df.writeStream.format("parquet").option(
        "path", f"{folder}/quarantine"
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoints/quarantine")
