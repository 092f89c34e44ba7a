"""Streaming pair counts: overall, per day, and between the communities of a map.

Arbitrarily late data must still be counted, so these jobs set no watermark and their state never
expires. Run them with the RocksDB state store configured in ``tiescape.session``.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from tiescape.functions.dates import utc_date
from tiescape.operators.communities import community_pair
from tiescape.operators.graph import (
    count_pairs,
    is_self_loop,
    ordered_endpoints,
    join_endpoints,
)
from tiescape.operators.pairs import (
    deduplicate_interactions,
    incomplete_interactions,
    malformed_lines,
    parse_pairs,
    split_lines,
)
from tiescape.sources.folders import exists
from tiescape.streaming.batch_table import BatchTable
from tiescape.streaming.job import (
    StreamJob,
    foreach_update_batch,
    foreach_materialized_batch,
    write_to_quarantine,
)


def follow_edge_weights(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain (src, dst, weight) from a stream of edge-list lines.

    Each batch is read and tokenized once for both counting and quarantine. Its counts are added
    to the stored table, so the weights are not duplicated in streaming state.
    """
    spark = lines.sparkSession
    schema = "src string, dst string, weight bigint"
    if exists(spark, f"{folder}/checkpoints/main/state"):
        raise ValueError(
            f"{folder} holds running totals, which can't be added; use a new folder."
        )
    table = BatchTable(
        spark, f"{folder}/edges", schema, ["src", "dst"], additive=True, tidy=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Both writes below share this subplan, so Spark serves them from the cache.
        tokenized_df = split_lines(batch_df).persist(StorageLevel.DISK_ONLY)
        try:
            write_to_quarantine(malformed_lines(batch_df), folder, batch_id)
            table.write(
                count_pairs(parse_pairs(batch_df).filter(~is_self_loop())), batch_id
            )
        finally:
            tokenized_df.unpersist()

    return StreamJob([foreach_update_batch(lines, folder, process_batch)], table.read)


def _deduplicate_and_date_interactions(interactions: DataFrame) -> DataFrame:
    """Drop self-loops and rows with no event time, deduplicate, and add the UTC ``event_day``."""
    valid_df = interactions.filter(~is_self_loop() & isnotnull("happened_at"))
    deduplicated_df = deduplicate_interactions(valid_df, "happened_at", "received_at")
    return deduplicated_df.withColumn("event_day", utc_date("happened_at"))


def follow_daily_weights(interactions: DataFrame, folder: str) -> StreamJob:
    """Maintain daily edge weights. Late rows update their event day and count toward ``n_late``."""
    table = BatchTable(
        interactions.sparkSession,
        f"{folder}/daily_edges",
        "event_day date, src string, dst string, weight bigint, n_late bigint",
        ["event_day", "src", "dst"],
        tidy=True,
    )
    is_late = utc_date("received_at") > col("event_day")
    weights = (
        _deduplicate_and_date_interactions(interactions)
        .groupBy("event_day", *ordered_endpoints())
        .agg(count("*").alias("weight"), count_if(is_late).alias("n_late"))
    )
    writers = [
        foreach_update_batch(weights, folder, table.write),
        write_to_quarantine(
            incomplete_interactions(interactions, need_time=True), folder
        ),
    ]
    return StreamJob(writers, table.read)


def stream_community_traffic(
    interactions: DataFrame, nodes: DataFrame, folder: str
) -> StreamJob:
    """Count daily interactions within and between the communities of a static node table.

    The lookup join runs inside each micro-batch so that AQE can split skewed keys, which it
    cannot do in a stream-static join.
    """
    table = BatchTable(
        interactions.sparkSession,
        f"{folder}/traffic",
        "event_day date, community_a bigint, community_b bigint, n_interactions bigint",
        ["event_day", "community_a", "community_b"],
        tidy=True,
        additive=True,
    )
    communities = nodes.selectExpr("name AS node", "community")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = join_endpoints(batch_df, communities, "community")
        traffic = enriched_df.groupBy("event_day", *community_pair())
        table.write(traffic.agg(count("*").alias("n_interactions")), batch_id)

    deduplicated_df = _deduplicate_and_date_interactions(interactions).select(
        "event_day", "src", "dst"
    )
    return StreamJob(
        [foreach_materialized_batch(deduplicated_df, folder, process_batch)], table.read
    )
