"""Compute a digest of each group's IDs, for groups of any size."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, concat_ws, shiftright, sort_array

from tiescape.llm.tasks import map_batches

_CHUNK_BITS = 16
_GROUPS_PER_BATCH = 10_000


def _compute_group_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, str]]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for group_key, chunks in groupby(rows, itemgetter(0)):
        digest = sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            digest.update(f",{ids}".encode())
        yield group_key, digest.hexdigest()


def digest_ids(
    df: DataFrame, group_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Return the SHA-256 of the sorted, comma-separated IDs for each binary ``group_col`` value.

    ID ranges are sorted and concatenated in parallel. Only the hashing is sequential; it streams
    a group's ranges in order and never holds them all in memory.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests in batched(_compute_group_digests(batches), _GROUPS_PER_BATCH):
            yield pa.record_batch(
                list(map(pa.array, zip(*digests))), [group_col, output_col]
            )

    ids = concat_ws(",", sort_array(collect_list(id_col))).alias("ids")
    chunks = df.groupBy(group_col, shiftright(id_col, _CHUNK_BITS).alias("chunk")).agg(
        ids
    )
    sorted_chunks = (
        chunks.repartition(group_col)
        .sortWithinPartitions(group_col, "chunk")
        .drop("chunk")
    )
    return map_batches(
        sorted_chunks, digest_partition, f"{group_col} binary, {output_col} string"
    )
