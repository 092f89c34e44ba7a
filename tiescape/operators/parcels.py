"""Pack small records into one compressed row per destination block for shuffling.

Shuffling each record as its own row would cost several times its size, plus a reduce-side sort.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tiescape.operators.batches import (
    repartition_by_block,
    lengths_to_offsets,
    find_run_starts,
)

PACKED_SCHEMA = "block int, n_records bigint, content binary"
# Smaller compression frames don't justify the overhead of their own entropy coding table.
MIN_FRAME_BYTES = 1024


def to_structured_array(table: pa.Table, layout: np.dtype) -> np.ndarray:
    """Convert the columns named in ``layout`` to a structured array. They must contain no nulls."""
    records = np.zeros(len(table), layout)
    for name in layout.names:
        records[name] = table[name].to_numpy()
    return records


@cache
def _group_byte_planes(layout: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a record's byte offsets, sorted by group, and their group IDs.

    Bytes share a group if they have the same field and the same position within its elements.
    """
    group_ids = np.arange(layout.itemsize)
    for field, offset, *_ in layout.fields.values():
        byte_in_element = np.arange(field.itemsize) % field.base.itemsize
        group_ids[offset : offset + field.itemsize] = offset + byte_in_element
    byte_order = np.argsort(group_ids, kind="stable")
    return byte_order, group_ids[byte_order]


def _compress_byte_planes(
    planes: np.ndarray, group_ids: np.ndarray, codec: pa.Codec
) -> bytes:
    """Compress plane groups as separate frames, so noisy low bytes don't hurt the others' ratio."""
    frame_starts = [0]
    for start in find_run_starts(group_ids).tolist():
        if (
            min(start - frame_starts[-1], len(planes) - start) * planes.shape[1]
            >= MIN_FRAME_BYTES
        ):
            frame_starts.append(start)
    frames = (
        planes[start:end].tobytes()
        for start, end in pairwise([*frame_starts, len(planes)])
    )
    return b"".join(codec.compress(frame, asbytes=True) for frame in frames)


def pack_records(records: np.ndarray, blocks: np.ndarray | int) -> pa.Table:
    """Pack structured ``records`` into ``PACKED_SCHEMA`` rows, grouped by their ``blocks`` entry.

    Bytes at the same offset of all records are stored together as a byte plane. All-zero planes
    are omitted.
    """
    blocks, (byte_order, group_ids) = np.broadcast_to(
        blocks, len(records)
    ), _group_byte_planes(records.dtype)
    order = np.argsort(blocks, kind="stable")
    codec = pa.Codec("zstd", 1)
    raw = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
    )
    offsets = np.append(find_run_starts(blocks[order]), len(records))
    payloads = []
    for start, end in pairwise(offsets):
        block_bytes = raw.take(order[start:end], axis=0)
        is_nonzero = np.bitwise_or.reduce(block_bytes, axis=0)[byte_order] > 0
        compressed = _compress_byte_planes(
            block_bytes.T[byte_order[is_nonzero]], group_ids[is_nonzero], codec
        )
        payloads.append(np.packbits(is_nonzero).tobytes() + compressed)
    block_ids = pa.array(blocks[order[offsets[:-1]]], pa.int32())
    columns = [block_ids, np.diff(offsets), pa.array(payloads, pa.binary())]
    return pa.table(columns, ["block", "n_records", "content"])


def unpack_records(packed: pa.Table | pa.RecordBatch, layout: np.dtype) -> np.ndarray:
    """Unpack all ``packed`` rows into a single structured array."""
    offsets = lengths_to_offsets(packed["n_records"].to_numpy()).tolist()
    codec = pa.Codec("zstd")
    raw = np.zeros((offsets[-1], layout.itemsize), np.uint8)
    header_size = -(-layout.itemsize // 8)
    byte_order, _ = _group_byte_planes(layout)
    for (start, end), payload in zip(pairwise(offsets), packed["content"]):
        payload = payload.as_buffer()
        stored_planes = byte_order[
            np.flatnonzero(np.unpackbits(np.frombuffer(payload, np.uint8, header_size)))
        ]
        if len(stored_planes):
            planes = codec.decompress(
                payload.slice(header_size), len(stored_planes) * (end - start)
            )
            raw[start:end, stored_planes] = (
                np.frombuffer(planes, np.uint8).reshape(len(stored_planes), -1).T
            )
    return raw.reshape(-1).view(layout)


def unpack_columns(packed: pa.Table, layout: np.dtype) -> dict[str, np.ndarray]:
    """Like ``unpack_records``, but return one array per field. Unpacks one row at a time."""
    offsets = lengths_to_offsets(packed["n_records"].to_numpy()).tolist()
    columns = {name: np.empty(offsets[-1], layout[name]) for name in layout.names}
    for i, (start, end) in enumerate(pairwise(offsets)):
        records = unpack_records(packed.slice(i, 1), layout)
        for name, column in columns.items():
            column[start:end] = records[name]
    return columns


def chunk_packed_records(packed: pa.Table, n_records: int) -> Iterator[pa.Table]:
    """Split ``packed`` into one or more chunks of up to roughly ``n_records`` records each."""
    chunk_ids = lengths_to_offsets(packed["n_records"].to_numpy())[:-1] // n_records
    return (
        packed[start:end]
        for start, end in pairwise([0, *find_run_starts(chunk_ids)[1:], len(packed)])
    )


@contextmanager
def kept_by_block(frame: DataFrame, blocks: int) -> Iterator[DataFrame]:
    """Persist ``repartition_by_block`` for reuse; blocks on a lost executor are recomputed."""
    persisted = repartition_by_block(frame, blocks).persist(StorageLevel.DISK_ONLY)
    try:
        persisted.count()
        yield persisted
    finally:
        persisted.unpersist()
