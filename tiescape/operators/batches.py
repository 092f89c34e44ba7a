"""Helpers for batching a partition's rows and converting them between Arrow and NumPy."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MATRIX_ENTRIES_PER_SLICE = 100_000
MIN_ROWS_PER_SLICE = 16


def rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Regroup a partition into tables of at most ``max_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            chunk = batch.slice(start, max_rows)
            if buffered_rows + chunk.num_rows > max_rows:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
            buffer.append(chunk)
            buffered_rows += chunk.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Regroup a partition into one batch per key. It must be sorted by the non-null ``keys``."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        for start, end in pairwise([*find_run_starts(*columns).tolist(), len(batch)]):
            key = [column[start] for column in columns]
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list (0 for null)."""
    return (
        pc.list_flatten(lists).to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a writable matrix."""
    return pc.list_flatten(lists).to_numpy().astype(dtype).reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to one Arrow IPC value, which Spark can move without per-row overhead."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(value.as_py()).read_all()


def iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices for computing a matrix of this shape in chunks that fit the CPU cache."""
    step = max(MIN_ROWS_PER_SLICE, MATRIX_ENTRIES_PER_SLICE // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse boolean mask, skipping eight zeros at a time."""
    mask = mask.ravel()
    words = mask[: (aligned_len := len(mask) // 8 * 8)].view(np.uint64)
    nonzero_words = np.flatnonzero(words != 0)
    byte_idx = np.flatnonzero(words[nonzero_words].view(bool))
    return np.append(
        nonzero_words[byte_idx >> 3] << 3 | byte_idx & 7,
        aligned_len + np.flatnonzero(mask[aligned_len:]),
    )


def argsmallest_per_row(
    row: np.ndarray, value: np.ndarray, tiebreaker: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` smallest values per ``row``, which must be ascending."""
    return np.lexsort((tiebreaker, value, row))[
        np.arange(len(row)) - np.searchsorted(row, row) < k
    ]


def argnearest_per_row(
    row: np.ndarray, distance: np.ndarray, tiebreaker: np.ndarray, k: int
) -> np.ndarray:
    """Compute ``argsmallest_per_row`` for distances.

    One fast sort on the leading bits orders most entries; only the ties need a full sort.
    """
    sizes = np.diff(starts := find_run_starts(row), append=len(row))
    row_starts = np.repeat(starts, sizes)
    sort_keys = (
        row_starts << 32 | np.abs(distance, dtype=np.float64).view(np.int64) >> 31
    )
    order = np.argsort(sort_keys)
    key_counts = np.diff(find_run_starts(sort_keys[order]), append=len(row))
    is_tied = np.repeat(key_counts > 1, key_counts)
    tied_idx = np.sort(order[is_tied])
    order[is_tied] = tied_idx[
        np.lexsort((tiebreaker[tied_idx], distance[tied_idx], row[tied_idx]))
    ]
    return order[concat_ranges(starts, np.minimum(sizes, k))]


def realias_columns(df: DataFrame) -> DataFrame:
    """Give the columns new expression IDs, since the two sides of a cogroup must not share any."""
    return df.toDF(*df.columns)


def repartition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition so that each ``block`` ID has its own partition."""
    return (
        realias_columns(df)
        .repartitionById(n_blocks, "block")
        .sortWithinPartitions("block")
    )


def in_blocks(
    left: DataFrame,
    right: DataFrame,
    work: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two outputs of ``repartition_by_block`` and apply ``work`` to each ``block``."""

    def process_block(key, left_rows, right_rows):
        return work(key[0].as_py(), left_rows, right_rows)

    return (
        left.groupBy("block")
        .cogroup(right.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
