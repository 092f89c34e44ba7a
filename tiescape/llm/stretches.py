"""Split documents into candidate segments that may contain a repeated window of words.

A window's *anchor* is its minimizer: the n-gram, a third of the window long, with the smallest
hash. Equal windows have equal anchors, so a window whose anchor occurs only once can't repeat.
Consecutive windows usually share an anchor, and together they form a *segment*. Every window
belongs to exactly one segment. In text that repeats with a short period the anchor never changes,
so segment length is capped. Hashes only determine which segments are compared; a collision adds
work but doesn't affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from tiescape.llm.strings import (
    hash_ngrams,
    hash_words,
    offsets_to_parent_indices,
    split_words,
    to_list_array,
)
from tiescape.llm.tasks import map_batches, materialize_and_cleanup, split_text_batches
from tiescape.operators.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)

_LOCATIONS_SCHEMA = "doc_id bigint, start int, n_words int, anchor bigint"
_POSITION_MASK = np.uint64(2**32 - 1)
_SEGMENTS_PER_BATCH = 10_000
_MAX_WINDOWS_PER_SEGMENT = 128


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)


def _bounded_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal rows, splitting long runs into chunks."""
    starts = find_run_starts(*columns)
    n_rows = len(columns[0])
    n_chunks = -(-np.diff(starts, append=n_rows) // _MAX_WINDOWS_PER_SEGMENT)
    starts = np.repeat(starts, n_chunks) + _MAX_WINDOWS_PER_SEGMENT * concat_ranges(
        0, n_chunks
    )
    return starts, np.diff(starts, append=n_rows)


def _locate_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_words = max(1, window // 3)
    for batch in split_text_batches(batches):
        words, offsets = split_words(batch["text"])
        if len(words) < window:
            continue
        hashes = hash_ngrams(hash_words(words), anchor_words)
        doc_idx = offsets_to_parent_indices(offsets)
        anchor_idx = _sliding_argmin(hashes, window - anchor_words + 1)
        first_doc = doc_idx[: len(anchor_idx)]
        last_doc = doc_idx[window - 1 :]
        starts, n_windows = _bounded_runs(hashes[anchor_idx], first_doc, last_doc)
        within_doc = first_doc[starts] == last_doc[starts]
        starts = starts[within_doc]
        n_windows = n_windows[within_doc]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx[starts]),
                "start": (starts - offsets[doc_idx[starts]]).astype(np.int32),
                "n_words": (n_windows + window - 1).astype(np.int32),
                "anchor": hashes[anchor_idx[starts]].view(np.int64),
                "circles": anchor_idx[starts] != anchor_idx[starts + n_windows - 1],
            }
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words, offsets = split_words(batch["text"])
        locations = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        parent_idx = batch["places"].value_parent_indices().to_numpy()
        for start in range(0, len(parent_idx), _SEGMENTS_PER_BATCH):
            segments, doc_idx = (
                values[start : start + _SEGMENTS_PER_BATCH]
                for values in (locations, parent_idx)
            )
            lengths = segments["n_words"].to_numpy()
            segment_words = words.take(
                concat_ranges(offsets[doc_idx] + segments["start"].to_numpy(), lengths)
            )
            text = pc.binary_join(
                to_list_array(segment_words, lengths_to_offsets(lengths)),
                pa.scalar(" ", segment_words.type),
            )
            segments = segments.add_column(0, "doc_id", batch["doc_id"].take(doc_idx))
            yield segments.append_column("text", text)


def find_candidate_segments(docs: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs at least twice.

    The columns are doc_id, start, n_words, anchor and text. ``start`` is a word offset, and
    ``text`` is the segment's words joined by single spaces.
    """
    docs = docs.select("doc_id", "text")
    locations = materialize_and_cleanup(
        map_batches(
            docs,
            partial(_locate_segments, window),
            f"{_LOCATIONS_SCHEMA}, circles boolean",
        )
    )
    anchor_counts = locations.groupBy("anchor").agg(
        expr("sum(if(circles, 2, 1)) AS times")
    )
    repeated_anchors = materialize_and_cleanup(
        anchor_counts.filter("times > 1").select("anchor")
    )
    candidates = locations.join(
        repeated_anchors.hint("merge"), "anchor", "left_semi"
    ).groupBy("doc_id")
    candidates = candidates.agg(
        collect_list(struct("start", "n_words", "anchor")).alias("places")
    )
    candidate_docs = docs.join(
        materialize_and_cleanup(candidates).hint("merge"), "doc_id"
    )
    return materialize_and_cleanup(
        map_batches(
            candidate_docs, _extract_segments, f"{_LOCATIONS_SCHEMA}, text string"
        )
    )


def explode_windows(segments: DataFrame, window: int, condition: Column) -> DataFrame:
    """Explode the segments matching ``condition`` into one segment per window.

    Each new segment's anchor is the hash of its full text. Other segments pass through unchanged.
    """
    window_offsets = when(condition, sequence(lit(0), col("n_words") - window))
    words = when(condition, split("text", " ")).alias("split")
    windows = segments.select("*", words).withColumn(
        "skipped", explode_outer(window_offsets)
    )
    text = array_join(F.slice("split", col("skipped") + 1, window), " ")
    window_cols = {
        "start": col("start") + col("skipped"),
        "n_words": lit(window),
        "anchor": xxhash64(text),
        "text": text,
    }
    output_cols = [
        when(condition, value).otherwise(col(name)).alias(name)
        for name, value in window_cols.items()
    ]
    return windows.select("doc_id", *output_cols)
