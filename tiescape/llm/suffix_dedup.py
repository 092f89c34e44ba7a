"""Remove substrings that also occur in an earlier document, using a distributed suffix sort.

Suffixes are globally ordered by lead (their minimizer; see ``suffix_runs``), then bytes, then
doc_id, so equal suffixes are adjacent with the earliest document first. Sampled splitters
range-partition that order, and each range is sorted in one task with multikey quicksort.

A splitter may fall within a group of equal suffixes. This handles skew: a substring found in a
third of all documents is spread over many tasks. To detect duplicates across a range boundary, each
task sorts its range's lower splitter along with its own suffixes. The splitter is a real suffix and
precedes any equal suffix in the range.

See Lee et al., "Deduplicating training data makes language models better", ACL 2022.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tiescape.functions.draws import uniform
from tiescape.llm.documents import Corpus, find_exact_duplicates
from tiescape.llm.strings import (
    get_bytes_and_offsets,
    mix64,
    to_binary_array,
    to_list_array,
)
from tiescape.llm.suffix_runs import Runs, SuffixRunEncoder, concat_runs
from tiescape.llm.suffix_sort import to_sort_keys, multikey_quicksort
from tiescape.llm.tasks import (
    broadcast_with_cloudpickle,
    chunk_by_weight,
    map_batches,
    materialize_and_cleanup,
    split_text_batches,
)
from tiescape.operators.batches import lengths_to_offsets, find_run_starts
from tiescape.runtime import block_count

SUFFIXES_PER_BUCKET = 4_000_000
SAMPLES_PER_RANGE = 32
MAX_RANGES = 8_192

_SUFFIXES_PER_BATCH = 1 << 16
_RUN_BYTES_AT_ONCE = 32 << 20
_SPLITTER_START = -1


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns suffixes to buckets using splitters sorted in ascending order.

    When more than ``MAX_RANGES`` buckets are needed, each range is hash-partitioned into ``slices``
    buckets.
    """

    suffixes: SuffixRunEncoder
    splitters: Runs
    slices: int

    @property
    def n_buckets(self) -> int:
        return (len(self.splitters.start) + 1) * self.slices

    def splitter_below(self, bucket: int) -> Runs:
        range_idx = bucket // self.slices
        return self.splitters.take(slice(max(0, range_idx - 1), range_idx))

    def deal(self, run_batches: Iterator[Runs]) -> Iterator[tuple[np.ndarray, Runs]]:
        """Assign runs to buckets, yielding (bucket ids, runs) pairs.

        A run that shares its lead with a splitter is expanded and assigned one suffix at a time.
        """
        encoder = self.suffixes
        splitter_keys = _to_byte_strings(encoder.sort_keys(self.splitters))
        splitter_leads = _to_byte_strings(encoder.leads(self.splitters))
        for runs in run_batches:
            leads = encoder.leads(runs)
            range_idx = np.searchsorted(splitter_leads, _to_byte_strings(leads))
            needs_split = range_idx < len(splitter_leads)
            needs_split[needs_split] = (
                splitter_leads[range_idx[needs_split]]
                == _to_byte_strings(leads)[needs_split]
            )
            yield self._bucket(range_idx, leads)[~needs_split], runs.take(~needs_split)
            if needs_split.any():
                suffixes = encoder.all_singles(runs.take(needs_split))
                range_idx = np.searchsorted(
                    splitter_keys, _to_byte_strings(encoder.sort_keys(suffixes))
                )
                yield self._bucket(range_idx, suffixes.content), suffixes

    def _bucket(self, range_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.slices == 1:
            return range_idx
        hashes = mix64(mix64(to_sort_keys(rows)).sum(axis=0))
        return range_idx * self.slices + (hashes % np.uint64(self.slices)).view(
            np.int64
        )


def _sample_suffixes(
    corpus: Corpus, encoder: SuffixRunEncoder, sample_size: int
) -> Runs:
    """Return a sorted sample of about ``sample_size`` suffixes, spread evenly over the corpus."""
    stride = max(1.0, corpus.n_bytes / sample_size)
    first_offset = (uniform("suffix", "doc_id") * stride).alias("first")
    docs = corpus.originals.select("doc_id", col("text").cast("binary"), first_offset)
    n_samples = ceil((F.length("text") - (encoder.length - 1) - col("first")) / stride)

    def extract_suffix(sample_idx):
        start = floor(col("first") + sample_idx * stride).cast("int")
        return substring("text", start + 1, encoder.length)

    suffix_col = explode(
        transform(sequence(lit(0), n_samples - 1), extract_suffix)
    ).alias("suffix")
    sample = docs.filter(n_samples > 0).select("doc_id", suffix_col)
    sample = sample.filter(F.length("suffix") == encoder.length).toArrow()
    sample = concat_runs(
        [encoder.none(), *_extract_runs(encoder, sample.to_batches(), "suffix")]
    )
    sample.start[:] = _SPLITTER_START
    return sample.take(np.argsort(_to_byte_strings(encoder.sort_keys(sample))))


def _build_range_partitioner(
    corpus: Corpus, encoder: SuffixRunEncoder, bucket_suffixes: int
) -> RangePartitioner:
    n_buckets = block_count(corpus.docs.sparkSession, corpus.n_bytes, bucket_suffixes)
    n_slices = math.ceil(n_buckets / MAX_RANGES)
    sample = _sample_suffixes(
        corpus, encoder, math.ceil(n_buckets / n_slices) * SAMPLES_PER_RANGE
    )
    # Suffixes of a split lead are shuffled individually, which costs more, so hot leads get
    # narrower ranges.
    leads = _to_byte_strings(encoder.leads(sample))
    lead_counts = np.searchsorted(leads, leads, "right") - np.searchsorted(leads, leads)
    is_quantile = np.arange(1, len(leads) + 1) % SAMPLES_PER_RANGE == 0
    return RangePartitioner(
        encoder, sample.take(is_quantile | (lead_counts > 2)), n_slices
    )


def _extract_runs(
    encoder: SuffixRunEncoder, batches: Iterator[pa.RecordBatch], name: str
) -> Iterator[Runs]:
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch[name])
        for start in range(0, len(data) - encoder.length + 1, _SUFFIXES_PER_BATCH):
            yield encoder.cut(
                batch["doc_id"].to_numpy(), data, offsets, start, _SUFFIXES_PER_BATCH
            )


def _partition_runs(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partitioner: RangePartitioner = shared.value
    bucketed_runs = partitioner.deal(
        _extract_runs(partitioner.suffixes, batches, "text")
    )
    for chunk in chunk_by_weight(
        bucketed_runs, lambda pair: pair[1].content.nbytes, _RUN_BYTES_AT_ONCE
    ):
        bucket_ids = np.concatenate([ids for ids, _ in chunk])
        runs = concat_runs([r for _, r in chunk])
        chunk.clear()
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(partitioner.n_buckets)), kind="stable"
        )
        for start, end in pairwise([*find_run_starts(bucket_ids[order]), len(order)]):
            fields, content = partitioner.suffixes.pack(runs.take(order[start:end]))
            bucket = pa.array([bucket_ids[order[start]]], pa.int32())
            yield pa.record_batch(
                {"bucket": bucket, "fields": [fields], "content": [content]}
            )


def _sort_and_flag_duplicates(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort with ``multikey_quicksort`` and flag keys that also occur in an earlier document.

    Returns the sort order, the longest common prefix (LCP) lengths and the flags in sorted order.
    """
    order, lcp = multikey_quicksort(keys)
    is_group_start = lcp < len(keys)
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_group_start))
    return order, lcp, doc_ids[order] > min_doc_ids[np.cumsum(is_group_start) - 1]


def _sort_bucket(encoder: SuffixRunEncoder, runs: Runs) -> tuple[np.ndarray, Runs]:
    """Return the locations that duplicate an earlier document, and the runs to retain.

    The retained runs are those that later runs might duplicate. Whole runs are sorted first.
    Individual suffixes are sorted only where different runs share a lead, in passes that each cover
    a few lead offsets.
    """
    leads = to_sort_keys(encoder.leads(runs))
    keys = np.vstack(
        [leads, runs.n_suffixes.astype(np.uint64), to_sort_keys(runs.content)]
    )
    order, lcp, is_duplicate = _sort_and_flag_duplicates(keys, runs.doc_id)
    lead_ids = np.cumsum(lcp < len(leads))
    is_unresolved = (
        np.bincount(lead_ids, lcp < len(keys))[lead_ids] > 1
    ) & ~is_duplicate
    duplicates = [runs.places(order[is_duplicate])]
    unresolved = runs.take(order[is_unresolved])
    lead_ids = lead_ids[is_unresolved]
    n_passes = math.ceil(
        unresolved.n_suffixes.sum() * encoder.width / _RUN_BYTES_AT_ONCE * 2
    )
    for pass_idx in range(min(n_passes, encoder.longest_run)):
        suffix_offsets = unresolved.lead_at[:, None] - np.arange(
            pass_idx, encoder.longest_run, n_passes, np.int16
        )
        rows, cols = np.nonzero(
            (suffix_offsets >= 0) & (suffix_offsets < unresolved.n_suffixes[:, None])
        )
        suffixes = encoder.singles(unresolved, rows, suffix_offsets[rows, cols])
        group_keys = (lead_ids[rows] * encoder.longest_run + suffixes.lead_at).view(
            np.uint64
        )
        keys = np.vstack(
            [group_keys, to_sort_keys(suffixes.content[:, : encoder.length])]
        )
        suffix_order, _, is_duplicate_suffix = _sort_and_flag_duplicates(
            keys, suffixes.doc_id
        )
        duplicates.append(suffixes.places(suffix_order[is_duplicate_suffix]))
    return np.hstack(duplicates), runs.take(order[~is_duplicate])


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _covered_spans(length: int, places: np.ndarray) -> pa.RecordBatch:
    doc_id, start, n_suffixes = places
    unique_ids, doc_idx = np.unique(doc_id, return_inverse=True)
    starts = doc_idx << 32 | start
    not_splitter = start != _SPLITTER_START
    starts, ends = _merge_spans(
        starts[not_splitter],
        starts[not_splitter] + n_suffixes[not_splitter] + (length - 1),
    )
    columns = [unique_ids[starts >> 32], starts.astype(np.int32), ends.astype(np.int32)]
    return pa.record_batch(columns, ["doc_id", "start", "end"])


def _find_repeats(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort a bucket and yield its duplicate spans.

    A bucket that exceeds the memory budget is processed in chunks, dropping duplicate runs before
    the next chunk is read.
    """
    partitioner: RangePartitioner = shared.value

    def read_runs() -> Iterator[Runs]:
        seen_buckets = set()
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["bucket"] not in seen_buckets:
                seen_buckets.add(row["bucket"])
                yield partitioner.splitter_below(row["bucket"])
            yield partitioner.suffixes.unpack(row["fields"], row["content"])

    retained_runs = partitioner.suffixes.none()
    for chunk in chunk_by_weight(
        read_runs(), lambda runs: runs.content.nbytes, _RUN_BYTES_AT_ONCE
    ):
        retained_runs = concat_runs([retained_runs, *chunk])
        chunk.clear()
        duplicates, retained_runs = _sort_bucket(partitioner.suffixes, retained_runs)
        yield _covered_spans(partitioner.suffixes.length, duplicates)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        doc_idx, spans = (
            batch["spans"].value_parent_indices().to_numpy(),
            batch["spans"].flatten(),
        )
        starts, ends = _merge_spans(
            *(doc_idx << 32 | bounds.to_numpy() for bounds in spans.flatten())
        )
        doc_idx, starts, ends = (
            starts >> 32,
            starts.astype(np.int32),
            ends.astype(np.int32),
        )
        span_bounds = np.stack([starts, ends], axis=1) + offsets[doc_idx, None]
        run_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(removed_spans, span_offsets),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 50, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the full original texts. Matches never cross document
    boundaries, and repeats within a single document are kept. Returns one row per document: doc_id,
    n_bytes, ``removed`` (maximal byte spans, end exclusive) and ``kept``, which is binary because a
    span boundary may split a multi-byte character.

    A null text is treated as empty. Rows with a null id are dropped, and rows with the same id are
    deduplicated to the smallest text. Other columns are ignored, and empty input returns no rows.
    ``bucket_suffixes`` sets the target number of suffixes per task. The sample collected on the
    driver to choose splitters is capped at about ``MAX_RANGES * SAMPLES_PER_RANGE`` suffixes and
    does not affect the result.
    """
    corpus = find_exact_duplicates(docs)
    partitioner = _build_range_partitioner(
        corpus, SuffixRunEncoder(length), bucket_suffixes
    )
    partitioner_bc = broadcast_with_cloudpickle(docs.sparkSession, partitioner)
    packed_runs = map_batches(
        corpus.originals.select("doc_id", "text"),
        partial(_partition_runs, partitioner_bc),
        "bucket int, fields binary, content binary",
    )
    spans = map_batches(
        packed_runs.repartitionById(partitioner.n_buckets, "bucket"),
        partial(_find_repeats, partitioner_bc),
        "doc_id bigint, start int, end int",
    )
    spans = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    n_bytes = octet_length("text")
    is_duplicate_doc = (col("original") < col("doc_id")) & (n_bytes >= length)
    full_span = array(struct(lit(0).alias("start"), n_bytes.alias("end")))
    docs_with_spans = corpus.docs.join(
        materialize_and_cleanup(spans), "doc_id", "left"
    ).select(
        "doc_id",
        "text",
        when(is_duplicate_doc, full_span).otherwise(col("spans")).alias("spans"),
    )
    removed_field = "removed array<struct<start: int, end: int>>"
    schema = f"doc_id bigint, n_bytes bigint, {removed_field}, kept binary"
    return map_batches(docs_with_spans, _remove_spans, schema)
