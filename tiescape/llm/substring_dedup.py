"""Remove long word sequences that occur more than once, using sharded suffix automata.

The reference is the deduplicated set of candidate segments (see ``stretches``). It is partitioned
by anchor into shards of bounded size, and a suffix automaton is built for each shard. Documents are
streamed through the automata to compute matching statistics, and every maximal match at least one
window long is removed. A segment can only match in its anchor's shard, so it is checked against
that shard alone and the total work stays linear.

The shards with the most frequent segments are broadcast, up to a size limit, and matched map-side.
The reference grows with the corpus, so it can't be broadcast in full. Each remaining shard is
shuffled only to the tasks that process its segments: one task, or several for hot anchors.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    floor,
    struct,
)

from tiescape.functions.draws import bucket
from tiescape.llm.documents import find_exact_duplicates
from tiescape.llm.stretches import find_candidate_segments, explode_windows
from tiescape.llm.strings import offsets_to_parent_indices, split_words, to_list_array
from tiescape.llm.suffix_automaton import SuffixAutomaton
from tiescape.llm.tasks import (
    map_batches,
    materialize_with_metrics,
    materialize_and_cleanup,
    split_text_batches,
)
from tiescape.operators.batches import (
    realias_columns,
    lengths_to_offsets,
    find_run_starts,
)
from tiescape.runtime import with_lookup_join_hint, block_count

SHARD_WORDS = 200_000
BROADCAST_WORDS = 400_000

_SHARDS_PER_TASK = 16
# Maximum fraction of a shard that a single anchor may occupy.
_ANCHOR_FRACTION = 1 / 4
_SPANS_SCHEMA = "doc_id bigint, start int, end int"


class _Reference(NamedTuple):
    stretches: DataFrame
    passages: DataFrame  # Distinct segments: anchor, text, count.
    loads: DataFrame  # Word counts per anchor: ``words`` in distinct segments, ``demand`` in all.
    demand: int


def _build_reference(
    segments: DataFrame, window: int, anchor_words: float
) -> _Reference:
    """Deduplicate the segments and compute word counts per anchor.

    Skewed anchors with too many distinct segments, such as a common line, are split up first.
    """
    passages = materialize_and_cleanup(
        segments.groupBy("anchor", "n_words", "text").count()
    )
    anchor_stats = passages.groupBy("anchor").agg(
        F.sum("n_words").alias("words"), expr("sum(n_words * count) AS demand")
    )
    is_skewed = col("words") > anchor_words
    anchor_stats, metrics = materialize_with_metrics(
        anchor_stats, demand=F.sum("demand"), crowded=count_if(is_skewed)
    )
    if not metrics["crowded"]:
        return _Reference(segments, passages, anchor_stats, metrics["demand"] or 0)
    flagged_segments = segments.join(
        with_lookup_join_hint(anchor_stats.filter(is_skewed), metrics["crowded"]),
        "anchor",
        "left",
    )
    return _build_reference(
        materialize_and_cleanup(explode_windows(flagged_segments, window, is_skewed)),
        window,
        math.inf,
    )


def _build_automaton(passages: pa.Table) -> SuffixAutomaton:
    texts = passages["text"].combine_chunks()
    return SuffixAutomaton.of_repeats(texts, passages["count"].to_numpy())


def _find_match_spans(
    automaton: SuffixAutomaton, segments: pa.Table, window: int
) -> pa.Table:
    """Return the maximal document spans covered by matches of at least ``window`` words."""
    words, offsets = split_words(segments["text"].combine_chunks())
    match_lengths = automaton.matching_statistics(words, offsets)
    last_word_idx = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, append=0) < 1)
    )
    row_idx = np.searchsorted(offsets, last_word_idx, "right") - 1
    doc_ids, doc_idx = np.unique(
        segments["doc_id"].to_numpy()[row_idx], return_inverse=True
    )
    ends = doc_idx << 32 | (
        segments["start"].to_numpy()[row_idx] + last_word_idx + 1 - offsets[row_idx]
    )
    # Segments of the same repeated text overlap, so merge their matches before the shuffle.
    starts = np.sort(ends - match_lengths[last_word_idx])
    ends = np.sort(ends)
    is_span_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    columns = [doc_ids[starts >> 32], starts.astype(np.int32), ends.astype(np.int32)]
    return pa.table(columns, ["doc_id", "start", "end"])


def _select_broadcast_shards(
    anchor_stats: DataFrame, window: int, shard_words: int, max_words: int
) -> DataFrame:
    """Return (anchor, shard) for the most frequent segments, up to ``max_words`` words in total."""
    sort_cols = [desc(col("demand") / col("words")), "anchor"]
    top_anchors = anchor_stats.orderBy(*sort_cols).limit(max_words // window)
    running_totals = top_anchors.withColumn(
        "filled", F.sum("words").over(Window.orderBy(*sort_cols))
    )
    shard = floor((col("filled") - 1) / shard_words).alias("shard")
    return materialize_and_cleanup(
        running_totals.filter(col("filled") <= max_words).select("anchor", shard)
    )


def _match_batches(
    automata: Broadcast, window: int, batches
) -> Iterator[pa.RecordBatch]:
    """Match each broadcast automaton against the segments that have one of its anchors."""
    for batch in batches:
        for anchors, *arrays in automata.value:
            if len(
                segments := pa.table(batch.filter(pc.is_in(batch["anchor"], anchors)))
            ):
                yield from _find_match_spans(
                    SuffixAutomaton(*arrays), segments, window
                ).to_batches()


def _match_by_broadcast(
    reference: _Reference, shards: DataFrame, window: int
) -> DataFrame:
    def compile_shard(passages):
        arrays = passages["anchor"].unique(), *_build_automaton(passages)
        return pa.table({"arrays": [pickle.dumps(arrays)]})

    passages = reference.passages.join(shards, "anchor").groupBy("shard")
    compiled = passages.applyInArrow(compile_shard, "arrays binary").collect()
    automata = [pickle.loads(row["arrays"]) for row in compiled]
    match_fn = partial(
        _match_batches, shards.sparkSession.sparkContext.broadcast(automata), window
    )
    return map_batches(reference.stretches, match_fn, _SPANS_SCHEMA)


def _match_by_shuffle(
    reference: _Reference, broadcast_shards: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Match the segments whose anchors were not broadcast by cogrouping on shard.

    Hot anchors are salted: their segments are spread across salt values (the ``lane`` column), and
    their reference passages are replicated to each one.
    """
    n_salts = (
        ceil(col("demand") / (shard_words * _ANCHOR_FRACTION))
        .cast("int")
        .alias("lanes")
    )
    hot_anchors, metrics = materialize_with_metrics(
        reference.loads.select("anchor", n_salts).filter("lanes > 1")
    )
    n_tasks = block_count(
        broadcast_shards.sparkSession, reference.demand, shard_words * _SHARDS_PER_TASK
    )
    n_shards = n_tasks * max(1, math.ceil(reference.demand / shard_words / n_tasks))

    def group_by_shard(df: DataFrame, salt, *columns: str):
        df = df.join(broadcast_shards, "anchor", "left_anti")
        df = df.join(
            with_lookup_join_hint(hot_anchors, metrics["rows"]), "anchor", "left"
        ).fillna({"lanes": 1})
        shard = bucket(n_shards, "anchor", "lane").alias("shard")
        df = realias_columns(
            df.withColumn("lane", salt).select(shard, "text", *columns)
        )
        return df.repartitionById(n_tasks, "shard").groupBy("shard")

    passages = group_by_shard(
        reference.passages, expr("explode(sequence(0, lanes - 1))"), "count"
    )
    location_cols = "doc_id", "start"
    segments = group_by_shard(
        reference.stretches, bucket(col("lanes"), *location_cols), *location_cols
    )
    return passages.cogroup(segments).applyInArrow(
        lambda shard_passages, shard_segments: _find_match_spans(
            _build_automaton(shard_passages), shard_segments, window
        ),
        _SPANS_SCHEMA,
    )


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words, offsets = split_words(batch["text"])
        n_words, doc_idx = np.diff(offsets), offsets_to_parent_indices(offsets)
        doc_starts = offsets[batch["spans"].value_parent_indices().to_numpy()]
        start_counts, end_counts = (
            np.bincount(doc_starts + bounds.to_numpy(), minlength=len(words) + 1)
            for bounds in batch["spans"].flatten().flatten()
        )
        is_duplicate_doc = (batch["n_copies"].to_numpy() > 1) & (n_words >= window)
        is_covered = (np.cumsum(start_counts - end_counts)[:-1] > 0) | is_duplicate_doc[
            doc_idx
        ]

        run_offsets = np.append(find_run_starts(is_covered, doc_idx), len(words))
        is_removed_run = is_covered[run_offsets[:-1]]
        starts, ends = run_offsets[:-1][is_removed_run], run_offsets[1:][is_removed_run]
        span_bounds = [
            (bounds - offsets[doc_idx[starts]]).astype(np.int32)
            for bounds in (starts, ends)
        ]
        removed_spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        kept_offsets = lengths_to_offsets(~is_covered)[offsets]
        kept_words = to_list_array(words.filter(pa.array(~is_covered)), kept_offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                "n_removed": n_words - np.diff(kept_offsets),
                "removed": to_list_array(
                    removed_spans, np.searchsorted(starts, offsets)
                ),
                "kept": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
            }
        )


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including repeats and overlaps within a single document, so no tie-breaking is needed.
    Matching uses the full original texts, whatever their length. Returns one row per document:
    doc_id, n_words, n_removed, ``removed`` (maximal word spans, end exclusive) and ``kept`` (the
    remaining words joined by single spaces).

    A null text has no words, and empty input returns no rows. Rows with a null id are dropped, and
    rows with the same id are deduplicated to the smallest text. Other columns are ignored.
    ``shard_words`` sets the size of each automaton and ``broadcast_words`` caps the total size of
    the broadcast automata, at about 40 bytes per word; neither affects the result.
    """
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}.")
    corpus = find_exact_duplicates(docs)
    segments = find_candidate_segments(corpus.originals, window)
    reference = _build_reference(segments, window, shard_words * _ANCHOR_FRACTION)
    broadcast_shards = broadcast(
        _select_broadcast_shards(reference.loads, window, shard_words, broadcast_words)
    )
    spans = _match_by_broadcast(reference, broadcast_shards, window)
    spans = spans.union(
        _match_by_shuffle(reference, broadcast_shards, window, shard_words)
    )
    spans = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    docs_with_spans = corpus.docs.join(
        materialize_and_cleanup(spans).hint("merge"), "doc_id", "left"
    )
    removed_field = "removed array<struct<start: int, end: int>>"
    schema = (
        f"doc_id bigint, n_words bigint, n_removed bigint, {removed_field}, kept string"
    )
    return map_batches(docs_with_spans, partial(_remove_spans, window), schema)
