"""An exact Jaccard self-join for any scheme that guarantees similar sets share a signature.

1. Count recurring set members, so that the scheme can prefer signatures built from rare ones.
2. Shuffle signatures in packed form. A signature's leader is the smallest doc id that has it.
3. Add each document once to each of its leaders' groups, however many signatures they share.
4. In large groups, find near-duplicates that are guaranteed to link and count them as ``cliques``.
5. Split each group's remaining pairs into bounded tiles, each compared with one matrix product.

Pairs are never emitted: for each document, a tile yields a link count and one edge of a spanning
forest. Two documents are compared only under their first common leader, so each link counts once.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from tiescape.functions.draws import bucket
from tiescape.llm.cliques import (
    LINKS_SCHEMA,
    find_cliques,
    near_centre,
    reaching_anchor,
)
from tiescape.llm.documents import find_exact_duplicates
from tiescape.llm.overlaps import pairwise_intersection_sizes, pairwise_is_similar
from tiescape.llm.strings import get_bytes_and_offsets, value_counts, to_binary_array
from tiescape.llm.tasks import (
    MAX_BATCH_BYTES,
    chunk_by_weight,
    map_batches,
    get_most_frequent,
    materialize_with_metrics,
    materialize_and_cleanup,
    split_text_batches,
)
from tiescape.operators.batches import flatten_lists, rebatch_by_key, find_run_starts
from tiescape.operators.components import connected_components, find_component_roots
from tiescape.runtime import with_lookup_join_hint, block_count

# Selectivity weights for set members. A signature built only from CROWDED members may be a hot key.
RARE, COMMON, CROWDED = 64, 1, 0
CROWD = 1_000
MAX_COMMON_MEMBERS = 1_000_000
MEMBERS_PER_BATCH = 2_000_000
SIGNATURES_PER_TASK = 1_000_000
TILE_DOCS, TILE_MEMBERS = 512, 400_000

_RARITY_SHIFT = np.uint64(40)
_HOT_CANDIDATE_FLAG = np.uint64(1)


class SignatureScheme(Protocol):
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit member hashes of each text, in ascending order."""

    def signatures(
        self, members: np.ndarray, rarity: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit signatures of a non-empty set and the total member rarity of each."""


def exact_threshold(threshold: float) -> Fraction:
    """Convert to the intended decimal fraction, so that pairs exactly at the threshold link."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies in (0, 1], which {threshold} does not."
        )
    return Fraction(threshold).limit_denominator(10**6)


def _compute_set_stats(
    scheme: SignatureScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size, and the counts of members that recur within a chunk."""

    def make_batch(is_size: bool, keys, counts) -> pa.RecordBatch:
        columns = np.full(len(keys), is_size), np.asarray(keys), np.asarray(counts)
        return pa.record_batch(list(columns), ["is_size", "key", "count"])

    docs = (
        doc
        for batch in split_text_batches(batches)
        for doc in zip(batch["doc_id"].to_pylist(), scheme.sets(batch["text"]))
    )
    for chunk in chunk_by_weight(docs, lambda doc: len(doc[1]) + 20, MEMBERS_PER_BATCH):
        ids, sets = zip(*chunk)
        members, counts = value_counts(np.concatenate(sets))
        yield make_batch(True, ids, list(map(len, sets)))
        yield make_batch(False, members[counts > 1].view(np.int64), counts[counts > 1])


def _build_rarity_table(member_counts: DataFrame) -> np.ndarray:
    """Build a 16 MB rarity lookup table indexed by the leading bits of a member's hash.

    The table affects performance only, not the result.
    """
    counts = (
        member_counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter("count > 2")
    )
    keys, counts = map(
        np.asarray, get_most_frequent(counts, MAX_COMMON_MEMBERS).toArrow().columns
    )
    table = np.full(1 << (64 - int(_RARITY_SHIFT)), RARE, np.uint8)
    slots = keys.view(np.uint64) >> _RARITY_SHIFT
    table[slots] = COMMON
    table[slots[counts >= CROWD]] = CROWDED
    return table


def _partition_signatures(
    scheme: SignatureScheme, rarity: Broadcast, parts: int, batches
) -> Iterator:
    """Pack signatures and doc ids by target partition, salting potential hot keys with the id."""
    doc_signatures = (
        (doc_id, *scheme.signatures(members, rarity.value[members >> _RARITY_SHIFT]))
        for batch in split_text_batches(batches)
        for doc_id, members in zip(
            batch["doc_id"].to_pylist(), scheme.sets(batch["text"])
        )
        if len(members)
    )
    for chunk in chunk_by_weight(
        doc_signatures, lambda doc: len(doc[1]) + 20, SIGNATURES_PER_TASK
    ):
        ids, signatures, rarities = zip(*chunk)
        ids = np.repeat(np.array(ids, np.int64), list(map(len, signatures)))
        is_hot = np.concatenate(rarities) == CROWDED
        signatures = np.concatenate(signatures) & ~_HOT_CANDIDATE_FLAG | is_hot
        partition_ids = (signatures // 2 + is_hot * ids.view(np.uint64)) % np.uint64(
            parts
        )
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(parts)), kind="stable"
        )
        starts = find_run_starts(partition_ids[order])
        packed = [
            to_binary_array(values[order], np.append(starts, len(ids)))
            for values in (signatures, ids)
        ]
        target_partitions = partition_ids[order[starts]].astype(np.int32)
        yield pa.record_batch(
            [target_partitions, *packed], ["part", "signatures", "ids"]
        )


def _find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield distinct (follower, leader) pairs. Potentially hot signatures are passed through."""

    def make_batch(
        is_leader: bool, ids: np.ndarray, keys: np.ndarray
    ) -> pa.RecordBatch:
        columns = [np.full(len(ids), is_leader), ids, keys]
        return pa.record_batch(columns, ["is_leader", "doc_id", "key"])

    buffered = [np.empty((2, 0), np.int64)]
    for batch in batches:
        entries = np.stack(
            [
                get_bytes_and_offsets(batch[n])[0].view(np.int64)
                for n in ("ids", "signatures")
            ]
        )
        is_hot = entries[1] & int(_HOT_CANDIDATE_FLAG) > 0
        buffered.append(entries[:, ~is_hot])
        yield make_batch(False, *entries[:, is_hot])
    ids, signatures = np.hstack(buffered)
    order = np.argsort(signatures)
    ids, starts = ids[order], find_run_starts(signatures[order])
    leaders = np.repeat(
        np.minimum.reduceat(ids, starts), np.diff(starts, append=len(ids))
    )
    ids, leaders = ids[ids != leaders], leaders[ids != leaders]
    order = np.lexsort((ids, leaders))
    unique_indices = order[find_run_starts(ids[order], leaders[order])]
    yield make_batch(True, ids[unique_indices], leaders[unique_indices])


def _build_candidate_groups(
    docs: DataFrame, scheme: SignatureScheme, rarity: Broadcast, n_members: int
) -> DataFrame:
    """Return (doc_id, leader) for each document that shares a signature, including the leaders."""
    estimated_signatures = n_members * 3 * (1.05 - scheme.threshold)
    parts = block_count(docs.sparkSession, estimated_signatures, SIGNATURES_PER_TASK)
    partition_fn = partial(_partition_signatures, scheme, rarity, parts)
    packed = map_batches(docs, partition_fn, "part int, signatures binary, ids binary")
    schema = "is_leader boolean, doc_id bigint, key bigint"
    entries = materialize_and_cleanup(
        map_batches(packed.repartitionById(parts, "part"), _find_leaders, schema)
    )
    hot_entries = entries.filter(~col("is_leader"))
    hot_leaders = materialize_and_cleanup(
        hot_entries.groupBy("key").agg(F.min("doc_id").alias("leader"))
    )
    followers = (
        entries.filter("is_leader")
        .selectExpr("doc_id", "key AS leader")
        .union(
            hot_entries.join(hot_leaders, "key")
            .select("doc_id", "leader")
            .filter("doc_id != leader")
        )
    )
    group_doc_id = explode(array("doc_id", "leader")).alias("doc_id")
    return followers.select(group_doc_id, "leader").distinct()


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Add each document's ``block`` in its group and ``partners``, the block count to pair with.

    The blocks of a group's largest clique are numbered last and are paired only with the preceding
    ``loose`` blocks, which hold the documents outside that clique.
    """
    clique_loads = groups.groupBy("leader", "clique").agg(F.sum("load").alias("load"))
    largest_clique = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    plans = clique_loads.groupBy("leader").agg(
        largest_clique.alias("main"), F.sum("load").alias("load")
    )
    plans = plans.selectExpr(
        "leader",
        "main.clique AS main_clique",
        "int(ceil(coalesce(main.load, 0))) AS settled",
        "int(ceil(load - coalesce(main.load, 0))) AS loose",
    )
    n_other_blocks = col("loose")
    n_main_blocks = col("settled")
    in_main = expr("clique = main_clique")
    block = when(in_main, n_other_blocks + bucket(n_main_blocks, "doc_id")).otherwise(
        bucket(n_other_blocks, "doc_id")
    )
    n_partners = when(in_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks)
    planned = groups.join(
        materialize_and_cleanup(plans.filter(n_other_blocks > 0)), "leader"
    )
    return planned.withColumns({"block": block, "partners": n_partners})


def _tiles(docs: DataFrame, groups: DataFrame, cliques: DataFrame) -> DataFrame:
    """Replicate each document to every tile (leader, low, high) that includes its ``block``."""
    assignments, metrics = materialize_with_metrics(
        _assign_blocks(
            groups.join(
                cliques.selectExpr("doc_id", "root AS clique"), "doc_id", "left"
            )
        )
        .groupBy("doc_id", coalesce("clique", "doc_id").alias("clique"))
        .agg(
            sort_array(collect_list(struct("leader", "block", "partners"))).alias(
                "places"
            )
        )
    )
    candidates = docs.join(
        with_lookup_join_hint(assignments.select("doc_id"), metrics["rows"]),
        "doc_id",
        "left_semi",
    )
    assigned = candidates.join(assignments, "doc_id").select("*", posexplode("places"))
    partner_block = explode(sequence(lit(0), col("col.partners") - 1))
    return assigned.withColumn("other", partner_block).select(
        *docs.columns,
        "clique",
        "col.leader",
        "col.block",
        least("col.block", "other").alias("low"),
        greatest("col.block", "other").alias("high"),
        F.slice("places.leader", 1, col("pos")).alias("earlier_leaders"),
    )


def _link_tile(
    tile: pa.RecordBatch, sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a (3, n) array of doc_id, root and n_links for the documents linked in this tile."""
    column_names = "doc_id", "n_copies", "block", "clique"
    ids, n_copies, block, clique = (tile[name].to_numpy() for name in column_names)
    sizes = np.array([len(members) for members in sets])
    size_filter = sizes[:, None] * threshold.denominator >= sizes * threshold.numerator
    candidate_mask = size_filter & size_filter.T & (clique[:, None] != clique)
    candidate_mask &= (
        pairwise_intersection_sizes(*flatten_lists(tile["earlier_leaders"])) == 0
    )
    if tile["low"][0] != tile["high"][0]:
        candidate_mask &= block[:, None] != block
    candidate_indices = np.flatnonzero(candidate_mask.any(axis=0))
    if not len(candidate_indices):
        return np.empty((3, 0), np.int64)
    ids = ids[candidate_indices]
    candidate_mask = candidate_mask[np.ix_(candidate_indices, candidate_indices)]
    adjacency = candidate_mask & pairwise_is_similar(
        [sets[i] for i in candidate_indices], threshold
    )
    roots = ids[find_component_roots(len(ids), *np.nonzero(np.triu(adjacency)))]
    return np.stack([ids, roots, adjacency @ n_copies[candidate_indices]])[
        :, adjacency.any(axis=0)
    ]


def _link_tiles(
    scheme: SignatureScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = rebatch_by_key(batches, "leader", "low", "high")
    for chunk in chunk_by_weight(tiles, lambda tile: tile.nbytes, MAX_BATCH_BYTES):
        sets = iter(scheme.sets(pa.concat_arrays([tile["text"] for tile in chunk])))
        links = [
            _link_tile(tile, [next(sets) for _ in range(len(tile))], scheme.threshold)
            for tile in chunk
        ]
        yield pa.record_batch(list(np.hstack(links)), ["doc_id", "root", "n_links"])


def similarity_classes(
    docs: DataFrame,
    scheme: SignatureScheme,
    tile_docs: int = TILE_DOCS,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, size, component_id, n_links) for each document in ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets is at least the scheme's
    threshold; an empty set never links. See ``documents.find_exact_duplicates`` for how input rows
    map to documents. Exact duplicates are collapsed before the join, and near-duplicates that form
    a clique have linear cost. Only candidates too dissimilar to form a clique have quadratic cost,
    which is distributed across tiles.

    If ``count_links`` is False, n_links is omitted. The components are the same, and
    near-duplicates then only need to be connected, rather than form a clique, to have linear cost.
    """
    corpus = find_exact_duplicates(docs)
    originals = corpus.originals
    texts = originals.select("doc_id", "text")
    is_size = col("is_size")
    set_stats, set_metrics = materialize_with_metrics(
        map_batches(
            texts,
            partial(_compute_set_stats, scheme),
            "is_size boolean, key bigint, count bigint",
        ),
        members=F.sum(when(is_size, col("count"))),
    )
    sizes = set_stats.filter(is_size).selectExpr("key AS doc_id", "count AS size")
    rarity = docs.sparkSession.sparkContext.broadcast(
        _build_rarity_table(set_stats.filter(~is_size))
    )
    load = least(greatest(col("size") / TILE_MEMBERS, lit(1 / tile_docs)), lit(1.0))
    groups = _build_candidate_groups(texts, scheme, rarity, set_metrics["members"] or 0)
    groups = materialize_and_cleanup(
        groups.join(sizes.select("doc_id", load.alias("load")), "doc_id")
    )
    rarity.unpersist()
    clique_filter = partial(
        near_centre if count_links else reaching_anchor, threshold=scheme.threshold
    )
    cliques = find_cliques(originals, groups, scheme.sets, clique_filter)
    tile_keys = "leader", "low", "high"
    tiles = (
        _tiles(originals, groups, cliques)
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
    )
    links, link_metrics = materialize_with_metrics(
        map_batches(tiles, partial(_link_tiles, scheme), LINKS_SCHEMA).union(cliques)
    )
    edges = links.filter("doc_id != root").selectExpr("doc_id AS src", "root AS dst")
    components = connected_components(edges, count=link_metrics["rows"])
    classes = (
        sizes.join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("links")),
            "doc_id",
            "left",
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumnRenamed("doc_id", "original")
    )
    classes = corpus.docs.join(materialize_and_cleanup(classes), "original").selectExpr(
        "doc_id",
        "size",
        "if(size > 0, coalesce(component, original), doc_id) AS component_id",
        "if(size > 0, n_copies - 1 + coalesce(links, 0), 0) AS n_links",
    )
    return classes if count_links else classes.drop("n_links")


def size_bands(size: int, threshold: Fraction) -> Iterator[tuple[int, int]]:
    """Yield (upper bound, largest matching size) for each band that can hold a set of ``size`` or
    a larger match. A pair is compared in the band of its larger set."""
    max_match_size = size * threshold.denominator // threshold.numerator
    upper_bound = 0
    growth_factor = max(1.5, threshold.denominator / threshold.numerator)
    while upper_bound < max_match_size:
        upper_bound = math.ceil((upper_bound + 1) * growth_factor)
        if upper_bound >= size:
            yield upper_bound, min(upper_bound, max_match_size)
