"""Linear-time detection of near-duplicates that are guaranteed to link with each other.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of
one *centre* form a clique, whose links can be counted without pairwise comparisons. The centre of a
large candidate group (the ``crowd`` column) is the set of elements found in a majority of a few
sampled *pivots* (flagged by ``is_witness``). For edited copies of one text, this recovers the
original. A poor centre hurts performance but never loses a link.

When only connected components are needed, a connected group can be used instead of a clique. A set
then qualifies if links within its block connect it to the *anchor*, the pivot nearest to the centre.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct

from tiescape.functions.draws import bucket
from tiescape.llm.overlaps import pairwise_is_similar
from tiescape.llm.strings import value_counts
from tiescape.llm.tasks import (
    map_batches,
    materialize_with_metrics,
    materialize_and_cleanup,
)
from tiescape.operators.batches import rebatch_by_key, lengths_to_offsets
from tiescape.operators.components import find_component_roots
from tiescape.runtime import with_lookup_join_hint, create_empty_df

LINKS_SCHEMA = "doc_id bigint, root bigint, n_links bigint"
NUM_PIVOTS = 7

SetBuilder = Callable[[pa.Array], list[np.ndarray]]
# Takes a block's sets and its pivot mask, and returns a mask of the sets in the group's clique.
CliqueFilter = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


def _compare_to_centre(
    sets: list[np.ndarray], is_witness: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sizes of each set's intersection and union with the pivots' centre."""
    elements, counts = value_counts(
        np.concatenate([sets[i] for i in np.flatnonzero(is_witness)])
    )
    centre = elements[2 * counts > is_witness.sum()]
    sizes = np.array([len(s) for s in sets])
    intersection = np.diff(
        lengths_to_offsets(np.isin(np.concatenate(sets), centre))[
            lengths_to_offsets(sizes)
        ]
    )
    return intersection, sizes + len(centre) - intersection


def near_centre(
    sets: list[np.ndarray], is_witness: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of sets whose pairwise Jaccard similarity is at least ``threshold``."""
    intersection, union = _compare_to_centre(sets, is_witness)
    centre_threshold = (1 + threshold) / 2
    return (
        intersection * centre_threshold.denominator
        >= union * centre_threshold.numerator
    )


def reaching_anchor(
    sets: list[np.ndarray], is_witness: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the anchor's connected component. Blocks with the same pivots in the same
    order choose the same anchor, so the selected sets are also connected across blocks.
    """
    intersection, union = _compare_to_centre(sets, is_witness)
    anchor = np.argmax(np.where(is_witness, intersection / union, -1))
    roots = find_component_roots(
        len(sets), *np.nonzero(np.triu(pairwise_is_similar(sets, threshold), 1))
    )
    return roots == roots[anchor]


def _filter_blocks(
    sets_of: SetBuilder, sieve: CliqueFilter, batches
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_key(batches, "crowd", "block"):
        is_witness = np.asarray(block["is_witness"])
        in_clique = sieve(sets_of(block["text"]), is_witness)
        yield block.select(["doc_id", "crowd", "n_copies"]).filter(
            in_clique & ~is_witness
        )


def _places(groups: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each document to one block of its largest group, and replicate pivots to every block."""
    largest_group = F.max(struct("n_docs", "leader"))["leader"].alias("crowd")
    members = materialize_and_cleanup(
        groups.join(large_groups, "leader").groupBy("doc_id", "load").agg(largest_group)
    )
    block_plans = materialize_and_cleanup(
        members.groupBy("crowd", bucket(NUM_PIVOTS, "doc_id"))
        .agg(F.min("doc_id").alias("witness"), F.sum("load").alias("load"))
        .groupBy("crowd")
        .agg(
            collect_list("witness").alias("witnesses"),
            expr("int(ceil(sum(load))) AS blocks"),
        )
    )
    assignments = members.join(block_plans, "crowd").withColumn(
        "block", bucket(col("blocks"), "doc_id")
    )
    pivots = block_plans.selectExpr("explode(witnesses) AS doc_id", "crowd", "blocks")
    return assignments.selectExpr(
        "doc_id", "crowd", "block", "false AS is_witness"
    ).union(
        pivots.selectExpr("doc_id", "crowd", "explode(sequence(0, blocks - 1))", "true")
    )


def find_cliques(
    docs: DataFrame, groups: DataFrame, sets_of: SetBuilder, sieve: CliqueFilter
) -> DataFrame:
    """Return (doc_id, root, n_links) for each clique member; ``root`` is the clique's smallest id.

    ``docs`` has columns doc_id, text and n_copies. ``groups`` has doc_id, leader and ``load``, the
    fraction of a block's capacity that the document uses (0 to 1). A document belongs to at most one
    clique. Groups that fit in one block, or would consist largely of pivots, are skipped because
    comparing all their pairs is cheaper.
    """
    group_sizes = groups.groupBy("leader").agg(
        count("*").alias("n_docs"), F.sum("load").alias("total")
    )
    large_groups, metrics = materialize_with_metrics(
        group_sizes.filter((col("total") > 1) & (col("n_docs") > 4 * NUM_PIVOTS))
    )
    if not metrics["rows"]:
        return create_empty_df(docs.sparkSession, LINKS_SCHEMA)
    assignments, metrics = materialize_with_metrics(_places(groups, large_groups))
    blocks = docs.join(with_lookup_join_hint(assignments, metrics["rows"]), "doc_id")
    blocks = blocks.repartition("crowd", "block").sortWithinPartitions(
        "crowd", "block", "doc_id"
    )
    filter_fn = partial(_filter_blocks, sets_of, sieve)
    clique_docs = materialize_and_cleanup(
        map_batches(blocks, filter_fn, "doc_id bigint, crowd bigint, n_copies bigint")
    )
    clique_aggs = F.min("doc_id").alias("root"), F.sum("n_copies").alias("n_members")
    members = clique_docs.join(
        materialize_and_cleanup(clique_docs.groupBy("crowd").agg(*clique_aggs)), "crowd"
    )
    return materialize_and_cleanup(
        members.selectExpr("doc_id", "root", "n_members - n_copies AS n_links")
    )
