"""Mix sources to target weights using pivotal dependent rounding.

A source's target sets the expected number of copies of each of its documents, for example 1.4.
Rounding each fraction independently would introduce random error in the total. Instead, fractions
are paired and word mass is moved randomly between them, preserving their sum and expectations,
until one is 0 or 1. The other carries over to the next pair. Each leaf of a tree resolves all but
one of its documents this way and passes the remaining one to its parent, so a task only holds one
node's few rows of a source at a time.

See Deville and Tillé, "Unequal probability sampling without replacement through a splitting
method", Biometrika 1998.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tiescape.functions.draws import scramble, uniform
from tiescape.llm.documents import row_struct
from tiescape.llm.tasks import materialize_with_metrics, materialize_and_cleanup
from tiescape.operators.batches import rebatch_by_key
from tiescape.operators.ordering import add_row_numbers
from tiescape.runtime import with_lookup_join_hint

FAN_IN = 64


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning the values of ``weight_cycle`` round-robin.

    Distinct sources are sorted in code point order with nulls last. Only ``source`` is read, and
    empty input produces empty output.
    """
    sources = materialize_and_cleanup(docs.select("source").distinct())
    ranked = add_row_numbers(sources, [asc_nulls_last("source")], "rank")
    weight = lit([float(value) for value in weight_cycle])[
        (col("rank") % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _row_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias("key")


def _targets(
    units: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, unit count and share of the budget, capped by ``max_epochs``."""
    sources = units.groupBy("origin").agg(
        F.sum("mass").alias("source_size"), count("*").alias("n_units")
    )
    is_valid_weight = (col("weight") > 0) & (col("weight") < float("inf"))
    weights = (
        weights.filter(is_valid_weight)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = sources.join(weights, "origin", "left").fillna(0, "weight")
    sources, totals = materialize_with_metrics(sources, size=F.sum("source_size"))
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    word_budget = budget * (totals["size"] or 0)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (word_budget - (capped_words or 0)) / float(uncapped_weight)
            if uncapped_weight
            else 0
        )
        if next_scale <= scale:
            break
        scale = next_scale
    targets = sources.withColumn("target", least(cap, weight * scale)).drop("weight")
    return with_lookup_join_hint(targets, totals["rows"])


def dependent_round(
    shares: list[float], masses: list[int], draws: list[float]
) -> list[float]:
    """Round all but one of ``shares`` to 0 or 1, preserving expectations and sum(share * mass)."""
    allocated = [share * mass for share, mass in zip(shares, masses)]
    a = 0
    for b in range(1, len(allocated)):
        total = allocated[a] + allocated[b]
        gain_a = min(masses[a], total) - allocated[a]
        gain_b = min(masses[b], total) - allocated[b]
        winner, loser = (a, b) if draws[b] * (gain_a + gain_b) < gain_b else (b, a)
        allocated[winner] = min(masses[winner], total)
        allocated[loser] = total - allocated[winner]
        a = loser if allocated[winner] == masses[winner] else winner
    return [n_words / mass for n_words, mass in zip(allocated, masses)]


def _round_tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for node in rebatch_by_key(batches, "tree", "node"):
        shares = dependent_round(
            *(node[name].to_pylist() for name in ("share", "mass", "draw"))
        )
        yield node.drop_columns(["share", "draw"]).append_column(
            "share", pa.array(shares)
        )


def _round_shares(units: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Round ``share`` level by level up each source's tree; only the root may leave a fraction."""
    passthrough_cols = [name for name in units.columns if name != "share"]
    schema = units.select(*passthrough_cols, "share").schema
    is_pending = (col("share") > 0) & (col("share") < 1) & (col("width") > 1)
    resolved_dfs = []
    while True:
        # Pair large documents first so that the one left at the root tends to be small.
        nodes = (
            units.select(
                *passthrough_cols,
                "share",
                uniform(f"{seed}/{len(resolved_dfs)}", "key").alias("draw"),
            )
            .repartition("tree", "node")
            .sortWithinPartitions("tree", "node", desc("mass"), "draw", "key")
        )
        level_df, metrics = materialize_with_metrics(
            nodes.mapInArrow(_round_tree_nodes, schema), open=count_if(is_pending)
        )
        resolved_dfs.append(level_df.filter(~is_pending))
        if not metrics["open"]:
            return reduce(DataFrame.unionByName, resolved_dfs)
        parent = expr(f"node DIV {fan_in}")
        width = ceil(col("width") / fan_in)
        units = level_df.filter(is_pending).withColumns(
            {"node": parent, "width": width}
        )


def _copies_per_unit(docs, weights, budget, max_epochs, seed, fan_in) -> DataFrame:
    """Compute the copy count of each sampling unit (all rows with the same ID, source and text)."""
    if budget < 0 or max_epochs < 0 or fan_in < 2:
        raise ValueError(
            "The budget and max_epochs can't be negative, nor fan_in below 2."
        )
    rows = docs.select(_row_key(), _source_key(), word_count("text").alias("size"))
    units = rows.groupBy("key", "origin", "size").agg(count("*").alias("n_rows"))
    units = materialize_and_cleanup(
        units.withColumn("mass", col("size") * col("n_rows"))
    )
    epochs = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    n_leaves = ceil(col("n_units") / fan_in)
    units = units.join(
        _targets(units, weights, budget, max_epochs), "origin"
    ).withColumns(
        {
            "whole": floor(epochs),
            "share": epochs - floor(epochs),
            "tree": to_json("origin"),
            "node": pmod(scramble(seed, "key"), n_leaves),
            "width": n_leaves,
        }
    )
    rounded = _round_shares(units.filter(col("share") > 0), seed, fan_in)
    units = units.filter(col("share") == 0).unionByName(rounded)
    return units.withColumn("copies", col("whole") + F.round("share").cast("bigint"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` (doc_id, source, text) go into a mix.

    ``budget`` times the total word count is allocated to sources in proportion to ``weights``
    (source, weight). Each target is capped at ``max_epochs`` times its source's word count, and the
    excess is redistributed among the other sources. A source's last remaining fraction is rounded
    to the nearest integer, so the source misses its target by at most half a document. The result
    depends on ``seed`` but not on partitioning.

    Returns doc_id, size, source_size, target, taken, copies and source for each row. Null is
    treated as a regular source. A source without a positive, finite weight is not sampled, and one
    with multiple weights uses the largest. A null or blank text has size 0 and gets no copies. IDs
    may be null or duplicated; rows identical in all three columns are all counted and are rounded
    together as one document. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    units = _copies_per_unit(docs, weights, budget, max_epochs, seed, fan_in)
    return (
        docs.select(_row_key())
        .join(units, "key")
        .withColumn("taken", col("copies") * col("size"))
        .select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "copies",
            "key.source",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row of ``docs`` once per copy.

    Edge cases are handled as in ``plan_mix``. All columns pass through unchanged, and empty input
    produces empty output.
    """
    units = _copies_per_unit(docs, weights, budget, max_epochs, seed, FAN_IN)
    sampled_units = units.filter(col("copies") > 0).select("key", "copies")
    rows = docs.select(_row_key(), row_struct(docs).alias("row")).join(
        sampled_units, "key"
    )
    return rows.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
