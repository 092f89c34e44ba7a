"""Extract (src, dst) name pairs from each raw input type. All functions support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tiescape.functions.barrier import evaluate_once
from tiescape.functions.text import tokens, words


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``src`` and ``dst`` per ``line``; both endpoints are null without a pair."""
    names = col("names")
    return (
        lines.withColumn("names", evaluate_once(tokens("line")))
        .withColumns(
            {
                "src": when(size(names) >= 2, get(names, 0)),
                "dst": get(names, 1),
                "n_tokens": array_size(names),
            }
        )
        .drop("names")
    )


def parse_pairs(lines: DataFrame) -> DataFrame:
    """Parse the first two names of each line with at least two; ``n_ignored`` counts the rest."""
    parsed = split_lines(lines).filter(col("n_tokens") >= 2)
    return parsed.withColumn("n_ignored", col("n_tokens") - 2).drop("line", "n_tokens")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_pairs`` skips, with a ``reason`` column."""
    n_tokens = col("n_tokens")
    reason = (
        when(n_tokens.isNull(), "missing")
        .when(n_tokens == 0, "blank")
        .otherwise("one_token")
    )
    skipped = split_lines(lines).filter(isnull("dst"))
    return skipped.select(*lines.columns, reason.alias("reason"))


def has_both_endpoints() -> Column:
    return isnotnull("src") & isnotnull("dst")


def deduplicate_interactions(interactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop interactions with a missing endpoint and deduplicate repeated deliveries.

    Duplicate deliveries are identical in all columns. Streaming input therefore keeps only the IDs
    in state. Batch input compares whole rows, which uses a hash aggregate, whereas picking one row
    per ID would require a sort.
    """
    valid = interactions.filter(has_both_endpoints()).select(
        "interaction_id", "src", "dst", *extra_cols
    )
    return valid.dropDuplicates(
        ["interaction_id"] if valid.isStreaming else valid.columns
    )


def incomplete_interactions(
    interactions: DataFrame, need_time: bool = False
) -> DataFrame:
    """Return rows missing an endpoint or a required timestamp, with a ``reason`` column."""
    reason = when(~has_both_endpoints(), "missing_end")
    if need_time:
        reason = reason.when(isnull("happened_at"), "missing_time")
    return interactions.withColumn("reason", reason).filter(isnotnull("reason"))


def extract_word_pairs(documents: DataFrame) -> DataFrame:
    """Return the bigrams (pairs of consecutive words) of each ``text``."""
    tokenized = documents.select(evaluate_once(words("text")).alias("words"))
    n_pairs = size("words") - 1
    slices = F.slice("words", 1, n_pairs).alias("src"), F.slice(
        "words", 2, n_pairs
    ).alias("dst")
    return tokenized.filter(n_pairs > 0).select(inline_outer(arrays_zip(*slices)))


def extract_activity_pairs(events: DataFrame) -> DataFrame:
    """Return a (user, event type) pair per event, with the user ID prefixed by 'u'."""
    user = concat(lit("u"), col("user_id").cast("string"))
    return events.select(user.alias("src"), col("event_type").alias("dst"))
