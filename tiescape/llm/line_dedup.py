"""Line-level deduplication of boilerplate such as menus, footers and licence notices."""

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tiescape.functions.barrier import evaluate_once
from tiescape.functions.draws import scramble
from tiescape.llm.documents import ascii_lower, row_struct
from tiescape.llm.tasks import materialize_and_cleanup

_LINE_HASH_COLUMNS = ["high", "low"]


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _row_key() -> Column:
    """Build a null-safe join key that distinguishes different texts with the same ID."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return (key, position, high, low): a 128-bit hash of each line of at least ``min_chars``."""
    lines = docs.select(_row_key(), "text")
    lines = lines.select(
        "key", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(whitespace)))
    lines = lines.filter(length("line") >= min_chars)
    lines = lines.withColumn("line", ascii_lower("line"))
    hash_cols = [scramble(name, "line").alias(name) for name in _LINE_HASH_COLUMNS]
    return lines.select("key", "position", *hash_cols)


def _positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return (key, dropped), the line positions to remove from each row.

    Skew from a line found in every document is handled by partial aggregation and join splitting.
    """
    line_docs = lines.select(*_LINE_HASH_COLUMNS, "key.doc_id").distinct()
    doc_frequencies = line_docs.groupBy(*_LINE_HASH_COLUMNS).agg(
        count("doc_id").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    repeated_lines = materialize_and_cleanup(
        doc_frequencies.filter(col("n_documents") >= min_documents)
    )
    duplicates = lines.join(repeated_lines, _LINE_HASH_COLUMNS).filter(
        "NOT key.doc_id <=> keeper"
    )
    return materialize_and_cleanup(
        duplicates.groupBy("key").agg(collect_set("position").alias("dropped"))
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Remove lines from ``text`` that occur in at least ``min_documents`` distinct documents.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Normalized lines shorter
    than ``min_chars`` code points are always kept. The largest doc_id containing a repeated line
    keeps all its occurrences. Only hashes and positions are aggregated, and each text is shuffled
    at most once.

    Returns every row with the cleaned ``text``, ``n_lines`` (before removal) and ``n_dropped``.
    Existing columns with those names are replaced and all others pass through. A null or empty text
    counts as one empty line, and nulls are preserved. Rows that share an ID count as one document,
    but each is cleaned based on its own lines. Rows with a null ID are cleaned but do not count
    toward document frequency. Empty input produces empty output.
    """
    drop_positions = _positions_to_drop(
        materialize_and_cleanup(_hash_lines(docs, min_chars)), min_documents
    )
    rows = docs.select(_row_key(), row_struct(docs).alias("row")).join(
        drop_positions, "key", "left"
    )
    rows = rows.select(
        "row", "dropped", evaluate_once(_split_lines(col("row.text"))).alias("lines")
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(keep_positions, lambda position: col("lines")[position]), "\n"
    )
    text = when(col("row.text").isNotNull(), coalesce(cleaned_text, "row.text"))
    row = (
        col("row")
        .withField("text", text)
        .withField("n_lines", size("lines").cast("bigint"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("bigint"))
    )
    return rows.select(row.alias("row")).select("row.*")
