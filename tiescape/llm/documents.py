"""Document ID deduplication and detection of exact duplicates that would skew shuffles."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
)

from tiescape.llm.tasks import (
    get_most_frequent,
    materialize_with_metrics,
    materialize_and_cleanup,
)
from tiescape.runtime import with_lookup_join_hint

MAX_DUPLICATED_TEXTS = 200_000


class Corpus(NamedTuple):
    """``docs`` has doc_id, text, original and n_copies; the totals count only the originals."""

    docs: DataFrame
    n_docs: int
    n_bytes: int

    @property
    def originals(self) -> DataFrame:
        return self.docs.filter(col("doc_id") == col("original")).drop("original")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's own columns."""
    return struct(*map(quoted, df.columns))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest text for each doc_id, ordering nulls first.

    All rows with a null ID are kept. Only rows with duplicate IDs are shuffled.
    """
    id_counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids, metrics = materialize_with_metrics(
        id_counts.filter(col("count") > 1).select("doc_id")
    )
    if not metrics["rows"]:
        return docs
    duplicate_ids = with_lookup_join_hint(duplicate_ids, metrics["rows"])
    row = row_struct(docs)
    min_row = min_by(row, struct("text", to_json(row))).alias("row")
    deduplicated = (
        docs.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id").agg(min_row)
    )
    unique_docs = docs.join(duplicate_ids, "doc_id", "left_anti")
    return materialize_and_cleanup(deduplicated.select("row.*")).unionByName(
        unique_docs
    )


def find_exact_duplicates(docs: DataFrame) -> Corpus:
    """Set each document's ``original`` to the smallest ID with the same text, or else its own ID.

    Null texts become empty strings, rows with a null ID are dropped, and duplicate IDs are resolved
    by ``deduplicate_by_id``. Only the ``MAX_DUPLICATED_TEXTS`` most frequent duplicate texts are
    broadcast and marked. Less frequent duplicates remain originals, so downstream operators must
    still handle identical texts correctly.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text")).filter(
        col("doc_id").isNotNull()
    )
    text = coalesce("text", lit(""))
    digest = unhex(sha2(text, 256)).alias("digest")
    docs = docs.select(col("doc_id").cast("bigint"), text.alias("text"), digest)
    text_stats = docs.groupBy("digest").agg(
        F.min("doc_id").alias("original"),
        F.count("*").alias("count"),
        F.max(octet_length("text")).alias("size"),
    )
    count = col("count")
    text_stats, totals = materialize_with_metrics(
        text_stats, docs=F.sum(count), size=F.sum(count * col("size"))
    )
    top_duplicates, duplicate_totals = materialize_with_metrics(
        get_most_frequent(text_stats.filter(count > 1), MAX_DUPLICATED_TEXTS),
        docs=F.sum(count - 1),
        size=F.sum((count - 1) * col("size")),
    )
    marked_docs = docs.join(broadcast(top_duplicates), "digest", "left").selectExpr(
        "doc_id",
        "text",
        "coalesce(original, doc_id) AS original",
        "coalesce(count, 1) AS n_copies",
    )
    return Corpus(
        marked_docs,
        *(
            (totals[name] or 0) - (duplicate_totals[name] or 0)
            for name in ("docs", "size")
        ),
    )
