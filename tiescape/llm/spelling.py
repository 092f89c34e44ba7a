"""Group spelling variants by mapping each rare word to a far more frequent one at edit distance 1.

The vocabulary is split into *groups*, each searched with a bit-sliced position index (see
``bit_slices``). A group handles words of one length whose edit falls in one range of positions.
Neighboring words share the prefix before that range and the suffix after it, so these form the
group key. The initial ranges are the two halves of a word, and an oversized group bisects its range
again. Groups emit only neighbor counts and the best form, never word pairs.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    struct,
    when,
    xxhash64,
)

from tiescape.functions.draws import bucket
from tiescape.llm.bit_slices import PositionIndex, RangeQueries
from tiescape.llm.documents import ascii_lower
from tiescape.llm.tasks import materialize_with_metrics, materialize_and_cleanup
from tiescape.operators.batches import find_run_starts
from tiescape.runtime import with_lookup_join_hint, block_count

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
GROUP_WORDS = 8_192

_WORDS_PER_INDEX = 50_000
_INDEXES_PER_TASK = 20
_MATCHES_SCHEMA = "word string, n bigint, n_near bigint, form string, form_n bigint"


def extract_words(docs: DataFrame, letters: str = LATIN_LETTERS) -> DataFrame:
    """Return (doc_id, word) for each maximal run of ``letters`` in each text, with A-Z lowercased.

    Null or empty text produces no rows, and duplicate rows produce duplicate words. doc_id may be
    null. Other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"[{letters}]+"), 0)
    words = docs.select("doc_id", explode(matches).alias("word"))
    # For ASCII-only words, the built-in lower() matches ascii_lower() and is faster.
    is_ascii = octet_length("word") == length("word")
    lowercased = when(is_ascii, lower("word")).otherwise(ascii_lower("word"))
    return words.withColumn("word", lowercased)


def _split_position_ranges(members: DataFrame) -> DataFrame:
    """Bisect each row's position range, emitting one row per half with its ``group`` key."""
    halves = members.withColumn("middle", expr("int((low + high) DIV 2)")).selectExpr(
        "word", "n", "length", "stack(2, low, middle, middle, high) AS (low, high)"
    )
    affixes = left("word", col("low")), right("word", col("length") - col("high"))
    return halves.withColumn("group", xxhash64("length", "low", "high", *affixes))


def _assign_groups(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """Assign each word to the groups for its own ``length`` and the two adjacent lengths.

    A single-position range cannot be split further, but the alphabet size bounds such a group.
    """
    lengths = expr("explode(sequence(length(word) - 1, length(word) + 1)) AS length")
    members = vocabulary.select("word", "n", lengths).selectExpr(
        "*", "0 low", "length + 1 high"
    )
    finalized = []
    while True:
        members = _split_position_ranges(members)
        sizes = members.filter("high - low > 1").groupBy("group").count()
        oversized, metrics = materialize_with_metrics(
            sizes.filter(col("count") > group_words).select("group")
        )
        if not metrics["rows"]:
            return reduce(DataFrame.unionByName, finalized, members)
        oversized = with_lookup_join_hint(oversized, metrics["rows"])
        finalized.append(members.join(oversized, "group", "left_anti"))
        members = materialize_and_cleanup(members.join(oversized, "group", "left_semi"))


def _search_groups(members: pa.Table) -> pa.Table:
    """Search complete groups of one length using a single index.

    Rows are sorted so that each group's best form maps to its lowest bit.
    """
    sort_keys = [("group", "ascending"), ("n", "descending"), ("word", "ascending")]
    members = members.sort_by(sort_keys)
    words = members["word"].combine_chunks()
    counts = members["n"].combine_chunks()
    query_rows = np.flatnonzero(
        pc.utf8_length(words).to_numpy() == members["length"].to_numpy()
    )
    n_near = best_rows = query_rows
    if len(query_rows):
        offsets = np.append(find_run_starts(members["group"].to_numpy()), len(members))
        group_index = np.searchsorted(offsets, query_rows, "right")
        edit_range = (
            members[bound].to_numpy()[query_rows] for bound in ("low", "high")
        )
        queries = RangeQueries(
            query_rows, offsets[group_index - 1], offsets[group_index], *edit_range
        )
        n_near, best_rows = PositionIndex(words).near(queries)
    best_rows = pa.array(best_rows, mask=n_near == 0)
    columns = [
        words.take(query_rows),
        counts.take(query_rows),
        n_near,
        words.take(best_rows),
        counts.take(best_rows),
    ]
    return pa.table(columns, ["word", "n", "n_near", "form", "form_n"])


def _find_near_words(
    vocabulary: DataFrame, vocab_size: int, group_words: int
) -> DataFrame:
    """Return each word with its neighbor count and its most frequent neighbor as ``form``."""
    estimated_rows = 6 * vocab_size
    n_tasks = block_count(
        vocabulary.sparkSession, estimated_rows, _WORDS_PER_INDEX * _INDEXES_PER_TASK
    )
    n_buckets = n_tasks * max(1, math.ceil(estimated_rows / _WORDS_PER_INDEX / n_tasks))
    members = _assign_groups(vocabulary, group_words).withColumn(
        "pack", bucket(n_buckets, "group")
    )
    grouped = members.repartitionById(n_tasks, "pack").groupBy("pack", "length")
    candidate = when(
        col("n_near") > 0, struct((-col("form_n")).alias("rarity"), "form")
    )
    matches = grouped.applyInArrow(
        lambda rows: _search_groups(rows), _MATCHES_SCHEMA
    ).groupBy("word", "n")
    matches = matches.agg(
        F.sum("n_near").alias("n_near"), F.min(candidate).alias("best")
    )
    return matches.selectExpr(
        "word", "n", "n_near", "best.form", "-best.rarity AS form_n"
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return (word, root) for words that have a form.

    Uses pointer jumping: each self-join doubles the number of steps followed.
    """
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = roots.join(roots.toDF("root", "next").hint("merge"), "root", "left")
        joined, metrics = materialize_with_metrics(joined, words=count("next"))
        roots = joined.selectExpr("word", "coalesce(next, root) AS root")
        if not metrics["words"]:
            return roots


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n), given one row per ``word`` occurrence.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences (n) are
    included. Two words are neighbors if they differ by one inserted, deleted or substituted code
    point. A word's form is its most frequent neighbor (the lexicographically smallest on ties),
    provided that neighbor is at least ``ratio`` times as frequent; otherwise form and form_n are
    null. Its root is the last word in the chain of forms.

    Null and empty words are dropped, words of any length or script are compared in full, and
    duplicate rows count toward n. Other columns are ignored, and empty input returns no rows.
    ``group_words`` controls the group size and does not affect the result.
    """
    if ratio <= 1 or min_length < 1:
        raise ValueError("The ratio must be above 1, and the least length at least 1.")
    grouped = occurrences.filter(length("word") >= min_length).groupBy("word")
    vocabulary, metrics = materialize_with_metrics(
        grouped.agg(count("*").alias("n")).filter(col("n") >= min_count)
    )
    neighbors = _find_near_words(vocabulary, metrics["rows"], group_words)
    meets_ratio = col("form_n") >= ratio * col("n")
    form_columns = {name: when(meets_ratio, col(name)) for name in ("form", "form_n")}
    forms = materialize_and_cleanup(neighbors.withColumns(form_columns))
    with_roots = forms.join(_resolve_roots(forms).hint("merge"), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) root", "n", "n_near", "form_n"
    )
