"""Readers and writers for lossless CSV and the manually edited community label file."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_csv,
    trim,
    when,
)

from tiescape.sources.folders import write_single_text_file

LABEL_HEADER = "community;community_label"

# A quoted label may span lines, but cannot continue onto a line that looks like the next entry.
# If a label contains such a line, the writer escapes it with a leading backslash.
_ENTRY_PREFIX_PATTERN = r"[ \t]*-?[0-9]+[ \t]*;"
_QUOTED_LABEL_PATTERN = rf'"(?:[^"\r\n]++|""|[\r\n](?!{_ENTRY_PREFIX_PATTERN}))*+"'
_LABEL_ENTRY_PATTERN = rf"[^;\r\n]*+;{_QUOTED_LABEL_PATTERN}(?![^\r\n])|[^\r\n]++"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # The default, NUL, would be dropped from quoted text.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 part files, each with a header, overwriting any existing output."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of ``write_csv``, failing on a mismatched header or malformed row."""
    # Only strings can span lines, so numeric-only files stay splittable. Spark reads "" as null
    # unless nullValue is set, so use a random sentinel that won't collide with real data.
    options = {"multiLine": "string" in schema, "nullValue": uuid.uuid4().hex}
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, **options)
    return reader.csv(path, lineSep="\n", mode="FAILFAST", enforceSchema=False)


def read_label_entries(spark: SparkSession, path: str) -> DataFrame:
    """Parse (line_no, community, community_label), plus the raw ``entry`` and any ``problem``.

    The label is everything after the first semicolon and is unquoted only if properly quoted.
    A non-numeric community becomes null. ``line_no`` numbers entries from 1, including the header.
    The header is optional, so deleting it does not drop the first entry.
    """
    text = regexp_replace(
        make_valid_utf8("value"), "^\N{ZERO WIDTH NO-BREAK SPACE}", ""
    )
    matches = posexplode(regexp_extract_all(text, lit(_LABEL_ENTRY_PATTERN), 0)).alias(
        "place", "entry"
    )
    entries = spark.read.text(path, wholetext=True).select(matches)
    key = trim(substring_index("entry", ";", 1))
    raw_label = nullif(regexp_extract("entry", "(?s);(.*)", 1), lit(""))
    unquoted = replace(
        raw_label.substr(lit(2), length(raw_label) - 2), lit('""'), lit('"')
    )
    unquoted = regexp_replace(
        unquoted, rf"(?<=[\r\n])\\(?=\\*{_ENTRY_PREFIX_PATTERN})", ""
    )
    label = when(raw_label.rlike(rf"\A{_QUOTED_LABEL_PATTERN}\z"), unquoted).otherwise(
        raw_label
    )
    has_unbalanced_quotes = regexp_count(raw_label, lit('"')) % 2 == 1
    parse_error = (
        when(isnull(key.try_cast("long")) & (key != ""), "community_is_no_number")
        .when(raw_label.startswith('"') & has_unbalanced_quotes, "unclosed_quote")
        .when(raw_label.contains("\N{REPLACEMENT CHARACTER}"), "not_utf8")
    )
    return entries.filter((col("place") > 0) | (lower(key) != "community")).select(
        (col("place") + 1).cast("long").alias("line_no"),
        key.try_cast("long").alias("community"),
        label.alias("community_label"),
        "entry",
        parse_error.alias("problem"),
    )


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read (line_no, community, community_label). See ``read_label_entries`` for parsing rules."""
    return read_label_entries(spark, path).drop("entry", "problem")


def write_label_file(labels: DataFrame, sort_col: str, path: str) -> None:
    """Atomically write (community, community_label) to a single file, sorted by ``sort_col``."""
    escaped_label = regexp_replace(
        "community_label", rf"(?<=[\r\n])(?=\\*{_ENTRY_PREFIX_PATTERN})", r"\\"
    )
    line = to_csv(
        struct("community", escaped_label), _CSV_OPTIONS | {"sep": ";"}
    ).alias("line")
    header = labels.sparkSession.range(1).select(lit(None), lit(LABEL_HEADER))
    lines = labels.select(sort_col, line).union(header)
    write_single_text_file(
        lines.orderBy(asc_nulls_first(sort_col)).select("line"), path
    )
