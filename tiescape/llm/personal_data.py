"""Detect and mask personal data (PII) using only Spark SQL functions, without a shuffle.

A regex finds candidate spans, a validator checks them, and nearby context words adjust their score.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    floor,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

# Context words suggesting that a nearby number is a false positive.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 13616 checksum: rotated left by four, with A as 10, it equals 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    return when(
        length(_extract_digits(match)).between(13, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return length(iban).between(15, 34) & passes_mod_97(iban)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type. ``score`` applies to a valid match with no context words.

    ``clue`` is a cheaper prefilter regex that must match every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    clue: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull


_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# Possessive quantifiers and lookbehinds don't change the matches, but keep matching linear and
# avoid stack overflows on very long runs of digits or letters.
RECOGNISERS = (
    Recogniser(
        kind="email",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
            r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        clue="@",
        score=0.9,
        context=("contact", "correo", "courriel", "email", "mail", "write"),
    ),
    Recogniser(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=r"[0-9]\.[0-9]",
        score=0.8,
        context=("address", "client", "host", "ip", "login", "server"),
        confirm=_is_ip,
    ),
    Recogniser(
        kind="card",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        clue=r"[0-9](?:[ -]?[0-9]){12}",
        score=0.8,
        context=(
            "amex",
            "card",
            "carte",
            "credit",
            "karte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
        confirm=_is_card,
    ),
    Recogniser(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+[0-9]",
        score=0.8,
        context=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
    ),
    Recogniser(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        clue="[A-Z]{2}[0-9]{2}",
        score=0.9,
        context=("account", "bank", "compte", "cuenta", "iban", "konto"),
        confirm=_is_iban,
    ),
    Recogniser(
        kind="ssn",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        clue="-[0-9]{2}-",
        score=0.4,
        context=("social security", "ssn", "taxpayer"),
        confirm=_is_ssn,
    ),
    Recogniser(
        kind="local_phone",
        pattern=(
            r"(?<![0-9+(])(?<![0-9][ .-])"
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        ),
        clue="[0-9][ .-][0-9]{4}",
        score=0.4,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling; appending one at a time would be quadratic."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)


def _score_match(
    recogniser: Recogniser, text_before: Column, text_after: Column
) -> Column:
    window_size = lit(CONTEXT_CHARS)
    context = concat_ws(
        " ", right(text_before, window_size), left(text_after, window_size)
    )

    def contains_any(words: Sequence[str]) -> Column:
        escaped = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?iU)\b(?:{escaped})\b").cast("int") if words else lit(0)
        )

    adjustment = CONTEXT_WEIGHT * (
        contains_any(recogniser.context) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(
        greatest(lit(0.0), least(lit(1.0), recogniser.score + adjustment)), 6
    )


def _find_validated_spans(text: Column, recogniser: Recogniser) -> Column:
    """Find valid spans. Spark reports no match offsets, so they come from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = struct(
                lit(recogniser.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(recogniser, gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(recogniser.confirm(matches[i]), span)

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return array_compact(transform(_prefix_sums(segment_lengths), build_span))

    def matches_to_spans(matches: Column) -> Column:
        valid_spans = _let(
            split(text, recogniser.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, valid_spans)

    spans = _let(regexp_extract_all(text, lit(recogniser.pattern), 0), matches_to_spans)
    return coalesce(
        when(text.rlike(recogniser.clue), spans), array().cast(SPANS_SCHEMA)
    )


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end and score of PII found in the full ``text``.

    Offsets are zero-based code point positions with an exclusive end. Spans are ordered by
    ``recognisers``, then by start. Matches of the same kind are leftmost and non-overlapping, and
    substrings of a match that fails validation are not retried; different kinds may overlap. At the
    default ``min_score``, social security and local phone numbers require a nearby context word,
    while other kinds are reported regardless of context.

    Rows are processed independently, so duplicates are preserved and other columns have no effect.
    A null or empty text has no spans. An existing ``spans`` column is replaced, and empty input
    produces empty output.
    """
    spans = concat(
        *[_find_validated_spans(col("text"), recogniser) for recogniser in recognisers]
    )
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` from ``find_personal_data`` in ``text`` with tags such as ``<EMAIL>``.

    Overlapping spans are merged and use the tag of the first. Null texts are preserved. Rows are
    masked independently and without a length limit, so duplicates are preserved. All other columns
    pass through, and empty input produces empty output.
    """
    spans = col("spans")
    # With starts and ends sorted separately, a gap precedes start i only if it is past end i - 1.
    starts = array_sort(transform(spans, lambda s: struct(s["start"], s["kind"])))
    ends = array_prepend(array_sort(spans["end"]), 0)
    # UTF-32 is fixed-width, so a slice can be taken without scanning the preceding text.
    utf32_text = encode("text", "UTF-32")

    def apply_mask(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substring(inputs["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end, start = inputs["ends"][i], span["start"]
            tag = format_string("<%s>", upper(span["kind"]))
            return when(prev_end <= start, concat(slice_text(prev_end, start), tag))

        suffix = slice_text(element_at(inputs["ends"], -1), length("text"))
        return concat(array_join(transform(starts, build_segment), ""), suffix)

    inputs = struct(utf32_text.alias("wide"), ends.alias("ends"))
    masked_text = when(size(spans) > 0, _let(inputs, apply_mask)).otherwise(col("text"))
    return docs.withColumn("text", masked_text)
