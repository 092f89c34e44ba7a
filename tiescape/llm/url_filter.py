"""Allowing and blocking URLs by host and path rules, without a shuffle.

The rules become a sorted array of 64-bit digests in a memory-mapped file, so millions of them cost
a machine one copy and a task no time to load. A digest that is found counts only once the string
stored with it has been compared, so a collision can't change a verdict.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)

from tiescape.llm.documents import ascii_lower
from tiescape.llm.mapped import MappedArrays
from tiescape.llm.strings import get_bytes_and_offsets, to_binary_array
from tiescape.llm.tasks import make_column_udf, materialize_with_metrics

MAX_RULE_BYTES = 256 << 20
_BYTES_PER_ENTRY = 34


def _compute_digests(strings: Sequence[bytes], bits: int) -> np.ndarray:
    digests = np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))
    return digests >> np.uint64(64 - bits)


def _build_digest_index(
    name: str, strings: pa.Array, bits: int
) -> dict[str, np.ndarray]:
    digests = _compute_digests(strings.to_pylist(), bits)
    order = np.argsort(digests, kind="stable")
    data, offsets = get_bytes_and_offsets(strings.take(order))
    parts = {"digests": digests[order], "rows": order, "data": data, "offsets": offsets}
    return {f"{name}_{part}": values for part, values in parts.items()}


def _make_digest_lookup(
    arrays: dict, name: str, bits: int
) -> Callable[[Sequence[bytes]], np.ndarray]:
    """A search for strings: each one's row in the table that was compiled, or -1."""
    digests = arrays[f"{name}_digests"]
    rows = arrays[f"{name}_rows"]
    strings = to_binary_array(arrays[f"{name}_data"], arrays[f"{name}_offsets"])

    def find(probes: Sequence[bytes]) -> np.ndarray:
        wanted = _compute_digests(probes, bits)
        sought = pa.array(probes, pa.binary())
        slot, end = (
            np.searchsorted(digests, wanted, side) for side in ("left", "right")
        )
        found = np.full(len(probes), -1)
        while len(open_ := np.flatnonzero(slot < end)):
            same = np.asarray(pc.equal(strings.take(slot[open_]), sought.take(open_)))
            found[open_[same]] = rows[slot[open_[same]]]
            slot += 1
        return found

    return find


def _iter_domain_suffixes(host: bytes, longest: int) -> Iterator[bytes]:
    """The host and each domain above it, as far as a rule could be that long."""
    if len(host) <= longest:
        yield host
    dot = host.find(b".", max(0, len(host) - longest - 1))
    while dot >= 0:
        yield host[dot + 1 :]
        dot = host.find(b".", dot + 1)


@dataclass(frozen=True)
class UrlRules:
    """Compiled rules; the same value serves any number of tables in its session."""

    file: MappedArrays
    digest_bits: int
    longest_host: int
    path_lengths: tuple[int, ...]

    def matcher(self) -> Callable[[pa.StructArray], pa.Array]:
        """From (host, path) to the longest rule that fits and whether it blocks."""
        arrays = self.file.open()
        find_hosts, find_rules = (
            _make_digest_lookup(arrays, n, self.digest_bits) for n in ("host", "rule")
        )

        def match(urls: pa.StructArray) -> pa.Array:
            hosts, paths = (
                part.cast(pa.binary()).to_pylist() for part in urls.flatten()
            )
            domains = {
                host: list(_iter_domain_suffixes(host, self.longest_host))
                for host in set(hosts)
            }
            asked = list({domain for each in domains.values() for domain in each})
            ruled = {asked[at] for at in np.flatnonzero(find_hosts(asked) >= 0)}
            probes = [
                (row, domain + path[:length])
                for row, (host, path) in enumerate(zip(hosts, paths))
                for domain in domains[host]
                if domain in ruled
                for length in self.path_lengths
                if length <= len(path)
            ]
            found = find_rules([probe for _, probe in probes])
            rules = [None] * len(urls)
            blocks = [None] * len(urls)
            for at in np.flatnonzero(found >= 0):
                row, rule = probes[at][0], probes[at][1].decode()
                if len(rule) > len(rules[row] or ""):
                    rules[row], blocks[row] = rule, bool(arrays["blocks"][found[at]])
            columns = pa.array(rules, pa.string()), pa.array(blocks, pa.bool_())
            return pa.StructArray.from_arrays(columns, ["rule", "blocks"])

        return match


def compile_rules(
    rules: DataFrame, max_bytes: int = MAX_RULE_BYTES, digest_bits: int = 64
) -> UrlRules:
    """Compile a table of (host, path, verdict), where a verdict is ``allow`` or ``block``.

    A null or empty path stands for the whole host, and others start with a slash. Rows that don't
    fit this form, or have no host, are ignored. If a rule is listed with both verdicts, it blocks.
    Every machine gets the whole file, so a list of more than ``max_bytes`` is refused.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    usable = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    rules, size = materialize_with_metrics(
        rules.filter(usable & col("verdict").isin("allow", "block"))
        .groupBy(host.cast("binary").alias("host"), path.cast("binary").alias("path"))
        .agg(bool_or(col("verdict") == "block").alias("blocks")),
        total=F.sum(2 * F.length("host") + F.length("path") + _BYTES_PER_ENTRY),
        host=F.max(F.length("host")),
        paths=collect_set(F.length("path")),
    )
    if (size["total"] or 0) > max_bytes:
        raise ValueError(
            f"The rules take {size['total']} bytes, more than max_bytes={max_bytes}."
        )
    table = rules.select("host", concat("host", "path"), "blocks").toArrow()
    hosts, whole, blocks = (column.combine_chunks() for column in table.columns)
    arrays = {
        **_build_digest_index("host", hosts.unique(), digest_bits),
        **_build_digest_index("rule", whole, digest_bits),
        "blocks": np.asarray(blocks, bool),
    }
    file = MappedArrays.publish(rules.sparkSession, arrays)
    return UrlRules(file, digest_bits, size["host"] or 0, tuple(sorted(size["paths"])))


def parse_host_and_path(url: Column | str) -> dict[str, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and what
    follows that up to ``?`` or ``#``. Both are empty for null and for a URL without ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", part)
        for part in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def classify_urls(
    pages: DataFrame, rules: UrlRules, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of each row.

    A rule fits its host and all subdomains if the path starts with the rule's. The longest rule
    wins, and of equally long ones that with the longer host. Where none fits, as for a null or
    malformed URL, ``rule`` is null and the verdict is ``default``. Each row is judged by itself.
    Columns of the four names are replaced and all others pass through; an empty table stays empty.
    """
    match = make_column_udf(
        pages.sparkSession, rules.matcher, "rule string, blocks boolean"
    )
    pages = pages.withColumns(parse_host_and_path("url"))
    pages = pages.withColumn("rule", match(struct("host", "path")))
    blocks = col("rule.blocks")
    verdict = when(blocks, "block").when(~blocks, "allow").otherwise(default)
    return pages.withColumns({"rule": col("rule.rule"), "verdict": verdict})
