"""Bloom filter pre-pass that drops most edges outside a node set before they are shuffled.

The filter uses ten bits per node, regardless of name length. All of a node's bits fall in one
64-bit word (Putze, Sanders and Singler, 2007), so the filter can be built with a plain aggregation.
The words are packed into *pages*, one per row of a table that is broadcast and probed with a join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    expr,
    map_from_entries,
    struct,
)

from tiescape.runtime import materialize

BITS_PER_NODE = 10
MAX_FILTER_BYTES = 128 << 20
# Spark broadcasts smaller node sets directly, and fewer bits give too many false positives.
MIN_NODES = 200_000
MIN_BITS_PER_NODE = 3

_PAGE_WORDS = 64
_PAGE_BITS = 64 * _PAGE_WORDS


def compute_page_count(n_nodes: int, max_bytes: int = MAX_FILTER_BYTES) -> int:
    """Return the page count for ``n_nodes``, or 0 if no filter within ``max_bytes`` would help."""
    pages = min(
        math.ceil(n_nodes * BITS_PER_NODE / _PAGE_BITS), 8 * max_bytes // _PAGE_BITS
    )
    return (
        pages if MIN_NODES <= n_nodes <= pages * _PAGE_BITS / MIN_BITS_PER_NODE else 0
    )


def _bit_address_exprs(key: str, pages: int, n_bits: int) -> tuple[str, str, str]:
    """Return SQL expressions for a key's page, word index within the page, and bitmask."""
    bits = (
        f"shiftleft(1L, int(xxhash64({key}, 0) >> {6 * n} & 63))"
        for n in range(1, n_bits + 1)
    )
    word = f"int(xxhash64({key}, 0) & {_PAGE_WORDS - 1})"
    return f"pmod(xxhash64({key}), {pages})", word, f"({' | '.join(bits)})"


def bloom_filter_edges(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, max_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep the edges whose endpoints may both be in ``nodes``, which has ``n_nodes`` rows.

    The result can contain false positives, which must be removed with an exact join.
    """
    if not (pages := compute_page_count(n_nodes, max_bytes)):
        return edges
    n_bits = min(5, round(pages * _PAGE_BITS / n_nodes / 2))
    entries = nodes.selectExpr(*_bit_address_exprs("node", pages, n_bits)).toDF(
        "page", "word", "bits"
    )
    words_by_page = (
        entries.groupBy("page", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("page")
    )
    sparse_pages = words_by_page.agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("filled")
    )
    dense_expr = (
        f"transform(sequence(0, {_PAGE_WORDS - 1}), word -> zeroifnull(filled[word]))"
    )
    bloom_filter = broadcast(
        materialize(sparse_pages.selectExpr("page AS _page", f"{dense_expr} AS _words"))
    )
    key_type = nodes.schema["node"].dataType.simpleString()
    for endpoint in ("src", "dst"):
        page, word, bits = _bit_address_exprs(
            f"cast({endpoint} AS {key_type})", pages, n_bits
        )
        might_contain = expr(f"_page = {page} AND {bits} & ~_words[{word}] = 0")
        edges = edges.join(bloom_filter, might_contain, "left_semi")
    return edges
