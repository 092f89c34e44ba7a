"""Build a trie of conversation prefixes and compute the tokens that prefix sharing would save.

Each turn is encoded as a fixed-width big-endian id, and a conversation's *key* is the concatenation
of its turn ids. The distinct keys are sorted and split into equal-sized blocks regardless of
prefix, and each block is loaded into an adaptive radix tree. Only byte depths on a turn boundary
produce a trie node.

Each block also receives the keys just before and after its range as *boundary keys*. These identify
which nodes it shares with other blocks, and which of those an earlier block has already counted.
Every metric of a shared node is therefore a plain sum, and even a prefix found in a third of all
conversations causes no skew.
"""

import math
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    left,
    lit,
    octet_length,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tiescape.llm.radix_tree import RadixTree
from tiescape.llm.tasks import materialize_with_metrics
from tiescape.operators.ordering import add_row_numbers
from tiescape.runtime import with_lookup_join_hint, block_count

ID_BYTES = 16
TURNS_PER_BLOCK = 250_000

_BEFORE, _OWN, _AFTER = -1, 0, 1
_SUM_COLUMNS = "n_convs", "n_children", "n_leaves", "saved_tokens"
_INT_COLUMNS = "conv_id", "depth", "parent_conv_id", "n_tokens", *_SUM_COLUMNS
_BINARY_COLUMNS = "ending", "shared", "shared_parent"
_PARTIAL_NODE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in _INT_COLUMNS]
    + [(n, pa.binary()) for n in _BINARY_COLUMNS]
)


class Trie(NamedTuple):
    """The trie's ``nodes``, and ``ends``, which maps each conversation to its terminal node.

    The two DataFrames join on ``ending``.
    """

    nodes: DataFrame
    ends: DataFrame


def _digest(value: Column) -> Column:
    return unhex(left(sha2(value, 256), lit(2 * ID_BYTES)))


def build_turn_paths(conversations: DataFrame) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into conv_id and a ``turns`` array.

    Each element is (id, n_tokens). The id is the first 128 bits of the SHA-256 of the role and full
    text, with nulls treated as empty; tokens are delimited by ASCII whitespace. Turns are ordered
    by ``turn``, nulls first, with ties broken by role and text. Text is shuffled only for such
    ties. A duplicate row counts as an additional turn. Rows with a null conv_id are dropped, other
    columns are ignored, and empty input returns no rows.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = conversations.filter(col("conv_id").isNotNull())
    turns = turns.select(
        col("conv_id").cast("bigint"), struct("turn").alias("turn"), role, text
    )
    ties, metrics = materialize_with_metrics(
        turns.groupBy("conv_id", "turn").count().filter("count > 1")
    )
    turns = turns.join(
        with_lookup_join_hint(ties, metrics["rows"]), ["conv_id", "turn"], "left"
    )
    content = struct(
        _digest(concat_ws(":", octet_length("role"), "role", "text")).alias("id"),
        regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).alias("n_tokens"),
    )
    tiebreaker = when(col("count").isNotNull(), struct("role", "text"))
    sorted_turns = sort_array(
        collect_list(struct("turn", tiebreaker, content.alias("content")))
    )
    return turns.groupBy("conv_id").agg(sorted_turns["content"].alias("turns"))


@dataclass(slots=True)
class _Subtree:
    """Aggregates for one subtree of a block. ``tops`` holds the nodes that have no parent yet."""

    tokens: list[int]
    conv_id: float = math.inf
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    counted_before: bool = False
    shared: bool = False
    tops: list[dict] = field(default_factory=list)

    def absorb(self, other: "_Subtree") -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.counted_before |= other.counted_before
        self.shared |= other.shared
        self.tops += other.tops

    def crown(self, depth: int, ending: bytes | None, shared_id: bytes | None) -> dict:
        """Add a turn's node as the subtree root. ``shared_id`` is set if the node spans blocks."""
        is_new = int(not self.counted_before)
        n_tokens = self.tokens[depth - 1] if depth else 0
        self.saved_tokens += (self.n_convs - is_new) * n_tokens
        for child in self.tops:
            child["parent_conv_id"], child["shared_parent"] = self.conv_id, shared_id
        node = {name: getattr(self, name) for name in ("conv_id", *_SUM_COLUMNS)}
        node |= {
            "depth": depth,
            "n_tokens": n_tokens,
            "ending": ending,
            "shared": shared_id,
        }
        self.tops, self.n_children = [node], is_new
        return node


def _subtree_from_key(row: dict, is_leaf: bool) -> _Subtree:
    if row["side"] != _OWN:
        return _Subtree(
            row["tokens"], counted_before=row["side"] == _BEFORE, shared=True
        )
    return _Subtree(
        row["tokens"], row["conv_id"], row["n_convs"], n_leaves=int(is_leaf)
    )


def _prefix_ids(key: bytes) -> list[bytes]:
    """Return an id for each prefix of ``key``, empty prefix first, consistent across blocks."""
    ids = [b""]
    for start in range(0, len(key), ID_BYTES):
        hash_input = ids[-1] + key[start : start + ID_BYTES]
        ids.append(blake2b(hash_input, digest_size=ID_BYTES).digest())
    return ids


def _build_block_nodes(block: pa.Table) -> pa.Table:
    """Build the trie nodes for a block's own keys. Shared nodes hold only partial sums."""
    tree = RadixTree()
    nodes = []
    stack = []
    prefix_ids_by_key = {}
    for row in block.to_pylist():
        tree.insert(row["key"], row)
    for node, parent_depth in tree.bottom_up():
        children = [stack.pop() for _ in range(node.n_children)]
        subtree = (
            _subtree_from_key(node.value, not children)
            if node.value
            else children.pop()
        )
        for child in children:
            subtree.absorb(child)
        stack.append(subtree)
        if not subtree.n_convs:
            continue
        if subtree.shared and node.key not in prefix_ids_by_key:
            prefix_ids_by_key[node.key] = _prefix_ids(node.key)
        ending = node.value["ending"] if node.value else None
        for depth in range(node.depth // ID_BYTES, parent_depth // ID_BYTES, -1):
            shared_id = prefix_ids_by_key[node.key][depth] if subtree.shared else None
            nodes.append(subtree.crown(depth, ending, shared_id))
            ending = None
    return pa.Table.from_pylist(nodes, _PARTIAL_NODE_SCHEMA)


def _assign_blocks(keys: DataFrame, block_size: int) -> DataFrame:
    """Assign each key a ``block``. Copy boundary keys to the adjacent block, marked by ``side``."""
    offset = col("rank") % block_size
    sides = array(
        lit(_OWN), when(offset == 0, _AFTER), when(offset == block_size - 1, _BEFORE)
    )
    exploded = add_row_numbers(keys, ["key"], "rank").withColumn(
        "side", explode(array_compact(sides))
    )
    blocks = exploded.withColumn("block", expr(f"int(rank DIV {block_size} - side)"))
    return blocks.filter("block >= 0").drop("rank")


def _merge_partial_nodes(partial_nodes: DataFrame, n_shared: int) -> DataFrame:
    """Merge the partial aggregates of shared nodes and update their children's parent_conv_id."""
    shared = partial_nodes.filter("shared IS NOT NULL")
    merged = shared.groupBy("shared", "shared_parent", "depth", "n_tokens").agg(
        *[F.min(name).alias(name) for name in ("conv_id", "ending")],
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    )
    parents = merged.selectExpr("shared AS shared_parent", "conv_id AS parent_conv_id")
    unshared = partial_nodes.filter("shared IS NULL")
    unresolved = (
        unshared.filter("shared_parent IS NOT NULL")
        .drop("parent_conv_id")
        .unionByName(merged)
    )
    resolved = unresolved.join(
        with_lookup_join_hint(parents, n_shared), "shared_parent", "left"
    )
    return (
        unshared.filter("shared_parent IS NULL")
        .unionByName(resolved)
        .select(*_INT_COLUMNS, "ending")
    )


def build_prefix_trie(paths: DataFrame, block_turns: int = TURNS_PER_BLOCK) -> Trie:
    """Build a trie with one node per distinct turn prefix in the output of ``build_turn_paths``.

    A node's members are the conversations that start with its prefix. Each node has conv_id (the
    minimum over its members), depth, parent_conv_id, n_tokens (of its last turn), n_convs,
    n_children, n_leaves and saved_tokens (its members' tokens from that turn on, minus the tokens
    stored in its subtree). ``ending`` is null unless a conversation ends at the node.

    Identical conversations are counted separately, a conversation with no turns ends at the root,
    and empty input produces no nodes. Other columns are ignored. Each conversation is a single key
    regardless of length, taking 20 bytes per turn. ``block_turns`` controls the size of each radix
    tree and does not affect the result.
    """
    key = unhex(array_join(transform("turns.id", F.hex), "")).alias("key")
    keyed = paths.select("conv_id", key, col("turns.n_tokens").alias("tokens"))
    keyed = keyed.withColumn("ending", _digest(col("key")))
    keyed, input_metrics = materialize_with_metrics(
        keyed, turns=F.sum(size("tokens") + 1)
    )
    keys = keyed.groupBy("key", "tokens", "ending").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    n_blocks = block_count(paths.sparkSession, input_metrics["turns"] or 0, block_turns)
    blocks = _assign_blocks(
        keys, input_metrics["rows"] // n_blocks + 1
    ).repartitionById(n_blocks, "block")
    schema = ", ".join(
        [f"{name} bigint" for name in _INT_COLUMNS]
        + [f"{n} binary" for n in _BINARY_COLUMNS]
    )
    partial_nodes = blocks.groupBy("block").applyInArrow(
        lambda block: _build_block_nodes(block), schema
    )
    partial_nodes, node_metrics = materialize_with_metrics(
        partial_nodes, shared=count("shared")
    )
    return Trie(
        _merge_partial_nodes(partial_nodes, node_metrics["shared"]),
        keyed.select("conv_id", "ending"),
    )
