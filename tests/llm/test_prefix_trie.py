"""All chat turns in these tests are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpus
from tiescape.llm import prefix_trie as tries
from tiescape.llm import queries
from tiescape.llm.id_digests import digest_ids
from tiescape.llm.prefix_trie import build_prefix_trie, build_turn_paths
from tiescape.llm.radix_tree import RadixTree

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_matches_brute_force(frame, rows, **options):
    actual = queries.trie_report(
        build_prefix_trie(build_turn_paths(frame(rows, SCHEMA)), **options)
    ).collect()
    expected = brute_force.build_trie_nodes(
        brute_force.group_turns_by_conversation(rows)
    )
    assert sorted(map(tuple, actual)) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=3) | st.text("ab", max_size=8).map(str.encode), max_size=80
    )
)
def test_radix_tree_stores_all_keys_without_redundant_nodes(keys):
    tree = RadixTree()
    for i, key in enumerate(keys):
        tree.insert(key, i)
    nodes = [node for node, _ in tree.bottom_up()]
    stored = {
        node.key[: node.depth]: node.value for node in nodes if node.value is not None
    }
    assert stored == {key: i for i, key in enumerate(keys)}
    assert all(node.value is not None or node.n_children > 1 for node in nodes[:-1])


def test_node_grows_through_four_layouts_and_keeps_children_sorted():
    tree = RadixTree()
    capacities = []
    order = [37 * i % 256 for i in range(256)]
    for count, byte in enumerate(order, 1):
        tree.insert(bytes([byte, 7]), byte)
        capacities.append(tree.root.layout.capacity)
        assert [child.value for _, child in tree.root.layout.items()] == sorted(
            order[:count]
        )
        assert all(
            tree.root.layout.get(inserted).value == inserted
            for inserted in order[:count]
        )
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208


@pytest.mark.parametrize("block_turns", [40, 10**6])
def test_trie_is_independent_of_block_size(frame, block_turns):
    assert_matches_brute_force(
        frame, corpus.generate_chat_turns(400), block_turns=block_turns
    )


def test_conversations_that_are_prefixes_of_each_other_across_blocks(frame):
    rows = [
        (size, turn, "user", "go on")
        for size in (1, 2, 3, 5, 300)
        for turn in range(size)
    ]
    assert_matches_brute_force(frame, rows)


def test_edge_case_rows(frame):
    rows = [
        (None, 0, "user", "nobody's"),
        (-(2**63), None, None, None),
        (2**63 - 1, 0, "", ""),
    ]
    rows += [(1, 0, "a:", "b"), (2, 0, "a", ":b"), (3, 0, "a:b", None)]
    rows += [(conv_id, 0, "user", "word " * 300_000) for conv_id in (4, 5)]
    rows += [
        (6, 1, "user", "b"),
        (6, 1, "user", "a"),
        (7, 0, "user", "a"),
        (7, 9, "user", "b"),
    ]
    assert_matches_brute_force(frame, rows)


def test_shared_first_turn_does_not_skew_blocks(spark):
    keys = spark.range(900).selectExpr("concat(x'00', unhex(md5(string(id)))) AS key")
    sizes = (
        tries._assign_blocks(keys, 100)
        .filter("side = 0")
        .groupBy("block")
        .count()
        .collect()
    )
    assert sorted(map(tuple, sizes)) == [(block, 100) for block in range(9)]


def test_ids_are_hashed_in_numeric_order_across_ranges(spark):
    members = (
        spark.range(-200_000, 200_000, 7)
        .selectExpr("id", "x'01' AS crowd")
        .repartition(5)
    )
    expected = sha256(
        ",".join(map(str, range(-200_000, 200_000, 7))).encode()
    ).hexdigest()
    assert [row.sha for row in digest_ids(members, "crowd", "id", "sha").collect()] == [
        expected
    ]


def test_empty_input(frame):
    assert_matches_brute_force(frame, [])


def test_query_matches_brute_force(spark, odd_tables):
    expected = brute_force.build_trie_nodes(
        brute_force.group_turns_by_conversation(corpus.generate_chat_turns(300))
    )
    assert (
        sorted(map(tuple, queries.shared_openings(spark, odd_tables).collect()))
        == expected
    )
