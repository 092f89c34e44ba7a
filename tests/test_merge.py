import pytest

from tests.brute_force import create_df
from tiescape.plans import merge
from tiescape.plans.merge import IncrementalGraph
from tiescape.sources.graph_store import read_graph


def create_interaction_batch(spark, first_id, pairs):
    src, dst = zip(*pairs)
    return create_df(
        spark, interaction_id=range(first_id, first_id + len(pairs)), src=src, dst=dst
    )


def collect_store_tables(store):
    return [sorted(table.collect()) for table in store.current()]


@pytest.fixture
def store(spark, tmp_path):
    store = IncrementalGraph(spark, str(tmp_path))
    nodes = create_df(spark, node=[1, 5], name=["a", "b"], community=[1, 1])
    store.start_from(nodes, create_df(spark, src=[5, 1], dst=[1, 40], weight=[12, 30]))
    return store


def test_merge_deduplicates_replayed_and_overlapping_batches(spark, store):
    first_batch = create_interaction_batch(
        spark, 0, ["ab"] * 3 + ["zb"] * 10 + ["ay"] * 9
    )
    store.merge(first_batch)
    expected = [[(1, "a", 1), (5, "b", 1), (41, "z", None)], [(1, 5, 15), (5, 41, 10)]]
    assert collect_store_tables(store) == expected
    assert {row.status for row in store.merge(first_batch).collect()} == {"unchanged"}
    assert collect_store_tables(store) == expected
    overlapping_batch = first_batch.union(
        create_interaction_batch(spark, 50, ["ba"] + ["cz"] * 10)
    )
    assert sorted(store.merge(overlapping_batch).collect()) == [
        (1, 5, "a", "b", 16, "updated"),
        (5, 41, "b", "z", 10, "unchanged"),
        (41, 42, "z", "c", 10, "inserted"),
    ]


def test_merge_writes_only_deltas_until_layers_are_compacted(spark, store, tmp_path):
    def read_latest_layer():
        layer = read_graph(spark, str(max((tmp_path / "layers").iterdir())))
        return [sorted(table.collect()) for table in layer]

    store = IncrementalGraph(spark, str(tmp_path), max_layers=2)
    store.merge(create_interaction_batch(spark, 0, ["zb"] * 10))
    assert read_latest_layer() == [[(41, "z", None)], [(5, 41, 10)]]
    store.merge(create_interaction_batch(spark, 9, ["zb"] * 3))
    compacted = [[(1, "a", 1), (5, "b", 1), (41, "z", None)], [(1, 5, 12), (5, 41, 12)]]
    assert read_latest_layer() == collect_store_tables(store) == compacted


def test_failure_before_commit_leaves_graph_unchanged(spark, store, monkeypatch):
    def fail_write(*_):
        raise OSError("made-up failure")

    before = collect_store_tables(store)
    batch = create_interaction_batch(spark, 0, ["az"] * 10)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merge, "write_small_file", fail_write)
        store.merge(batch)
    assert collect_store_tables(store) == before
    store.merge(batch)
    assert collect_store_tables(store)[1] == [(1, 5, 12), (1, 41, 10)]
