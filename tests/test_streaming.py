"""Tests that streaming results match batch results across micro-batches, failures and restarts."""

from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import create_df, count_edge_pairs, read_rows
from tests.test_components import flood_fill_components
from tiescape.sources.edge_lists import stream_edge_lines
from tiescape.sources.tables import read_table, stream_interactions
from tiescape.streaming import ties, weights
from tiescape.streaming.batch_table import BatchTable


@pytest.fixture
def interrupted(monkeypatch):
    """Return a runner that fails a job after the first write of its second batch, then reruns it."""

    def run_with_restart(build_job):
        original_write = BatchTable.write

        def write_then_fail(table, changes, batch_id):
            original_write(table, changes, batch_id)
            if batch_id == 1:
                raise OSError("made-up failure")

        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up"):
                build_job().catch_up()
        return sorted(build_job().catch_up().collect())

    return run_with_restart


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def lines(spark, awkward_tables, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("lines")
    raw_lines = [
        f"{row['line'] or ''}\n" for row in read_rows(awkward_tables, "edge_lines")
    ]
    for part in range(3):
        (input_dir / f"{part}.txt").write_bytes("".join(raw_lines[part::3]).encode())
    return stream_edge_lines(spark, str(input_dir), files_per_batch=1)


@pytest.fixture
def feed(spark, awkward_tables, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("feed")
    interactions = pq.read_table(f"{awkward_tables}/interactions.parquet")
    for part in range(3):
        pq.write_table(interactions[part::3], input_dir / f"{part}.parquet")
    return stream_interactions(spark, str(input_dir), files_per_batch=1)


@pytest.fixture
def contacts(awkward_tables):
    """Return deduplicated interactions between two distinct names, with the names sorted as ``pair``."""
    rows_by_id = {
        row["interaction_id"]: row for row in read_rows(awkward_tables, "interactions")
    }
    endpoints = [
        (row, {row["src"], row["dst"]} - {None}) for row in rows_by_id.values()
    ]
    return [
        row | {"pair": tuple(sorted(names))}
        for row, names in endpoints
        if len(names) == 2
    ]


def test_edge_weights_and_quarantine(spark, awkward_tables, lines, folder, interrupted):
    actual = interrupted(lambda: weights.follow_edge_weights(lines, folder))
    assert actual == sorted(
        (a, b, n) for (a, b), n in count_edge_pairs(awkward_tables).items() if a != b
    )
    assert spark.read.parquet(f"{folder}/quarantine").count() == 7


def test_edge_weights_read_each_line_once(awkward_tables, lines, folder):
    rows_read = 0
    for query in weights.follow_edge_weights(lines, folder).start(
        every="100 milliseconds"
    ):
        query.processAllAvailable()
        query.stop()
        rows_read += sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read == len(read_rows(awkward_tables, "edge_lines"))


def test_edge_weights_handle_empty_files_and_repeated_malformed_lines(
    spark, tmp_path_factory, folder
):
    input_dir = tmp_path_factory.mktemp("odd")

    def ingest_file(name, text):
        (input_dir / name).write_text(text)
        job = weights.follow_edge_weights(
            stream_edge_lines(spark, str(input_dir), 1), folder
        )
        return job.catch_up().collect()

    # These malformed edge lists are synthetic test data.
    assert ingest_file("empty", "") == []
    assert ingest_file("odd", "a\na\n \na a\n") == []
    assert ingest_file("first", "a b\nb a c\n") == [("a", "b", 2)]
    assert ingest_file("second", "a b\na\n") == [("a", "b", 3)]
    quarantined = spark.read.parquet(f"{folder}/quarantine").select(
        "file_name", "line", "reason"
    )
    assert Counter(map(tuple, quarantined.collect())) == {
        ("odd", "a", "one_token"): 2,
        ("odd", " ", "blank"): 1,
        ("second", "a", "one_token"): 1,
    }


def test_edge_weights_reject_checkpoint_with_running_totals(lines, folder):
    Path(folder, "checkpoints/main/state").mkdir(parents=True)
    with pytest.raises(ValueError, match="running totals"):
        weights.follow_edge_weights(lines, folder)


def test_running_stream_writes_periodic_snapshots(
    awkward_tables, lines, folder, monkeypatch
):
    monkeypatch.setattr(
        weights, "BatchTable", partial(BatchTable, batches_per_snapshot=1)
    )
    job = weights.follow_edge_weights(lines, folder)
    for query in job.start(every="100 milliseconds"):
        query.processAllAvailable()
        query.stop()
    assert max(Path(folder, "edges").iterdir()).name.endswith("2-snapshot")
    expected = [
        (a, b, n) for (a, b), n in count_edge_pairs(awkward_tables).items() if a != b
    ]
    assert sorted(job.result().collect()) == sorted(expected)


def test_degrees(awkward_tables, lines, folder, interrupted):
    degrees = Counter()
    for (a, b), count in count_edge_pairs(awkward_tables).items():
        degrees.update(dict.fromkeys((a, b), int(a != b and count >= 10)))
    threshold = degrees.total() / 2 / len(degrees)
    actual = interrupted(lambda: ties.follow_degrees(lines, folder))
    assert actual == sorted(
        (name, degree, degree >= threshold) for name, degree in degrees.items()
    )


def test_each_strong_tie_is_emitted_exactly_once(feed, contacts, folder, interrupted):
    counts = Counter(row["pair"] for row in contacts)
    actual = interrupted(lambda: ties.follow_strong_ties(feed, folder))
    assert [row[:2] for row in actual] == sorted(
        pair for pair, n in counts.items() if n >= 10
    )
    assert all(10 <= emitted_count <= counts[a, b] for a, b, emitted_count in actual)
    assert any(emitted_count < counts[a, b] for a, b, emitted_count in actual)


def test_daily_weights_with_late_rows(
    spark, awkward_tables, feed, contacts, folder, interrupted
):
    daily_counts, late_counts = Counter(), Counter()
    for row in contacts:
        if row["happened_at"]:
            key = row["happened_at"].date(), *row["pair"]
            daily_counts[key] += 1
            late_counts[key] += row["received_at"].date() > key[0]
    actual = interrupted(lambda: weights.follow_daily_weights(feed, folder))
    assert actual == sorted(
        (*key, daily_counts[key], late_counts[key]) for key in daily_counts
    )
    incomplete = [
        row for row in read_rows(awkward_tables, "interactions") if None in row.values()
    ]
    assert spark.read.parquet(f"{folder}/quarantine").count() == len(incomplete)


def test_community_traffic(spark, awkward_tables, feed, contacts, folder, interrupted):
    community_by_name = {
        row["name"]: row["community"] for row in read_rows(awkward_tables, "map_nodes")
    }
    expected = Counter(
        (row["happened_at"].date(), *sorted(map(community_by_name.get, row["pair"])))
        for row in contacts
        if row["happened_at"] and set(row["pair"]) <= community_by_name.keys()
    )
    nodes = read_table(spark, awkward_tables, "map_nodes")
    actual = interrupted(lambda: weights.stream_community_traffic(feed, nodes, folder))
    assert actual == sorted((*key, count) for key, count in expected.items())


def test_components_merge_when_later_edges_connect_them(
    spark, tmp_path_factory, folder, interrupted
):
    input_dir = tmp_path_factory.mktemp("ties")
    written_pairs = []

    def write_batch_and_get_expected(*pairs):
        src, dst = zip(*pairs * 10)
        ids = range(10 * len(written_pairs), 10 * len(written_pairs) + len(src))
        batch = pa.table({"interaction_id": ids, "src": src, "dst": dst})
        pq.write_table(batch, input_dir / f"{len(written_pairs)}.parquet")
        written_pairs.extend(pairs)
        return sorted(
            (name, min(members), len(members))
            for name, members in flood_fill_components(written_pairs).items()
        )

    def build_job():
        return ties.follow_components(
            stream_interactions(spark, str(input_dir), 1), folder
        )

    assert write_batch_and_get_expected("mn", "no", "xy", "cd", "pq") == sorted(
        build_job().catch_up().collect()
    )
    assert write_batch_and_get_expected("oy", "ad", "mo") == interrupted(build_job)
    assert write_batch_and_get_expected("mn") == sorted(
        build_job().catch_up().collect()
    )


@pytest.mark.parametrize(
    ("keys", "additive", "expected"),
    [
        (["key"], False, [(0, 4), (1, 3)]),
        (["key"], True, [(0, 6), (1, 4)]),
        ([], False, [(0, 0), (0, 2), (0, 4), (1, 1), (1, 3)]),
    ],
)
def test_batch_table_handles_snapshots_replays_and_uncommitted_batches(
    spark, folder, keys, additive, expected
):
    table = BatchTable(spark, folder, "key bigint, value bigint", keys, additive, 2)
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        table.write(create_df(spark, key=[batch_id % 2], value=[batch_id]), batch_id)
    (max(Path(folder).iterdir()) / "_SUCCESS").unlink()
    assert sorted(table.read().collect()) == expected
    assert table.read(before=1).collect() == [(0, 0)]
