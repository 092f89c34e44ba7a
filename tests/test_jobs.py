"""End-to-end tests that run the jobs on input files."""

import gzip
import itertools
import math
import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.brute_force import cosine, edge_similarity_auc, create_df, nearness
from tiescape import cli
from tiescape.operators.denoise import EmptyGraphError
from tiescape.plans import whole_map
from tiescape.plans.extend import extend
from tiescape.plans.refresh import refresh_map
from tiescape.queries.communities import interactions_to_node_table
from tiescape.sources import map_folder
from tiescape.sources.graph_store import read_graph
from tiescape.sources.map_folder import MapFolder, resolve_current_map

CLIQUES = [
    [f"{letter}{i}" for i in range(size)]
    for letter, size in zip("abcde", (9, 8, 7, 6, 5))
]
CLIQUE_EDGES = [
    pair for clique in CLIQUES for pair in itertools.combinations(clique, 2)
]
CLIQUE_EDGES += [(left[0], right[1]) for left, right in itertools.pairwise(CLIQUES)]


@pytest.fixture(scope="module")
def edge_list(tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge_list")
    (folder / "monday.txt").write_text(
        "lonely\n\n" + "".join(f"{a} {b}\r\n" for a, b in CLIQUE_EDGES) * 6
    )
    with gzip.open(folder / "tuesday.txt.gz", "wt") as gzip_file:
        gzip_file.write(
            "".join(f"{b}\t{a} 99\n" for a, b in CLIQUE_EDGES) * 4 + "a0 stranger"
        )
    return str(folder)


@pytest.fixture(scope="module")
def finished_map(spark, edge_list, tmp_path_factory):
    path = tmp_path_factory.mktemp("map")
    cli.main(["map", str(path), "--file", edge_list, "--keep", "4"])
    return path


@pytest.fixture
def own_map(finished_map, tmp_path):
    return shutil.copytree(finished_map, tmp_path / "map")


@pytest.fixture
def jobs_run(monkeypatch):
    """Stub the train, reduce and restyle jobs and record which ones are called."""
    calls = []
    for name in ("train", "reduce", "restyle"):
        monkeypatch.setattr(whole_map, name, lambda *_, name=name: calls.append(name))
    return calls


def test_map_keeps_largest_cliques_as_communities(spark, finished_map):
    folder = MapFolder(spark, str(finished_map))
    points = folder.points.read().collect()
    assert (
        len(points) == 30
        and read_graph(spark, folder.graph_path).nodes.dropna().count() == 35
    )
    assert {
        (row.name[0], row.community, row.colour, row.community_label) for row in points
    } == {
        ("a", 0, "#2f4f4f", "label0"),
        ("b", 9, "#7f0000", "label1"),
        ("c", 17, "#191970", "label2"),
        ("d", 24, "#006400", "label3"),
    }
    # The fifth clique was filtered out, so d0 loses its edge to it.
    assert [row.size for row in points if row.name == "d0"] == [
        pytest.approx(60 * math.log(5))
    ]
    kept_edges = [pair for pair in CLIQUE_EDGES if pair[1][0] != "e"]
    vectors = dict(folder.vectors.read().collect())
    assert (
        edge_similarity_auc(
            kept_edges, {row.name: vectors[row.node] for row in points}, cosine
        )
        > 0.8
    )
    assert (
        edge_similarity_auc(
            kept_edges, {row.name: (row.x, row.y) for row in points}, nearness
        )
        > 0.75
    )
    assert (finished_map / "map.png").exists() and not (
        finished_map / "map.svg"
    ).exists()


def test_retrain_reselects_communities_from_saved_graph(spark, own_map):
    cli.main(["retrain", str(own_map), "--keep", "5", "--walk-length", "4"])
    folder = MapFolder(spark, str(own_map))
    assert folder.node_table.read().count() == folder.vectors.read().count() == 35


@pytest.fixture(scope="module")
def later_tables(tmp_path_factory):
    """Write a later day's interactions: a new clique shifts all ids and the first is removed."""
    new_edges = [*itertools.combinations([f"A{i}" for i in range(10)], 2), ("A0", "b5")]
    pairs = [pair for pair in CLIQUE_EDGES + new_edges if pair[0][0] != "a"] * 10 + [
        ("b1", None)
    ]
    src, dst = zip(*pairs)
    interactions = pa.table(
        {"interaction_id": range(len(pairs)), "src": src, "dst": dst}
    )
    folder = tmp_path_factory.mktemp("later")
    pq.write_table(
        pa.concat_tables([interactions, interactions[:50]]),
        folder / "interactions.parquet",
    )
    return folder


def test_builds_and_saves_node_table_from_interactions(spark, later_tables, tmp_path):
    rows = interactions_to_node_table(spark, str(later_tables), str(tmp_path)).collect()
    assert [row.node for row in sorted(rows)] == list(range(36))
    assert {(row.name[0], row.community, row.colour) for row in rows} == {
        ("A", 0, "#2f4f4f"),
        ("b", 10, "#7f0000"),
        ("c", 18, "#191970"),
        ("d", 25, "#006400"),
        ("e", 31, "#bdb76b"),
    }
    assert [row.degree for row in sorted(rows)[:2]] == [10, 9]
    folder = MapFolder(spark, str(tmp_path))
    skipped_df = spark.read.parquet(folder.report_path("skipped_rows"))
    assert skipped_df.select("src", "dst").collect() == [("b1", None)]
    assert read_graph(spark, folder.graph_path).nodes.dropna().count() == 36
    ranked_communities = folder.kept.read().sort("size_rank").collect()
    assert [row.n_nodes for row in ranked_communities] == [10, 8, 7, 6, 5]
    header = next((tmp_path / "node_table").glob("*.csv")).read_text().splitlines()[0]
    assert header == "node,name,community,degree,colour"


def test_refresh_replaces_current_map_and_inherits_labels(spark, own_map, later_tables):
    edited_labels = (
        'community;community_label\n0;Ants\n9;Bees; wasps\n17;"Cats\nnotes to self\n'
    )
    (own_map / "community_labels.txt").write_text(edited_labels)
    with pytest.raises(EmptyGraphError, match="No edge survives"):
        refresh_map(
            create_df(spark, interaction_id=[1], src=["a"], dst=["b"]), str(own_map)
        )
    assert resolve_current_map(spark, str(own_map)).path == str(own_map)

    cli.main(
        [
            "refresh",
            str(own_map),
            "--interactions",
            f"{later_tables}/interactions.parquet",
        ]
    )
    new_map = resolve_current_map(spark, str(own_map))
    expected_labels = {
        "A": "label0",
        "b": "Bees; wasps",
        "c": '"Cats',
        "d": "label3",
        "e": "label4",
    }
    points = new_map.points.read().collect()
    assert {(row.name[0], row.community_label) for row in points} == set(
        expected_labels.items()
    )
    assert '\n10;"Bees; wasps"\n' in Path(new_map.label_path).read_text()
    assert (own_map / "community_labels.txt").read_text() == edited_labels
    assert spark.read.parquet(new_map.report_path("uninherited_labels")).collect() == [
        (0, "Ants", 2)
    ]
    assert spark.read.parquet(new_map.report_path("unreadable_old_labels")).count() == 2
    assert (
        new_map.legend.read().count() == 5
        and new_map.vectors.read().count() == len(points) == 36
    )


def test_extend_places_new_nodes_and_reports_invalid_vectors(spark, own_map):
    folder = MapFolder(spark, str(own_map))
    layout = sorted(folder.layout.read().collect())
    folder.layout.write(spark.createDataFrame(layout[2:], folder.layout.schema))
    vectors = dict(folder.vectors.read().collect()) | {1: [0.5]}
    folder.vectors.write(spark.createDataFrame(vectors.items(), folder.vectors.schema))
    cli.main(["extend", str(own_map)])
    extended_layout = sorted(folder.layout.read().collect())
    assert extended_layout[0].node == 0 and extended_layout[1:] == layout[2:]
    assert spark.read.parquet(folder.report_path("unplaced_nodes")).collect() == [(1,)]
    invalid_df = spark.read.parquet(folder.report_path("unusable_vectors"))
    assert invalid_df.collect() == [(1, [0.5], "wrong_length")]
    assert {row.origin for row in extend(folder).collect()} == {"saved"}
    assert sorted(folder.layout.read().collect()) == extended_layout


@pytest.mark.parametrize("moves_made", [0, 1, 2])
def test_interrupted_extend_preserves_saved_positions(
    spark, own_map, monkeypatch, moves_made
):
    folder = MapFolder(spark, str(own_map))
    move_counter = itertools.count()
    original_move = map_folder.move
    saved_layout = sorted(
        folder.layout.write(folder.layout.read().filter("node > 1")).collect()
    )

    def move_or_fail(*args):
        if next(move_counter) == moves_made:
            raise OSError("made-up failure")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(map_folder, "move", move_or_fail)
        extend(folder)
    assert folder.layout.read().count() == (30 if moves_made else 28)
    extend(folder)
    assert (
        sorted(folder.layout.read().collect())[2:] == saved_layout
        and (own_map / "layout").exists()
    )


def test_cli_intake_adds_new_nodes_to_labelled_map(spark, own_map, later_tables):
    cli.main(
        [
            "intake",
            str(own_map),
            "--interactions",
            f"{later_tables}/interactions.parquet",
        ]
    )
    new_map = resolve_current_map(spark, str(own_map))
    labels = {
        (row.name[0], row.community_label) for row in new_map.points.read().collect()
    }
    assert labels == {
        (prefix, f"label{rank}") for prefix, rank in zip("aAbcde", (0, 1, 1, 2, 3, 3))
    }
    assert new_map.kept.read().count() == 4 and Path(new_map.path, "map.png").exists()


def test_cli_train_exits_with_error_on_empty_graph(spark, edge_list, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["train", str(tmp_path), "--file", edge_list, "--min-weight", "11"])
    assert "No edge survives pruning" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("reduce --n-neighbours 1", "at least 2 neighbours"),
        ("reduce --metric crow", "Unknown metric"),
        ("reduce --method tsne --iterations 249", "at least 250 iterations"),
        ("restyle --alpha 2", "between 0 and 1"),
        ("retrain --q 0", "must be positive"),
    ],
)
def test_cli_fails_fast_on_invalid_options(tmp_path, capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main([*arguments.split(), str(tmp_path)])
    assert complaint in capsys.readouterr().err


def test_cli_runs_analysis_by_name(spark, awkward_tables, tmp_path):
    cli.main(
        [
            "analyse",
            "community_key_members",
            awkward_tables,
            "--save",
            f"{tmp_path}/members",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/members").count() == 58


def test_cli_follow_streams_all_available_files(spark, edge_list, tmp_path, capsys):
    cli.main(
        ["follow", "edge-weights", edge_list, str(tmp_path), "--files-per-batch", "1"]
    )
    assert "|    10|" in capsys.readouterr().out
