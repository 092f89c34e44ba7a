"""Test adding new nodes to a saved map against a reference breadth-first search."""

from collections import Counter

import numpy as np
import pytest

from tests.brute_force import create_df, read_rows, read_valid_vectors
from tests.test_walks import build_adjacency
from tiescape.plans.intake import add_newcomers
from tiescape.sources.map_folder import CsvTable, MapFolder, resolve_current_map
from tiescape.sources.tables import read_table

SAVED_TABLES = {
    "node_table": "map_nodes",
    "vectors": "node_vectors",
    "layout": "map_layout",
}


def write_saved_map(spark, tables_dir, path):
    folder = MapFolder(spark, str(path))
    for attr, name in SAVED_TABLES.items():
        getattr(folder, attr).write(read_table(spark, tables_dir, name))
    return folder


def reference_intake(tables_dir):
    """Return added nodes as {name: (hops, community, degree, values)}, and unreachable names."""
    rows = read_rows(tables_dir, "interactions")
    rows = {row["interaction_id"]: (row["src"], row["dst"]) for row in rows}
    counts = Counter(tuple(sorted(pair)) for pair in rows.values() if None not in pair)
    adjacency = build_adjacency(
        {(a, b): n for (a, b), n in counts.items() if a != b and n >= 10}
    )
    vectors = dict(zip(*read_valid_vectors(tables_dir, "node_vectors", 20)))
    positions = {
        row["node"]: [row["x"], row["y"]] for row in read_rows(tables_dir, "map_layout")
    }
    existing_nodes, frontier, added = read_rows(tables_dir, "map_nodes"), {}, {}
    for row in existing_nodes:
        vector, position = (
            lookup.get(row["node"], [None]) for lookup in (vectors, positions)
        )
        values = np.array([*vector, *position], float)
        if np.isfinite(values).all():
            frontier[row["name"]] = (0, row["community"], None, values)
    unvisited = adjacency.keys() - {row["name"] for row in existing_nodes}
    while frontier:
        next_frontier = {}
        for name in unvisited:
            if parents := [
                (frontier[neighbour], n)
                for neighbour, n in adjacency[name].items()
                if neighbour in frontier
            ]:
                votes = sum(
                    (Counter({parent[1]: n}) for parent, n in parents), Counter()
                )
                weighted_mean = (
                    sum(parent[3] * n for parent, n in parents) / votes.total()
                )
                top_community = min(
                    votes, key=lambda community: (-votes[community], community)
                )
                next_frontier[name] = (
                    parents[0][0][0] + 1,
                    top_community,
                    len(adjacency[name]),
                    weighted_mean,
                )
        frontier, added, unvisited = (
            next_frontier,
            added | next_frontier,
            unvisited - next_frontier.keys(),
        )
    return added, unvisited


@pytest.mark.parametrize("tables", ["awkward_tables", "sample_tables"])
def test_intake_matches_reference_bfs_and_is_idempotent(
    spark, request, tmp_path, tables
):
    tables = request.getfixturevalue(tables)
    old_map = write_saved_map(spark, tables, tmp_path)
    interactions_df = read_table(spark, tables, "interactions")
    expected, unreachable = reference_intake(tables)
    rows = add_newcomers(interactions_df, old_map.path).sort("node").collect()
    first_new_id = 1 + max(
        row["node"] for name in SAVED_TABLES.values() for row in read_rows(tables, name)
    )
    assert [(row.node, row.name) for row in rows] == list(
        enumerate(sorted(expected), first_new_id)
    )
    for row in rows:
        assert (row.hops, row.community, row.degree) == expected[row.name][:3]
        np.testing.assert_allclose(
            [*row.vector, row.x, row.y], expected[row.name][3], atol=1e-9
        )

    new_map = resolve_current_map(spark, old_map.path)
    for attr in SAVED_TABLES:
        before_df = getattr(old_map, attr).read()
        after_df = getattr(new_map, attr).read()
        assert before_df.exceptAll(
            after_df
        ).isEmpty() and after_df.count() == before_df.count() + len(rows)
    colour_dfs = [
        folder.node_table.read().select("community", "colour")
        for folder in (new_map, old_map)
    ]
    assert colour_dfs[0].subtract(colour_dfs[1]).isEmpty()
    report_rows = spark.read.parquet(
        new_map.report_path("stranded_newcomers")
    ).collect()
    assert {row.name for row in report_rows} == unreachable
    assert add_newcomers(interactions_df, old_map.path).isEmpty()


def test_failed_write_keeps_old_map_and_retry_adds_full_chain(
    spark, tmp_path, monkeypatch
):
    old_map = MapFolder(spark, str(tmp_path))
    columns = {
        "node": [4],
        "name": ["n0"],
        "community": [7],
        "degree": [1],
        "colour": ["#2f4f4f"],
    }
    for attr in SAVED_TABLES:
        getattr(old_map, attr).write(
            create_df(spark, **columns, vector=[[0.5] * 20], x=[1.0], y=[2.0])
        )
    src, dst = ([f"n{i // 10 + offset}" for i in range(60)] for offset in (0, 1))
    chain_df = create_df(spark, interaction_id=range(60), src=src, dst=dst)

    def fail_on_layout_write(table, df, path, original_write=CsvTable._write):
        if table.path.endswith("layout"):
            raise OSError("made-up failure")
        original_write(table, df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(CsvTable, "_write", fail_on_layout_write)
        add_newcomers(chain_df, old_map.path)
    assert (
        resolve_current_map(spark, old_map.path).path == old_map.path
        and old_map.node_table.read().count() == 1
    )
    actual = (
        add_newcomers(chain_df, old_map.path)
        .select("node", "hops", "community", "x")
        .collect()
    )
    assert sorted(actual) == [(4 + hops, hops, 7, 1.0) for hops in range(1, 7)]
