import itertools
import random
from collections import Counter, defaultdict
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import expr

from tests import sequential_infomap
from tests.brute_force import (
    create_graph,
    count_edge_pairs,
    read_rows,
    read_edge_weights,
)
from tests.stage_metrics import measure_shuffle_bytes
from tiescape.buckets import BucketedStore
from tiescape.operators import moves
from tiescape.operators.graph import Graph
from tiescape.operators.infomap import InfomapSearch, partition_to_communities, infomap
from tiescape.operators.map_equation import codelength
from tiescape.queries.communities import infomap_communities, recluster_saved_graph
from tiescape.sources.graph_store import read_graph

TWO_TRIANGLES = {
    (0, 1): 1,
    (0, 2): 1,
    (1, 2): 1,
    (2, 3): 900,
    (3, 4): 1,
    (3, 5): 1,
    (4, 5): 1,
}


def assert_codelength_near_sequential(edges, community_by_node):
    members = defaultdict(list)
    for node, community_id in community_by_node.items():
        members[community_id].append(node)
    assert all(community_id == min(nodes) for community_id, nodes in members.items())
    baseline_bits = sequential_infomap.codelength(
        edges, sequential_infomap.search(edges)
    )
    assert (
        sequential_infomap.codelength(edges, community_by_node) <= 1.01 * baseline_bits
    )


@pytest.mark.parametrize(
    ("community", "bits"),
    [
        ("node div 3", 2.320730),
        ("7L", 2.556657),
        ("node", 4.556657),
        ("bigint(null)", 4.556657),
    ],
)
def test_codelength_of_known_partitions(spark, community, bits):
    nodes, edges = create_graph(spark, TWO_TRIANGLES)
    score = codelength(
        Graph(nodes.withColumn("community", expr(community)), edges)
    ).first()
    assert score.bits == pytest.approx(bits, abs=1e-6)


def test_separates_two_triangles_regardless_of_weights(spark):
    actual = infomap(create_graph(spark, TWO_TRIANGLES, isolated=[9])).collect()
    assert dict(actual) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 9: 9}


def test_graph_without_edges_yields_singleton_communities(spark):
    assert dict(infomap(create_graph(spark, {}, isolated=[4, 7])).collect()) == {
        4: 4,
        7: 7,
    }


def test_complete_bipartite_graph_yields_single_community(spark):
    bipartite_edges = dict.fromkeys(itertools.product(range(5), range(5, 40)), 1)
    assert {
        row.community for row in infomap(create_graph(spark, bipartite_edges)).collect()
    } == {0}


@contextmanager
def searching(spark, edges, module="node", bucket_arcs=10**6):
    """Yield an ``InfomapSearch`` and the partition defined by the SQL expression ``module``."""
    nodes_df, edges_df = create_graph(spark, dict.fromkeys(edges, 1))
    with BucketedStore(spark, 2 * len(edges), bucket_arcs) as store:
        search = InfomapSearch(
            nodes_df.withColumn("given", expr(module)), edges_df, store, seed=0
        )
        yield search, search.by_column("given")


def test_gather_modules_merges_many_modules_at_once(spark):
    cliques = [range(start, start + 6) for start in (0, 6, 12)]
    edges = [
        (5, 6),
        (11, 12),
        *(pair for c in cliques for pair in itertools.combinations(c, 2)),
    ]
    with searching(spark, edges) as (search, singletons):
        merged = search.gather_modules(singletons)
    optimal_bits = sequential_infomap.codelength(
        edges, {node: node // 6 for node in range(18)}
    )
    assert merged.bits == pytest.approx(optimal_bits)


def test_move_modules_keeps_codelength_accurate_without_original_edges(spark):
    edges = [(node, (node + 1) % 60) for node in range(60)]
    with searching(spark, edges, "node DIV 2") as (search, initial):
        merged = search.move_modules(
            initial._replace(level=initial.level._replace(arcs=None))
        )
        community_by_node = dict(partition_to_communities(merged).collect())
    assert merged.bits < initial.bits
    assert merged.bits == pytest.approx(
        sequential_infomap.codelength(edges, community_by_node)
    )


def test_late_sweep_processes_only_edges_of_moved_nodes(spark, capsys):
    cliques = [range(start, start + 8) for start in range(0, 400, 8)]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [(left[-1], right[0]) for left, right in itertools.pairwise(cliques)]
    with searching(spark, edges, "if(node = 7, 1, node DIV 8)") as (
        search,
        near_optimal,
    ):
        refined = search._phase(near_optimal, sweeps=1)
        assert refined.layers()[-1].count() == 2 * 8
        assert {row.unit for row in refined.frontier().collect()} == {7, 8}
        refined.links().join(refined.frontier(), "slot").join(
            refined.level.arcs, "slot"
        ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Bucketed: true" in plan
    optimal_bits = sequential_infomap.codelength(
        edges, {node: node // 8 for node in range(400)}
    )
    assert refined.bits == pytest.approx(optimal_bits)


def test_salting_hub_and_large_module_does_not_change_sweep_result(spark):
    edges = [(node, node + step) for node in range(600) for step in (1, 2, 3)]
    edges = edges + [(-1, node) for node in range(603)]
    results = []
    for bucket_arcs in (10**6, 300):
        module = "if(node % 97 = 5, node, greatest(node, 200) DIV 20)"
        with searching(spark, edges, module, bucket_arcs) as (search, initial):
            refined = search.move_modules(search.move_nodes(initial))
            results.append(dict(partition_to_communities(refined).collect()))
            arcs_per_slot = Counter(row.slot for row in initial.level.arcs.collect())
        assert refined.bits == pytest.approx(
            sequential_infomap.codelength(edges, results[-1])
        )
    assert (
        results[0] == results[1]
        and refined.bits < initial.bits
        and max(arcs_per_slot.values()) < 300
    )


def test_conflicting_moves_resolve_to_higher_gain_on_small_and_large_borders(spark):
    large_border = 3.0 * moves.MOVES_PER_LANE
    rows = [(1, 1, 2, 5.0, 1.0), (2, 2, 1, 3.0, 1.0), (3, 3, 4, 0.0, 1.0)]
    rows += [(unit, 7, 8, 1.0, large_border) for unit in range(100, 200)]
    rows += [(unit, 8, 7, 9.0, large_border) for unit in range(200, 300)]
    proposed_moves_df = spark.createDataFrame(
        rows, ["unit", "home", "target", "gain", "border"]
    )
    actual = dict(
        proposed_moves_df.select("unit", moves.resolve_move_conflicts()).collect()
    )
    assert actual == {1: 2, 2: 2, 3: 3} | dict.fromkeys(range(100, 300), 7)


def test_keeps_existing_communities_when_search_finds_no_improvement(
    spark, monkeypatch
):
    monkeypatch.setattr(
        InfomapSearch, "_phase", lambda _, initial, *__: initial._replace(settled=True)
    )
    nodes, edges = create_graph(spark, TWO_TRIANGLES, isolated=[-1])
    result_df = infomap(
        Graph(nodes.withColumn("community", expr("70 + node div 3")), edges)
    )
    assert dict(result_df.collect()) == {-1: -1, 0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3}


def test_lattice_with_tied_gains_matches_sequential_quality(spark):
    edges = [(node, node + 1) for node in range(256) if node % 16 < 15]
    edges += [(node, node + 16) for node in range(240)]
    result_df = infomap(create_graph(spark, dict.fromkeys(edges, 1)))
    assert_codelength_near_sequential(edges, dict(result_df.collect()))


def test_sparse_graph_with_inter_community_edges_matches_sequential_quality(spark):
    rng, edges = random.Random(0), set()
    while len(edges) < 2400:
        src, dst = rng.sample(range(600), 2)
        if (src // 50 != dst // 50) == (len(edges) % 7 == 0):
            edges.add((min(src, dst), max(src, dst)))
    result_df = infomap(create_graph(spark, dict.fromkeys(edges, 1)))
    assert_codelength_near_sequential(sorted(edges), dict(result_df.collect()))


def test_edge_list_communities_match_sequential_quality(spark, sample_tables):
    edges = [
        (a, b)
        for (a, b), n in count_edge_pairs(sample_tables).items()
        if a != b and n >= 10
    ]
    community_by_node = dict(infomap_communities(spark, sample_tables).collect())
    assert community_by_node.keys() == {name for edge in edges for name in edge}
    assert_codelength_near_sequential(edges, community_by_node)


def test_reclustering_covers_all_nodes_and_saves_graph(spark, sample_tables, tmp_path):
    rows = recluster_saved_graph(spark, sample_tables, str(tmp_path)).collect()
    old_community_by_node = {
        row["node"]: row["community"] for row in read_rows(sample_tables, "graph_nodes")
    }
    assert {row.node: row.old_community for row in rows} == old_community_by_node
    community_by_node = {row.node: row.community for row in rows}
    assert_codelength_near_sequential(
        list(read_edge_weights(sample_tables)), community_by_node
    )
    nodes, edges = read_graph(spark, f"{tmp_path}/graph")
    assert dict(nodes.select("node", "community").collect()) == community_by_node
    assert {(a, b): weight for a, b, weight in edges.collect()} == read_edge_weights(
        sample_tables
    )


def test_reclustering_larger_graph_runs_few_jobs_and_restores_session_state(
    spark, larger_tables
):
    original_conf = spark.conf.getAll
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "reclustering")
    rows = (
        recluster_saved_graph(spark, larger_tables)
        .select("node", "community")
        .collect()
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("reclustering")) < 100
    )
    assert spark.conf.getAll == original_conf and not spark.catalog.listTables()
    assert_codelength_near_sequential(
        list(read_edge_weights(larger_tables)), dict(rows)
    )


def test_shuffle_bytes_per_arc_are_bounded_when_most_nodes_move(spark):
    edges = [(node, node + step) for node in range(4000) for step in (1, 2, 3, 5, 8)]
    with searching(spark, edges) as (search, _):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: search._phase(search.singletons(), sweeps=1)
        )
    assert shuffle_bytes < 60 * 2 * len(edges)
