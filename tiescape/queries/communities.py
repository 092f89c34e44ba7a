"""Community detection, scoring, profiling and filtering."""

from pyspark.sql import DataFrame, SparkSession

from tiescape.functions.style import rank_colour
from tiescape.operators import communities
from tiescape.operators.denoise import index_nodes
from tiescape.operators.graph import (
    DEFAULT_MIN_WEIGHT,
    Graph,
    count_pairs,
    compute_degrees,
    counts_to_edges,
)
from tiescape.operators.infomap import infomap
from tiescape.operators.labels import default_labels
from tiescape.operators.map_equation import compare_codelengths
from tiescape.plans.labelling import refresh_label_file
from tiescape.plans.train import (
    cluster_counts,
    count_interactions,
    save_clustered,
    save_cut,
)
from tiescape.queries.inputs import load_line_pairs, results, load_saved_graph
from tiescape.queries.shared_sql import RANKED_COMMUNITIES_CTE, SAVED_EDGES_CTE
from tiescape.runtime import materialize
from tiescape.sources.tables import read_table


def infomap_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Run Infomap on the edge list's strong edges; identify each community by its smallest name."""
    edges = materialize(
        counts_to_edges(count_pairs(load_line_pairs(spark, folder)), DEFAULT_MIN_WEIGHT)
    )
    graph = index_nodes(Graph(compute_degrees(edges), edges))
    community_names = graph.nodes.selectExpr("node AS community", "name AS leader")
    members = graph.nodes.join(infomap(graph), "node").join(
        community_names, "community"
    )
    return members.selectExpr("name", "leader AS community")


def recluster_saved_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recluster and save the graph, and return each node's old and new community."""
    graph = load_saved_graph(spark, folder)
    new_assignments = save_clustered(graph, results(spark, output)).nodes.select(
        "node", "community"
    )
    return graph.nodes.selectExpr("node", "community AS old_community").join(
        new_assignments, "node"
    )


def interactions_to_node_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the coloured node table of the 16 largest communities from the interactions."""
    map_folder = results(spark, output)
    counts = count_interactions(read_table(spark, folder, "interactions"), map_folder)
    save_cut(cluster_counts(counts, map_folder), map_folder)
    return map_folder.node_table.read().select(
        "name", "node", "community", "degree", "colour"
    )


def partition_codelength(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved clustering's map-equation codelength with the two trivial baselines."""
    return compare_codelengths(load_saved_graph(spark, folder))


CODELENGTHS_SQL = f"""WITH {SAVED_EDGES_CTE},
assigned AS (
    SELECT node, unnest(['stored', 'one_community', 'singletons']) AS clustering,
           unnest([coalesce('c' || community, 'n' || node), 'all', 'n' || node]) AS module
    FROM graph_nodes
),
total AS (SELECT count(*) AS n FROM arcs),
modules AS (
    SELECT a.clustering, count(*) / n AS p, count(*) FILTER (a.module <> b.module) / n AS q
    FROM total, arcs JOIN assigned a ON a.node = src
    JOIN assigned b ON b.node = dst AND b.clustering = a.clustering
    GROUP BY a.clustering, a.module, n
),
visits AS (SELECT count(*) / n AS d FROM arcs, total GROUP BY src, n),
scores AS (
    SELECT clustering,
           sum(q) * log2(greatest(sum(q), 1e-300)) - 2 * sum(q * log2(greatest(q, 1e-300)))
           - (SELECT sum(d * log2(d)) FROM visits) + sum((q + p) * log2(q + p)) AS bits
    FROM modules GROUP BY clustering
)
SELECT clustering, count(DISTINCT module) AS n_communities, any_value(bits) AS bits
FROM unnest(['stored', 'one_community', 'singletons']) kinds(clustering)
LEFT JOIN assigned USING (clustering) LEFT JOIN scores USING (clustering) GROUP BY ALL"""


def community_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved community's size, internal and external edge counts, and flow."""
    return communities.profile_communities(load_saved_graph(spark, folder))


COMMUNITY_PROFILE_SQL = f"""WITH {SAVED_EDGES_CTE}, {RANKED_COMMUNITIES_CTE}
SELECT community, n_nodes, count(*) FILTER (dst_community = community) // 2 AS inner_edges,
       count(src) - 2 * inner_edges AS leaving_edges,
       count(src) / (SELECT nullif(count(*), 0) FROM arcs) AS flow,
       leaving_edges / (SELECT nullif(count(*), 0) FROM arcs) AS exit_flow
FROM ranked LEFT JOIN arcs ON src_community = community GROUP BY community, n_nodes"""


def community_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Contract the saved graph to one node per community and return its edges."""
    return communities.contract(load_saved_graph(spark, folder))


COMMUNITY_GRAPH_SQL = f"""WITH {SAVED_EDGES_CTE}
SELECT src_community AS community_a, dst_community AS community_b, count(*) AS n_edges,
       sum(weight)::BIGINT AS weight
FROM arcs WHERE src_community < dst_community OR (src_community = dst_community AND src < dst)
GROUP BY 1, 2"""


def top_communities(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the 20 largest communities and their label file, and return them with their colours."""
    map_folder = results(spark, output)
    nodes = read_table(spark, folder, "graph_nodes")
    largest_communities = map_folder.kept.write(
        communities.largest_communities(nodes, keep=20)
    )
    refresh_label_file(map_folder, renumber=True)
    return default_labels(
        largest_communities.withColumn("colour", rank_colour("size_rank"))
    )


TOP_COMMUNITIES_SQL = f"""WITH {RANKED_COMMUNITIES_CTE}
SELECT *, 'label' || size_rank AS community_label FROM ranked WHERE size_rank < 20"""


def kept_subgraph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the subgraph induced by the 16 largest communities."""
    graph = load_saved_graph(spark, folder)
    return communities.filter_communities(
        graph, communities.largest_communities(graph.nodes)
    ).edges


_KEPT_ARCS_CTE = f"""{SAVED_EDGES_CTE}, {RANKED_COMMUNITIES_CTE},
kept AS (SELECT community FROM ranked WHERE size_rank < 16),
kept_arcs AS (FROM arcs WHERE src_community IN (FROM kept) AND dst_community IN (FROM kept))"""

KEPT_EDGES_SQL = f"WITH {_KEPT_ARCS_CTE} SELECT * FROM kept_arcs WHERE src < dst"


def kept_node_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the node table of the 16 largest communities to CSV and read it back."""
    map_folder = results(spark, output)
    save_cut(load_saved_graph(spark, folder), map_folder)
    return map_folder.node_table.read()


KEPT_NODES_SQL = f"""WITH {_KEPT_ARCS_CTE}
SELECT node, name, community, count(dst) AS degree, colour
FROM graph_nodes JOIN ranked USING (community) LEFT JOIN kept_arcs ON src = node
WHERE size_rank < 16 GROUP BY ALL"""


def keep_coverage_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nodes and edges retained by keeping the N largest communities, for each N."""
    curve = communities.coverage_curve(load_saved_graph(spark, folder))
    return curve.select("n_kept", "community", "n_nodes", "n_edges")


COVERAGE_CURVE_SQL = f"""WITH {SAVED_EDGES_CTE}, {RANKED_COMMUNITIES_CTE},
links AS (
    SELECT a.size_rank AS a, b.size_rank AS b FROM arcs
    JOIN ranked a ON a.community = src_community JOIN ranked b ON b.community = dst_community
    WHERE src < dst
)
SELECT size_rank::BIGINT + 1 AS n_kept, community,
       (sum(n_nodes) OVER (ORDER BY size_rank))::BIGINT AS n_nodes,
       (SELECT count(*) FROM links WHERE a <= size_rank AND b <= size_rank) AS n_edges
FROM ranked"""
