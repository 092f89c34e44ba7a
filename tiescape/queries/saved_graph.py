"""Validating, exporting and incrementally updating a saved graph."""

from pyspark.sql import DataFrame, SparkSession

from tiescape.operators import components
from tiescape.operators.audits import count_problems, find_graph_violations
from tiescape.operators.graph import with_degrees
from tiescape.plans.merge import IncrementalGraph
from tiescape.queries.inputs import results, load_saved_graph
from tiescape.queries.shared_sql import (
    COMPONENTS_CTE,
    COUNTS_CTE,
    INTERACTION_PAIRS_CTE,
    SAVED_EDGES_CTE,
)
from tiescape.sources.map_folder import CsvTable
from tiescape.sources.reports import quarantine
from tiescape.sources.tables import read_table


def saved_graph_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine the rows that fail the graph integrity checks and count them by violation."""
    violations = find_graph_violations(
        read_table(spark, folder, "graph_nodes"),
        read_table(spark, folder, "graph_edges"),
    )
    path = results(spark, output).report_path("offenders")
    return count_problems(quarantine(violations, path, "problems in the saved graph"))


GRAPH_PROBLEMS_SQL = """WITH known AS (
    FROM graph_edges
    WHERE src IN (SELECT node FROM graph_nodes) AND dst IN (SELECT node FROM graph_nodes)
)
SELECT 'loop' AS problem, count(*) AS n_rows FROM graph_edges WHERE src = dst
UNION ALL SELECT 'unknown_node', count(*) FROM graph_edges ANTI JOIN known USING (src, dst)
UNION ALL SELECT 'weak', count(*) FROM graph_edges WHERE weight < 10
UNION ALL SELECT 'both_directions', count(*)
    FROM graph_edges a SEMI JOIN graph_edges b ON a.src = b.dst AND a.dst = b.src WHERE src <> dst
UNION ALL SELECT 'no_community', count(*) FROM graph_nodes WHERE community IS NULL
UNION ALL SELECT 'isolated', count(*) FROM graph_nodes
    WHERE node NOT IN (SELECT unnest([src, dst]) FROM known WHERE src <> dst)"""


def node_table_csv_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all nodes with their community and degree to CSV and read them back."""
    schema = "node bigint, name string, community bigint, degree bigint"
    csv_table = CsvTable(spark, f"{results(spark, output).path}/all_nodes", schema)
    return csv_table.write(with_degrees(load_saved_graph(spark, folder)))


ALL_NODES_SQL = f"""WITH {SAVED_EDGES_CTE}
SELECT node, name, community, count(dst) AS degree
FROM graph_nodes LEFT JOIN arcs ON src = node GROUP BY ALL"""


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each connected component, flagging the largest."""
    return components.component_sizes(load_saved_graph(spark, folder))


COMPONENT_SIZES_SQL = f"""WITH RECURSIVE {SAVED_EDGES_CTE},
links AS (SELECT 0 AS period, * FROM edges), {COMPONENTS_CTE}
SELECT *, n_nodes = max(n_nodes) OVER () AS is_giant FROM (
    SELECT coalesce(m.component, node) AS component, count(DISTINCT node) AS n_nodes,
           count(dst) AS n_edges
    FROM graph_nodes LEFT JOIN members m ON m.name = node LEFT JOIN edges ON src = node GROUP BY 1
)"""


def merge_interactions_into_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the interactions into a stored copy of the graph and return each edge's status."""
    store = IncrementalGraph(spark, f"{results(spark, output).path}/growing_graph")
    store.start_from(
        read_table(spark, folder, "graph_nodes"),
        read_table(spark, folder, "graph_edges"),
    )
    return store.merge(read_table(spark, folder, "interactions"))


MERGED_EDGES_SQL = f"""WITH {SAVED_EDGES_CTE}, {INTERACTION_PAIRS_CTE}, {COUNTS_CTE},
used AS (SELECT node FROM graph_nodes UNION SELECT unnest([src, dst]) FROM graph_edges),
nodes AS (
    SELECT node, name FROM graph_nodes
    UNION ALL
    SELECT (SELECT coalesce(max(node), -1) FROM used) + row_number() OVER (ORDER BY name), name
    FROM names ANTI JOIN graph_nodes USING (name) WHERE degree > 0
),
added AS (
    SELECT least(a.node, b.node) AS src, greatest(a.node, b.node) AS dst, weight AS extra
    FROM counts c JOIN nodes a ON a.name = c.src JOIN nodes b ON b.name = c.dst WHERE c.src <> c.dst
)
SELECT src, dst, a.name AS src_name, b.name AS dst_name,
       coalesce(edges.weight, 0) + coalesce(extra, 0) AS weight,
       CASE WHEN edges.weight IS NULL THEN 'inserted' WHEN extra IS NULL THEN 'unchanged'
            ELSE 'updated' END AS status
FROM edges FULL JOIN added USING (src, dst)
JOIN nodes a ON a.node = src JOIN nodes b ON b.node = dst
WHERE edges.weight NOT NULL OR extra >= 10"""
