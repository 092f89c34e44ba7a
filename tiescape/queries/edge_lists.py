"""Parsing, validation and profiling of raw pairs before graph construction."""

from pyspark.sql import DataFrame, SparkSession

from tiescape.operators import estimates
from tiescape.operators.audits import build_file_report
from tiescape.operators.graph import (
    DEFAULT_MIN_WEIGHT,
    count_pairs,
    degree_profile,
    counts_to_edges,
    assign_ids_by_first_appearance,
)
from tiescape.operators.pairs import malformed_lines
from tiescape.queries.inputs import load_interaction_pairs, load_line_pairs, results
from tiescape.queries.shared_sql import (
    COUNTS_CTE,
    INTERACTION_PAIRS_CTE,
    LINE_PAIRS_CTE,
)
from tiescape.sources.reports import quarantine, save_table
from tiescape.sources.tables import read_table


def parse_edge_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save a table of the pair parsed from each line and the number of ignored tokens."""
    pairs = load_line_pairs(spark, folder).select("line_id", "src", "dst", "n_ignored")
    return save_table(pairs, f"{results(spark, output).path}/pairs")


PARSED_LINES_SQL = f"""WITH {LINE_PAIRS_CTE}
SELECT line_id, names[1] AS src, names[2] AS dst, (len(names) - 2)::INT AS n_ignored
FROM lines WHERE len(names) >= 2"""


def malformed_edge_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine lines that cannot be parsed as a pair, with their source and rejection reason."""
    rejected = malformed_lines(read_table(spark, folder, "edge_lines"))
    path = results(spark, output).report_path("skipped_lines")
    return quarantine(rejected, path, "lines without a pair")


MALFORMED_LINES_SQL = f"""WITH {LINE_PAIRS_CTE}
SELECT line_id, file_name, line,
       CASE len(names) WHEN 0 THEN 'blank' WHEN 1 THEN 'one_token' ELSE 'missing' END AS reason
FROM lines WHERE coalesce(len(names), 0) < 2"""


def edge_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each input file's data quality and how many new names and pairs it adds."""
    return build_file_report(read_table(spark, folder, "edge_lines"))


FILE_REPORT_SQL = f"""WITH {LINE_PAIRS_CTE},
new_names AS (
    SELECT line_id, count(*) AS n FROM (
        SELECT min(line_id) AS line_id
        FROM (SELECT line_id, unnest([src, dst]) AS name FROM pairs) GROUP BY name
    ) GROUP BY ALL
),
new_pairs AS (
    SELECT min(line_id) AS line_id, 1 AS n FROM pairs WHERE src <> dst
    GROUP BY least(src, dst), greatest(src, dst)
)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (names[2] IS NULL) AS n_skipped,
       count(*) FILTER (names[1] = names[2]) AS n_self_pairs,
       coalesce(sum(new_names.n), 0)::BIGINT AS n_new_names, count(new_pairs.n) AS n_new_pairs
FROM lines LEFT JOIN new_names USING (line_id) LEFT JOIN new_pairs USING (line_id) GROUP BY ALL"""


def number_nodes_by_first_appearance(spark: SparkSession, folder: str) -> DataFrame:
    """Map names to dense node IDs in order of first appearance in the edge list."""
    return assign_ids_by_first_appearance(load_line_pairs(spark, folder))


FIRST_APPEARANCE_SQL = f"""WITH {LINE_PAIRS_CTE}
SELECT name, row_number() OVER (ORDER BY min([line_id, place])) - 1 AS node,
       min(line_id) AS first_line_id
FROM (SELECT line_id, unnest([src, dst]) AS name, unnest([0, 1]) AS place FROM pairs)
GROUP BY name"""


def strong_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges with at least 10 interactions, excluding self-loops."""
    return counts_to_edges(
        count_pairs(load_interaction_pairs(spark, folder)), DEFAULT_MIN_WEIGHT
    )


STRONG_EDGES_SQL = (
    f"WITH {INTERACTION_PAIRS_CTE}, {COUNTS_CTE} SELECT src, dst, weight FROM strong"
)


def node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Return each edge-list node's degree before and after low-weight edges are dropped."""
    return degree_profile(
        count_pairs(load_line_pairs(spark, folder))
    ).withColumnRenamed("node", "name")


NODE_DEGREES_SQL = (
    f"WITH {LINE_PAIRS_CTE}, {COUNTS_CTE} SELECT * EXCLUDE (period) FROM names"
)


def approx_graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cumulative node and edge counts after each file, to size a run in advance."""
    return estimates.estimate_graph_growth(read_table(spark, folder, "edge_lines"))


def approx_node_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each node's degree from the interactions, to detect hubs in advance."""
    return estimates.estimate_degrees(load_interaction_pairs(spark, folder))


def approx_weight_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate edge weight and node degree percentiles, to help choose denoising thresholds."""
    percentiles = 25, 50, 75, 90, 95, 99
    return estimates.weight_and_degree_quantiles(
        load_line_pairs(spark, folder), percentiles
    )
