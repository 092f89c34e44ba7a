"""Network denoising analyses, by stage and by input type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from tiescape.functions.dates import utc_month
from tiescape.operators.components import label_components
from tiescape.operators.denoise import (
    denoise_by_period,
    denoise,
    keep_giant_component,
    prune,
    build_stage_table,
    sweep_thresholds,
)
from tiescape.operators.graph import Graph, with_degrees, join_endpoints
from tiescape.operators.pairs import extract_activity_pairs, extract_word_pairs
from tiescape.queries.inputs import (
    load_interaction_pairs,
    load_line_counts,
    load_line_pairs,
    results,
)
from tiescape.queries.shared_sql import (
    COMPONENTS_CTE,
    CORE_CTE,
    COUNTS_CTE,
    INTERACTION_PAIRS_CTE,
    LINE_PAIRS_CTE,
    PRUNED_CTE,
    utc_date_sql,
)
from tiescape.runtime import spread
from tiescape.sources.graph_store import write_graph
from tiescape.sources.tables import read_table


def word_network_core(spark: SparkSession, folder: str) -> DataFrame:
    """Denoise the documents' word-adjacency network and return its nodes with their degrees."""
    documents = spread(read_table(spark, folder, "documents").select("text"))
    return denoise(extract_word_pairs(documents)).graph.nodes


WORD_CORE_SQL = rf"""WITH RECURSIVE
texts AS (SELECT regexp_extract_all(lower(text), '\pL+') AS words FROM documents),
pairs AS (SELECT 0 AS period, unnest(words[:-2]) AS src, unnest(words[2:]) AS dst FROM texts),
{CORE_CTE}
SELECT name, node, degree FROM core"""


def activity_network_core(spark: SparkSession, folder: str) -> DataFrame:
    """Return the denoised nodes of the user/event-type graph, where a few hubs cover all edges."""
    return denoise(
        extract_activity_pairs(read_table(spark, folder, "events"))
    ).graph.nodes


ACTIVITY_CORE_SQL = f"""WITH RECURSIVE
pairs AS (
    SELECT 0 AS period, 'u' || user_id AS src, event_type AS dst
    FROM events WHERE user_id NOT NULL AND event_type NOT NULL
),
{CORE_CTE}
SELECT name, node, degree FROM core"""


def prune_low_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Prune low-degree nodes and return the rest with their degrees before and after pruning."""
    (nodes, edges), (_, strong_stage, _) = prune(load_line_counts(spark, folder))
    return with_degrees(
        Graph(nodes.withColumnRenamed("degree", "degree_before"), edges)
    ).select(
        col("node").alias("name"),
        "degree_before",
        col("degree").alias("degree_after"),
        try_divide(lit(strong_stage.n_edges), lit(strong_stage.n_nodes)).alias(
            "threshold"
        ),
    )


PRUNED_NODES_SQL = f"""WITH {LINE_PAIRS_CTE}, {COUNTS_CTE}, {PRUNED_CTE}
SELECT name, degree AS degree_before, count(ends.weight) AS degree_after, threshold
FROM survivors LEFT JOIN (SELECT weight, unnest([src, dst]) AS name FROM links) ends USING (name)
GROUP BY ALL"""


def denoise_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the node and edge counts after each denoising stage."""
    return build_stage_table(
        spark, keep_giant_component(prune(load_line_counts(spark, folder))).stages
    )


STAGE_COUNTS_SQL = f"""WITH RECURSIVE {LINE_PAIRS_CTE}, {CORE_CTE}
SELECT *, n_edges / nullif(n_nodes, 0) AS edges_per_node FROM (VALUES
    ('weighted', (SELECT count(*) FROM names), (SELECT count(*) FROM counts WHERE src <> dst)),
    ('strong', (SELECT count(*) FROM names), (SELECT count(*) FROM strong)),
    ('pruned', (SELECT count(*) FROM survivors), (SELECT count(*) FROM links)),
    ('giant', (SELECT count(*) FROM core),
              (SELECT count(*) FROM links WHERE src IN (SELECT name FROM core)))
) stages(stage, n_nodes, n_edges)"""


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Label each edge-list node with the smallest name in its component, using strong edges."""
    unpruned = prune(load_line_counts(spark, folder), factor=0).graph
    return label_components(unpruned).withColumnRenamed("node", "name")


COMPONENT_LABELS_SQL = f"""WITH RECURSIVE {LINE_PAIRS_CTE}, {COUNTS_CTE}, links AS (FROM strong),
{COMPONENTS_CTE}
SELECT name, coalesce(component, name) AS component FROM names LEFT JOIN members USING (name)"""


def giant_component_edges(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the denoised interaction graph and read back its edges with their endpoint names."""
    graph = denoise(load_interaction_pairs(spark, folder)).graph
    nodes, edges = write_graph(graph, results(spark, output).graph_path)
    return join_endpoints(edges, nodes, "name").select(
        "src", "dst", "src_name", "dst_name", "weight"
    )


GIANT_EDGES_SQL = f"""WITH RECURSIVE {INTERACTION_PAIRS_CTE}, {CORE_CTE}
SELECT a.node AS src, b.node AS dst, a.name AS src_name, b.name AS dst_name, weight
FROM links JOIN core a ON a.name = links.src JOIN core b ON b.name = links.dst"""


def denoise_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report graph size over a grid of thresholds, to help avoid an empty or oversized graph."""
    return sweep_thresholds(
        load_line_pairs(spark, folder), (1, 2, 5, 10, 20, 50), (0, 1, 2)
    )


THRESHOLD_SWEEP_SQL = f"""WITH {LINE_PAIRS_CTE}, {COUNTS_CTE},
settings AS (FROM unnest([1, 2, 5, 10, 20, 50]) w(min_weight), unnest([0, 1, 2]) f(factor)),
ends AS (SELECT *, unnest([src, dst]) AS name FROM counts, settings),
kept AS (
    SELECT min_weight, factor, name,
           count(*) FILTER (src <> dst AND weight >= min_weight) AS degree
    FROM ends GROUP BY min_weight, factor, name
    QUALIFY degree >= factor * avg(degree) OVER (PARTITION BY min_weight, factor) / 2
),
kept_edges AS (
    SELECT min_weight, factor FROM ends SEMI JOIN kept USING (min_weight, factor, name)
    WHERE src <> dst AND weight >= min_weight
    GROUP BY min_weight, factor, src, dst HAVING count(*) = 2
)
SELECT min_weight, factor, coalesce(n.n, 0) AS n_nodes, coalesce(e.n, 0) AS n_edges,
       e.n NOT NULL AS has_edges
FROM settings
LEFT JOIN (SELECT min_weight, factor, count(*) AS n FROM kept GROUP BY ALL) n
    USING (min_weight, factor)
LEFT JOIN (SELECT min_weight, factor, count(*) AS n FROM kept_edges GROUP BY ALL) e
    USING (min_weight, factor)"""


def monthly_network_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Denoise each month's interactions separately, to track the network core over time."""
    pairs = load_interaction_pairs(spark, folder, "happened_at")
    return denoise_by_period(
        pairs.withColumn("month_start", utc_month("happened_at")), "month_start"
    )


MONTHLY_CORES_SQL = f"""WITH RECURSIVE
pairs AS (
    SELECT DISTINCT date_trunc('month', {utc_date_sql("happened_at")})::DATE AS period, *
    FROM interactions WHERE src NOT NULL AND dst NOT NULL AND happened_at NOT NULL
),
{CORE_CTE}
SELECT period AS month_start, name, degree FROM core"""
