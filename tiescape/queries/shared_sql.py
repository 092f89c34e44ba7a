"""DuckDB CTEs and SQL fragments shared by the analyses' reference queries.

Each CTE expects its dependencies earlier in the query. ``period`` identifies the network and is 0
when there is only one.
"""

from tiescape.functions.style import PALETTE, SILVER

LINE_PAIRS_CTE = r"""
lines AS (
    SELECT *, regexp_extract_all(line, '[^\t-\r\x1c-\x1f\x85\p{Z}]+') AS names FROM edge_lines
),
pairs AS (
    SELECT 0 AS period, line_id, file_name, names[1] AS src, names[2] AS dst
    FROM lines WHERE len(names) >= 2
)"""

INTERACTION_PAIRS_CTE = """
pairs AS (SELECT DISTINCT 0 AS period, * FROM interactions WHERE src NOT NULL AND dst NOT NULL)"""

COUNTS_CTE = """
counts AS (
    SELECT period, least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS weight
    FROM pairs GROUP BY 1, 2, 3
),
strong AS (FROM counts WHERE src <> dst AND weight >= 10),
names AS (
    SELECT period, name, count(*) FILTER (src <> dst) AS raw_degree,
           count(*) FILTER (src <> dst AND weight >= 10) AS degree,
           coalesce(sum(weight) FILTER (src <> dst AND weight >= 10), 0)::BIGINT AS strength
    FROM (SELECT *, unnest([src, dst]) AS name FROM counts) GROUP BY ALL
)"""

PRUNED_CTE = """
survivors AS (
    SELECT *, avg(degree) OVER (PARTITION BY period) / 2 AS threshold
    FROM names QUALIFY degree >= threshold
),
links AS (
    SELECT e.* FROM strong e
    SEMI JOIN survivors a ON (a.period, a.name) = (e.period, e.src)
    SEMI JOIN survivors b ON (b.period, b.name) = (e.period, e.dst)
)"""

COMPONENTS_CTE = """
steps AS (SELECT period, src, dst FROM links UNION ALL SELECT period, dst, src FROM links),
reach(period, name, component) USING KEY (period, name) AS (
    SELECT DISTINCT period, src, src FROM steps
    UNION ALL
    SELECT s.period, s.dst, min(r.component)
    FROM reach r
    JOIN steps s ON s.period = r.period AND s.src = r.name
    JOIN recurring.reach old ON old.period = s.period AND old.name = s.dst
    WHERE r.component < old.component GROUP BY ALL
),
members AS (SELECT *, count(*) OVER (PARTITION BY period, component) AS n_nodes FROM reach)"""

CORE_CTE = f"""{COUNTS_CTE}, {PRUNED_CTE}, {COMPONENTS_CTE},
giant AS (FROM members QUALIFY n_nodes = max(n_nodes) OVER (PARTITION BY period)),
core AS (
    SELECT g.period, name, row_number() OVER (ORDER BY name) - 1 AS node, count(*) AS degree
    FROM giant g JOIN steps s ON s.period = g.period AND s.src = g.name GROUP BY g.period, name
)"""

SAVED_EDGES_CTE = """
edges AS (
    SELECT least(src, dst) AS src, greatest(src, dst) AS dst, sum(weight)::BIGINT AS weight
    FROM graph_edges
    WHERE src <> dst AND weight >= 1
      AND src IN (SELECT node FROM graph_nodes) AND dst IN (SELECT node FROM graph_nodes)
    GROUP BY 1, 2
),
arcs AS (
    SELECT e.*, a.community AS src_community, b.community AS dst_community
    FROM (FROM edges UNION ALL SELECT dst, src, weight FROM edges) e
    JOIN graph_nodes a ON a.node = src JOIN graph_nodes b ON b.node = dst
)"""

RANKED_COMMUNITIES_CTE = f"""
ranked AS (
    SELECT community, count(*) AS n_nodes,
           (row_number() OVER (ORDER BY count(*) DESC, community) - 1)::INT AS size_rank,
           coalesce({PALETTE}[size_rank + 1], '{SILVER}') AS colour
    FROM graph_nodes WHERE community NOT NULL GROUP BY community
)"""

CURRENT_LABELS_CTE = """
current_labels AS (
    SELECT community, arg_max(community_label, line_no) AS community_label
    FROM community_labels WHERE community NOT NULL AND community_label NOT NULL GROUP BY ALL
)"""


def valid_vector_sql(vector: str, dimensions: int) -> str:
    finite_count = f"len(list_filter({vector}, lambda v: isfinite(v)))"
    return f"len({vector}) = {dimensions} AND {finite_count} = {dimensions}"


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


VALID_VECTORS_CTE = f"""
vectors AS (
    SELECT node, vector::DOUBLE[] AS vector FROM node_vectors WHERE {valid_vector_sql("vector", 20)}
)"""


def knn_sql(table: str, k: int) -> str:
    """Build a brute-force ``k``-nearest-neighbour query over a (node, vector) table."""
    return f"""
    SELECT node, row_number() OVER (PARTITION BY node ORDER BY dist, nbr)::INT AS nbr_rank,
           nbr, dist
    FROM (
        SELECT a.node, b.node AS nbr, list_distance(a.vector, b.vector) AS dist
        FROM {table} a JOIN {table} b ON a.node <> b.node
    ) QUALIFY nbr_rank <= {k}"""


def bisection_weights_sql(agg_expr: str, target: int) -> str:
    """Build CTEs that derive ``weights`` from ``gaps`` as w = exp(-rate * gap).

    Each node's rate is found by bisection so that ``agg_expr`` equals ``target``.
    """
    return f"""
rates(node, step, low, high) AS (
    SELECT DISTINCT node, 0, -100::DOUBLE, 100::DOUBLE FROM gaps
    UNION ALL
    SELECT node, step + 1, if({agg_expr} > {target}, (low + high) / 2, low),
           if({agg_expr} > {target}, high, (low + high) / 2)
    FROM (SELECT *, exp(-exp((low + high) / 2) * gap) AS w FROM rates JOIN gaps USING (node))
    WHERE step < 60 GROUP BY node, step, low, high
),
weights AS (
    SELECT node, nbr,
           CASE WHEN count(*) OVER own <= {target} THEN 1
                WHEN count(*) FILTER (gap = 0) OVER own >= {target} THEN (gap = 0)::INT
                ELSE exp(-exp(high) * gap) END AS w
    FROM gaps JOIN rates USING (node) WHERE step = 60 WINDOW own AS (PARTITION BY node)
)"""
