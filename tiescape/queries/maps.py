"""Labelling, validating and summarising a saved map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiescape.operators import labels
from tiescape.operators.audits import find_incomplete_nodes
from tiescape.operators.communities import top_members_by_degree
from tiescape.operators.contacts import find_distinctive_contacts
from tiescape.operators.overlap import with_overlap
from tiescape.operators.picture import render_pixel_runs
from tiescape.operators.points import rasterize_layout, style_points
from tiescape.operators.skipgram import DIMENSIONS
from tiescape.queries.inputs import results
from tiescape.queries.shared_sql import (
    CURRENT_LABELS_CTE,
    RANKED_COMMUNITIES_CTE,
    valid_vector_sql,
)
from tiescape.runtime import create_empty_df, run_parallel_and_union
from tiescape.sources.reports import save_table
from tiescape.sources.tables import SCHEMAS, read_table

# Marker opacity for each size factor, in ascending order of size.
MARKER_ALPHA_BY_SIZE = {20: 0.9, 60: 0.6, 150: 0.3}


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def map_files_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes that lack a node table row, a valid embedding or a finite position."""
    tables = _tables(spark, folder, "map_nodes", "node_vectors", "map_layout")
    return find_incomplete_nodes(*tables, DIMENSIONS)


MAP_DISAGREEMENTS_SQL = f"""
SELECT node, name NOT NULL AS in_node_table,
       coalesce({valid_vector_sql("vector", 20)}, false) AS has_vector,
       coalesce(isfinite(x) AND isfinite(y), false) AS has_position
FROM map_nodes FULL JOIN node_vectors USING (node) FULL JOIN map_layout USING (node)
WHERE NOT (in_node_table AND has_vector AND has_position)"""


def community_key_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 members of each community by degree, to help choose its label."""
    return top_members_by_degree(read_table(spark, folder, "map_nodes"))


KEY_MEMBERS_SQL = """
SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY degree DESC, node)::INT AS member_rank,
       node, name, degree, count(*) OVER (PARTITION BY community) AS n_nodes
FROM map_nodes QUALIFY member_rank <= 10"""


def community_distinctive_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each community's 10 most overrepresented contacts, including any not on the map."""
    return find_distinctive_contacts(
        *_tables(spark, folder, "interactions", "map_nodes")
    )


DISTINCTIVE_CONTACTS_SQL = """WITH paired AS (
    SELECT src AS name, dst AS contact FROM interactions WHERE src <> dst
    UNION SELECT dst, src FROM interactions WHERE src <> dst
),
counted AS (
    SELECT community, contact, count(*) AS n_members,
           (sum(n_members) OVER (PARTITION BY contact))::BIGINT AS n_all,
           sum(n_members) OVER (PARTITION BY community) AS own, sum(n_members) OVER () AS total
    FROM paired JOIN map_nodes USING (name) GROUP BY community, contact
),
scored AS (SELECT *, n_members * ln(n_members * total / (n_all * own)) AS score FROM counted)
SELECT community,
       row_number() OVER (PARTITION BY community ORDER BY round(score, 9) DESC, contact)::INT
           AS contact_rank,
       contact, n_members, n_all, score
FROM scored WHERE score > 0 QUALIFY contact_rank <= 10"""


def labelled_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Join the node table to every matching line of the label file, on community."""
    return labels.join_label_lines(
        *_tables(spark, folder, "map_nodes", "community_labels")
    )


LABELLED_NODES_SQL = """
SELECT node, line_no, name, community, degree, colour, community_label
FROM map_nodes JOIN community_labels USING (community)"""


def map_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the map legend: one row per distinct label, with its colour."""
    return labels.legend(*_tables(spark, folder, "map_nodes", "community_labels"))


LEGEND_SQL = """
SELECT community_label, (row_number() OVER (ORDER BY min(line_no)) - 1)::INT AS legend_rank,
       arg_max(community, line_no) AS community, arg_max(colour, [line_no, node]) AS colour
FROM community_labels JOIN map_nodes USING (community)
WHERE community_label NOT NULL GROUP BY community_label"""


def carry_labels_to_new_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer the previous map's labels to the saved graph's communities by name overlap."""
    tables = _tables(spark, folder, "graph_nodes", "map_nodes", "community_labels")
    return labels.transfer_labels(*tables)


CARRIED_LABELS_SQL = f"""WITH {RANKED_COMMUNITIES_CTE}, {CURRENT_LABELS_CTE},
best AS (
    SELECT g.community, m.community AS old_community, count(*) AS n
    FROM graph_nodes g JOIN map_nodes m USING (name) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY g.community ORDER BY n DESC, old_community) = 1
)
SELECT r.community, n_nodes, old_community, coalesce(n, 0) AS n_shared, community_label
FROM ranked r LEFT JOIN best USING (community)
LEFT JOIN current_labels l ON l.community = old_community"""


def map_raster(spark: SparkSession, folder: str) -> DataFrame:
    """Rasterize the map to a 160x120 grid of coloured cells, for maps too large to plot."""
    return rasterize_layout(*_tables(spark, folder, "map_layout", "map_nodes"))


RASTER_SQL = """WITH scaled AS (
    SELECT colour, 60 * ln(greatest(degree, 1)) AS size,
           (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS u,
           (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) AS v
    FROM map_layout LEFT JOIN map_nodes USING (node) WHERE isfinite(x) AND isfinite(y)
),
placed AS (
    SELECT *, least(159, floor(coalesce(u, 0) * 160))::INT AS cell_x,
           least(119, floor(coalesce(v, 0) * 120))::INT AS cell_y,
           count(colour) OVER (PARTITION BY cell_x, cell_y, colour) AS votes
    FROM scaled
)
SELECT cell_x, cell_y, count(*) AS n_points, first(colour ORDER BY votes DESC, colour) AS colour,
       sum(size) AS total_size
FROM placed GROUP BY 1, 2"""


def map_picture(spark: SparkSession, folder: str) -> DataFrame:
    """Render the map as a 1600x1200 pixel scatter plot, run-length encoded by colour."""
    layout, nodes, label_lines = _tables(
        spark, folder, "map_layout", "map_nodes", "community_labels"
    )
    return render_pixel_runs(
        style_points(layout, nodes, labels.get_latest_labels(label_lines))
    )


def marker_overlap_by_style(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the points at three marker sizes and opacities, with each point's occlusion."""
    layout, nodes = _tables(spark, folder, "map_layout", "map_nodes")
    empty_labels = create_empty_df(spark, SCHEMAS["community_labels"])

    def compute_overlap(size: int) -> DataFrame:
        points = with_overlap(
            style_points(layout, nodes, empty_labels, size, MARKER_ALPHA_BY_SIZE[size])
        )
        marker_cols = "alpha", "x", "y", "colour", "size", "n_above", "hidden_share"
        return points.select(lit(size).alias("size_factor"), "node", *marker_cols)

    styled_points = run_parallel_and_union(
        spark, compute_overlap, list(MARKER_ALPHA_BY_SIZE)
    )
    return save_table(
        styled_points,
        f"{results(spark, output).path}/points_by_style",
        by="size_factor",
    )


MARKER_OVERLAP_SQL = f"""WITH scaled AS (
    SELECT *, (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS u,
           (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) AS v
    FROM map_layout LEFT JOIN map_nodes USING (node) WHERE isfinite(x) AND isfinite(y)
),
points AS (
    SELECT size_factor, node, alpha::DOUBLE AS alpha, x, y, colour,
           CASE WHEN degree < 2 THEN 0 ELSE size_factor * ln(degree) END AS size,
           least(1599, floor(coalesce(u, 0) * 1600)) AS i,
           least(1199, floor(coalesce(v, 0) * 1200)) AS j
    FROM scaled, (VALUES {", ".join(map(str, MARKER_ALPHA_BY_SIZE.items()))}) styles(size_factor, alpha)
),
counted AS (
    SELECT p.* EXCLUDE (i, j), count(q.node) AS n_above
    FROM points p LEFT JOIN points q ON q.size_factor = p.size_factor AND q.node > p.node
         AND sqrt((p.i - q.i) * (p.i - q.i) + (p.j - q.j) * (p.j - q.j)) < sqrt(q.size) * 100 / 144
    GROUP BY ALL
)
SELECT *, 1 - pow(1 - alpha, n_above) AS hidden_share FROM counted"""
