"""Community labels. Users edit them by hand as lines of (line_no, community, community_label), so
a community may be missing, duplicated or unknown. When lines conflict, the last one wins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, max_by, when

from tiescape.functions.style import rank_label
from tiescape.operators.communities import community_sizes
from tiescape.operators.ordering import add_row_numbers, top_n_per_group


def default_labels(top_communities: DataFrame) -> DataFrame:
    """Add a default ``community_label`` based on each community's size rank."""
    return top_communities.withColumn("community_label", rank_label("size_rank"))


def get_latest_labels(label_lines: DataFrame) -> DataFrame:
    """Return (community, community_label) with the last label given to each community."""
    return (
        label_lines.dropna()
        .groupBy("community")
        .agg(max_by("community_label", "line_no").alias("community_label"))
    )


def merge_labels(top_communities: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Return each top community's edited label, falling back to the default label."""
    is_edited = isnotnull("community_label")
    return top_communities.join(
        get_latest_labels(label_lines), "community", "left"
    ).select(
        "community",
        "size_rank",
        coalesce("community_label", rank_label("size_rank")).alias("community_label"),
        when(is_edited, "file").otherwise("template").alias("origin"),
    )


def join_label_lines(nodes: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Join each node to every label line of its community, which exposes duplicate lines."""
    return nodes.join(label_lines, "community").select(
        "node", "line_no", "name", "community", "degree", "colour", "community_label"
    )


def legend(nodes: DataFrame, label_lines: DataFrame) -> DataFrame:
    """Return one row per distinct label, in file order, with the colour of its last community."""
    colours = nodes.groupBy("community").agg(max_by("colour", "node").alias("colour"))
    entries = (
        label_lines.dropna()
        .join(colours, "community")
        .groupBy("community_label")
        .agg(
            F.min("line_no").alias("first_line"),
            *[max_by(name, "line_no").alias(name) for name in ("community", "colour")],
        )
    )
    return add_row_numbers(entries, ["first_line"], "legend_rank").select(
        "community_label", col("legend_rank").cast("int"), "community", "colour"
    )


def transfer_labels(
    new_nodes: DataFrame, old_nodes: DataFrame, label_lines: DataFrame
) -> DataFrame:
    """Give each new community the label of the old one with which it shares the most names."""
    old_membership = old_nodes.select("name", col("community").alias("old_community"))
    overlaps = (
        new_nodes.join(old_membership, "name")
        .groupBy("community", "old_community")
        .agg(count("*").alias("n_shared"))
    )
    best_matches = top_n_per_group(
        overlaps, ["community"], [desc("n_shared"), "old_community"], 1, "rank"
    )
    labels = get_latest_labels(label_lines).withColumnRenamed(
        "community", "old_community"
    )
    return (
        community_sizes(new_nodes)
        .join(best_matches.join(labels, "old_community", "left"), "community", "left")
        .fillna({"n_shared": 0})
        .select("community", "n_nodes", "old_community", "n_shared", "community_label")
    )
