"""The refresh job: replace a manually labelled map with one trained on new interactions.

All ids change, so labels are carried over by matching communities on their member names. The new
map is built as a separate version, and the old map and its label file are never modified. An
interrupted run therefore leaves either the old map or the new one.
"""

from pyspark.sql import DataFrame

from tiescape.plans.labelling import checked_label_lines, inherit_labels
from tiescape.plans.options import ReduceOptions, StyleOptions, TrainOptions
from tiescape.plans.reduce import save_layout
from tiescape.plans.restyle import restyle
from tiescape.plans.train import cluster_counts, count_interactions, train_from_graph
from tiescape.runtime import temporary_tables
from tiescape.sources.map_folder import resolve_current_map, next_map


def refresh_map(
    interactions: DataFrame,
    path: str,
    training: TrainOptions = TrainOptions(),
    reduction: ReduceOptions = ReduceOptions(),
    style: StyleOptions = StyleOptions(),
) -> DataFrame:
    """Replace the map at ``path``. Returns its points, each with the ``old_community`` whose label
    its community inherits."""
    spark = interactions.sparkSession
    old_map = resolve_current_map(spark, path)
    with next_map(spark, path) as new_map:
        label_lines, _ = checked_label_lines(
            old_map, new_map.report_path("unreadable_old_labels")
        )
        with temporary_tables(spark):
            clustered = cluster_counts(
                count_interactions(interactions, new_map), new_map, training
            )
        train_from_graph(clustered, new_map, training)
        community_mapping = inherit_labels(
            new_map, old_map.node_table.read(), label_lines
        )
        save_layout(new_map, reduction)
        points = restyle(new_map, style)
    return points.join(
        community_mapping.select("community", "old_community"), "community"
    )
