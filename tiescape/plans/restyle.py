"""The restyling job: apply edited labels and a new style to a saved layout, without retraining."""

from pyspark.sql import DataFrame

from tiescape.functions.plane import has_position
from tiescape.operators.labels import get_latest_labels, legend
from tiescape.operators.points import style_points
from tiescape.plans.labelling import checked_label_lines
from tiescape.plans.options import StyleOptions
from tiescape.sources.map_folder import MapFolder
from tiescape.sources.reports import quarantine


def restyle(folder: MapFolder, options: StyleOptions = StyleOptions()) -> DataFrame:
    """Save the labelled points and their legend; return the points."""
    layout = folder.layout.read()
    nodes = folder.node_table.read()
    label_lines, _ = checked_label_lines(folder)
    unplaced = layout.join(nodes.select("node", "name"), "node", "full").filter(
        ~has_position()
    )
    quarantine(
        unplaced,
        folder.report_path("unplaced_nodes"),
        "nodes without a usable position",
    )
    folder.legend.write(legend(nodes, label_lines))
    points = style_points(
        layout, nodes, get_latest_labels(label_lines), options.size, options.alpha
    )
    return folder.points.write(points)
