"""The drawing job: render the points saved by the reduction or restyling job as an image."""

from tiescape.operators.labels import legend
from tiescape.operators.picture import render_pixel_runs
from tiescape.plans.options import DrawOptions
from tiescape.sources.csv_files import read_label_file
from tiescape.sources.folders import write_small_file
from tiescape.sources.images import collect_pixels, to_png, to_svg
from tiescape.sources.map_folder import MapFolder


def render_map(folder: MapFolder, options: DrawOptions = DrawOptions()) -> None:
    """Write ``map.png`` and optionally ``map.svg``, which includes the full legend."""
    spark = folder.spark
    png = to_png(
        collect_pixels(
            render_pixel_runs(folder.points.read(), options.dark), options.dark
        )
    )
    write_small_file(spark, f"{folder.path}/map.png", png)
    if options.svg:
        entries = legend(
            folder.node_table.read(), read_label_file(spark, folder.label_path)
        )
        sorted_entries = entries.orderBy("legend_rank").select(
            "community_label", "colour"
        )
        svg = to_svg(png, sorted_entries.collect(), options.dark)
        write_small_file(spark, f"{folder.path}/map.svg", svg)
