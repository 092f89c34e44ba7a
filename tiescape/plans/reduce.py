"""The reduction job: project saved embeddings to two dimensions and prepare them for labelling."""

from pyspark.sql import DataFrame

from tiescape.functions.vectors import vector_status
from tiescape.operators.labels import default_labels
from tiescape.operators.points import style_points
from tiescape.operators.skipgram import DIMENSIONS
from tiescape.operators.tsne import tsne_layout
from tiescape.operators.umap import umap_layout
from tiescape.plans.labelling import refresh_label_file
from tiescape.plans.options import ReduceOptions
from tiescape.runtime import temporary_tables
from tiescape.sources.map_folder import MapFolder
from tiescape.sources.reports import quarantine


def validate_vectors(
    vectors: DataFrame, folder: MapFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and invalid vectors. Invalid ones are quarantined with their ``status``."""
    with_status = vectors.withColumn("status", vector_status("vector", DIMENSIONS))
    invalid_vectors = quarantine(
        with_status.filter("status != 'ok'"),
        folder.report_path("unusable_vectors"),
        "unusable vectors",
    )
    return with_status.filter("status = 'ok'").drop("status"), invalid_vectors


def project_vectors(
    vectors: DataFrame, options: ReduceOptions = ReduceOptions()
) -> DataFrame:
    """Project vectors to (node, x, y) with t-SNE or UMAP, depending on ``options.method``."""
    common_kwargs = {"seed": options.seed, "exchange_every": options.exchange_every}
    if options.method == "tsne":
        return tsne_layout(
            vectors, options.perplexity, options.iterations, **common_kwargs
        )
    umap_args = options.n_neighbours, options.min_dist, options.metric
    return umap_layout(vectors, *umap_args, start=options.start, **common_kwargs)


def save_layout(
    folder: MapFolder, options: ReduceOptions = ReduceOptions()
) -> DataFrame:
    """Project the folder's valid vectors, then save and return the layout."""
    vectors, _ = validate_vectors(folder.vectors.read(), folder)
    with temporary_tables(folder.spark):
        return folder.layout.write(project_vectors(vectors, options))


def reduce(folder: MapFolder, options: ReduceOptions = ReduceOptions()) -> DataFrame:
    """Save the layout, the label file and points with default labels; return the points."""
    layout = save_layout(folder, options)
    refresh_label_file(folder, renumber=True)
    labels = default_labels(folder.kept.read())
    return folder.points.write(style_points(layout, folder.node_table.read(), labels))
