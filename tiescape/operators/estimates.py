"""Cheap estimates from mergeable sketches, to size a run and pick thresholds beforehand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tiescape.operators.graph import (
    edges_to_arcs,
    degree_profile,
    counts_to_edges,
    is_self_loop,
    ordered_endpoints,
    materialize_pair_counts,
)
from tiescape.operators.ordering import running_totals
from tiescape.operators.pairs import split_lines

# Log2 of the HyperLogLog bucket counts; the standard errors are about 0.8% and 1.6%.
GROWTH_SKETCH_BITS = 14
DEGREE_SKETCH_BITS = 12
QUANTILE_ACCURACY = 10_000


def estimate_graph_growth(lines: DataFrame) -> DataFrame:
    """Return cumulative line counts and approximate node and edge counts per file, in read order.

    Only two sketches per file are shuffled, never the names or pairs themselves.
    """

    def build_sketch(column):
        return hll_sketch_agg(column, GROWTH_SKETCH_BITS)

    file_stats = (
        split_lines(lines)
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("first_line"),
            count("*").alias("n_lines"),
            hll_union(build_sketch("src"), build_sketch("dst")).alias("nodes"),
            build_sketch(when(~is_self_loop(), xxhash64(*ordered_endpoints()))).alias(
                "edges"
            ),
        )
    )
    cumulative = running_totals(
        file_stats, ["first_line"], ["n_lines"], sketches=["nodes", "edges"]
    )
    estimates = [
        hll_sketch_estimate(name).alias(f"approx_{name}") for name in ("nodes", "edges")
    ]
    return cumulative.select("file_name", "n_lines", *estimates)


def estimate_degrees(pairs: DataFrame) -> DataFrame:
    """Return each name's exact pair count and approximate degree, without building the edges."""
    arcs = edges_to_arcs(pairs.filter(~is_self_loop()).select("src", "dst"))
    approx_neighbours = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("dst"), DEGREE_SKETCH_BITS)
    )
    return arcs.groupBy(col("src").alias("name")).agg(
        count("*").alias("n_interactions"),
        least(approx_neighbours, count("*")).alias("approx_degree"),
    )


def weight_and_degree_quantiles(
    pairs: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return (measure, pct, n_values, approx_value) for weights and degrees before denoising."""
    counts = materialize_pair_counts(pairs)
    weights = counts_to_edges(counts).selectExpr(
        "'weight' AS measure", "weight AS value"
    )
    degrees = degree_profile(counts).selectExpr(
        "'degree' AS measure", "raw_degree AS value"
    )
    quantiles = percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    summary = (
        weights.unionByName(degrees)
        .groupBy("measure")
        .agg(count("*").alias("n_values"), quantiles.alias("approx_value"))
    )
    exploded_quantiles = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "approx_value")
    )
    return summary.select("measure", "n_values", exploded_quantiles).select(
        "measure", "pct", "n_values", "approx_value"
    )
