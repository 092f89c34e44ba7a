"""Data quality checks for input and saved files, to run before expensive processing."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    when,
)

from tiescape.functions.plane import has_position
from tiescape.functions.vectors import is_valid_vector
from tiescape.operators.communities import community_sizes
from tiescape.operators.graph import (
    DEFAULT_MIN_WEIGHT,
    explode_endpoints,
    is_self_loop,
    ordered_endpoints,
    join_endpoints,
)
from tiescape.operators.pairs import has_both_endpoints, split_lines
from tiescape.runtime import materialize

EDGE_PROBLEMS = ("loop", "unknown_node", "weak", "both_directions")
NODE_PROBLEMS = ("no_community", "isolated")


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count the lines, skipped lines, self-pairs, new names and new pairs per ``file_name``.

    A name or pair counts as new in the file where it first appears, ordered by ``line_id``.
    """
    # Scan the text only once; each file's skipped lines are grouped under the pair (null, null).
    pair_counts = materialize(
        split_lines(lines)
        .groupBy("file_name", *ordered_endpoints())
        .agg(count("*").alias("n"), F.min("line_id").alias("line_id"))
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def get_first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.min("line_id").alias("line_id"),
            min_by("file_name", "line_id").alias("file_name"),
        )

    report = pair_counts.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        count_lines_where(~has_both_endpoints()).alias("n_skipped"),
        count_lines_where(is_self_loop()).alias("n_self_pairs"),
    )
    pairs = materialize(
        get_first_occurrences(pair_counts.filter(has_both_endpoints()), "src", "dst")
    )
    names = get_first_occurrences(
        pairs.select(explode_endpoints(), "file_name", "line_id"), "node"
    )
    for count_col, first_seen in {
        "n_new_names": names,
        "n_new_pairs": pairs.filter(~is_self_loop()),
    }.items():
        new_counts = first_seen.groupBy("file_name").agg(count("*").alias(count_col))
        report = report.join(new_counts, "file_name", "left")
    return report.fillna(0)


def _explode_problems(
    df: DataFrame, names: tuple[str, ...], *conditions: Column
) -> DataFrame:
    problems = array(
        *[
            when(condition, name)
            for name, condition in zip(names, conditions, strict=True)
        ]
    )
    return df.withColumn("problem", explode(array_compact(problems)))


def find_graph_violations(
    nodes: DataFrame, edges: DataFrame, min_weight: int = DEFAULT_MIN_WEIGHT
) -> DataFrame:
    """Return the nodes and edges of a saved graph that fail validation, one row per ``problem``."""
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst", "true AS reversed")
    flagged_edges = join_endpoints(
        edges, nodes.withColumn("known", lit(True)), "known", how="left"
    )
    flagged_edges = materialize(
        flagged_edges.join(reversed_edges, ["src", "dst"], "left")
    )
    endpoints_known = isnotnull("src_known") & isnotnull("dst_known")
    invalid_edges = _explode_problems(
        flagged_edges,
        EDGE_PROBLEMS,
        is_self_loop(),
        ~endpoints_known,
        col("weight") < min_weight,
        col("reversed") & ~is_self_loop(),
    )
    linked_nodes = flagged_edges.filter(endpoints_known & ~is_self_loop()).select(
        explode_endpoints(), lit(True).alias("linked")
    )
    invalid_nodes = _explode_problems(
        nodes.join(linked_nodes.distinct(), "node", "left"),
        NODE_PROBLEMS,
        isnull("community"),
        isnull("linked"),
    )
    return invalid_edges.select("problem", *edges.columns).unionByName(
        invalid_nodes.drop("linked"), allowMissingColumns=True
    )


def count_problems(violations: DataFrame) -> DataFrame:
    """Return (problem, n_rows) for every problem type, including those with a count of zero."""
    names = EDGE_PROBLEMS + NODE_PROBLEMS
    counts = violations.agg(
        *[count_if(col("problem") == name).alias(name) for name in names]
    )
    return counts.unpivot([], list(names), "problem", "n_rows")


def audit_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Report whether each community in either table is stale, unlabelled, conflicting or ok."""
    label_counts = (
        labels.filter(isnotnull("community"))
        .groupBy("community")
        .agg(count_distinct("community_label").alias("n_labels"))
    )
    status = (
        when(col("n_nodes") == 0, "stale")
        .when(col("n_labels") == 0, "unlabelled")
        .when(col("n_labels") > 1, "conflict")
        .otherwise("ok")
    )
    counts = community_sizes(nodes).join(label_counts, "community", "full").fillna(0)
    return counts.withColumn("status", status)


def find_incomplete_nodes(
    nodes: DataFrame, vectors: DataFrame, layout: DataFrame, dimensions: int
) -> DataFrame:
    """Return the nodes that are missing a node table row, a valid vector or a position."""
    checks = {
        "in_node_table": (nodes, lit(True)),
        "has_vector": (vectors, is_valid_vector("vector", dimensions)),
        "has_position": (layout, has_position()),
    }
    results = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            df.select("node", condition.alias(name))
            for name, (df, condition) in checks.items()
        ],
    )
    flags = (
        results.fillna(False).groupBy("node").agg(*[F.max(n).alias(n) for n in checks])
    )
    return flags.filter(~least(*checks))
