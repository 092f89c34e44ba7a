"""Infomap community detection: minimise the two-level map equation with joins and aggregations.

The search moves *units* (single nodes or groups of nodes) between *modules*. In each sweep, units
evaluate their neighbouring modules in parallel and the best moves are applied synchronously, as in
Hamann, Strasser, Wagner and Zeitz (2018). A sweep that increases the codelength is rolled back and
retried with fewer units, so the codelength never increases.

A phase is a few sweeps over one kind of unit. The first sweep evaluates all units, and later ones
only those near a move (see ``ledger``). Alternating node moves and module merges is enough for
well-separated communities. Weakly separated ones need two more expensive phases: merging many
modules at once, and moving submodules. Even a converged search tries submodule moves once, and
continues if they reduce the codelength. A phase whose units are groups runs on a contracted graph
with one node per group.
"""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from tiescape.buckets import ROWS_PER_BUCKET, BucketedStore, hash_join_bucketed
from tiescape.functions.draws import scramble
from tiescape.functions.entropy import module_cost
from tiescape.operators.components import connected_components
from tiescape.operators.graph import Graph, compute_degrees
from tiescape.operators.ledger import ModuleState, Partition
from tiescape.operators.moves import MoveSelector, codelength_change, modularity_change
from tiescape.runtime import Scratch, materialize

# Convergence tolerances: gains below these fractions of the codelength don't justify another sweep.
TOLERANCE = 0.002
SMOOTHED_TOLERANCE = 0.0005
INITIAL_PHASES = 4
NODE_SWEEPS = 2
GROUP_SWEEPS = 3
AGGREGATION_SWEEPS = 6


class InfomapSearch:
    """Runs the phases of an Infomap search over materialized (src, dst) ``edges``.

    Any extra columns of ``nodes`` remain available in the base level's ``sizes`` table.
    """

    def __init__(
        self, nodes: DataFrame, edges: DataFrame, tables: BucketedStore, seed: int
    ):
        slot_expr = f"{tables.slots.of('node')} AS slot"
        size_exprs = slot_expr, "0L AS fence", "degree AS volume", "degree AS cut"
        node_sizes = (
            compute_degrees(edges)
            .join(nodes, "node", "left")
            .selectExpr("*", *size_exprs)
        )
        node_sizes = tables.adopted(node_sizes.withColumnRenamed("node", "module"))
        self.ledger = ModuleState(node_sizes, tables.adopted(edges), tables)
        self._seeds = (f"{seed}/{sweep}" for sweep in itertools.count())
        self._rule = MoveSelector(codelength_change)
        self._tolerance = TOLERANCE

    def bits_of_one_module(self) -> float:
        return (
            math.log2(self.ledger.n_arcs) - self.ledger.node_terms / self.ledger.n_arcs
        )

    def singletons(self) -> Partition:
        return self.ledger.alone(self.ledger.ground, self.ledger.ground_bits)

    def by_column(self, name: str) -> Partition:
        """Build a partition from a node column; nodes with a null value become singletons."""
        sizes = self.ledger.ground.sizes
        module_expr = (
            f"if({name} IS NULL, xxhash64('alone', module), xxhash64({name})) AS module"
        )
        units = sizes.table.selectExpr(
            "slot",
            "module AS unit",
            "fence",
            "volume",
            "cut",
            module_expr,
            "double(NULL) AS gain",
        )
        return self.ledger.surveyed(self.ledger.ground, sizes.copied(units, "unit"))

    def _offer(
        self, selector: MoveSelector, partition: Partition, fraction: float = 1.0
    ):
        """Run one sweep; return the updated units, moved volume and expected gain in bits."""
        units, metrics = self.ledger.recorded(
            selector.sweep(partition, next(self._seeds), fraction)
        )
        return units, metrics["moved"], metrics["gain"] / self.ledger.n_arcs

    def _phase(self, partition: Partition, sweeps: int) -> Partition:
        partition = partition._replace(stirred=None)
        fraction = 1.0
        while sweeps:
            units, moved_volume, expected_gain = self._offer(
                self._rule, partition, fraction
            )
            if expected_gain >= self._tolerance / 2 * partition.bits:
                candidate = self.ledger.after(partition, units, moved_volume)
                actual_gain = partition.bits - candidate.bits
                if actual_gain > 0:
                    partition, sweeps = candidate, sweeps - 1
                if actual_gain < expected_gain / 8:  # Concurrent moves conflicted.
                    fraction /= 2
            if expected_gain < self._tolerance * partition.bits:
                return partition._replace(settled=True)
        return partition

    def _follow(
        self, initial: Partition, groups: Partition, coarse: Partition, origin_col: str
    ):
        """Project ``coarse``, a partition of ``groups``, back onto the nodes if it is better.

        The ``origin_col`` column of ``groups.units`` holds each node's module in ``initial``.
        """
        if coarse.bits >= initial.bits * (1 - 1e-12):
            return initial._replace(settled=coarse.settled)
        target_modules = coarse.units.selectExpr(
            "slot", "unit AS module", "module AS goal"
        )
        move_cols = {
            "home": col(origin_col),
            "module": col("goal"),
            "fence": lit(0).cast("bigint"),
        }
        units = groups.with_modules(target_modules).withColumns(move_cols).drop("goal")
        return self.ledger.regrouped(initial, units, coarse)

    def move_nodes(self, partition: Partition) -> Partition:
        return self._phase(partition, NODE_SWEEPS)

    def move_modules(self, partition: Partition) -> Partition:
        singletons = self.ledger.alone(
            self.ledger.contracted(partition), partition.bits
        )
        return self._follow(
            partition, partition, self._phase(singletons, GROUP_SWEEPS), "module"
        )

    def move_parts(self, partition: Partition) -> Partition:
        """Split each module into small submodules, then move those between modules."""
        state = self.ledger
        nodes = partition.units.filter("lane = 0")
        constrained_sizes = nodes.selectExpr(
            "slot", "unit AS module", "module AS fence", "volume", "cut"
        )
        constrained_level = state.ground._replace(
            sizes=state.ground.sizes._replace(table=constrained_sizes)
        )
        return self._set_free(
            partition,
            self.move_nodes(state.alone(constrained_level, state.ground_bits)),
        )

    def _set_free(self, partition: Partition, submodules: Partition) -> Partition:
        """Run a phase that moves ``submodules``, starting from their modules in ``partition``."""
        state = self.ledger
        level = self.ledger.contracted(submodules)
        unconstrained_cols = {"module": col("fence"), "fence": lit(0).cast("bigint")}
        coarse = state.surveyed(
            level,
            state.alone(level, submodules.bits).units.withColumns(unconstrained_cols),
        )
        return self._follow(
            partition, submodules, self._phase(coarse, GROUP_SWEEPS), "fence"
        )

    def gather_modules(self, partition: Partition) -> Partition:
        """Group modules by modularity and merge the groups that reduce the codelength. A large,
        sparse community can reduce it even when no pairwise merge of its fragments does.
        """
        state = self.ledger
        selector = MoveSelector(modularity_change(self.ledger.n_arcs))
        groups = state.alone(state.contracted(partition), partition.bits)
        for _ in range(AGGREGATION_SWEEPS):
            units, moved_volume, expected_gain = self._offer(selector, groups)
            if expected_gain < self._tolerance:
                break
            groups = state.after(groups, units, moved_volume)

        marginal_cut_cost = math.log2(
            math.e * (partition.total_cut + groups.total_cut + 1) / 2
        )
        cost = module_cost(col("cut"), col("volume")) + marginal_cut_cost * col("cut")
        unmerged_costs = (
            groups.units.filter("lane = 0")
            .groupBy("module")
            .agg(F.sum(cost).alias("apart"))
        )
        improving_groups = groups.modules.table.join(unmerged_costs, "module").filter(
            cost < col("apart")
        )
        new_module_id = scramble(next(self._seeds), "module").alias("adopted")
        accepted_merges = groups.modules.copied(improving_groups, "module").select(
            "slot", "module", new_module_id
        )
        units = groups.with_modules(accepted_merges, "left")
        units = units.withColumn("module", coalesce("adopted", "unit")).drop("adopted")
        coarse = state.surveyed(groups.level, state.recorded(units)[0])
        return self._follow(partition, partition, coarse, "module")

    def improve(self, initial: Partition) -> Partition:
        partition = initial
        phases = itertools.cycle([self.move_modules, self.move_nodes])
        for phase in itertools.islice(phases, INITIAL_PHASES):
            previous, partition = partition, phase(partition)
            if (
                previous.settled
                and partition.settled
                and partition.gain_over(previous) < TOLERANCE
            ):
                return self._probe(partition, initial)
        return self._sharpen(partition)

    def _probe(self, converged: Partition, initial: Partition) -> Partition:
        """Try submodule moves once, and keep refining if they help. Intersecting the modules of
        ``initial`` and ``converged`` gives the submodules without running extra sweeps.
        """
        initial_modules = initial.units.selectExpr("slot", "unit", "module AS earlier")
        submodule_cols = {
            "fence": col("module"),
            "module": xxhash64("earlier", "module"),
        }
        units = (
            hash_join_bucketed(converged.units, initial_modules, "unit")
            .withColumns(submodule_cols)
            .drop("earlier")
        )
        candidate = self._set_free(
            converged, self.ledger.surveyed(converged.level, units)
        )
        return (
            candidate
            if candidate.gain_over(converged) < TOLERANCE / 2
            else self._sharpen(candidate)
        )

    def _sharpen(self, partition: Partition) -> Partition:
        """Refine until two consecutive iterations stall, since submodules are chosen at random."""
        self._tolerance = SMOOTHED_TOLERANCE
        partition = self.move_nodes(self.gather_modules(partition))
        n_stalled = 0
        while n_stalled < 2:
            previous = partition
            partition = self.move_nodes(self.move_modules(self.move_parts(partition)))
            n_stalled = (
                n_stalled + 1 if partition.gain_over(previous) < TOLERANCE / 2 else 0
            )
        return partition


def partition_to_communities(partition: Partition) -> DataFrame:
    """Return (node, community), where the community id is its smallest node id."""
    community_ids = (
        partition.units.filter("lane = 0")
        .groupBy("module")
        .agg(
            expr(partition.modules.slots.of("module")).alias("slot"),
            F.min("unit").alias("community"),
            F.sum("volume").alias("volume"),
        )
    )
    assigned = partition.with_modules(
        partition.modules.copied(community_ids, "module").drop("lane", "volume")
    )
    return assigned.filter("lane = 0").selectExpr("unit AS node", "community")


def _find_best_communities(
    search: InfomapSearch, edges: DataFrame, has_communities: bool
) -> DataFrame:
    best = search.improve(search.move_nodes(search.singletons()))
    if has_communities and (existing := search.by_column("community")).bits < best.bits:
        best = search.improve(existing)
    if search.bits_of_one_module() < best.bits:
        return connected_components(edges).selectExpr("node", "component AS community")
    return partition_to_communities(best)


def infomap(
    graph: Graph, seed: int = 0, arcs_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Return (node, community) for a graph with integer node ids, ignoring edge weights.

    A community's id is its smallest node id, and isolated nodes become singletons. If the nodes
    already have a ``community``, the result is never worse than that assignment.
    ``arcs_per_bucket`` controls task size and does not affect the result.
    """
    spark = graph.nodes.sparkSession
    has_communities = "community" in graph.nodes.columns
    nodes = graph.nodes.select("node")
    with Scratch(spark) as scratch:
        edges, metrics = scratch.measure(graph.edges.select("src", "dst"))
        if not metrics["rows"]:
            return nodes.withColumn("community", col("node"))
        with BucketedStore(spark, 2 * metrics["rows"], arcs_per_bucket) as tables:
            input_nodes = (
                graph.nodes.select("node", "community") if has_communities else nodes
            )
            membership = _find_best_communities(
                InfomapSearch(input_nodes, edges, tables, seed), edges, has_communities
            )
            community = coalesce("community", "node")
            return materialize(
                nodes.join(membership, "node", "left").withColumn(
                    "community", community
                )
            )
