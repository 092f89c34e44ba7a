"""One local-moving sweep of community detection: choose a target module for each frontier unit.

Links stay in their buckets (``slot``), and each bucket fetches the sizes of the modules that its
frontier units link to. Links are joined and aggregated, never collected per unit. Only the links of
salted units are reshuffled, so that all of a unit's links to one module share a salt (``lane``).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, greatest, least, lit, min_by, when

from tiescape.buckets import hash_join_bucketed
from tiescape.functions.barrier import evaluate_once
from tiescape.functions.draws import bucket, uniform
from tiescape.functions.entropy import module_cost, plogp
from tiescape.operators.ledger import Partition

# Cost delta when a singleton unit joins a module, given (link weight, module cut, module volume).
Objective = Callable[[Column, Column, Column], Column]

MOVES_PER_LANE = 100_000
_UNIT_COLUMNS = "unit", "home", "unit_volume", "unit_cut"


def codelength_change(weight: Column, cut: Column, volume: Column) -> Column:
    unit_cut = col("unit_cut")
    unit_volume = col("unit_volume")
    total_cut = col("total_cut")
    merged_cost = module_cost(cut + unit_cut - 2.0 * weight, volume + unit_volume)
    separate_cost = module_cost(cut, volume) + module_cost(unit_cut, unit_volume)
    return (
        merged_cost
        - separate_cost
        + (plogp(total_cut - 2.0 * weight) - plogp(total_cut))
    )


def modularity_change(n_arcs: int) -> Objective:
    """Return the modularity objective: edges expected by chance minus edges observed.

    It favours larger modules than codelength does.
    """
    return lambda weight, _cut, volume: col("unit_volume") / n_arcs * volume - weight


def _sizes_as_doubles(prefix: str) -> tuple[str, str]:
    """Cast sizes to double to avoid an overflow check at each step of the long cost expressions."""
    return f"double(volume) AS {prefix}_volume", f"double(cut) AS {prefix}_cut"


def _get_candidate_moves(partition: Partition) -> DataFrame:
    """Return the frontier's links with unit and target sizes.

    Every unit has a link to its current module, even if its weight is zero.
    """
    current_module_links = partition.units.selectExpr("slot", "unit", "module", "0L")
    links = hash_join_bucketed(
        partition.links().union(current_module_links), partition.frontier(), "unit"
    ).selectExpr(
        "slot",
        "unit",
        "module AS home",
        *_sizes_as_doubles("unit"),
        "fence",
        "target",
        "weight",
    )
    if (sizes := partition.level.sizes).n_heavy:
        is_skewed = col("unit_volume") > sizes.bucket_rows
        salted_links = sizes.dealt(links.filter(is_skewed), "unit", "target").select(
            *links.columns
        )
        links = (
            links.filter(~is_skewed)
            .union(salted_links.repartition("slot"))
            .repartition("slot")
        )
    targets = partition.modules.fetched(links, "target").selectExpr(
        "slot",
        "module AS target",
        "fence AS target_fence",
        *_sizes_as_doubles("target"),
    )
    links = links.groupBy("slot", "target", "fence", *_UNIT_COLUMNS)
    links = links.agg(expr("double(sum(weight)) AS weight")).filter(
        "weight > 0 OR target = home"
    )
    return hash_join_bucketed(links, targets, "target")


class MoveSelector:
    """Selects moves for one objective. Its column expressions are large, so they are built once."""

    def __init__(self, objective: Objective):
        weight = col("weight")
        internal_weight = col("at_home")
        is_current = col("target") == col("home")
        move_cost = objective(weight, col("target_cut"), col("target_volume"))
        # Tie-breaking is symmetric in the two modules, which helps equivalent units pair up.
        jitter = 1e-7 * uniform("tie", "seed", col("home").bitwiseXOR(col("target")))
        is_allowed = ~is_current & (col("fence") == col("target_fence"))
        self._joining = evaluate_once(when(is_allowed, move_cost + jitter)).alias(
            "joining"
        )
        internal_weight_sum = F.sum(when(is_current, weight))
        self._choice = [
            F.min("joining").alias("joining"),
            *[min_by(name, "joining").alias(name) for name in ("target", "target_cut")],
            F.max(when(is_current, col("target_cut"))).alias("home_cut"),
            F.max(when(is_current, col("target_volume"))).alias("home_volume"),
            internal_weight_sum.alias("at_home"),
            # From here on, treat the unit as removed from its module, so its edges to it are cut.
            (F.max("total_cut") + 2.0 * internal_weight_sum).alias("total_cut"),
        ]
        # Staying is then equivalent to joining the remainder of its module.
        remainder_cut = col("home_cut") - col("unit_cut") + 2.0 * internal_weight
        stay_cost = objective(
            internal_weight, remainder_cut, col("home_volume") - col("unit_volume")
        )
        self._gain = evaluate_once(stay_cost - least("joining", lit(0.0))).alias("gain")
        self._agreed = resolve_move_conflicts()

    def sweep(
        self, partition: Partition, seed: str, fraction: float = 1.0
    ) -> DataFrame:
        """Move a random ``fraction`` of the frontier units to their best existing or new module.

        Returns all units, with the estimated ``gain`` of each proposed move.
        """
        # Plain literals would be inlined by codegen, forcing a recompile on every sweep.
        total_cut = f"explode(array({partition.total_cut}D)) AS total_cut"
        candidates = _get_candidate_moves(partition).selectExpr(
            "*", total_cut, f"'{seed}' AS seed"
        )
        group_keys = (
            _UNIT_COLUMNS if partition.level.sizes.n_heavy else ("slot", *_UNIT_COLUMNS)
        )
        best_moves = (
            candidates.select("*", self._joining)
            .groupBy(*group_keys)
            .agg(*self._choice)
        )
        best_moves = best_moves.select("*", self._gain).filter("gain > 1e-6")
        proposals = (
            best_moves
            if fraction == 1
            else best_moves.filter(uniform(seed, "unit") < fraction)
        ).selectExpr(
            "unit",
            "bigint(unit_volume) AS volume",
            "home",
            f"if(joining < 0D, target, xxhash64('{seed}', unit)) AS target",
            "gain",
            "least(home_cut, target_cut) AS border",
        )
        slot = expr(partition.modules.slots.of("unit")).alias("slot")
        moves = proposals.select(
            slot, "unit", "volume", "gain", self._agreed.alias("goal")
        )
        moves = partition.level.sizes.copied(moves, "unit").drop("lane", "volume")
        return hash_join_bucketed(
            partition.units.drop("gain"), moves, "unit", "left"
        ).selectExpr(
            *("slot", "lane", "unit", "fence", "volume", "cut", "gain"),
            "module AS home",
            "coalesce(goal, module) AS module",
        )


def resolve_move_conflicts() -> Column:
    """Return the final module of a unit that proposes to move from ``home`` to ``target``.

    Moves in opposite directions between two modules would cancel out, so only the direction with
    the higher total ``gain`` is applied. Each move needs an edge between the modules, so ``border``
    bounds their number. Pairs with a large ``border`` are salted to keep window partitions bounded.
    """
    source = col("home")
    target = col("target")
    gain = col("gain")
    salt = bucket(floor(col("border") / MOVES_PER_LANE) + 1, "unit")
    pair_window = Window.partitionBy(
        least(source, target), greatest(source, target), salt
    )
    prefer_higher_id = (
        F.sum(when(source < target, gain).otherwise(-gain)).over(pair_window) > 0.0
    )
    return when(prefer_higher_id == (source < target), target).otherwise(source)
