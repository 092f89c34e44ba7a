"""Incremental state for community detection, so an update reads only the edges of moved units.

A *unit* is a node or a group of nodes, and a *module* is a group of units. Both have a ``volume``
(degree sum) and a ``cut`` (number of boundary edges). *Links* count the edges from each unit to
each module. The arcs between units are stored once, and all tables share the same bucketing.

After a sweep, only the arcs of moved units are processed. Each arc transfers weight from one of the
neighbour's links to another and adjusts the cuts of two modules. These changes are appended to the
links as a new delta layer. The affected neighbours form the next sweep's *frontier*.
"""

import logging
from collections.abc import Callable
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tiescape.buckets import BucketedStore, ModuleVolumes, hash_join_bucketed
from tiescape.functions.entropy import module_cost, plogp
from tiescape.operators.graph import edges_to_arcs

log = logging.getLogger(__name__)

# Links are fully recomputed when that is cheaper than reading their deltas.
MAX_LAYERS = 6
MAX_MOVED_SHARE = 0.25

_LINK_COLUMNS = "slot", "unit", "target", "weight"
# Arcs are sorted by destination so that the shuffle data sent along them compresses well.
_ARC_SORT_KEYS = "nbr_slot", "nbr"

# Deltas at the destination of an arc whose source moved from module ``left`` to ``entered``. The
# destination moved from ``home`` to ``module``; if it stayed, the arc also counts for its reverse.
_ENDPOINT_WEIGHT_EXPR = "if(home = module, 2, 1) * weight"
_ARC_DELTAS_EXPR = f"""stack(2,
    left, -weight, if(left = home, {_ENDPOINT_WEIGHT_EXPR}, 0L), left = module,
    entered, weight, if(entered = module, -{_ENDPOINT_WEIGHT_EXPR}, 0L), entered != module
) AS (target, weight, cut, stirs)"""
_UNIT_DELTAS_EXPR = """stack(2,
    home, fence, -volume, -cut,
    module, fence, volume, cut
) AS (module, fence, volume, cut)"""


class GraphLevel(NamedTuple):
    """A graph of units: its ``arcs`` (slot, unit, nbr_slot, nbr, weight) and the units' sizes."""

    arcs: DataFrame
    sizes: ModuleVolumes
    total_cut: int


class Partition(NamedTuple):
    """An assignment of units to modules.

    ``units`` has one row per unit and salt (``lane``), with the current ``module``, the previous
    module (``home``) and the ``gain`` of the move proposed in the last sweep. A unit can only move
    between modules with the same ``fence``.
    """

    level: GraphLevel
    units: DataFrame
    modules: ModuleVolumes
    total_cut: int
    bits: float
    layers: Callable[[], list[DataFrame]]  # Delta layers that sum to the links.
    stirred: DataFrame | None = None  # Units whose links changed, or None if most did.
    settled: bool = (
        False  # Whether the last phase converged rather than hit the sweep limit.
    )

    def gain_over(self, baseline: "Partition") -> float:
        return 1 - self.bits / baseline.bits

    def links(self) -> DataFrame:
        """Return the (slot, unit, target, weight) rows of all layers, not yet aggregated."""
        return reduce(DataFrame.union, self.layers())

    def frontier(self) -> DataFrame:
        """Return the units that may benefit from a move. Salted units are always included."""
        if self.stirred is None:
            return self.units
        pending_or_salted = self.units.filter(
            f"gain IS NOT NULL OR volume > {self.modules.bucket_rows}"
        )
        active_keys = self.stirred.union(pending_or_salted.select("slot", "unit"))
        return hash_join_bucketed(self.units, active_keys, "unit", "left_semi")

    def with_modules(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the units to a ``table`` that has one row per module and salt."""
        salted_units = self.modules.dealt(
            self.units.withColumnRenamed("slot", "own"), "module", "unit"
        )
        return (
            hash_join_bucketed(salted_units, table, "module", how)
            .drop("slot")
            .withColumnRenamed("own", "slot")
        )


def _partition_arcs_by_slot(arcs: DataFrame, sizes: ModuleVolumes) -> DataFrame:
    partitioned = sizes.dealt(arcs, "unit", "nbr").repartition("slot")
    return sizes.dealt(partitioned, "nbr", "unit", "nbr_slot")


class ModuleState:
    """Builds partitions of a graph and updates them as units move.

    ``nodes`` has (slot, module, fence, volume, cut) for each endpoint of the (src, dst) ``edges``.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame, tables: BucketedStore):
        self._tables = tables
        weight, volume, cut = (
            F.sum(name).alias(name) for name in ("weight", "volume", "cut")
        )
        self._link_sums = weight, cut, expr("bool_or(stirs) AS stirs")
        self._module_sums = expr("max(fence) AS fence"), volume, cut
        self._totals = {
            "cut": F.sum("cut"),
            "cost": F.sum(module_cost(col("cut"), col("volume"))) + plogp(F.sum("cut")),
            "heavy": count_if(col("volume") > tables.bucket_rows),
        }
        nodes, totals = tables.measure(
            nodes, terms=F.sum(plogp(col("volume"))), **self._totals
        )
        self.n_arcs = totals["cut"]
        self.node_terms = totals["terms"]
        arcs = edges_to_arcs(edges).selectExpr(
            "src AS unit", "dst AS nbr", "1L AS weight"
        )
        sizes = self._sizes(nodes, totals)
        self.ground = GraphLevel(
            tables.table(_partition_arcs_by_slot(arcs, sizes), *_ARC_SORT_KEYS),
            sizes,
            self.n_arcs,
        )
        self.ground_bits = self._bits(totals)

    def _sizes(self, table: DataFrame, totals: dict) -> ModuleVolumes:
        return ModuleVolumes(
            table, totals["heavy"], self._tables.bucket_rows, self._tables.slots
        )

    def _bits(self, totals: dict) -> float:
        return (totals["cost"] - self.node_terms) / self.n_arcs

    def contracted(self, partition: Partition) -> GraphLevel:
        """Contract each module into one unit of a coarser graph, without rereading the arcs."""
        links = hash_join_bucketed(partition.links(), partition.units, "unit").filter(
            "module != target"
        )
        arcs = (
            links.groupBy("module", "target")
            .sum("weight")
            .toDF("unit", "nbr", "weight")
        )
        arcs = _partition_arcs_by_slot(arcs.filter("weight > 0"), partition.modules)
        return GraphLevel(
            self._tables.save(arcs, *_ARC_SORT_KEYS),
            partition.modules,
            partition.total_cut,
        )

    def alone(self, level: GraphLevel, bits: float) -> Partition:
        """Return the singleton partition, given its codelength. The arcs serve as its links."""
        sizes = level.sizes.table.select("slot", "fence", "volume", "cut", "module")
        units = sizes.selectExpr(
            "*", "module AS unit", "module AS home", "double(NULL) AS gain"
        )
        links = [level.arcs.selectExpr("slot", "unit", "nbr AS target", "weight")]
        units = level.sizes.copied(units, "unit")
        return Partition(
            level, units, level.sizes, level.total_cut, bits, lambda: links
        )

    def surveyed(self, level: GraphLevel, units: DataFrame) -> Partition:
        """Compute a partition from scratch, treating all ``units`` as previously unassigned."""
        return self._booked(level, units.withColumn("home", expr("bigint(NULL)")), None)

    def recorded(self, units: DataFrame) -> tuple[DataFrame, dict]:
        """Persist units after a sweep, and total their ``moved`` cut and estimated ``gain``."""
        return self._tables.measure(
            units,
            moved=expr("sum(if(lane = 0 AND home != module, cut, 0L))"),
            gain=expr("sum(if(lane = 0, zeroifnull(gain), 0D))"),
        )

    def after(self, previous: Partition, units: DataFrame, moved_cut: int) -> Partition:
        """Return the partition after the ``recorded`` units move from ``home`` to ``module``."""
        if (
            moved_cut > MAX_MOVED_SHARE * previous.level.total_cut
            or len(previous.layers()) >= MAX_LAYERS
        ):
            return self.surveyed(previous.level, units)
        return self._booked(previous.level, units, previous)

    def regrouped(
        self, previous: Partition, units: DataFrame, coarse: Partition
    ) -> Partition:
        """Like ``after``, but reuse a coarser level's module sizes and compute the links lazily."""
        units, totals = self.recorded(units)
        layers = cache(lambda: self.after(previous, units, totals["moved"]).layers())
        return coarse._replace(
            level=previous.level, units=units, layers=layers, stirred=None
        )

    def _booked(
        self, level: GraphLevel, units: DataFrame, previous: Partition | None
    ) -> Partition:
        """Apply the units' moves. Link deltas are aggregated in each arc's destination bucket, so
        only the module deltas need a further shuffle."""
        moved_units = units.filter("NOT home <=> module")
        messages = hash_join_bucketed(level.arcs, moved_units, "unit").selectExpr(
            "nbr_slot AS slot",
            "nbr AS unit",
            "weight",
            "home AS left",
            "module AS entered",
        )
        arc_deltas = hash_join_bucketed(messages, units, "unit").selectExpr(
            "slot", "unit", _ARC_DELTAS_EXPR
        )
        grouped = arc_deltas.filter("target IS NOT NULL").groupBy(
            "slot", "unit", "target"
        )
        deltas = self._tables.save(
            grouped.agg(*self._link_sums).filter("weight != 0 OR cut != 0")
        )
        cut_deltas = deltas.filter("cut != 0").selectExpr("target", "NULL", "0L", "cut")
        modules = (
            moved_units.filter("lane = 0")
            .selectExpr(_UNIT_DELTAS_EXPR)
            .union(cut_deltas)
        )
        if previous:
            modules = modules.union(
                previous.modules.table.select("module", "fence", "volume", "cut")
            )
        modules = (
            modules.filter("module IS NOT NULL")
            .groupBy("module")
            .agg(*self._module_sums)
        )
        slot = f"{self._tables.slots.of('module')} AS slot"
        modules = modules.filter("volume > 0").selectExpr(slot, "*")
        modules, totals = self._tables.measure(modules, **self._totals)
        link_deltas = deltas.filter("weight != 0")
        layers = [
            *(previous.layers() if previous else []),
            link_deltas.select(*_LINK_COLUMNS),
        ]
        affected_units = (
            link_deltas.filter("stirs").select("slot", "unit") if previous else None
        )
        sizes = self._sizes(modules, totals)
        bits = self._bits(totals)
        log.debug("%.4f bits in %d modules", bits, totals["rows"])
        return Partition(
            level, units, sizes, totals["cut"], bits, lambda: layers, affected_units
        )
