"""Storage layout for results shared between the training, reduction and restyling jobs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiescape.sources.csv_files import read_csv, write_csv
from tiescape.sources.folders import exists, move, read_small_file, write_small_file
from tiescape.sources.tables import SCHEMAS

POINTS_SCHEMA = (
    "node bigint, x double, y double, name string, community bigint, colour string, "
    "size double, alpha double, community_label string"
)
LEGEND_SCHEMA = (
    "community_label string, legend_rank int, community bigint, colour string"
)
KEPT_COMMUNITIES_SCHEMA = "community bigint, n_nodes bigint, size_rank int"


def _generate_version_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class AtomicTable(ABC):
    """A table with a fixed path and schema that is overwritten atomically.

    A new version is staged in a sibling folder and committed by renaming it to ``next-<name>``.
    The old version is then archived under ``earlier`` and the new one takes its place. A crash in
    between leaves ``next-<name>``, which readers prefer and the next writer moves into place.
    """

    spark: SparkSession
    path: str
    schema: str

    def exists(self) -> bool:
        return exists(self.spark, self._newest())

    def read(self) -> DataFrame:
        return self._read(self._newest())

    def write(self, table: DataFrame) -> DataFrame:
        """Write ``table``, which may be derived from the current version, and read it back."""
        staging_path = self._beside(f".draft-{_generate_version_name()}-")
        self._write(table.to(StructType.fromDDL(self.schema)), staging_path)
        self._install_successor()
        move(self.spark, staging_path, self._beside("next-"))
        self._install_successor()
        return self.read()

    def _beside(self, prefix: str) -> str:
        parent, _, name = self.path.rpartition("/")
        return f"{parent}/{prefix}{name}"

    def _newest(self) -> str:
        return (
            self._beside("next-")
            if exists(self.spark, self._beside("next-"))
            else self.path
        )

    def _install_successor(self) -> None:
        if (latest_path := self._newest()) != self.path:
            if exists(self.spark, self.path):
                move(
                    self.spark,
                    self.path,
                    self._beside(f"earlier/{_generate_version_name()}-"),
                )
            move(self.spark, latest_path, self.path)

    @abstractmethod
    def _read(self, path: str) -> DataFrame: ...

    @abstractmethod
    def _write(self, table: DataFrame, path: str) -> None: ...


class ParquetTable(AtomicTable):
    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _write(self, table: DataFrame, path: str) -> None:
        table.write.parquet(path)


class CsvTable(AtomicTable):
    """An atomic table stored as CSV so that users and external tools can open it."""

    def _read(self, path: str) -> DataFrame:
        return read_csv(self.spark, path, self.schema)

    def _write(self, table: DataFrame, path: str) -> None:
        write_csv(table, path)


class MapFolder:
    """The tables and file paths of one map. Tables are joined on ``node``, never by row order."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.graph_path = f"{path}/graph"
        self.label_path = f"{path}/community_labels.txt"
        self.kept = ParquetTable(
            spark, f"{path}/kept_communities", KEPT_COMMUNITIES_SCHEMA
        )
        self.node_table = CsvTable(spark, f"{path}/node_table", SCHEMAS["map_nodes"])
        self.vectors = ParquetTable(spark, f"{path}/vectors", SCHEMAS["node_vectors"])
        self.layout = CsvTable(spark, f"{path}/layout", SCHEMAS["map_layout"])
        self.points = ParquetTable(spark, f"{path}/points", POINTS_SCHEMA)
        self.legend = CsvTable(spark, f"{path}/legend", LEGEND_SCHEMA)

    def report_path(self, name: str) -> str:
        return f"{self.path}/reports/{name}"


def resolve_current_map(spark: SparkSession, path: str) -> MapFolder:
    """Return the version that ``CURRENT`` points to, or the map at ``path`` if unversioned."""
    if not exists(spark, f"{path}/CURRENT"):
        return MapFolder(spark, path)
    return MapFolder(
        spark, f"{path}/{read_small_file(spark, f'{path}/CURRENT').decode().strip()}"
    )


@contextmanager
def next_map(spark: SparkSession, path: str) -> Iterator[MapFolder]:
    """Yield an empty map version and atomically make it current if the block succeeds."""
    version = f"versions/{_generate_version_name()}"
    yield MapFolder(spark, f"{path}/{version}")
    write_small_file(spark, f"{path}/CURRENT", f"{version}\n".encode())
