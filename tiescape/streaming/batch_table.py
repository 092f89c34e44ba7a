"""A Parquet streaming sink that applies each micro-batch exactly once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from tiescape.runtime import create_empty_df
from tiescape.sources.folders import list_folder, exists, resolve_hadoop_path

BATCHES_PER_SNAPSHOT = 16


class BatchTable:
    """A merge-on-read table that stores each batch's changed rows in a folder named by batch ID.

    Writes are idempotent: a replayed batch overwrites its own folder and reads only earlier ones.
    Reads merge the folders by ``keys``, keeping the latest row or, with ``additive``, summing the
    values. Without keys, the table is append-only. Keyed tables are periodically compacted into a
    full snapshot, after which older folders are no longer read. With ``tidy``, the next batch
    deletes those superseded folders, but only the ones written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        additive: bool = False,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
        tidy: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys, self._additive = keys, additive
        self._batches_per_snapshot = batches_per_snapshot
        self._tidy, self._written = tidy, set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read and merge all committed batches, or only those with an ID less than ``before``."""
        if not self._keys:
            return self.unmerged(before)
        return self._combined([self._load(name) for name in self._live_folders(before)])

    def unmerged(self, before: int | None) -> DataFrame:
        """Return unmerged rows, including superseded ones, for filtering without a shuffle."""
        live_folders = self._live_folders(before)
        return (
            self._load(*live_folders)
            if live_folders
            else create_empty_df(self._spark, self._schema)
        )

    def write(self, changes: DataFrame, batch_id: int) -> None:
        live_folders = self._live_folders(batch_id) if self._keys else []
        kind = "changes"
        if self._tidy and live_folders:
            self._remove_own(before=live_folders[0])
        if len(live_folders) >= self._batches_per_snapshot:
            changes = self._combined([*map(self._load, live_folders), changes])
            kind = "snapshot"
        folder_name = f"{batch_id:012d}-{kind}"
        changes.write.parquet(f"{self._path}/{folder_name}", mode="overwrite")
        self._written.add(folder_name)

    def _remove_own(self, before: str) -> None:
        for name in [name for name in self._written if name < before]:
            fs, hadoop_path = resolve_hadoop_path(self._spark, f"{self._path}/{name}")
            fs.delete(hadoop_path, True)
            self._written.remove(name)

    def _load(self, *folder_names: str) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(*[f"{self._path}/{name}" for name in folder_names])

    def _live_folders(self, before: int | None) -> list[str]:
        live_folders = []
        for name in reversed(list_folder(self._spark, self._path)):
            batch_id, kind = name.split("-")
            is_before_cutoff = before is None or int(batch_id) < before
            if is_before_cutoff and exists(
                self._spark, f"{self._path}/{name}/_SUCCESS"
            ):
                live_folders.append(name)
                if kind == "snapshot":
                    break
        return live_folders[::-1]

    def _combined(self, batch_dfs: list[DataFrame]) -> DataFrame:
        if not batch_dfs:
            return create_empty_df(self._spark, self._schema)
        if len(batch_dfs) == 1:
            return batch_dfs[0]
        dfs_with_age = [
            df.withColumn("_age", lit(age))
            for age, df in enumerate(reversed(batch_dfs))
        ]
        agg_exprs = [
            (F.sum(name) if self._additive else min_by(name, "_age")).alias(name)
            for name in batch_dfs[0].columns
            if name not in self._keys
        ]
        return (
            reduce(DataFrame.unionByName, dfs_with_age)
            .groupBy(*self._keys)
            .agg(*agg_exprs)
        )
