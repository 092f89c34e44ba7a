"""Read-only arrays shared by all tasks on a host through a single memory-mapped file."""

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tiescape.runtime import get_shared_folder
from tiescape.sources.folders import resolve_hadoop_path, write_small_file

_ALIGNMENT = 8


@dataclass(frozen=True)
class MappedArrays:
    """The name of a file distributed to every executor, and each array's (dtype, count, offset)."""

    file_name: str
    layout: dict[str, tuple[str, int, int]]

    @classmethod
    def publish(
        cls, spark: SparkSession, arrays: dict[str, np.ndarray]
    ) -> "MappedArrays":
        """Write ``arrays`` to the shared folder and distribute the file to executors. It is kept
        until the application ends so that replacement executors can also fetch it."""
        buffer, layout = bytearray(), {}
        for name, values in arrays.items():
            buffer += bytes(_ALIGNMENT - len(buffer) % _ALIGNMENT)
            layout[name] = values.dtype.str, len(values), len(buffer)
            buffer += values.tobytes()
        file_name = f"tiescape-arrays-{uuid.uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(
            spark, f"{get_shared_folder(spark)}/{file_name}"
        )
        qualified_path = fs.makeQualified(hadoop_path).toString()
        write_small_file(spark, qualified_path, bytes(buffer))
        fs.deleteOnExit(hadoop_path)
        spark.sparkContext.addFile(qualified_path)
        return cls(file_name, layout)

    def open(self) -> dict[str, np.ndarray]:
        buffer = np.memmap(SparkFiles.get(self.file_name), mode="r")
        return {
            name: np.frombuffer(buffer, *spec) for name, spec in self.layout.items()
        }
