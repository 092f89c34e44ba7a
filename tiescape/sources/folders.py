"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, substring_index, xxhash64

# Py4J sends bytes to the JVM as text, which uses several times their size in memory.
_CHUNK_SIZE_BYTES = 1 << 18


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_small_file(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def copy_file(spark: SparkSession, path: str, target_path: str) -> None:
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        *resolve_hadoop_path(spark, path),
        *resolve_hadoop_path(spark, target_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def move(spark: SparkSession, path: str, goal: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, goal)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {path} to {goal}.")


def _replace(spark: SparkSession, fs, temp_path, target_path) -> None:
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    if fs.getUri().getScheme() == "file":
        # A checksum sidecar would make the file unreadable after a manual edit.
        fs.delete(fs.getChecksumFile(temp_path), False)
    rename_options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
    hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target_path, rename_options
    )


def _temp_sibling_path(spark: SparkSession, hadoop_path):
    return spark._jvm.org.apache.hadoop.fs.Path(
        hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file atomically via a temporary path, so readers never see partial content."""
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = _temp_sibling_path(spark, target_path)
    stream = fs.create(temp_path)
    try:
        for offset in range(0, len(content), _CHUNK_SIZE_BYTES):
            stream.write(content[offset : offset + _CHUNK_SIZE_BYTES])
    finally:
        stream.close()
    _replace(spark, fs, temp_path, target_path)


def write_single_text_file(lines: DataFrame, path: str) -> None:
    """Atomically write ``lines`` to a single text file from one executor, preserving row order."""
    spark = lines.sparkSession
    fs, target_path = resolve_hadoop_path(spark, path)
    temp_path = _temp_sibling_path(spark, target_path)
    try:
        lines.coalesce(1).write.option("maxRecordsPerFile", 0).text(
            temp_path.toString(), "none"
        )
        (part_file,) = (
            name
            for name in list_folder(spark, temp_path.toString())
            if name.startswith("part-")
        )
        _replace(spark, fs, temp_path.suffix(f"/{part_file}"), target_path)
    finally:
        fs.delete(temp_path, True)


def compute_fingerprint(spark: SparkSession, *paths: str) -> int | None:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten."""
    try:
        files = spark.read.format("binaryFile").load(list(paths))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    metadata_hash = xxhash64(
        substring_index("path", "/", -1), "length", "modificationTime"
    )
    return files.select(bit_xor(metadata_hash)).first()[0]
