"""Path operations on any file system that Spark can read."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_size_marker(spark: SparkSession, folder: str) -> None:
    """Record a completed folder's size in a marker file, so missing files can be detected later."""
    file_system, marker_path = _get_fs_and_path(
        spark, f"{folder}/_bytes_{size(spark, folder)}"
    )
    file_system.createNewFile(marker_path)


def matches_size_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists and its current size matches its size marker."""
    return exists(spark, folder) and exists(
        spark, f"{folder}/_bytes_{size(spark, folder)}"
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


class ManagedFolders:
    """Tracks the Parquet folders written by a run and allows only those to be deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._written: set[str] = set()

    def write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` with a ``_SUCCESS`` marker, regardless of the cluster's default."""
        df.write.option(SUCCESS_MARKER_CONF, "true").parquet(
            folder, "overwrite", list(partition_by)
        )
        self._written.add(folder)

    def discard(self, folder: str) -> bool:
        """Delete ``folder`` if this instance wrote it, and return whether it was deleted."""
        if folder not in self._written:
            return False
        self._written.remove(folder)
        file_system, hadoop_path = _get_fs_and_path(self._spark, folder)
        return file_system.delete(hadoop_path, True)
