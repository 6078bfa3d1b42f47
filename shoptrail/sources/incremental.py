"""Parquet tables that are updated incrementally in numbered batches."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, regexp_extract, struct, xxhash64

from shoptrail.sources import files

BATCH_COLUMN = "_batch"

Transform = Callable[[DataFrame], DataFrame]

_COMPLETE_FOLDER_PATTERN = re.compile(r"batches_(-?\d+)_to_(-?\d+)/_SUCCESS\Z")
_CLUSTER_COLUMN = "cluster"
_LAST_BATCH_PATTERN = rf"_to_(-?\d+)/(?:{_CLUSTER_COLUMN}=[^/]*/)?[^/]*\z"


def keep_latest_by_key(*keys: str) -> Transform:
    """Return a merge function that keeps each key's row from the latest batch (upsert)."""

    def merge(df: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in df.columns if name not in (*keys, BATCH_COLUMN)]
        )
        return (
            df.groupBy(*keys)
            .agg(max_by(values, BATCH_COLUMN).alias("row"))
            .select(*keys, "row.*")
        )

    return merge


def sum_by_key(*keys: str) -> Transform:
    """Return a merge function that sums each key's counts across batches."""

    def merge(df: DataFrame) -> DataFrame:
        count_cols = [name for name in df.columns if name not in (*keys, BATCH_COLUMN)]
        return df.groupBy(*keys).sum(*count_cols).toDF(*keys, *count_cols)

    return merge


class _Folder(NamedTuple):
    """A folder that holds the merged rows of batches ``first`` through ``last``."""

    first: int
    last: int

    def supersedes(self, other: "_Folder") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class IncrementalTable:
    """A merge-on-read table that combines its batches with ``merge_fn``, which must be associative.

    Each batch writes only its own rows, to a folder that is committed by Spark's ``_SUCCESS``
    marker. Applying a batch is therefore atomic and idempotent. When the folder count exceeds
    ``most_folders``, the newer folders are compacted into one. Folders are partitioned by the date
    or integer column ``cluster_by`` to allow partition pruning. Concurrent writers are not
    supported.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        merge_fn: Transform | None = None,
        cluster_by: str | None = None,
        most_folders: int = 16,
    ):
        self.path = path
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._merge = merge_fn or (lambda df: df)
        self._cluster_by = cluster_by
        self._most_folders = most_folders
        self._own = files.ManagedFolders(self._spark)

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, or ``None`` for a new table."""
        return max((folder.last for folder in self._complete()), default=None)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return max((folder.last + 1 for folder in self._complete()), default=0)

    def read(
        self,
        *,
        before: int | None = None,
        within: DataFrame | None = None,
        only: Transform | None = None,
    ) -> DataFrame:
        """Read the current table, or its snapshot prior to the in-progress batch ``before``.

        ``within`` prunes partitions to the ``cluster_by`` values present in that DataFrame.
        ``only`` filters the stored rows by key before the merge, to avoid shuffling the other keys.
        """
        paths = folders = list(map(self._location, self._current(before)))
        if within is not None and folders:
            partition_values = (
                within.select(col(self._cluster_by).cast("string")).distinct().collect()
            )
            pattern = f"{_CLUSTER_COLUMN}={{{','.join(value for (value,) in partition_values)}}}"
            paths = [
                path
                for folder in folders
                for path in files.glob_paths(self._spark, folder, pattern)
            ]
        df = self._scan(paths)
        if only and paths:
            df = only(df)
        if len(folders) > 1:
            df = self._merge(df)
        return df.select(self._schema.names)

    def apply(
        self,
        batch_id: int,
        changes_df: DataFrame,
        num_partitions: int | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Merge in ``changes_df`` (one row per key), unless ``batch_id`` is already committed.

        Returns the batch's stored rows, so downstream steps can avoid recomputing them.
        With ``num_partitions``, a clustered table range-partitions the rows into that many even
        partitions before writing. Rows already range-partitioned by ``cluster_by`` can be written
        with ``in_place`` to skip the shuffle.
        """
        folder = _Folder(batch_id, batch_id)
        existing_folders = self._current()
        if self._is_new(batch_id, existing_folders):
            self._write(folder, changes_df, num_partitions, in_place)
            if len(existing_folders) >= self._most_folders:
                # Exclude this batch from compaction, because a restart may still have to replay it.
                self._compact(existing_folders)
        return self._scan([self._location(folder)]).drop(BATCH_COLUMN)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless ``batch_id`` is already committed."""
        existing_folders = self._current()
        if self._is_new(batch_id, existing_folders):
            self.purge()
            self._write(
                _Folder(
                    existing_folders[0].first if existing_folders else batch_id,
                    batch_id,
                ),
                df,
            )

    def purge(self) -> list[str]:
        """Delete superseded folders written by this run, and return those left by earlier runs.

        Without this call, superseded folders are retained for in-flight readers until the next
        compaction or overwrite.
        """
        superseded = sorted(set(self._complete()) - set(self._current()))
        return [
            path
            for path in map(self._location, superseded)
            if not self._own.discard(path)
        ]

    def _compact(self, folders: list[_Folder]) -> None:
        """Compact the newer folders, skipping old ones larger than all newer ones combined."""
        sizes = [files.size(self._spark, self._location(folder)) for folder in folders]
        while len(folders) > 2 and sizes[0] > sum(sizes[1:]):
            folders, sizes = folders[1:], sizes[1:]
        self.purge()
        merged_df = self._merge(self._scan(list(map(self._location, folders))))
        self._write(_Folder(folders[0].first, folders[-1].last), merged_df)

    def _location(self, folder: _Folder) -> str:
        return f"{self.path}/batches_{folder.first}_to_{folder.last}"

    def _complete(self) -> list[_Folder]:
        markers = map(
            _COMPLETE_FOLDER_PATTERN.search,
            files.glob_paths(self._spark, self.path, "*/_SUCCESS"),
        )
        return sorted(
            _Folder(int(marker[1]), int(marker[2])) for marker in markers if marker
        )

    def _current(self, before: int | None = None) -> list[_Folder]:
        folders = [
            folder
            for folder in self._complete()
            if before is None or folder.last < before
        ]
        return [
            folder
            for folder in folders
            if not any(f.supersedes(folder) for f in folders)
        ]

    def _is_new(self, batch_id: int, existing_folders: list[_Folder]) -> bool:
        if existing_folders and batch_id < existing_folders[-1].last:
            raise ValueError(
                f"{self.path} is at batch {existing_folders[-1].last}, ahead of batch {batch_id}"
            )
        return not existing_folders or batch_id > existing_folders[-1].last

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            df = self._spark.createDataFrame([], self._schema).limit(0)
            return df.withColumn(BATCH_COLUMN, lit(0))
        batch_id_col = regexp_extract("_metadata.file_path", _LAST_BATCH_PATTERN, 1)
        df = self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df.withColumn(BATCH_COLUMN, batch_id_col.cast("bigint"))

    def _write(
        self,
        folder: _Folder,
        df: DataFrame,
        num_partitions: int | None = None,
        in_place: bool = False,
    ) -> None:
        df = df.select(self._schema.names)
        partition_cols = [_CLUSTER_COLUMN] if self._cluster_by else []
        if partition_cols:
            df = df.withColumn(_CLUSTER_COLUMN, col(self._cluster_by))
        if partition_cols and not in_place:
            if num_partitions:
                df = df.repartitionByRange(
                    num_partitions, _CLUSTER_COLUMN, xxhash64(*self._schema.names)
                )
            else:
                df = df.hint("rebalance", _CLUSTER_COLUMN)
        self._own.write(df, self._location(folder), partition_cols)
