"""Report tables that store the results of multiple runs, keyed by ``taskid``."""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoptrail.sources.database import Database, jdbc_append, jdbc_query

_TASKID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,127}")


def validate_taskid(taskid: str) -> None:
    """Raise unless ``taskid`` is valid as both a folder name and a database key."""
    if not _TASKID_PATTERN.fullmatch(taskid):
        raise ValueError(
            f"A taskid is 1 to 128 letters, digits, '_', '.' or '-', not {taskid!r}"
        )


class ReportStore(ABC):
    """Storage backend for report tables."""

    def save(self, table: str, taskid: str, df: DataFrame) -> DataFrame:
        """Save ``df`` under ``taskid`` and return the stored rows, with the ``taskid`` column first.

        Rows from other runs are preserved. Reusing a ``taskid`` overwrites that run's rows.
        """
        validate_taskid(taskid)
        return self._save(table, taskid, df.select(lit(taskid).alias("taskid"), "*"))

    @abstractmethod
    def _save(self, table: str, taskid: str, report_df: DataFrame) -> DataFrame:
        """Overwrite the rows for ``taskid`` with ``report_df`` and read them back."""


@dataclass(frozen=True)
class FolderReports(ReportStore):
    """Stores report tables as Parquet folders under ``path``, partitioned by ``taskid``."""

    path: str

    def _save(self, table: str, taskid: str, report_df: DataFrame) -> DataFrame:
        table_path = f"{self.path}/{table}"
        partition_path = f"{table_path}/taskid={taskid}"
        report_df.drop("taskid").write.mode("overwrite").parquet(partition_path)
        reader = report_df.sparkSession.read.schema(report_df.schema).option(
            "basePath", table_path
        )
        return reader.parquet(partition_path).select(report_df.columns)


@dataclass(frozen=True)
class DatabaseReportStore(ReportStore):
    """Stores report tables in a relational database."""

    database: Database

    def _save(self, table: str, taskid: str, report_df: DataFrame) -> DataFrame:
        jdbc_append(report_df, self.database, table, run={"taskid": taskid})
        return jdbc_query(
            report_df.sparkSession, self.database, table, col("taskid") == taskid
        )
