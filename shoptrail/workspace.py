"""The shared working directory for intermediate results and outputs without an explicit path.

Everything is written to storage accessible to all executors, so executor loss causes no data loss.
"""

import atexit
import logging
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# About 60 MB of raw log rows, which are the widest rows that the jobs group or sort.
ROWS_PER_TASK = 250_000

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder below ``spark.checkpoint.dir``.

    A cluster must name that folder. A session on a single machine may leave it unset and then
    works in a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(
            files.qualify_path(spark, configured_dir) + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="shoptrail-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(Path(temp_dir).as_uri())
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    path = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("Writing %s to %s", purpose, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so it can be reused without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute numeric or string aggregates over them in the same pass."""
    # An Observation object would leave the session unserializable in Spark 4.1, which breaks every
    # MLlib model that is fitted afterwards. Named metrics have no such effect.
    observed_df = rows.observe(
        "totals", *[expr.alias(name) for name, expr in aggregates.items()]
    )
    materialized_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("totals")
    return materialized_df, {name: metrics.get(i) for i, name in enumerate(aggregates)}


class IterationState:
    """Persists each state of an iterative job as a table, retaining only the last few.

    Unlike a checkpoint, a table also resets Spark's size estimate, which would otherwise be
    squared in every iteration that joins the state twice.
    """

    def __init__(self, spark: SparkSession, purpose: str, generations: int = 2):
        self._folder = new_temp_path(spark, purpose)
        self._own = files.ManagedFolders(spark)
        self._generations = generations
        self._step = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next state and return a DataFrame that reads it back from storage."""
        self._step += 1
        path = f"{self._folder}/{self._step}"
        self._own.write(rows, path)
        self._own.discard(f"{self._folder}/{self._step - self._generations}")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_one_task(rows: int) -> bool:
    """Return whether this many ``rows`` fit in a single task."""
    return rows <= ROWS_PER_TASK


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the number of partitions needed to group, sort or join this many ``rows``.

    Spark sizes tasks by compressed bytes, which are a poor predictor of in-memory size.
    """
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
