"""Jobs that process all stored analysis tasks in a single batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import filters, stats, tasks
from shoptrail.plans.inputs import read_actions, read_users
from shoptrail.sources.tables import read_table, replace_folder
from shoptrail.workspace import (
    materialize_with_metrics,
    new_temp_path,
    run_concurrently,
)


def validate_tasks(
    spark: SparkSession, location: str, *, destination: str | None = None
) -> DataFrame:
    """Parse the stored tasks into typed filter values and flag invalid tasks.

    Validation errors and age ranges missing a bound are written to ``<destination>/findings``.
    """
    parsed, _ = _read_tasks(spark, location)
    destination = destination or new_temp_path(spark, "task_queue")
    replace_folder(tasks.find_task_issues(parsed), f"{destination}/findings")
    return parsed.drop("page_flow", "lone_age")


def filter_sessions_per_task(spark: SparkSession, location: str) -> DataFrame:
    """Return the matching sessions for each valid stored task."""
    return _read_sessions_per_task(spark, location, *_read_tasks(spark, location))


def session_aggr_stat_per_task(
    spark: SparkSession, location: str, *, destination: str | None = None
) -> DataFrame:
    """Compute session statistics for every valid stored task in one scan of the action log.

    Each run overwrites two tables under ``destination``: ``reports``, and ``invalid_tasks`` with
    the validation error for each skipped task.
    """
    parsed, span = _read_tasks(spark, location)
    valid_tasks = parsed.filter("problem IS NULL").select("task_id")
    invalid_tasks = parsed.filter("problem IS NOT NULL").select("task_id", "problem")
    report = stats.compute_session_stats_by_group(
        _read_sessions_per_task(spark, location, parsed, span), valid_tasks
    )
    destination = destination or new_temp_path(spark, "task_queue")
    saved_report, _ = run_concurrently(
        spark,
        lambda: replace_folder(report, f"{destination}/reports"),
        lambda: replace_folder(invalid_tasks, f"{destination}/invalid_tasks"),
    )
    return saved_report


def _read_tasks(spark: SparkSession, location: str) -> tuple[DataFrame, tasks.Task]:
    """Return the parsed tasks and a ``Task`` whose date range covers all of them."""
    parsed, date_bounds = materialize_with_metrics(
        tasks.parse_tasks(read_table(spark, location, "analysis_tasks")),
        first=F.min("start_date").cast("string"),
        last=F.max("end_date").cast("string"),
    )
    tasks.log_task_issues(tasks.find_task_issues(parsed))
    if date_bounds["first"] is None:
        return parsed, tasks.Task(date.max, date.min)
    return parsed, tasks.Task(
        date.fromisoformat(date_bounds["first"]),
        date.fromisoformat(date_bounds["last"]),
    )


def _read_sessions_per_task(
    spark: SparkSession, location: str, parsed: DataFrame, span: tasks.Task
) -> DataFrame:
    return filters.sessions_per_task(
        read_actions(spark, location, span),
        read_users(spark, location),
        parsed.filter("problem IS NULL"),
    )
