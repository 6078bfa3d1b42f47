"""Input readers and default parameters shared across jobs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.ad_clicks import parse_clicks
from shoptrail.operators.cleaning import (
    normalize_actions,
    scan_actions,
    scan_time_ranges,
)
from shoptrail.operators.filters import task_sessions
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.operators.tasks import Task
from shoptrail.sources.tables import TYPED_PREFIX, read_table

ACTION_LOG = "user_visit_action"
TYPED_ACTIONS = "actions"

SEPTEMBER = (date(2019, 9, 1), date(2019, 9, 30))
DEFAULT_TASK = Task(
    *SEPTEMBER, start_age=20, end_age=50, page_flow=(1, 2, 3, 4, 5, 6, 7)
)
DEFAULT_SEED = 0


def read_actions(
    spark: SparkSession,
    location: str,
    task: Task | None = None,
    spans: Sequence[tuple[datetime, datetime]] = (),
) -> DataFrame:
    """Read valid, typed actions, optionally only those in a task's date range or around ``spans``.

    A ``typed:`` location reads the typed table instead of the raw log, which skips parsing and
    enables partition pruning by date.
    """
    is_typed = location.startswith(TYPED_PREFIX)
    actions = read_table(spark, location, TYPED_ACTIONS if is_typed else ACTION_LOG)
    if task:
        actions = scan_actions(actions, task.start_date, task.end_date)
    if spans:
        actions = scan_time_ranges(actions, spans)
    return actions if is_typed else normalize_actions(actions)


def read_users(spark: SparkSession, location: str) -> DataFrame:
    """Read the user profiles."""
    return read_table(spark, location, "user_info")


def read_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Read the action log and return one summary row per session."""
    return summarize_sessions(read_actions(spark, location))


def read_task_sessions(spark: SparkSession, location: str, task: Task) -> DataFrame:
    """Read the sessions matching a task's filters, joined with user profiles."""
    return task_sessions(
        read_actions(spark, location, task), read_users(spark, location), task
    )


def read_ad_clicks(spark: SparkSession, location: str) -> DataFrame:
    """Read and parse the ad-click log, dropping malformed records."""
    return parse_clicks(read_table(spark, location, "ad_click_log"))
