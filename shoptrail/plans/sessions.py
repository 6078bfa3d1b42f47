"""Jobs that summarize, filter and split sessions."""

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shoptrail.functions.times import MINUTE
from shoptrail.operators import sessions, visits
from shoptrail.operators.tasks import Task
from shoptrail.plans.inputs import (
    DEFAULT_TASK,
    SEPTEMBER,
    read_actions,
    read_sessions,
    read_task_sessions,
    read_users,
)

AUDIENCE_TASK = replace(
    DEFAULT_TASK,
    professionals=("student", "clerk", "teacher"),
    cities=("Varnoth", "Quillmere", "Ostrevel"),
    sex="female",
)
KEYWORD_TASK = Task(*SEPTEMBER, keywords=("zorvik", "岚壶"))
CATEGORY_TASK = Task(*SEPTEMBER, category_ids=(5, 53))
COMBINED_TASK = replace(
    AUDIENCE_TASK,
    keywords=KEYWORD_TASK.keywords,
    category_ids=CATEGORY_TASK.category_ids,
)

_LISTED = ("session_id", "user_id", "start_time", "visit_length", "step_length")


def session_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each session: user, timestamps, lengths, keywords and clicked categories."""
    return read_sessions(spark, location).drop("last_date")


def session_keywords(spark: SparkSession, location: str) -> DataFrame:
    """Return the search count and first search time per session and keyword."""
    return sessions.aggregate_session_keywords(read_actions(spark, location))


def session_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return the click count and first click time per session and category."""
    return sessions.aggregate_session_categories(read_actions(spark, location))


def join_user_profile(spark: SparkSession, location: str) -> DataFrame:
    """Inner join sessions to user profiles, adding age, profession, sex and city."""
    summaries = read_sessions(spark, location).select(*_LISTED)
    return sessions.join_user_profile(summaries, read_users(spark, location))


def filter_sessions(
    spark: SparkSession, location: str, *, task: Task = COMBINED_TASK
) -> DataFrame:
    """Select the sessions that pass all of a task's filters, with the values that matched."""
    return read_task_sessions(spark, location, task).select(
        *_LISTED,
        *sessions.PROFILE_FIELDS,
        col("search_keywords").alias("matched_keywords"),
        col("click_category_ids").alias("matched_categories"),
    )


def filter_sessions_by_profile(
    spark: SparkSession, location: str, *, task: Task = AUDIENCE_TASK
) -> DataFrame:
    """Filter sessions by user age, profession, city and sex."""
    return read_task_sessions(spark, location, task).select(
        *_LISTED, *sessions.PROFILE_FIELDS
    )


def filter_sessions_by_keyword(
    spark: SparkSession, location: str, *, task: Task = KEYWORD_TASK
) -> DataFrame:
    """Select entire sessions that searched for any task keyword and count the matched keywords."""
    match_count = size("search_keywords").alias("matched_keywords")
    return read_task_sessions(spark, location, task).select(*_LISTED, match_count)


def filter_sessions_by_category(
    spark: SparkSession, location: str, *, task: Task = CATEGORY_TASK
) -> DataFrame:
    """Select entire sessions that clicked any task category and count the matched categories."""
    match_count = size("click_category_ids").alias("matched_categories")
    return read_task_sessions(spark, location, task).select(*_LISTED, match_count)


def split_sessions_by_gap(
    spark: SparkSession, location: str, *, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Split sessions into visits at inactivity gaps so idle tabs don't inflate visit lengths."""
    return visits.split_by_gap(read_actions(spark, location), gap_seconds)


def robot_sessions(
    spark: SparkSession,
    location: str,
    *,
    peak_actions: int = 40,
    step_length: int = 1000,
) -> DataFrame:
    """Detect bot sessions by peak actions per minute or total action count."""
    return visits.detect_bot_sessions(
        read_actions(spark, location), peak_actions, step_length
    )


def peak_concurrent_sessions(
    spark: SparkSession,
    location: str,
    *,
    start: datetime = datetime(2019, 9, 1, tzinfo=timezone.utc),
    end: datetime = datetime(2019, 10, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour for capacity planning."""
    return visits.compute_peak_concurrency(read_sessions(spark, location), start, end)
