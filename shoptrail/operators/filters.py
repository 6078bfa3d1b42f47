"""Filter sessions by user profile, search keywords and clicked categories.

An unset filter passes every row, and a set filter rejects nulls. Strings must match exactly.
Filters keep or drop whole sessions, so they never change a session's visit or step length.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
    trunc,
    when,
)

from shoptrail.operators.joins import lookup_join
from shoptrail.operators.sessions import (
    join_user_profile,
    merge_sessions,
    summarize_sessions,
)
from shoptrail.operators.tasks import Task

log = logging.getLogger(__name__)


def filter_range(
    df: DataFrame, column: str, low: int | None, high: int | None
) -> DataFrame:
    """Keep values from ``low`` to ``high``, inclusive. Has no effect unless both bounds are set."""
    if (low is None) != (high is None):
        log.warning("Only one bound is set for %s, so the filter is ignored", column)
    if low is None or high is None:
        return df
    return df.filter(col(column).between(low, high))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows where ``column`` is in ``values``."""
    return df.filter(col(column).isin(list(values))) if values else df


def filter_equal(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Keep rows where ``column`` equals ``value``. Commas are not treated as delimiters."""
    return df.filter(col(column) == value) if value else df


def filter_any_keyword(sessions: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Keep the sessions that searched for at least one of ``keywords``."""
    return _filter_overlap(sessions, "search_keywords", keywords)


def filter_any_category(sessions: DataFrame, category_ids: Sequence[int]) -> DataFrame:
    """Keep the sessions that clicked at least one of the categories."""
    return _filter_overlap(sessions, "click_category_ids", category_ids)


def _filter_overlap(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.filter(arrays_overlap(column, lit(list(values)))) if values else df


def filter_sessions(enriched_sessions: DataFrame, task: Task) -> DataFrame:
    """Apply all of a task's filters. Spark pushes the profile filters down to the users scan."""
    filtered = filter_range(enriched_sessions, "age", task.start_age, task.end_age)
    filtered = filter_in(filtered, "professional", task.professionals)
    filtered = filter_in(filtered, "city", task.cities)
    filtered = filter_equal(filtered, "sex", task.sex)
    filtered = filter_any_keyword(filtered, task.keywords)
    return filter_any_category(filtered, task.category_ids)


def task_sessions(
    actions: DataFrame, users: DataFrame, task: Task, by: Sequence[str] = ()
) -> DataFrame:
    """Return a task's matching sessions with user profiles, given the actions in its date range.

    The keyword and category arrays contain only the values that the task filters on.
    """
    sessions = summarize_sessions(actions, by, task.keywords, task.category_ids)
    return filter_sessions(join_user_profile(sessions, users), task)


def sessions_per_task(
    actions: DataFrame, users: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Evaluate parsed, runnable tasks in one scan, returning a row per task and matching session.

    Sessions are summarized once per day, then merged once per distinct date range, however many
    tasks share it. The summaries retain only keywords and categories that some task filters on.
    """
    period = concat_ws("/", "start_date", "end_date").alias("period")
    tasks = tasks.filter("start_date <= end_date")
    months = sequence(
        trunc("start_date", "month"), "end_date", expr("INTERVAL 1 MONTH")
    )
    calendar = tasks.select(
        period, "start_date", "end_date", explode(months).alias("month")
    )

    actions = _null_unlisted_values(actions, "search_keyword", tasks, "keywords")
    actions = _null_unlisted_values(actions, "click_category_id", tasks, "category_ids")
    daily = summarize_sessions(actions, by=["date"]).withColumn(
        "month", trunc("date", "month")
    )
    in_period = lookup_join(daily, calendar.distinct(), "month").filter(
        "date BETWEEN start_date AND end_date"
    )
    enriched_sessions = join_user_profile(
        merge_sessions(in_period, by=["period"]), users
    )

    task = col("task")
    return (
        lookup_join(
            enriched_sessions, tasks.select(period, struct("*").alias("task")), "period"
        )
        .filter(
            task.start_age.isNull() | col("age").between(task.start_age, task.end_age)
        )
        .filter(task.sex.isNull() | (task.sex == col("sex")))
        .filter(_is_unset_or_overlaps(task.professionals, array("professional")))
        .filter(_is_unset_or_overlaps(task.cities, array("city")))
        .filter(_is_unset_or_overlaps(task.keywords, col("search_keywords")))
        .filter(_is_unset_or_overlaps(task.category_ids, col("click_category_ids")))
        .select("task.task_id", "session_id", "user_id", "visit_length", "step_length")
    )


def _null_unlisted_values(
    actions: DataFrame, column: str, tasks: DataFrame, filter_col: str
) -> DataFrame:
    """Set ``column`` to null unless its value appears in some task's ``filter_col`` array."""
    allowlist = tasks.select(
        explode(filter_col).alias(column), lit(True).alias("_listed")
    ).distinct()
    return (
        lookup_join(actions, allowlist, column, "left")
        .withColumn(column, when(col("_listed"), col(column)))
        .drop("_listed")
    )


def _is_unset_or_overlaps(filter_values: Column, session_values: Column) -> Column:
    return (size(filter_values) == 0) | arrays_overlap(filter_values, session_values)
