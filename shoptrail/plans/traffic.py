"""Jobs that analyze traffic over time and page navigation."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.operators import funnels, pages, periods
from shoptrail.operators.periods import TimeSlice
from shoptrail.operators.sessions import filter_actions_by_sessions
from shoptrail.operators.tasks import Task
from shoptrail.plans.inputs import DEFAULT_TASK, read_actions, read_task_sessions


def activity_by_period(
    spark: SparkSession,
    location: str,
    *,
    grains: tuple[str, ...] = tuple(periods.GRAINS),
) -> DataFrame:
    """Count actions and distinct sessions per day, hour and minute using the shop's period keys."""
    return periods.count_activity_by_period(read_actions(spark, location), grains)


def slice_by_time(
    spark: SparkSession,
    location: str,
    *,
    after: datetime = datetime(2019, 9, 15, tzinfo=timezone.utc),
    before: datetime = datetime(2019, 9, 16, tzinfo=timezone.utc),
    day_key: str = "20190901",
    as_of: date = date(2019, 10, 1),
) -> DataFrame:
    """Select actions in four time slices: between two timestamps, ``day_key``, today and yesterday.

    Today is defined by ``as_of`` rather than the system date, so reruns are deterministic.
    """
    slices = [
        TimeSlice.between(after, before),
        TimeSlice.of_day_key(day_key),
        TimeSlice.of_day("today", as_of),
        TimeSlice.of_day("yesterday", as_of - timedelta(days=1)),
    ]
    spans = [(time_slice.start, time_slice.end) for time_slice in slices]
    return periods.slice_by_time(read_actions(spark, location, spans=spans), slices)


def page_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Count direct page-to-page transitions, from which any flow's conversion can be derived."""
    return pages.page_transitions(read_actions(spark, location))


def page_flow_funnel(
    spark: SparkSession, location: str, *, task: Task = DEFAULT_TASK
) -> DataFrame:
    """Count a task's sessions that reach each page flow step, allowing other pages in between."""
    flow = task.required_page_flow()
    flow_actions = read_actions(spark, location, task).filter(
        col("page_id").isin(list(flow))
    )
    filtered_actions = filter_actions_by_sessions(
        flow_actions, read_task_sessions(spark, location, task)
    )
    return funnels.page_flow_funnel(filtered_actions, flow)


def top_page_paths(
    spark: SparkSession, location: str, *, length: int = 4, top: int = 100
) -> DataFrame:
    """Rank the most common page paths as candidates for a target page flow."""
    return pages.top_page_paths(read_actions(spark, location), length, top)


def page_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Compute views, entries, exits, bounces and average dwell time per page."""
    return pages.compute_page_engagement(read_actions(spark, location))
