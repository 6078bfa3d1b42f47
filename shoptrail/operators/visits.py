"""Time-based session analysis: inactivity gaps, action rates and concurrency."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    min_by,
    pmod,
    stack,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from shoptrail.functions.ratios import sum_if
from shoptrail.functions.times import HOUR, MINUTE, period_index
from shoptrail.operators.ordering import sum_within
from shoptrail.operators.sessions import filter_actions_by_sessions, summarize_sessions


def aggregate_time_buckets(
    df: DataFrame, key_col: str, time_col: str, gap_seconds: int, *extra_aggs
) -> DataFrame:
    """Aggregate rows by key and time bucket of ``gap_seconds``, including any ``extra_aggs``.

    No gap within a bucket can exceed ``gap_seconds``, so each bucket's min and max timestamps are
    enough to detect inactivity gaps.
    """
    bucket = period_index(time_col, gap_seconds).alias("cell")
    return df.groupBy(key_col, bucket).agg(
        F.min(time_col).alias("start_time"),
        F.max(time_col).alias("end_time"),
        *extra_aggs,
    )


def sessionize(
    buckets: DataFrame, key_col: str, gap_seconds: int, output_col: str
) -> DataFrame:
    """Number each key's sessions from 1, starting a new one when a gap exceeds ``gap_seconds``.

    The window has one row per time bucket, so it scales with the time range, not the event volume.
    """
    window = Window.partitionBy(key_col).orderBy("start_time")
    gap_micros = unix_micros("start_time") - unix_micros(lag("end_time").over(window))
    is_new_session = coalesce(gap_micros > gap_seconds * 1_000_000, lit(True))
    return buckets.withColumn(output_col, is_new_session).withColumn(
        output_col, count_if(output_col).over(window).cast("int")
    )


def split_by_gap(actions: DataFrame, gap_seconds: int) -> DataFrame:
    """Split sessions into numbered visits at inactivity gaps longer than ``gap_seconds``."""
    action_count = count("*").alias("step_length")
    buckets = aggregate_time_buckets(
        actions, "session_id", "action_time", gap_seconds, action_count
    )
    return (
        sessionize(buckets, "session_id", gap_seconds, "visit_no")
        .groupBy("session_id", "visit_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("step_length").alias("step_length"),
        )
    )


def detect_bot_sessions(
    actions: DataFrame, min_peak_actions: int, min_step_length: int
) -> DataFrame:
    """Return sessions that reach ``min_peak_actions`` in any 60 seconds or ``min_step_length`` in total.

    Most sessions are too short to reach either threshold and are filtered out before sorting.
    """
    candidates = summarize_sessions(actions).filter(
        col("step_length") >= min(min_peak_actions, min_step_length)
    )
    page_views = (
        filter_actions_by_sessions(actions, candidates)
        .groupBy("session_id", "action_time", "page_id")
        .agg(count("*").alias("copies"), F.min("user_id").alias("user_id"))
    )
    return (
        sum_within(
            page_views, ["session_id"], "action_time", MINUTE, in_minute=col("copies")
        )
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.sum("copies").alias("step_length"),
            F.max("in_minute").alias("peak_actions"),
            count_distinct("page_id").alias("distinct_pages"),
        )
        .filter(
            (col("peak_actions") >= min_peak_actions)
            | (col("step_length") >= min_step_length)
        )
    )


def compute_peak_concurrency(
    sessions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count peak concurrent and total active sessions per whole hour from ``start`` until ``end``.

    Uses a sweep line over per-second open and close events. The running sum is partitioned by
    hour, so the global cumulative sum only processes one net change per hour.
    """
    range_start, range_end = (int(dt.timestamp()) // HOUR * HOUR for dt in (start, end))
    open_second = greatest(unix_seconds("start_time"), lit(range_start))
    close_second = unix_seconds("end_time") + 1
    deltas = sessions.filter(
        (open_second < range_end) & (close_second > range_start)
    ).select(
        stack(lit(2), open_second, lit(1), close_second, lit(-1)).alias(
            "second", "change"
        )
    )
    hour_boundaries = sessions.sparkSession.range(range_start, range_end, HOUR).select(
        "id", lit(0)
    )

    second, delta = col("second"), col("change")
    hourly_stats = (
        deltas.filter(second < range_end)
        .union(hour_boundaries)
        .groupBy("second")
        .agg(F.sum(delta).alias("change"), count_if(delta > 0).alias("opened"))
        .withColumn("hour", second - pmod(second, lit(HOUR)))
        .withColumn(
            "level", F.sum(delta).over(Window.partitionBy("hour").orderBy("second"))
        )
        .groupBy("hour")
        .agg(
            F.sum(delta).alias("change"),
            F.max("level").alias("highest"),
            min_by("level", second).alias("at_start"),
            sum_if(second > col("hour"), col("opened")).alias("opened_later"),
        )
    )
    carryover = F.sum(delta).over(Window.orderBy("hour")) - delta
    return hourly_stats.select(
        timestamp_seconds("hour").alias("hour_start"),
        (carryover + col("highest")).alias("peak_sessions"),
        (carryover + col("at_start") + col("opened_later")).alias("open_sessions"),
    )
