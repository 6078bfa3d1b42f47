"""Event-time window aggregations over ad clicks, which may arrive out of order and arbitrarily late.

Whether a click is on time depends only on its own row, so windows are never finalized. These jobs
therefore use no watermark or state store. Each micro-batch merges its counts or keys into a table
and reads back at most the days that it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.ratios import sum_if
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    minute_key,
    period_index,
    period_start,
    to_utc_date,
)
from shoptrail.operators.ad_clicks import CLICK_FIELDS, is_timely
from shoptrail.operators.cleaning import count_duplicates
from shoptrail.operators.visits import sessionize
from shoptrail.sources.incremental import IncrementalTable, sum_by_key
from shoptrail.streaming.lookups import union_with_fresh_flag, filter_by_changed_keys
from shoptrail.streaming.run import StreamRun, merge_into_table, foreach_batch
from shoptrail.workspace import (
    materialize,
    materialize_with_metrics,
    estimate_num_partitions,
)

_TREND_STEP = 10 * MINUTE
_STEPS_PER_WINDOW = HOUR // _TREND_STEP


def count_per_minute(
    clicks: DataFrame, run: StreamRun, **extra_writers: DataStreamWriter
) -> DataFrame:
    """Maintain click counts per minute and ad in ``per_minute``, running ``extra_writers`` too."""

    def count_clicks(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("minute", "ad_id")
            .agg(count("*").alias("click_count"))
            .select(minute_key("minute").alias("minute_key"), "ad_id", "click_count")
        )

    minute_clicks = clicks.select(
        period_start("event_time", MINUTE).alias("minute"), "ad_id"
    )
    table = IncrementalTable(
        run.path("per_minute"),
        count_clicks(minute_clicks),
        sum_by_key("minute_key", "ad_id"),
    )
    run.execute(
        per_minute=merge_into_table(minute_clicks, table, count_clicks), **extra_writers
    )
    return table.read()


def count_on_time_per_minute(clicks: DataFrame, run: StreamRun) -> DataFrame:
    """Count on-time clicks per minute and ad, and append the rest to the ``untimely`` table."""
    untimely_writer = run.appender(clicks.filter(~is_timely()), "untimely")
    return count_per_minute(clicks.filter(is_timely()), run, untimely=untimely_writer)


def unique_clicks(clicks: DataFrame, run: StreamRun) -> DataFrame:
    """Deduplicate on-time clicks across batches and append them to the ``unique_clicks`` table."""
    timely_clicks = clicks.filter(is_timely()).select(
        *CLICK_FIELDS, to_utc_date("event_time").alias("day")
    )
    table = IncrementalTable(run.path("unique_clicks"), timely_clicks, cluster_by="day")

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        distinct_df = materialize(batch_df.distinct())
        existing_df = table.read(
            within=distinct_df, only=filter_by_changed_keys(distinct_df, *CLICK_FIELDS)
        )
        return distinct_df.join(existing_df, list(CLICK_FIELDS), "left_anti")

    run.execute(unique_clicks=merge_into_table(timely_clicks, table, deduplicate))
    return table.read().drop("day")


def hour_trend(clicks: DataFrame, run: StreamRun) -> DataFrame:
    """Count clicks and exact distinct users per ad in one-hour windows sliding every ten minutes.

    The ``user_steps`` table stores click counts per user, ad and ten-minute step. Each batch adds
    its clicks to their six windows, and counts a user only if no earlier batch had that user in
    the window.
    """

    def count_step_clicks(df: DataFrame) -> DataFrame:
        return count_duplicates(df).withColumnRenamed("copies", "clicks")

    def compute_window_deltas(flagged_df: DataFrame) -> DataFrame:
        window_starts = sequence(col("step") - _STEPS_PER_WINDOW + 1, "step")
        return (
            flagged_df.withColumn("start", explode(window_starts))
            .groupBy("start", "ad_id", "user_id")
            .agg(
                sum_if(col("fresh"), col("clicks")).alias("clicks"),
                bool_and("fresh").alias("is_new"),
            )
            .filter("clicks > 0")
            .groupBy(
                timestamp_seconds(col("start") * _TREND_STEP).alias("window_start"),
                "ad_id",
            )
            .agg(
                F.sum("clicks").alias("click_count"),
                count_if("is_new").alias("user_count"),
            )
        )

    timely_clicks = clicks.filter(is_timely()).select(
        to_utc_date("event_time").alias("day"),
        period_index("event_time", _TREND_STEP).alias("step"),
        "ad_id",
        "user_id",
    )
    user_steps_table = IncrementalTable(
        run.path("user_steps"),
        count_step_clicks(timely_clicks),
        sum_by_key(*timely_clicks.columns),
        cluster_by="day",
    )
    schema_df = compute_window_deltas(
        count_step_clicks(timely_clicks).withColumn("fresh", lit(True))
    )
    trend_table = IncrementalTable(
        run.path("hour_trend"), schema_df, sum_by_key("window_start", "ad_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df, batch_metrics = materialize_with_metrics(batch_df, size=count("*"))
        new_df = user_steps_table.apply(
            batch_id,
            count_step_clicks(batch_df),
            estimate_num_partitions(spark, batch_metrics["size"]),
        )
        boundary_dates = [
            to_utc_date(timestamp_seconds(col("step") * _TREND_STEP + offset))
            for offset in (-HOUR, HOUR)
        ]
        affected_days = new_df.select(explode(array(*boundary_dates)).alias("day"))
        existing_df = user_steps_table.read(
            before=batch_id,
            within=affected_days,
            only=filter_by_changed_keys(new_df, "ad_id", "user_id"),
        )
        existing_df, existing_metrics = materialize_with_metrics(
            existing_df, size=count("*")
        )
        num_partitions = estimate_num_partitions(
            spark,
            (batch_metrics["size"] + existing_metrics["size"]) * _STEPS_PER_WINDOW,
        )
        # Partition by ad and user before exploding into windows, to avoid shuffling exploded rows.
        flagged_df = union_with_fresh_flag(existing_df, new_df).repartition(
            num_partitions, "ad_id", "user_id"
        )
        trend_table.apply(batch_id, compute_window_deltas(flagged_df))

    run.execute(hour_trend=foreach_batch(timely_clicks, process_batch))
    return trend_table.read()


def detect_click_bursts(
    clicks: DataFrame, run: StreamRun, gap_seconds: int
) -> DataFrame:
    """Sessionize each user's on-time clicks into bursts, split at gaps over ``gap_seconds``.

    The stream stores time buckets (cells) of ``gap_seconds`` per user and ad, and the result is a
    view that sessionizes them. A late click can therefore merge two bursts without retracting any
    stored row. Unlike a session window, this also spreads an always-active user over many tasks.
    """
    time_bounds = F.min("start_time").alias("start_time"), F.max("end_time").alias(
        "end_time"
    )

    def merge_cells(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "cell", "ad_id").agg(
            *time_bounds, F.sum("clicks").alias("clicks")
        )

    timely_clicks = clicks.filter(is_timely()).select(
        "user_id",
        period_index("event_time", gap_seconds).alias("cell"),
        "ad_id",
        *[col("event_time").alias(name) for name in ("start_time", "end_time")],
        lit(1).alias("clicks"),
    )
    table = IncrementalTable(
        run.path("burst_cells"), merge_cells(timely_clicks), merge_cells
    )
    run.execute(burst_cells=merge_into_table(timely_clicks, table, merge_cells))

    stored_cells = table.read()
    user_cells = stored_cells.groupBy("user_id", "cell").agg(*time_bounds)
    bursts = sessionize(user_cells, "user_id", gap_seconds, "burst").drop(
        "start_time", "end_time"
    )
    return (
        stored_cells.join(bursts, ["user_id", "cell"])
        .groupBy("user_id", "burst")
        .agg(
            F.min("start_time").alias("first_click"),
            F.max("end_time").alias("last_click"),
            F.sum("clicks").alias("click_count"),
            count_distinct("ad_id").alias("ad_count"),
        )
        .drop("burst")
    )
