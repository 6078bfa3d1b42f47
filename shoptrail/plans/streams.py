"""Streaming jobs. Without a ``run``, they process the available input once into a new directory.

Ad click jobs read the ``ad_click_log`` table, or a Kafka ``topic`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import MINUTE
from shoptrail.operators.ad_clicks import parse_clicks
from shoptrail.operators.cleaning import normalize_actions
from shoptrail.operators.tasks import Task
from shoptrail.plans.inputs import ACTION_LOG, DEFAULT_TASK, read_users
from shoptrail.sources.database import Database
from shoptrail.sources.embedded import embedded_database
from shoptrail.sources.tables import read_table, stream_table
from shoptrail.sources.topics import Topic, stream_topic
from shoptrail.streaming import (
    action_quality,
    ad_orders,
    ad_totals,
    ad_windows,
    live_reports,
    transport,
    user_table,
)
from shoptrail.streaming.run import StreamRun
from shoptrail.workspace import new_temp_path

BLOCKLIST_CLICKS = 20


def publish_ad_clicks(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish ad clicks from the outbox in the five-field text format that consumers expect."""
    run = _resolve_run(spark, run)
    return transport.publish_clicks(
        _read_table_stream(spark, location, "ad_click_outbox", run), run, topic
    )


def ingest_ad_clicks(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Ingest ad click messages into a typed table and quarantine malformed lines."""
    run = _resolve_run(spark, run)
    return transport.ingest_clicks(
        _read_message_stream(spark, location, run, topic), run
    )


def ad_clicks_per_minute(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Count streaming clicks per ad and minute, allowing ten minutes of lateness."""
    run = _resolve_run(spark, run)
    return ad_windows.count_on_time_per_minute(
        _read_click_stream(spark, location, run, topic), run
    )


def publish_and_count_ad_clicks(
    spark: SparkSession, location: str, *, run: StreamRun | None = None
) -> DataFrame:
    """Publish the outbox as text, read it back as a stream and count clicks per ad and minute."""
    run = _resolve_run(spark, run)
    if run.interval_seconds is not None:
        raise ValueError(
            "This job counts once publishing has ended, so it takes no interval"
        )
    publish_ad_clicks(spark, location, run=run)
    lines = spark.readStream.text(run.path(transport.LINES_FOLDER)).toDF("line")
    return ad_windows.count_per_minute(parse_clicks(lines), run)


def stream_ad_hour_trend(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Count clicks and distinct users per ad in one-hour windows sliding every ten minutes."""
    run = _resolve_run(spark, run)
    return ad_windows.hour_trend(_read_click_stream(spark, location, run, topic), run)


def stream_unique_ad_clicks(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Deduplicate streaming clicks that the producer sent more than once."""
    run = _resolve_run(spark, run)
    return ad_windows.unique_clicks(
        _read_click_stream(spark, location, run, topic), run
    )


def stream_ad_click_bursts(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
    gap_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Sessionize each user's streaming ad clicks into bursts separated by inactivity gaps."""
    run = _resolve_run(spark, run)
    return ad_windows.detect_click_bursts(
        _read_click_stream(spark, location, run, topic), run, gap_seconds
    )


def stream_ad_blocklist(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
    limit: int = BLOCKLIST_CLICKS,
) -> DataFrame:
    """Maintain a blocklist of users who click the same ad at least ``limit`` times in one day."""
    run = _resolve_run(spark, run)
    return ad_totals.Blocklist(
        _read_click_stream(spark, location, run, topic), run, limit
    ).execute()


def stream_ad_city_counts(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
    database: Database | None = None,
    table: str = "ad_city_counts",
) -> DataFrame:
    """Maintain running daily click totals per province, city and ad in a database table."""
    if run and not database:
        raise ValueError("A run that can be resumed needs a database that outlasts it")
    run = _resolve_run(spark, run)
    database = database or embedded_database(spark)
    cities = read_table(spark, location, "city_info")
    return ad_totals.city_counts(
        _read_click_stream(spark, location, run, topic), cities, run, database, table
    )


def stream_province_top_ads(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
    limit: int = BLOCKLIST_CLICKS,
    top: int = 3,
) -> DataFrame:
    """Maintain a daily ranking of the most clicked ads per province, excluding blocklisted users."""
    run = _resolve_run(spark, run)
    return ad_totals.ProvinceRanking(
        _read_click_stream(spark, location, run, topic), run, limit, top
    ).execute()


def stream_ad_click_orders(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    topic: Topic | None = None,
    within_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Join streaming ad clicks to orders the same user places up to ``within_seconds`` later."""
    run = _resolve_run(spark, run)
    actions = normalize_actions(_read_table_stream(spark, location, ACTION_LOG, run))
    return ad_orders.match_orders(
        _read_click_stream(spark, location, run, topic), actions, run, within_seconds
    )


def stream_session_aggr_stat(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    task: Task = DEFAULT_TASK,
) -> DataFrame:
    """Maintain a task's session statistics, reassigning histogram buckets as sessions grow."""
    run = _resolve_run(spark, run)
    raw_actions = _read_table_stream(spark, location, ACTION_LOG, run)
    return live_reports.SessionReport(
        raw_actions, read_users(spark, location), task, run
    ).execute()


def stream_hourly_top_categories(
    spark: SparkSession, location: str, *, run: StreamRun | None = None, top: int = 10
) -> DataFrame:
    """Update the top categories per hour from the action stream."""
    run = _resolve_run(spark, run)
    return live_reports.update_hourly_top_categories(
        _read_table_stream(spark, location, ACTION_LOG, run), run, top
    )


def stream_page_conversion(
    spark: SparkSession,
    location: str,
    *,
    run: StreamRun | None = None,
    flow: tuple[int, ...] = DEFAULT_TASK.page_flow,
) -> DataFrame:
    """Maintain a page flow's daily conversion rates, handling out-of-order actions."""
    run = _resolve_run(spark, run)
    raw_actions = _read_table_stream(spark, location, ACTION_LOG, run)
    return live_reports.PageConversion(raw_actions, run, flow).execute()


def stream_action_quality(
    spark: SparkSession, location: str, *, run: StreamRun | None = None
) -> DataFrame:
    """Maintain data quality counts per action log date to detect upstream failures early."""
    run = _resolve_run(spark, run)
    dimension_tables = [
        read_table(spark, location, name)
        for name in ("user_info", "product_info", "city_info")
    ]
    return action_quality.daily_quality(
        _read_table_stream(spark, location, ACTION_LOG, run), *dimension_tables, run
    )


def stream_user_profile_merge(
    spark: SparkSession, location: str, *, run: StreamRun | None = None
) -> DataFrame:
    """Merge a CDC feed into the stored user table, handling late and duplicate events."""
    run = _resolve_run(spark, run)
    changes = _read_table_stream(spark, location, "user_changes", run)
    return user_table.merge_user_changes(read_users(spark, location), changes, run)


def _resolve_run(spark: SparkSession, run: StreamRun | None) -> StreamRun:
    return run or StreamRun(new_temp_path(spark, "stream"))


def _read_table_stream(
    spark: SparkSession, location: str, table: str, run: StreamRun
) -> DataFrame:
    return stream_table(spark, location, table, run.files_per_batch)


def _read_message_stream(
    spark: SparkSession, location: str, run: StreamRun, topic: Topic | None
) -> DataFrame:
    return (
        stream_topic(spark, topic)
        if topic
        else _read_table_stream(spark, location, "ad_click_log", run)
    )


def _read_click_stream(
    spark: SparkSession, location: str, run: StreamRun, topic: Topic | None
) -> DataFrame:
    return parse_clicks(_read_message_stream(spark, location, run, topic))
