"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

import random
import threading
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from shoptrail.cli import get_jobs
from shoptrail.plans import streams, streams_sql
from shoptrail.streaming.run import StreamRun
from tests.messy_shop import make_messy_tables
from tests.support import (
    make_action,
    append_rows,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    utc,
)

STREAMING_TABLES = (
    "ad_click_log",
    "ad_click_outbox",
    "user_visit_action",
    "user_changes",
)
STREAM_JOBS = [
    name for name, job in get_jobs().items() if job.__module__ == streams.__name__
]
INDEXED_JOBS = [
    "stream_province_top_ads",
    "stream_session_aggr_stat",
    "stream_page_conversion",
]
STATELESS_JOBS = [
    "stream_action_quality",
    "stream_ad_click_orders",
    "ad_clicks_per_minute",
    "stream_ad_hour_trend",
    "stream_unique_ad_clicks",
    "stream_ad_click_bursts",
]
TEN_AM = utc("2019-09-24 10:00:00")


def click(minute, user=1, ad=1, province=1, received=None):
    millis = round((TEN_AM + timedelta(minutes=minute)).timestamp() * 1000)
    return {
        "message_id": random.getrandbits(60),
        "received_at": TEN_AM
        + timedelta(minutes=minute if received is None else received),
        "line": f"{millis} {province} 1 {user} {ad}",
    }


def delete_last_checkpoint_commit(run):
    """Delete each checkpoint's latest commit to simulate a failure just before it was written."""
    for commits_dir in Path(run.path("_restart")).glob("*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def split_into_thirds(rows):
    return [rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3] for n in range(3)]


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "out"), files_per_batch=1)


@pytest.fixture
def shop(tmp_path):
    return str(tmp_path / "shop")


@pytest.mark.parametrize("name", STATELESS_JOBS + INDEXED_JOBS)
def test_handles_out_of_order_rows_across_restarts(spark, tmp_path, side_by_side):
    def check_job(name):
        tables = make_messy_tables()
        shop = append_rows(
            tmp_path / name,
            **{t: tables[t] for t in tables if t not in STREAMING_TABLES},
        )
        for table in STREAMING_TABLES:
            random.Random(0).shuffle(tables[table])
        for batch_index in range(4):
            append_rows(
                shop,
                **{table: tables[table][batch_index::4] for table in STREAMING_TABLES},
            )
            result_df = get_jobs()[name](spark, shop, run=StreamRun(f"{shop}/out"))
        assert_matches_sql(result_df, shop, getattr(streams_sql, name.upper()))
        assert any(Path(shop).glob("out/_restart/*/state")) == (name in INDEXED_JOBS)

    side_by_side(check_job)


@pytest.mark.parametrize(
    "name", [*INDEXED_JOBS, "stream_unique_ad_clicks", "stream_ad_hour_trend"]
)
def test_single_user_batch_does_not_scan_other_days(
    spark, shop, run, monkeypatch, name
):
    def make_visits(day, user, copies=1):
        action = make_action(f"s{day}-{user}", TEN_AM + timedelta(days=day), user=user)
        return [(action, click(day * 1440, user=user))] * copies

    def process_visits(visits):
        actions, clicks = map(list, zip(*visits))
        append_rows(shop, user_visit_action=actions, ad_click_log=clicks)
        return get_jobs()[name](spark, shop, run=run)

    append_rows(shop, user_info=[dict(user_id=1, age=30)])
    past_visits = [
        row
        for day in range(-20, -1)
        for user in range(2, 102)
        for row in make_visits(day, user)
    ]
    process_visits(past_visits + make_visits(0, 1))

    row_counts = []
    original_parquet = DataFrameReader.parquet
    test_thread = threading.current_thread()

    def read_and_count_rows(*args, **options):
        df = original_parquet(*args, **options)
        if threading.current_thread() is not test_thread:
            row_counts.append(df.count())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_count_rows)
    result_df = process_visits(make_visits(0, 1, copies=streams.BLOCKLIST_CLICKS))
    assert 0 < sum(row_counts) < 30
    assert_matches_sql(result_df, shop, getattr(streams_sql, name.upper()))


def test_far_future_event_time_does_not_drop_other_clicks(spark, shop, run):
    for batch in (
        [click(525_600, received=0), click(10, received=0)],
        [click(0)],
        [click(-10, received=0)],
    ):
        counts_df = streams.ad_clicks_per_minute(
            spark, append_rows(shop, ad_click_log=batch), run=run
        )
    assert_rows(
        counts_df,
        [("201909240950", 1, 1), ("201909241000", 1, 1), ("201909241010", 1, 1)],
    )
    assert spark.read.parquet(run.path("untimely")).count() == 1


def test_counts_on_time_click_delivered_in_late_batch(spark, shop, run):
    for minute in (600, 601, 0):
        append_rows(shop, ad_click_log=[click(minute)])
        counts_df = streams.ad_clicks_per_minute(spark, shop, run=run)
    assert_rows(
        counts_df,
        [("201909241000", 1, 1), ("201909242000", 1, 1), ("201909242001", 1, 1)],
    )


def test_late_click_merges_two_bursts(spark, shop, run):
    def process_clicks(*batch):
        bursts_df = streams.stream_ad_click_bursts(
            spark, append_rows(shop, ad_click_log=batch), run=run
        )
        return bursts_df.select("first_click", "click_count", "ad_count")

    assert_rows(
        process_clicks(click(0), click(10)),
        [("2019-09-24 10:00:00", 1, 1), ("2019-09-24 10:10:00", 1, 1)],
    )
    assert_rows(
        process_clicks(click(5, ad=2, received=11)), [("2019-09-24 10:00:00", 3, 2)]
    )


def test_blocklisting_user_retracts_their_clicks_from_rankings(spark, shop, run):
    def process_clicks(*batch):
        top_ads_df = streams.stream_province_top_ads(
            spark, append_rows(shop, ad_click_log=batch), run=run, top=1
        )
        return top_ads_df.select("province", "ad_id", "click_count")

    initial_clicks = [click(0, user=7)] * 19 + [
        click(-1440, user=7, province=2),
        click(0, ad=5),
    ]
    assert_rows(process_clicks(*initial_clicks), [(1, 1, 19), (2, 1, 1)])
    assert_rows(process_clicks(click(1, user=7, province=3)), [(1, 5, 1)])
    assert_rows(process_clicks(*[click(2, user=7)] * 30), [(1, 5, 1)])


def test_late_action_updates_session_bucket_and_user(spark, shop, run):
    append_rows(shop, user_info=[dict(user_id=5, age=30), dict(user_id=2, age=70)])

    def process_action(second, user):
        append_rows(
            shop,
            user_visit_action=[
                make_action("s", TEN_AM + timedelta(seconds=second), user=user)
            ],
        )
        streams.stream_session_aggr_stat(spark, shop, run=run)
        report_df = spark.read.parquet(str(max(Path(run.path("report")).iterdir())))
        return collect_rows(
            report_df.select("session_count", "visit_length_4s_6s_ratio")
        )[0]

    assert [
        process_action(0, -1),
        process_action(1, 5),
        process_action(-4, 5),
        process_action(0, 2),
    ] == [(0, 0), (1, 0), (1, 1), (0, 0)]


def test_stream_starts_with_empty_source_directory(spark, shop, run):
    Path(shop, "ad_click_log.parquet").mkdir(parents=True)
    assert_rows(streams.stream_ad_blocklist(spark, shop, run=run), [])
    assert_rows(streams.ingest_ad_clicks(spark, shop, run=run), [])


def test_routes_each_message_to_exactly_one_output(spark, messy_shop, run):
    clicks_df = streams.ingest_ad_clicks(spark, messy_shop, run=run).select(
        "message_id"
    )
    malformed_df = spark.read.parquet(run.path("malformed")).select("message_id")
    assert_rows(
        clicks_df.union(malformed_df),
        [(m["message_id"],) for m in make_messy_tables()["ad_click_log"]],
    )


def test_every_outbox_row_is_published_or_quarantined(spark, messy_shop, run):
    published_count = streams.publish_ad_clicks(spark, messy_shop, run=run).count()
    incomplete_count = spark.read.parquet(run.path("incomplete")).count()
    assert incomplete_count and published_count + incomplete_count == len(
        make_messy_tables()["ad_click_outbox"]
    )


def test_trigger_interval_keeps_processing_new_files(spark, shop, run):
    append_rows(shop, ad_click_log=[click(0)])
    interval_run = replace(run, interval_seconds=1)
    job_thread = threading.Thread(
        target=lambda: streams.ingest_ad_clicks(spark, shop, run=interval_run)
    )
    job_thread.start()

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(run.path(f"_restart/clicks/commits/{batch_id}")).exists():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    try:
        wait_for_batch(0)
        append_rows(shop, ad_click_log=[click(1)])
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert spark.read.parquet(run.path("clicks")).count() == 2
