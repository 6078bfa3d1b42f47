"""Tests that jobs scale by adding partitions, keeping the row count per Spark task bounded."""

import json
import shutil
from datetime import timedelta

import pytest

from shoptrail import workspace
from shoptrail.operators import pages
from shoptrail.plans import (
    discovery,
    discovery_sql,
    predictions,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    warehouse,
    warehouse_sql,
)
from shoptrail.streaming.run import StreamRun
from tests.support import (
    make_action,
    append_rows,
    assert_matches_sql,
    assert_rows,
    settings,
    utc,
)

START_TIME = utc("2019-09-01 00:00:00")
BROADCAST_THRESHOLDS = ["10m", "-1"]


@pytest.fixture
def repetitive_shop(tmp_path):
    """Write a single-file action log with many distinct rows, some duplicates and one hot key."""
    rows = [
        make_action(
            f"s{n // 20}", START_TIME + timedelta(minutes=n), page=n % 7, user=n % 3
        )
        for n in range(6000)
    ]
    for n, row in enumerate(rows):
        row.update(
            date=f"2019-09-{n % 30 + 1:02}", pay_product_ids=None if n % 33 else "1"
        )
    return append_rows(
        tmp_path,
        user_visit_action=rows + rows[::50] + [rows[1]] * 4000,
        user_info=[dict(user_id=1)],
        product_info=[],
        city_info=[],
    )


@pytest.fixture
def most_rows_held(spark, tmp_path_factory, monkeypatch):
    """Yield a function returning the maximum shuffle records read or written by a task so far.

    Only tasks that aggregate, sort or join are considered.
    """
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 500)
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_dir = tmp_path_factory.mktemp("events")
    conf = context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    def get_max_shuffle_records():
        context.listenerBus().waitUntilEmpty()
        (log_file,) = log_dir.glob("tasks*")
        task_end_events = [
            line
            for line in log_file.read_text().splitlines()
            if '"Task Metrics"' in line
        ]
        return max(
            max(
                metrics["Shuffle Read Metrics"]["Total Records Read"],
                metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
            )
            for metrics in (
                json.loads(line)["Task Metrics"] for line in task_end_events
            )
            if metrics["Peak Execution Memory"]
        )

    listener.start()
    context.addSparkListener(listener)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield get_max_shuffle_records
    context.removeSparkListener(listener)
    listener.stop()


@pytest.mark.parametrize("limit", BROADCAST_THRESHOLDS)
def test_recommendation_scoring_has_bounded_task_size(
    spark, tmp_path, most_rows_held, limit
):
    users, products = range(100), range(50)
    clicked_products = {user: {(user + n) % 50 for n in range(40)} for user in users}
    for user in users:
        clicks = [
            make_action(
                "s",
                START_TIME,
                user=user,
                click_product_id=product,
                click_category_id=1,
            )
            for product in clicked_products[user]
        ]
        shop = append_rows(tmp_path, user_visit_action=clicks)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_rows(
            predictions.product_recommendations(spark, shop),
            [
                (user, rank, product)
                for user in users
                for rank, product in enumerate(
                    sorted(set(products) - clicked_products[user]), 1
                )
            ],
        )
    assert most_rows_held() < 1200


@pytest.mark.parametrize("job", ["deduplicate_actions", "action_quality_report"])
def test_duplicate_counting_has_bounded_task_size(
    spark, repetitive_shop, most_rows_held, job
):
    result_df = getattr(warehouse, job)(spark, repetitive_shop)
    assert_matches_sql(result_df, repetitive_shop, getattr(warehouse_sql, job.upper()))
    assert most_rows_held() < 700


def test_hour_trend_user_count_has_bounded_task_size(spark, tmp_path, most_rows_held):
    millis = int(START_TIME.timestamp()) * 1000
    clicks = [
        dict(message_id=user, received_at=START_TIME, line=f"{millis} 1 1 {user} 7")
        for user in range(1000)
    ]
    shop = append_rows(tmp_path, ad_click_log=clicks)
    trend_df = streams.stream_ad_hour_trend(spark, shop)
    assert_matches_sql(trend_df, shop, streams_sql.STREAM_AD_HOUR_TREND)
    assert most_rows_held() < 500


@pytest.mark.parametrize("limit", BROADCAST_THRESHOLDS)
def test_duplicate_batch_quality_check_has_bounded_task_size(
    spark, repetitive_shop, most_rows_held, limit
):
    actions_dir = f"{repetitive_shop}/user_visit_action.parquet"
    shutil.copyfile(f"{actions_dir}/0.parquet", f"{actions_dir}/1.parquet")
    run = StreamRun(f"{repetitive_shop}/out", files_per_batch=1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        counts_df = streams.stream_action_quality(spark, repetitive_shop, run=run)
    assert_matches_sql(counts_df, repetitive_shop, streams_sql.STREAM_ACTION_QUALITY)
    assert most_rows_held() < 2000


@pytest.mark.parametrize("limit", BROADCAST_THRESHOLDS)
def test_page_payment_probability_has_bounded_task_size(
    spark, repetitive_shop, most_rows_held, limit
):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, conf):
        probabilities_df = discovery.page_payment_probability(spark, repetitive_shop)
    assert_matches_sql(
        probabilities_df, repetitive_shop, discovery_sql.PAGE_PAYMENT_PROBABILITY
    )
    assert most_rows_held() < 1200


@pytest.mark.parametrize("job", ["top_page_paths", "page_transitions"])
def test_long_session_processing_has_bounded_task_size(
    spark, repetitive_shop, most_rows_held, monkeypatch, job
):
    monkeypatch.setattr(pages, "LONG_SESSION", 50)
    crawler_actions = [
        make_action("crawler", START_TIME + timedelta(seconds=30 * n), page=n % 2)
        for n in range(4000)
    ]
    shop = append_rows(repetitive_shop, user_visit_action=crawler_actions)
    assert_matches_sql(
        getattr(traffic, job)(spark, shop), shop, getattr(traffic_sql, job.upper())
    )
    assert most_rows_held() < 1200
