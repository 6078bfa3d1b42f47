"""Test that the quality stream shuffles only digests and counts duplicates from stored digests."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from shoptrail import workspace
from shoptrail.plans import streams, streams_sql
from shoptrail.streaming import action_quality
from shoptrail.streaming.run import StreamRun
from tests.support import make_action, append_rows, assert_matches_sql, assert_rows, utc

NOON = utc("2019-09-01 12:00:00")


@pytest.fixture
def shop(tmp_path):
    return append_rows(
        tmp_path, user_info=[dict(user_id=1)], product_info=[], city_info=[]
    )


@pytest.fixture
def shuffled_rows(spark, tmp_path_factory):
    """Yield a function that returns the number of shuffle records written so far."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    log_dir = tmp_path_factory.mktemp("events")
    conf = sc.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )

    def count_shuffle_records():
        sc.listenerBus().waitUntilEmpty()
        (log_file,) = log_dir.glob("tasks*")
        return sum(
            json.loads(line)["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            for line in log_file.read_text().splitlines()
            if '"Task Metrics"' in line
        )

    listener.start()
    sc.addSparkListener(listener)
    yield count_shuffle_records
    sc.removeSparkListener(listener)
    listener.stop()


def test_batch_shuffles_once_and_limits_output_files(
    spark, shop, shuffled_rows, monkeypatch
):
    num_tasks, num_days = 20, 30
    rows = [
        make_action(f"s{n}", NOON + timedelta(days=n % num_days)) for n in range(6000)
    ]
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", len(rows) // num_tasks)
    run = StreamRun(f"{shop}/out")
    counts = streams.stream_action_quality(
        spark, append_rows(shop, user_visit_action=rows), run=run
    )
    assert shuffled_rows() < 1.5 * len(rows)
    assert (
        len(list(Path(run.path("row_digests")).rglob("*.parquet")))
        < num_tasks + num_days
    )
    assert_matches_sql(counts, shop, streams_sql.STREAM_ACTION_QUALITY)


def test_duplicate_counts_recover_from_failure_after_digest_write(
    spark, shop, monkeypatch
):
    # Synthetic rows: null and empty values, very early dates, and valid and invalid duplicates.
    valid_row = make_action("s", NOON)
    edge_cases = [
        valid_row,
        make_action("s", NOON, search_keyword=""),
        make_action("s", NOON, page=None, user=None),
        make_action("s", NOON, date="0001-01-01"),
        make_action("s", NOON, date="1582-10-10"),
        make_action("s", NOON, date=None),
        make_action(None, NOON, date="2019-09-02"),
    ]
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 4)
    run = StreamRun(f"{shop}/out")
    streams.stream_action_quality(
        spark, append_rows(shop, user_visit_action=[valid_row]), run=run
    )

    def simulate_failure(*_):
        raise RuntimeError("power cut")

    append_rows(
        shop, user_visit_action=[*edge_cases, *edge_cases, make_action("t", NOON)]
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(action_quality, "quality_counts", simulate_failure)
        streams.stream_action_quality(spark, shop, run=run)
    counts = streams.stream_action_quality(spark, shop, run=run)
    assert_rows(
        counts.filter("check_name = 'repeated'").drop("check_name"),
        {
            "2019-09-01": 4,
            "0001-01-01": 1,
            "1582-10-10": 1,
            "unknown": 0,
            "2019-09-02": 0,
        }.items(),
    )
    assert_matches_sql(counts, shop, streams_sql.STREAM_ACTION_QUALITY)
