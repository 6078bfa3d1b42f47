"""Tests for stratified session extracts and sampled report previews."""

import math
from collections import Counter

from pyspark.sql.functions import rand

from shoptrail.operators import sampling, sessions, stats
from shoptrail.plans import reports
from shoptrail.plans.inputs import DEFAULT_TASK, read_actions, read_task_sessions
from tests.support import assert_rows, collect_rows


def test_extract_allocates_daily_quota_proportionally_by_hour(spark, sample_shop):
    shop = sample_shop(0.01)
    start_times = dict(
        collect_rows(
            read_task_sessions(spark, shop, DEFAULT_TASK).select(
                "session_id", "start_time"
            )
        )
    )
    daily_counts = Counter(start[:10] for start in start_times.values())
    hourly_counts = Counter(start[:13] for start in start_times.values())

    sample = reports.session_random_extract(spark, shop).collect()

    assert len({row.sessionid for row in sample}) == len(sample)
    assert all(start_times[row.sessionid] == row.starttime for row in sample)
    assert Counter(row.starttime[:10] for row in sample) == {
        d: min(20, n) for d, n in daily_counts.items()
    }
    sampled_per_hour = Counter(row.starttime[:13] for row in sample)
    for hour, count in hourly_counts.items():
        day_total = daily_counts[hour[:10]]
        assert (
            abs(sampled_per_hour[hour] * day_total - min(20, day_total) * count)
            < day_total
        )


def test_extract_lists_all_keywords_and_categories(spark, messy_shop):
    summaries = sessions.summarize_sessions(
        read_actions(spark, messy_shop, DEFAULT_TASK)
    )
    expected = {
        session_id: (",".join(keywords), ",".join(map(str, categories)))
        for session_id, keywords, categories in collect_rows(
            summaries.select("session_id", *sessions.SESSION_LIST_COLUMNS)
        )
    }
    sample = reports.session_random_extract(spark, messy_shop).collect()
    assert sample
    assert all(
        (row.searchkeywords, row.clickcategoryids) == expected[row.sessionid]
        for row in sample
    )


def make_hourly_sessions(spark, days):
    return spark.range(days * 24).selectExpr(
        "string(id) AS session_id",
        "timestamp_seconds(id * 3600) AS start_time",
        "id % 24 AS hour",
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    population = make_hourly_sessions(spark, 10)
    sample = collect_rows(sampling.sample_sessions_stratified(population, 5, seed=1))
    assert_rows(
        sampling.sample_sessions_stratified(
            population.orderBy(rand(3)).repartition(7), 5, seed=1
        ),
        sample,
    )
    assert set(
        collect_rows(sampling.sample_sessions_stratified(population, 5, seed=2))
    ) != set(sample)


def test_fractional_quotas_are_unbiased_across_hours(spark):
    sample_df = sampling.sample_sessions_stratified(
        make_hourly_sessions(spark, 2400), 1, seed=0
    )
    counts = [count for _, count in collect_rows(sample_df.groupBy("hour").count())]
    assert len(counts) == 24
    assert 60 < min(counts) and max(counts) < 140


def test_sampled_preview_approximates_full_report(spark, sample_shop):
    shop = sample_shop(0.1)
    full_histogram = collect_rows(
        stats.build_bucket_histogram(
            read_task_sessions(spark, shop, DEFAULT_TASK), stats.BUCKETS
        )
    )
    preview = {
        bucket: metrics
        for bucket, *metrics in collect_rows(reports.sampled_session_stat(spark, shop))
    }
    assert len(preview) == 15
    for bucket, count, total in full_histogram:
        sample_size, ratio = preview[bucket]
        assert abs(sample_size - total / 10) <= 1.5 * math.sqrt(total) + 1
        assert abs(ratio - count / total) <= 2.5 / math.sqrt(sample_size)
