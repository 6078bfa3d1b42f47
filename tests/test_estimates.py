"""Tests comparing approximate aggregations with exact results."""

from collections import defaultdict
from datetime import timedelta

import pytest

from shoptrail.operators import sketches
from shoptrail.plans import estimates
from shoptrail.plans.inputs_sql import ACTIONS_CTE, AD_CLICKS_CTE, SESSIONS_CTE
from tests.support import append_rows, assert_rows, collect_rows, run_sql, utc


def test_distinct_counts_are_exact_within_sketch_capacity(spark, messy_shop):
    exact_sql_by_job = {
        estimates.approx_daily_visitors: f"""
            WITH {ACTIONS_CTE}
            SELECT date, city_id, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
            FROM actions WHERE city_id IS NOT NULL GROUP BY ALL""",
        estimates.approx_ad_reach: f"""
            WITH {AD_CLICKS_CTE}, daily AS (SELECT *, event_time::DATE AS day FROM clicks)
            SELECT ad_id, day, count(*), count(DISTINCT user_id),
                (SELECT count(DISTINCT user_id) FROM daily WHERE ad_id = d.ad_id AND day <= d.day)
            FROM daily d GROUP BY ad_id, day""",
        estimates.approx_category_overlap: f"""
            WITH {ACTIONS_CTE}, audiences AS (
                SELECT click_category_id AS id, list(DISTINCT user_id) AS users FROM actions
                WHERE id IS NOT NULL AND user_id IS NOT NULL GROUP BY id)
            SELECT a.id, b.id, len(list_distinct(a.users || b.users)),
                len(list_intersect(a.users, b.users))
            FROM audiences a JOIN audiences b ON a.id < b.id""",
    }
    for job, sql in exact_sql_by_job.items():
        assert_rows(job(spark, messy_shop), collect_rows(run_sql(messy_shop, sql)))


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    actions = spark.range(300_000).selectExpr(
        "DATE '2019-09-01' AS date",
        "1 AS city_id",
        "id AS user_id",
        "string(id div 2) AS session_id",
        "explode(array(if(id < 200000, 1, 3), if(id >= 150000, 2, 3))) AS click_category_id",
    )
    visitors = sketches.estimate_daily_visitors(actions).first()
    assert visitors[3:] == pytest.approx((300_000, 150_000), rel=0.03)
    assert (
        sketches.estimate_daily_visitors(actions.union(actions).repartition(3)).first()[
            3:
        ]
        == visitors[3:]
    )
    overlap = (
        sketches.estimate_category_overlap(actions).filter("category_b = 2").first()
    )
    assert overlap[2:] == pytest.approx((300_000, 50_000), abs=0.03 * 300_000)


def test_reach_accumulates_across_runs_without_earlier_click_logs(spark, tmp_path):
    for day, users in enumerate([(1, 2), (2, 3)]):
        time = utc("2019-09-01") + timedelta(days=day)
        click_log = [
            dict(
                message_id=u,
                received_at=time,
                line=f"{time.timestamp():.0f}000 1 1 {u} 9",
            )
            for u in users
        ]
        shop = append_rows(tmp_path / str(day), ad_click_log=click_log)
        reach = estimates.approx_ad_reach(
            spark, shop, destination=str(tmp_path / "audiences")
        )
    assert_rows(reach.select("daily_reach", "total_reach"), [(2, 2), (2, 3)])


def test_late_click_updates_its_event_date_and_reprocessing_is_idempotent(
    spark, tmp_path
):
    def ingest_clicks(subdir, *clicks):
        time = utc("2019-09-01")
        click_log = [
            dict(
                message_id=n,
                received_at=time,
                line=f"{time.timestamp():.0f}000 1 1 {user} {ad}",
            )
            for n, user, ad in clicks
        ]
        shop = append_rows(tmp_path / subdir, ad_click_log=click_log)
        reach = estimates.approx_ad_reach(
            spark, shop, destination=str(tmp_path / "audiences")
        )
        return reach.select("ad_id", "click_count", "daily_reach")

    ingest_clicks("first", *[(user, user, 9) for user in range(100)], (100, 1, 8))
    assert_rows(ingest_clicks("late", (101, 1, 9)), [(9, 101, 100), (8, 1, 1)])
    assert_rows(ingest_clicks("moved", (101, 1, 9)), [(9, 101, 100), (8, 1, 1)])
    assert_rows(ingest_clicks("first", (102, 500, 9)), [(9, 102, 101), (8, 1, 1)])


def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_shop, messy_shop
):
    for shop in (sample_shop(0.1), messy_shop):
        values = defaultdict(list)
        sql = f"WITH {SESSIONS_CTE} SELECT start_time::DATE, visit_length, step_length FROM sessions"
        for day, seconds, steps in collect_rows(run_sql(shop, sql)):
            values[day, "visit_length"].append(seconds)
            values[day, "step_length"].append(steps)
        result = collect_rows(estimates.approx_session_percentiles(spark, shop))
        assert len(result) == len(values)
        for day, metric, count, *percentiles in result:
            population = values[day, metric]
            assert count == len(population) and percentiles == sorted(percentiles)
            for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
                assert estimate in population
                assert (
                    sum(value < estimate for value in population) / count
                    <= quantile + 0.005
                )
                assert (
                    sum(value <= estimate for value in population) / count
                    >= quantile - 0.005
                )


def test_finds_frequent_keywords_when_long_tail_exceeds_sketch_capacity(spark):
    keyword_expr = """CASE WHEN id % 1000 < 300 THEN 'hot' WHEN id % 1000 < 305 THEN 'just enough'
        WHEN id % 1000 < 309 AND id > 1000 THEN 'too rare' ELSE string(id) END AS search_keyword"""
    approx_counts = dict(
        collect_rows(
            sketches.find_frequent_keywords(
                spark.range(1_000_000).selectExpr(keyword_expr), 0.0045
            )
        )
    )
    assert approx_counts == pytest.approx(
        {"hot": 300_000, "just enough": 5000}, abs=1000
    )


def test_frequent_keywords_are_within_error_bounds_on_sample_data(spark, sample_shop):
    sql = f"""WITH {ACTIONS_CTE} SELECT search_keyword, count(*) FROM actions
        WHERE search_keyword IS NOT NULL GROUP BY search_keyword"""
    exact_counts = dict(collect_rows(run_sql(sample_shop(0.1), sql)))
    total = sum(exact_counts.values())
    approx_counts = dict(
        collect_rows(estimates.approx_frequent_keywords(spark, sample_shop(0.1)))
    )
    assert {
        keyword for keyword, count in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    assert all(
        exact_counts[k] >= 0.004 * total and abs(exact_counts[k] - n) <= 0.001 * total
        for k, n in approx_counts.items()
    )
