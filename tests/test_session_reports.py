"""Tests for session summaries, task filters and reports, on a log small enough to check by hand."""

import logging
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.operators import filters, sessions, stats
from shoptrail.plans import reports
from shoptrail.plans.inputs import (
    DEFAULT_TASK,
    read_actions,
    read_task_sessions,
    read_users,
)
from tests.support import (
    make_action,
    append_rows,
    assert_rows,
    collect_rows,
    make_typed_actions,
)

USERS = [
    dict(user_id=1, age=20, professional="professional1", city="city1", sex="male"),
    dict(user_id=2, age=50, professional="professional2", city="city2", sex="female"),
    dict(user_id=3, age=51, professional="professional1", city="city2", sex="male"),
]
ACTION_LOG = [
    make_action("s1", "2019-09-01 7:00:00", 1, 1, search_keyword="青岚壶"),
    make_action("s1", "2019-09-01 7:00:01", 2, 1, search_keyword="岚壶"),
    make_action("s1", "2019-09-01 7:00:03", 1, 1, click_category_id=5),
    make_action("s1", "2019-09-01 7:00:02", 3, 1, click_category_id=5),
    make_action("s2", "2019-09-15 10:00:00", 1, 2, click_category_id=53),
    make_action("s3", "2019-09-30 23:59:00", 1, 2, order_category_ids="5,7"),
    make_action("s3", "2019-09-30 23:59:30", 2, 2, pay_category_ids="7"),
    make_action("s3", "2019-10-01 0:10:00", 3, 2, click_category_id=7),
    make_action("s4", "2019-09-10 12:00:00", 1, 3, click_category_id=7),
    make_action("s5", "2019-09-10 12:00:00", 1, 9, click_category_id=7),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return append_rows(
        tmp_path_factory.mktemp("shop"), user_visit_action=ACTION_LOG, user_info=USERS
    )


def make_session_lengths(spark, pairs):
    return spark.createDataFrame(pairs, "visit_length long, step_length long")


def test_sessions_are_truncated_at_date_range_boundary(spark, shop):
    summaries = sessions.summarize_sessions(
        read_actions(spark, shop, DEFAULT_TASK)
    ).filter("user_id < 3")
    assert_rows(
        summaries.select(
            "session_id", "visit_length", "step_length", *sessions.SESSION_LIST_COLUMNS
        ),
        [
            ("s1", 3, 4, ("岚壶", "青岚壶"), (5,)),
            ("s2", 0, 1, (), (53,)),
            ("s3", 30, 2, (), ()),
        ],
    )


def test_session_is_assigned_to_min_signed_in_user_id(spark):
    rows = [make_action("s", "2019-09-01 7:00:00", user=user) for user in (-1, 7, 4)]
    assert (
        sessions.summarize_sessions(make_typed_actions(spark, rows)).first().user_id
        == 4
    )


def test_duplicate_user_duplicates_sessions_in_profile_join(spark, shop):
    users = read_users(spark, shop)
    summaries = sessions.summarize_sessions(read_actions(spark, shop))
    joined_df = sessions.join_user_profile(
        summaries, users.union(users.filter("user_id = 1"))
    )
    assert sorted(row.session_id for row in joined_df.collect()) == [
        "s1",
        "s1",
        "s2",
        "s3",
        "s4",
    ]


@pytest.mark.parametrize(
    ("change", "kept"),
    [
        ({}, "s1 s2 s3"),
        ({"keywords": ("岚壶",)}, "s1"),
        ({"keywords": ("壶",)}, ""),
        ({"keywords": (*map(str, range(40)), "岚壶")}, "s1"),
        ({"category_ids": (5, 53)}, "s1 s2"),
        ({"category_ids": tuple(range(50))}, "s1"),
        ({"category_ids": (7,)}, ""),
        ({"sex": "female"}, "s2 s3"),
        ({"sex": "male,female"}, ""),
        ({"professionals": ("professional1",)}, "s1"),
        ({"cities": ("city9", "City1")}, ""),
        ({"end_age": None}, "s1 s2 s3 s4"),
        ({"start_age": 50, "end_age": 20}, ""),
    ],
)
def test_task_filters(spark, shop, change, kept):
    filtered_df = read_task_sessions(spark, shop, replace(DEFAULT_TASK, **change))
    assert sorted(row.session_id for row in filtered_df.collect()) == kept.split()


def test_range_filter_with_one_bound_is_ignored_with_warning(spark, shop, caplog):
    with caplog.at_level(logging.WARNING):
        assert (
            filters.filter_range(read_users(spark, shop), "age", 99, None).count() == 3
        )
    assert "Only one bound" in caplog.text


def test_main_report(spark, shop):
    visit_ratios = (0.33, 0.0, 0.0, 0.33, 0.0, 0.0, 0.0, 0.0, 0.0)
    step_ratios = (0.67, 0.33, 0.0, 0.0, 0.0, 0.0)
    assert_rows(
        reports.session_aggr_stat(spark, shop, taskid="t"),
        [("t", 3, *visit_ratios, *step_ratios)],
    )


def test_main_report_without_sessions_is_all_zero(spark, shop):
    report = reports.session_aggr_stat(
        spark, shop, task=replace(DEFAULT_TASK, cities=("city9",))
    )
    assert_rows(report.drop("taskid"), [(0, *[0.0] * 15)])


def test_rankings(spark, shop):
    assert_rows(
        reports.top_categories(spark, shop).drop("taskid"),
        [(5, 2, 1, 0), (53, 1, 0, 0), (7, 0, 1, 1)],
    )
    top_sessions = reports.top_sessions_per_category(spark, shop).drop("taskid")
    assert_rows(top_sessions, [(5, "s1", 2), (53, "s2", 1)])


def test_page_conversion_returns_every_step_with_repeated_or_unseen_pages(spark, shop):
    task = replace(DEFAULT_TASK, page_flow=(1, 2, 3, 1, 4, 5))
    assert_rows(
        reports.page_conversion(spark, shop, task=task).drop("taskid"),
        [
            (1, 1, 2, 4, 2, 0.5),
            (2, 2, 3, 2, 1, 0.5),
            (3, 3, 1, 1, 1, 1.0),
            (4, 1, 4, 4, 0, 0.0),
            (5, 4, 5, 0, 0, None),
        ],
    )


def test_session_detail_accepts_random_extract(spark, shop):
    detail = reports.session_detail(
        spark, shop, chosen=reports.session_random_extract(spark, shop)
    )
    assert_rows(detail.groupBy("sessionid").count(), [("s1", 4), ("s2", 1), ("s3", 2)])


def test_bucket_boundaries(spark):
    boundaries = [(n, n) for n in (3, 4, 6, 7, 9, 10, 30, 31, 60, 61)]
    lengths_df = make_session_lengths(
        spark,
        [(0, 1), *boundaries, *[(n, 2) for n in (1, 180, 181, 600, 601, 1800, 1801)]],
    )
    assert [
        n for _, n in collect_rows(stats.build_visit_length_histogram(lengths_df))
    ] == [2] * 8 + [1]
    assert [
        n for _, n in collect_rows(stats.build_step_length_histogram(lengths_df))
    ] == [9, 2, 2, 2, 2, 1]


@pytest.mark.parametrize(
    ("part", "whole", "ratio"), [(1, 8, 0.13), (29, 200, 0.15), (57, 200, 0.29)]
)
def test_ratios_round_half_up(spark, part, whole, ratio):
    lengths_df = make_session_lengths(
        spark, [(2, 1)] * part + [(0, 1)] * (whole - part)
    )
    assert stats.session_aggr_stat(lengths_df).first().visit_length_1s_3s_ratio == ratio


@given(
    st.lists(
        st.tuples(st.integers(0, 2000), st.integers(1, 70)), min_size=1, max_size=40
    )
)
def test_step_buckets_count_all_sessions_and_visit_buckets_exclude_zero_duration(
    spark, pairs
):
    counters = dict(
        collect_rows(stats.compute_session_counters(make_session_lengths(spark, pairs)))
    )
    nonzero_duration_count = sum(seconds > 0 for seconds, _ in pairs)
    assert counters["session_count"] == len(pairs)
    assert sum(counters.get(bucket.label, 0) for bucket in stats.STEP_BUCKETS) == len(
        pairs
    )
    assert (
        sum(counters.get(bucket.label, 0) for bucket in stats.VISIT_BUCKETS)
        == nonzero_duration_count
    )


def test_merged_partial_summaries_match_single_pass(spark, messy_shop):
    actions = read_actions(spark, messy_shop)
    partial_summaries = sessions.summarize_sessions(
        actions.repartition(5), by=["page_id"]
    )
    assert_rows(
        sessions.merge_sessions(partial_summaries),
        collect_rows(sessions.summarize_sessions(actions)),
    )
