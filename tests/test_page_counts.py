"""Test page path and transition counts: short sessions shuffle once, long ones use time buckets."""

import itertools
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit, nullif

from shoptrail import workspace
from shoptrail.operators import joins, pages
from shoptrail.plans import traffic, traffic_sql
from tests.support import (
    make_action,
    append_rows,
    assert_matches_sql,
    assert_rows,
    executed_plan,
    collect_rows,
    make_typed_actions,
    utc,
)

START_TIME = utc("2019-09-01 22:00:00")
JOBS = ["top_page_paths", "page_transitions"]

# Thresholds that classify all, some or none of the sessions as long.
LONG_SESSION_LIMITS = [1, 30, 10**6]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_TASK", 100)


def make_session_actions(session, page_ids, minutes=25):
    return [
        make_action(session, START_TIME + timedelta(minutes=minutes * n), page)
        for n, page in enumerate(page_ids)
    ]


@pytest.fixture
def odd_actions(spark):
    """Build synthetic typed actions with duplicates, timestamp ties, null pages and a null session."""
    rows = (
        make_session_actions("crawler", [n * n % 7 for n in range(150)], minutes=7)
        + make_session_actions("loop", [1, 2, 3, 4] * 3)
        + make_session_actions("twice", [1, 2, 2, 3, 4, 4]) * 2
        + make_session_actions("at once", [4, 3, 3, None, 2, 1], minutes=0)
        + make_session_actions("gaps", [1, None, None, 2, 3, None, 4, 1, None]) * 2
        + make_session_actions("alone", [1])
        + make_session_actions("nameless", [1, 2, 3, 4, 9])
    )
    return make_typed_actions(spark, rows).withColumn(
        "session_id", nullif("session_id", lit("nameless"))
    )


def compute_expected_counts(actions, extract_patterns):
    """Count distinct non-null sessions and total occurrences for each extracted pattern."""
    pages_by_session = defaultdict(list)
    sessions_by_pattern = defaultdict(set)
    occurrences = Counter()
    for session, page in collect_rows(
        actions.sort(*pages.VIEW_ORDER).select("session_id", "page_id")
    ):
        pages_by_session[session].append(page)
    for session, page_ids in pages_by_session.items():
        for pattern in extract_patterns(page_ids):
            sessions_by_pattern[pattern].add(session)
            occurrences[pattern] += 1
    return [
        (pattern, len(sessions_by_pattern[pattern] - {None}), count)
        for pattern, count in occurrences.items()
    ]


@pytest.mark.parametrize("job", JOBS)
def test_short_sessions_are_shuffled_once(spark, tmp_path, job):
    rows = [
        row
        for n in range(40)
        for row in make_session_actions(f"s{n}", [n % 3, 4, 5, n % 7, 4, 5, 5, 6])
    ]
    shop = append_rows(tmp_path, user_visit_action=rows)
    result = getattr(traffic, job)(spark, shop)
    shuffles = re.findall(
        r"Exchange .*hashpartitioning\(.*session_id", executed_plan(result)
    )
    assert len(shuffles) == 1
    assert_matches_sql(result, shop, getattr(traffic_sql, job.upper()))


@pytest.mark.parametrize("limit", LONG_SESSION_LIMITS)
def test_page_paths_handle_edge_cases(odd_actions, monkeypatch, limit):
    def extract_paths(page_ids):
        steps = [page for page, _ in itertools.groupby(page_ids)]
        for path in zip(steps, steps[1:], steps[2:], steps[3:]):
            if path[-1] is not None:
                yield ",".join(str(page) for page in path if page is not None)

    monkeypatch.setattr(pages, "LONG_SESSION", limit)
    assert_rows(
        pages.top_page_paths(odd_actions, 4, 100),
        compute_expected_counts(odd_actions, extract_paths),
    )


@pytest.mark.parametrize("limit", LONG_SESSION_LIMITS)
def test_page_transitions_handle_edge_cases(odd_actions, monkeypatch, limit):
    def extract_transitions(page_ids):
        return [pair for pair in itertools.pairwise(page_ids) if pair[1] is not None]

    transition_counts = compute_expected_counts(odd_actions, extract_transitions)
    outgoing_counts = Counter()
    for (source, _), _, count in transition_counts:
        outgoing_counts[source] += count
    monkeypatch.setattr(pages, "LONG_SESSION", limit)
    assert_rows(
        pages.page_transitions(odd_actions),
        [
            (*pair, count, sessions, count / outgoing_counts[pair[0]])
            for pair, sessions, count in transition_counts
        ],
    )


def test_page_view_counts_match_when_prepartitioned_by_session(odd_actions):
    views = pages.count_page_views(
        odd_actions.repartition(3, "session_id"), dealt_by="session_id"
    )
    assert_rows(views, collect_rows(pages.count_page_views(odd_actions)))


def test_count_threshold_detects_hot_key_below_fraction_threshold(spark):
    df = spark.range(1000).selectExpr("if(id < 30, -1, id) AS value")
    assert_rows(joins.summarize_frequencies(df, "value", 0.05), [(1000, ())])
    assert_rows(
        joins.summarize_frequencies(df, "value", 0.05, enough=30), [(1000, ((-1, 30),))]
    )
