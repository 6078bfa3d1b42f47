"""Tests for physical plan properties that affect scalability: scans, shuffles and join skew."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from shoptrail.mining.communities import with_community_volumes
from shoptrail.mining.components import with_endpoint_components
from shoptrail.mining.patterns import project_suffixes
from shoptrail.models.recommendations import retrieve_pool_candidates
from shoptrail.operators import pages, sessions, stats
from shoptrail.plans import task_queue, traffic
from shoptrail.plans import sessions as session_jobs
from shoptrail.plans.inputs import DEFAULT_TASK, read_actions, read_task_sessions
from shoptrail.plans.warehouse import action_quality_report
from tests.support import executed_plan, collect_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield executed_plan


def find_action_log_scans(plan_text):
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "user_visit_action" in line
    ]


def test_main_report_scans_log_once_with_column_pruning_and_predicate_pushdown(
    spark, sample_shop, plan
):
    plan_text = plan(
        stats.session_aggr_stat(
            read_task_sessions(spark, sample_shop(0.001), DEFAULT_TASK)
        )
    )
    (scan,) = find_action_log_scans(plan_text)
    assert (
        "GreaterThanOrEqual(date,2019-09-01), LessThanOrEqual(date,2019-09-30)" in scan
    )
    assert (
        "struct<date:string,user_id:bigint,session_id:string,action_time:string>"
        in scan
    )
    assert "GreaterThanOrEqual(age,20), LessThanOrEqual(age,50)" in plan_text
    assert "ObjectHashAggregate" not in plan_text and "SortAggregate" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        action_quality_report,
        session_jobs.filter_sessions_by_keyword,
        session_jobs.peak_concurrent_sessions,
        session_jobs.robot_sessions,
        session_jobs.split_sessions_by_gap,
        task_queue.filter_sessions_per_task,
        traffic.activity_by_period,
        traffic.page_engagement,
        traffic.page_transitions,
        traffic.top_page_paths,
    ],
)
def test_log_is_scanned_once_and_partially_aggregated_before_first_shuffle(
    spark, sample_shop, plan, job
):
    plan_text = plan(job(spark, sample_shop(0.001)))
    (scan,) = find_action_log_scans(plan_text)
    first_stage = plan_text[: plan_text.index(scan)].rsplit(
        "Exchange hashpartitioning", 1
    )[1]
    assert "Aggregate" in first_stage
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_time_slice_filters_are_pushed_down(spark, sample_shop, plan):
    (scan,) = find_action_log_scans(
        plan(traffic.slice_by_time(spark, sample_shop(0.001)))
    )
    assert (
        "GreaterThanOrEqual(action_time,2019-09-15),LessThan(action_time,2019-09-15!)"
        in scan
    )


def test_page_conversion_shuffles_log_twice_without_broadcasts(
    spark, sample_shop, plan
):
    read_args = spark, sample_shop(0.001), DEFAULT_TASK
    with settings(spark, NO_BROADCAST_CONF):
        plan_text = plan(
            pages.page_conversion(
                read_actions(*read_args), read_task_sessions(*read_args), (1, 2)
            )
        )
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan_text)
    session_hour_agg = re.compile(r"Aggregate\(keys=\[session_id#\d+, hour#\w+\]")
    assert (
        len(
            [
                node
                for node in shuffle_inputs
                if "page_id" in node and not session_hour_agg.search(node)
            ]
        )
        == 2
    )


def test_joins_avoid_skew_on_dominant_community_or_candidate_pool(spark):
    ids_df = spark.range(20_000, numPartitions=8)
    nodes = ids_df.selectExpr(
        "id AS node", "1 AS degree", "if(id % 10 = 0, id, 1) AS community"
    )
    interests = ids_df.selectExpr("id AS user_id", "-1L AS shelf", "1L AS depth")
    pools = spark.range(1, 50).selectExpr(
        "-1L AS shelf", "id AS place", "id AS product_id"
    )
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        for joined_df in (
            with_community_volumes(nodes),
            retrieve_pool_candidates(interests, pools),
        ):
            partition_sizes = [
                size
                for _, size in collect_rows(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            ]
            assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000


def test_joins_avoid_skew_on_hub_account_or_frequent_pattern(spark):
    ids_df = spark.range(1, 20_001, numPartitions=8)
    edges = ids_df.selectExpr("id AS source", "0L AS target")
    components = spark.range(20_001).selectExpr(
        "id", "0L AS component", "if(id = 0, 20000, 1) AS n"
    )
    extensions = ids_df.selectExpr("array(0L, id) AS items", "0L AS item")
    frequent_items = spark.range(1).selectExpr("id AS item", "20000 AS count")
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        for joined_df in (
            with_endpoint_components(edges, components),
            project_suffixes(extensions, frequent_items, ["item"]),
        ):
            partition_sizes = [
                size
                for _, size in collect_rows(
                    joined_df.groupBy(spark_partition_id()).count()
                )
            ]
            assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 12_000


def test_aqe_splits_skewed_user_partition_in_profile_join(spark, plan):
    summaries = spark.range(300_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS session_id", "if(id % 3 = 0, 7, id) AS user_id"
    )
    profiles = spark.range(1000).selectExpr(
        "id AS user_id", *[f"id AS {f}" for f in sessions.PROFILE_FIELDS]
    )
    cluster_like_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
    }
    with settings(spark, cluster_like_conf):
        assert "skew=true" in plan(sessions.join_user_profile(summaries, profiles))
