"""Test time-bucketed window helpers and skew-resistant joins against naive implementations."""

from datetime import datetime, timezone

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, unix_seconds, when

from shoptrail.operators import fanout, joins, ordering
from shoptrail.operators.funnels import funnel_depth
from tests.support import assert_rows, executed_plan, collect_rows, settings

# Epoch seconds clustered around a few time bucket boundaries, including pre-epoch values.
SECONDS = st.builds(
    lambda bucket, offset: bucket * ordering.SLICE_SECONDS + offset,
    st.sampled_from([-1, 0, 1, 2, 5]),
    st.sampled_from([-300, -60, -59, -1, 0, 1, 59, 60, 300, 1800]),
)
EVENT = st.tuples(st.integers(0, 1), SECONDS, st.integers(0, 3))
EVENTS = st.lists(EVENT, min_size=25, max_size=60)


def events(spark, rows):
    keys, seconds, values = zip(*rows)
    timestamps = [datetime.fromtimestamp(second, timezone.utc) for second in seconds]
    table = pa.table(
        {"key": keys, "second": seconds, "value": values, "time": timestamps}
    )
    return spark.createDataFrame(table)


@given(EVENTS)
def test_neighbors(spark, rows):
    rows = sorted(set(rows))

    def get_neighbor(index, offset):
        exists = (
            0 <= index + offset < len(rows)
            and rows[index + offset][0] == rows[index][0]
        )
        return rows[index + offset][1:] if exists else (None, None)

    result = ordering.with_neighbors(
        events(spark, rows), ["key"], ["time", "value"], a=-1, b=3
    )
    assert_rows(
        result.select(
            "key", unix_seconds("a.time"), "a.value", unix_seconds("b.time"), "b.value"
        ),
        [
            (row[0], *get_neighbor(n, -1), *get_neighbor(n, 3))
            for n, row in enumerate(rows)
        ],
    )


@given(EVENTS)
def test_running_sum(spark, rows):
    result = ordering.running_sum(
        events(spark, rows), ["key"], ["time"], total=col("value")
    )
    assert_rows(
        result.select("key", "second", "total"),
        [
            (key, t, sum(v for k, s, v in rows if k == key and s <= t))
            for key, t, _ in rows
        ],
    )


@given(EVENTS, st.sampled_from([(0, 60), (1, 300), (1, 7200)]))
def test_first_within(spark, rows, bounds):
    def find_first_match(key, t):
        matches = [
            (s, v)
            for k, s, v in rows
            if k == key and v > 1 and bounds[0] <= s - t <= bounds[1]
        ]
        return min(matches, default=(None, None))

    match_value = when(col("value") > 1, col("value"))
    result = ordering.first_within(
        events(spark, rows), ["key"], "time", bounds, hit=match_value
    )
    assert_rows(
        result.select("key", "second", unix_seconds("hit.time"), "hit.value"),
        [(key, t, *find_first_match(key, t)) for key, t, _ in rows],
    )


@given(EVENTS)
def test_sum_within(spark, rows):
    result = ordering.sum_within(
        events(spark, rows), ["key"], "time", 60, total=col("value")
    )
    assert_rows(
        result.select("key", "second", "total"),
        [
            (key, t, sum(v for k, s, v in rows if k == key and t <= s < t + 60))
            for key, t, _ in rows
        ],
    )


@given(EVENTS, st.lists(EVENT, min_size=3, max_size=10))
def test_as_of_join(spark, rows, history):
    expected = []
    for key, t, _ in rows:
        candidates = [(s, v) for k, s, v in history if k == key and s <= t]
        expected += [(key, t, max(candidates)[1])] if candidates else []
    versions = events(spark, history).select("key", col("time").alias("since"), "value")
    result = joins.as_of_join(
        events(spark, rows).drop("value"), versions, "key", "time", "since"
    )
    assert_rows(result.select("key", "second", "value"), expected)


@given(EVENTS, st.lists(st.integers(0, 2), min_size=5, max_size=12))
def test_funnel_depth(spark, rows, stages):
    depths = dict.fromkeys({key for key, _, _ in rows}, 0)
    for key, _, stage in sorted(rows + rows[:5]):
        depths[key] += stages[depths[key] : depths[key] + 1] == [stage]
    steps = events(spark, rows + rows[:5]).toDF(
        "session_id", "second", "stage", "action_time"
    )
    assert_rows(
        funnel_depth(steps, stages).select("session_id", "depth"), list(depths.items())
    )


def make_skewed_facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(24_000, numPartitions=8).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_standard_join(spark, how):
    facts = make_skewed_facts(spark)
    lookup = spark.range(100).selectExpr("id % 50 AS key", "id")
    with settings(spark, {joins.BROADCAST_THRESHOLD_CONF: "100b"}):
        result = joins.lookup_join(facts, lookup, "key", how)
        assert "Broadcast" not in executed_plan(result)
        assert_rows(result, collect_rows(facts.join(lookup, "key", how)))


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("10MB", True), ("900k", False), ("-1", False)]
)
def test_lookup_join_broadcasts_based_on_measured_size(spark, limit, is_broadcast):
    lookup_1mb = spark.range(100).selectExpr(
        "id AS key", "repeat('x', 10000 + int(id)) AS text"
    )
    with settings(spark, {joins.BROADCAST_THRESHOLD_CONF: limit}):
        facts = spark.range(1_000_000).toDF("key")
        plan = executed_plan(joins.lookup_join(facts, lookup_1mb, "key"))
    assert ("Exchange hashpartitioning" not in plan) == is_broadcast


def test_salting_distributes_duplicate_hot_key_rows_and_null_keys_evenly(spark):
    with settings(
        spark,
        {joins.BROADCAST_THRESHOLD_CONF: "-1", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = joins.lookup_join(
            make_skewed_facts(spark), spark.range(9).toDF("key"), "key", "left"
        )
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_explode_range_generates_indices_across_chunk_boundaries(spark):
    limits = [
        1,
        fanout.INDICES_PER_CHUNK,
        fanout.INDICES_PER_CHUNK + 1,
        3 * fanout.INDICES_PER_CHUNK,
    ]
    result = fanout.explode_range(
        spark.createDataFrame(pa.table({"n": limits})), "n", "i"
    )
    assert_rows(result, [(n, i) for n in limits for i in range(1, n + 1)])


def test_block_join_finds_each_pair_once(spark):
    num_rows = 2 * fanout.ROWS_PER_BLOCK + 1
    df = spark.range(num_rows).withColumn("key", lit(1))
    result = fanout.block_join(df, df, ["key"], lit(num_rows)).select("a.id", "b.id")
    assert_rows(result, [(a, b) for a in range(num_rows) for b in range(num_rows)])
