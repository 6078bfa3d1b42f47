"""Deterministic session-level sampling.

Sessions are selected by a hash of their id and the seed, so the same seed yields the same sample
regardless of row order or task retries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    least,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from shoptrail.functions.text import join_with_commas
from shoptrail.functions.times import DAY, HOUR, format_timestamp, period_index
from shoptrail.operators.ordering import top_k
from shoptrail.operators.sessions import filter_actions_by_sessions, summarize_sessions
from shoptrail.operators.stats import BUCKETS, SESSION_COUNT, build_bucket_histogram
from shoptrail.workspace import materialize

_HASH_RANGE = 2**52


def _seeded_hash(column: str, seed: int) -> Column:
    return pmod(xxhash64(lit(seed).cast("bigint"), column), lit(_HASH_RANGE))


def sample_sessions_stratified(
    sessions: DataFrame, samples_per_day: int, seed: int
) -> DataFrame:
    """Sample ``samples_per_day`` sessions from each day (all, if fewer), stratified by hour.

    Hourly quotas come from systematic sampling with a random start. They sum exactly to the daily
    sample size, and each differs from the hour's proportional allocation by less than one.
    """
    sessions = materialize(
        sessions.withColumn("_hour", period_index("start_time", HOUR))
    )
    day_window = Window.partitionBy("_day")
    hour_count = col("count")
    day_count = F.sum("count").over(day_window)
    running_count = F.sum("count").over(day_window.orderBy("_hour"))

    def cumulative_quota(count: Column) -> Column:
        position = (
            count * least(lit(samples_per_day), day_count)
            + _seeded_hash("_day", seed) % day_count
        )
        return call_function("div", position, day_count)

    quotas = (
        sessions.groupBy(period_index("start_time", DAY).alias("_day"), "_hour")
        .count()
        .select(
            "_hour",
            (
                cumulative_quota(running_count)
                - cumulative_quota(running_count - hour_count)
            ).alias("_quota"),
        )
    )
    return (
        top_k(
            sessions,
            ["_hour"],
            [_seeded_hash("session_id", seed), "session_id"],
            samples_per_day,
        )
        .join(quotas, "_hour")
        .filter("rank_no <= _quota")
        .drop("_hour", "rank_no", "_quota")
    )


def session_random_extract(
    actions: DataFrame, sessions: DataFrame, samples_per_day: int, seed: int
) -> DataFrame:
    """Format a sample from :func:`sample_sessions_stratified` as report rows.

    Keyword and category lists are aggregated only for the sampled sessions.
    """
    candidates = sessions.select("session_id", "start_time", "step_length")
    sampled_sessions = sample_sessions_stratified(candidates, samples_per_day, seed)
    return summarize_sessions(
        filter_actions_by_sessions(actions, sampled_sessions)
    ).select(
        col("session_id").alias("sessionid"),
        format_timestamp("start_time").alias("starttime"),
        join_with_commas(col("search_keywords")).alias("searchkeywords"),
        join_with_commas(col("click_category_ids")).alias("clickcategoryids"),
    )


def sample_whole_sessions(actions: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample entire sessions, each with probability ``fraction``, without a shuffle."""
    return actions.filter(
        _seeded_hash("session_id", seed) < int(fraction * _HASH_RANGE)
    )


def compute_sample_shares(sample: DataFrame) -> DataFrame:
    """Compute each bucket's share of the sampled sessions, or null if the sample is empty."""
    return build_bucket_histogram(sample, BUCKETS).select(
        "bucket",
        col("all_sessions").alias("sample_size"),
        try_divide(SESSION_COUNT, "all_sessions").alias("share"),
    )
