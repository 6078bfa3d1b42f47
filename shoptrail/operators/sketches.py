"""Approximate aggregations using mergeable, bounded-size sketches.

Distinct counts use theta sketches, which keep the 16,384 smallest hashes. They are exact up to
that cardinality, have a standard error of 0.8% above it, and are independent of row order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from shoptrail.functions.times import to_utc_date
from shoptrail.operators.fanout import block_join
from shoptrail.operators.joins import find_frequent_values
from shoptrail.workspace import materialize_with_metrics

LOG2_NOMINAL_ENTRIES = 14
PERCENTILES = (50, 90, 99)

# The percentile rank error is at most the day's session count divided by this value.
PERCENTILE_ACCURACY = 2000

_SKETCHES_PER_BLOCK = 4


def _theta_sketch(column: str) -> Column:
    return theta_sketch_agg(column, LOG2_NOMINAL_ENTRIES)


def estimate_daily_visitors(actions: DataFrame) -> DataFrame:
    """Count actions exactly and estimate distinct users and sessions per date and non-null city."""
    return (
        actions.filter("city_id IS NOT NULL")
        .groupBy("date", "city_id")
        .agg(
            count("*").alias("action_count"),
            theta_sketch_estimate(_theta_sketch("user_id")).alias("approx_users"),
            theta_sketch_estimate(_theta_sketch("session_id")).alias("approx_sessions"),
        )
    )


def estimate_session_percentiles(sessions: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of visit length and step length per start day."""
    metrics = ("visit_length", "step_length")
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        sessions.groupBy(to_utc_date("start_time").alias("start_day"))
        .agg(
            count("*").alias("session_count"),
            *[
                percentile_approx(name, quantiles, PERCENTILE_ACCURACY).alias(name)
                for name in metrics
            ],
        )
        .unpivot(["start_day", "session_count"], list(metrics), "metric", "values")
        .select(
            "start_day",
            "metric",
            "session_count",
            *[
                col("values")[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def find_frequent_keywords(actions: DataFrame, min_share: float) -> DataFrame:
    """Find keywords with roughly ``min_share`` or more of all searches, skipping the long tail."""
    return find_frequent_values(actions, "search_keyword", min_share).toDF(
        "keyword", "approx_searches"
    )


def build_daily_ad_sketches(clicks: DataFrame) -> DataFrame:
    """Build an exact click count and a persistable user sketch for each ad and day."""
    return clicks.groupBy("ad_id", to_utc_date("event_time").alias("click_day")).agg(
        count("*").alias("click_count"), _theta_sketch("user_id").alias("audience")
    )


def merge_ad_audiences(audiences: DataFrame) -> DataFrame:
    """Merge :func:`build_daily_ad_sketches` results from disjoint batches by ad and day."""
    return audiences.groupBy("ad_id", "click_day").agg(
        F.sum("click_count").alias("click_count"),
        theta_union_agg("audience", LOG2_NOMINAL_ENTRIES).alias("audience"),
    )


def estimate_ad_reach(audiences: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users per ad from :func:`build_daily_ad_sketches`."""
    cumulative_window = Window.partitionBy("ad_id").orderBy("click_day")
    cumulative_sketch = theta_union_agg("audience", LOG2_NOMINAL_ENTRIES).over(
        cumulative_window
    )
    return audiences.select(
        "ad_id",
        "click_day",
        "click_count",
        theta_sketch_estimate("audience").alias("daily_reach"),
        theta_sketch_estimate(cumulative_sketch).alias("total_reach"),
    )


def estimate_category_overlap(actions: DataFrame) -> DataFrame:
    """Estimate how many users clicked either and how many clicked both, per category pair.

    Actions are aggregated to one sketch per category, which avoids a self-join on user.
    """
    audiences, metrics = materialize_with_metrics(
        actions.filter("user_id IS NOT NULL AND click_category_id IS NOT NULL")
        .groupBy(col("click_category_id").alias("category"))
        .agg(_theta_sketch("user_id").alias("audience")),
        categories=count("*"),
    )
    union_size = theta_sketch_estimate(
        theta_union("a.audience", "b.audience", LOG2_NOMINAL_ENTRIES)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.audience", "b.audience")
    )
    return (
        block_join(
            audiences,
            audiences,
            [],
            lit(metrics["categories"] or 1),
            _SKETCHES_PER_BLOCK,
        )
        .filter("a.category < b.category")
        .select("a.category", "b.category", union_size, intersection_size)
        .toDF("category_a", "category_b", "approx_either", "approx_both")
        .withColumn("approx_both", least("approx_both", "approx_either"))
    )
