"""User activity, retention and conversion metrics. Anonymous users are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    product,
    sequence,
    struct,
    weekday,
    when,
)

from shoptrail.functions.ratios import sum_if
from shoptrail.functions.times import to_utc_date
from shoptrail.operators.cleaning import action_type_flags
from shoptrail.workspace import materialize_with_metrics


def user_activity_profile(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return session count, active days, action counts and top category for each of ``users``.

    Grouping sets pre-aggregate by session, day and category in a single scan, which also spreads
    very active users across tasks. The subtotals are then rolled up to one row per user.
    """
    type_flags = {
        f"{action_type}_count": flag
        for action_type, flag in action_type_flags().items()
    }
    dimensions = ("session_id", "day", "click_category_id")
    subtotals = (
        actions.filter("user_id IS NOT NULL")
        .withColumns({"day": to_utc_date("action_time"), **type_flags})
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(
            count("*").alias("rows"),
            F.max("action_time").alias("latest"),
            *[count_if(name).alias(name) for name in type_flags],
        )
    )
    category = col("click_category_id")
    category_sort_key = when(category.isNotNull(), struct(-col("rows"), category))
    activity = subtotals.groupBy("user_id").agg(
        count("session_id").alias("session_count"),
        count("day").alias("active_days"),
        *[sum_if(col("day").isNotNull(), col(name)).alias(name) for name in type_flags],
        F.max("latest").alias("last_action_time"),
        F.min(category_sort_key)["click_category_id"].alias("top_category_id"),
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .fillna(0, ["session_count", "active_days", *type_flags])
    )


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by first active week. Weeks start on Monday."""
    day = to_utc_date("action_time")
    user_weeks = (
        actions.filter("user_id IS NOT NULL")
        .select("user_id", date_sub(day, weekday(day)).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def rolling_active_users(actions: DataFrame, window_days: Sequence[int]) -> DataFrame:
    """Count exact distinct users over each trailing window, for every date with actions.

    Each active day covers its user only until the user's next active day, which avoids double
    counting without a windowed distinct count. Users with the same date and coverage length are
    aggregated before being exploded over the following days.
    """
    next_active_date = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    covered_days = least(datediff(next_active_date, "date"), lit(max(window_days)))
    days_ago = col("days_ago")
    return (
        actions.select("user_id", "date")
        .distinct()
        .withColumn("lasting", covered_days)
        .groupBy("date", "lasting")
        .agg(count("user_id").alias("users"))
        .withColumn("days_ago", explode(sequence(lit(0), col("lasting") - 1)))
        .groupBy(date_add("date", days_ago).alias("date"))
        .agg(
            bool_or(days_ago == 0).alias("has_actions"),
            *[
                sum_if(days_ago < n, col("users")).alias(
                    f"users_{n}_day{'s' if n > 1 else ''}"
                )
                for n in window_days
            ],
        )
        .filter("has_actions")
        .drop("has_actions")
    )


def time_to_first_payment(actions: DataFrame) -> DataFrame:
    """Estimate the share of users who pay within ``wait_days`` of their first action.

    Uses the Kaplan-Meier estimator. Users who have not paid are right-censored on the log's last day.
    """
    day = to_utc_date("action_time")
    users, metrics = materialize_with_metrics(
        actions.groupBy("user_id").agg(
            F.min(day).alias("first_seen"),
            F.min(when(action_type_flags()["pay"], day)).alias("first_paid"),
            F.max(day).alias("last_seen"),
        ),
        last_day=F.max("last_seen").cast("string"),
    )
    observation_end = coalesce("first_paid", lit(metrics["last_day"]).cast("date"))
    # These unpartitioned windows process only one row per wait_days value.
    at_risk = F.sum(expr("first_payers + still_unpaid")).over(
        Window.orderBy(desc("wait_days"))
    )
    survival = product(expr("1 - first_payers / users_waiting")).over(
        Window.orderBy("wait_days")
    )
    return (
        users.filter("user_id IS NOT NULL")
        .groupBy(datediff(observation_end, "first_seen").alias("wait_days"))
        .agg(
            count("first_paid").alias("first_payers"),
            count_if(col("first_paid").isNull()).alias("still_unpaid"),
        )
        .select(
            "wait_days", at_risk.alias("users_waiting"), "first_payers", "still_unpaid"
        )
        .withColumn("paid_share", 1 - survival)
    )
