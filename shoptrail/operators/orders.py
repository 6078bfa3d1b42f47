"""Unpaid order detection and last-click attribution of payments to ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    posexplode,
    size,
    unix_millis,
    when,
)

from shoptrail.operators.cleaning import action_type_flags, count_duplicates
from shoptrail.operators.joins import as_of_join
from shoptrail.operators.ordering import first_within


def find_unpaid_orders(actions: DataFrame, grace_seconds: int) -> DataFrame:
    """Return ordered products the user did not pay for, in any session, within the grace period."""
    type_flags = action_type_flags()
    product_ids = concat("order_product_ids", "pay_product_ids")
    is_order = col("place") < size("order_product_ids")
    product_events = (
        actions.filter(
            col("user_id").isNotNull() & (type_flags["order"] | type_flags["pay"])
        )
        .select("*", posexplode(product_ids).alias("place", "product_id"))
        .select(
            "user_id",
            "product_id",
            "action_time",
            when(is_order, col("session_id")).alias("ordered_in"),
        )
        .distinct()
    )
    with_next_payment = first_within(
        product_events,
        ["user_id", "product_id"],
        "action_time",
        (0, grace_seconds),
        payment=when(col("ordered_in").isNull(), True),
    )
    return with_next_payment.filter(
        "ordered_in IS NOT NULL AND payment IS NULL"
    ).select(
        "user_id",
        col("ordered_in").alias("session_id"),
        col("action_time").alias("order_time"),
        "product_id",
    )


def attribute_payments_to_ads(
    clicks: DataFrame, actions: DataFrame, window_seconds: int
) -> DataFrame:
    """Attribute each payment to the user's last ad click within the window, and aggregate by ad.

    Ties between clicks in the same millisecond go to the smallest ad id.
    """
    payments = count_duplicates(
        actions.filter(action_type_flags()["pay"]), "user_id", "action_time"
    )
    deduplicated_clicks = clicks.groupBy("user_id", "event_time").agg(
        F.min("ad_id").alias("ad_id")
    )
    click_age_ms = unix_millis("action_time") - unix_millis("event_time")
    attributed_payments = (
        as_of_join(
            payments, deduplicated_clicks, "user_id", "action_time", since="event_time"
        )
        .filter(click_age_ms <= window_seconds * 1000)
        .groupBy("ad_id")
        .agg(
            F.sum("copies").alias("payment_count"),
            count_distinct("user_id").alias("paying_users"),
        )
    )
    return (
        clicks.groupBy("ad_id")
        .agg(count("*").alias("click_count"))
        .join(attributed_payments, "ad_id", "left")
        .fillna(0, ["payment_count", "paying_users"])
    )
