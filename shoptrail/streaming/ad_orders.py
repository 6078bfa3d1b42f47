"""Stream-stream join that matches ad clicks with subsequent orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    timestamp_seconds,
    unix_millis,
)

from shoptrail.functions.times import period_index, to_utc_date
from shoptrail.operators.ad_clicks import is_timely
from shoptrail.operators.cleaning import action_type_flags, count_duplicates
from shoptrail.operators.fanout import explode_range
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.incremental import IncrementalTable
from shoptrail.streaming.lookups import union_with_fresh_flag, filter_by_changed_keys
from shoptrail.streaming.run import StreamRun, foreach_batch
from shoptrail.workspace import materialize

_CLICK_COLUMNS = ("message_id", "user_id", "ad_id", "click_time")
_ORDER_COLUMNS = ("session_id", "order_time")


def match_orders(
    clicks_df: DataFrame, actions_df: DataFrame, run: StreamRun, window_seconds: int
) -> DataFrame:
    """Match each on-time click with the same user's orders in the next ``window_seconds``.

    Matched pairs are appended to the ``matches`` table.

    Orders can arrive arbitrarily late and either stream may run ahead, so state can never be
    evicted and would grow unbounded in Spark's built-in stream-stream join. Both sides are stored
    in a table instead. Each batch is joined with itself and with the stored events for its users
    and time periods, so each pair is emitted once, by the batch in which its second event arrives.
    """
    events_df = _union_event_streams(clicks_df, actions_df, window_seconds)
    events_table = IncrementalTable(
        run.path("clicks_and_orders"), count_duplicates(events_df), cluster_by="day"
    )
    matches_table = IncrementalTable(
        run.path("matches"), events_df.select(*_CLICK_COLUMNS, *_ORDER_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = events_table.apply(batch_id, count_duplicates(batch_df))
        existing_df = events_table.read(
            before=batch_id, within=new_df, only=filter_by_changed_keys(new_df, "slot")
        )
        matches_df = materialize(_find_new_matches(existing_df, new_df, window_seconds))
        matches_table.apply(batch_id, explode_range(matches_df, "copies", "copy"))

    run.execute(matches=foreach_batch(events_df, process_batch))
    return matches_table.read()


def _union_event_streams(
    clicks_df: DataFrame, actions_df: DataFrame, window_seconds: int
) -> DataFrame:
    """Union clicks and orders, adding a ``slot`` join key of user ID and ``window_seconds`` period.

    Each order is also replicated to the preceding period. Keying by slot reduces skew by spreading
    a high-volume user across tasks, and limits each order's comparisons to clicks close in time.
    """
    click_events_df = (
        clicks_df.filter(is_timely())
        .withColumnRenamed("event_time", "click_time")
        .select(
            *_CLICK_COLUMNS, period_index("click_time", window_seconds).alias("period")
        )
    )
    order_period = period_index("order_time", window_seconds)
    order_events_df = (
        actions_df.filter(action_type_flags()["order"] & col("user_id").isNotNull())
        .withColumnRenamed("action_time", "order_time")
        .select(
            "user_id",
            *_ORDER_COLUMNS,
            explode(array(order_period - 1, order_period)).alias("period"),
        )
        # Clicks never predate the Unix epoch, so negative periods cannot match.
        .filter("period >= 0")
    )
    return click_events_df.unionByName(
        order_events_df, allowMissingColumns=True
    ).select(
        *_CLICK_COLUMNS,
        *_ORDER_COLUMNS,
        concat_ws("/", "user_id", "period").alias("slot"),
        to_utc_date(timestamp_seconds(col("period") * window_seconds)).alias("day"),
    )


def _find_new_matches(
    existing_df: DataFrame, new_df: DataFrame, window_seconds: int
) -> DataFrame:
    """Return matches involving a new click or order, with their occurrence count in ``copies``."""
    events_df = union_with_fresh_flag(existing_df, new_df)
    clicks_df = events_df.filter("click_time IS NOT NULL").drop(*_ORDER_COLUMNS)
    orders_df = events_df.filter("order_time IS NOT NULL").selectExpr(
        "slot", *_ORDER_COLUMNS, "fresh AS fresh_order", "copies AS orders"
    )
    delay_ms = unix_millis("order_time") - unix_millis("click_time")
    return (
        lookup_join(clicks_df, orders_df, "slot")
        .filter(
            expr("fresh OR fresh_order") & delay_ms.between(0, window_seconds * 1000)
        )
        .selectExpr(*_CLICK_COLUMNS, *_ORDER_COLUMNS, "copies * orders AS copies")
    )
