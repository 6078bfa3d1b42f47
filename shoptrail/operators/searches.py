"""Search keyword rankings and click-through rates. Keywords are matched exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    when,
)

from shoptrail.functions.ratios import sum_if
from shoptrail.functions.times import MINUTE
from shoptrail.operators.cleaning import action_type_flags
from shoptrail.operators.ordering import first_within, top_k

# Attribution window: the minimum and maximum seconds from a search to a click, inclusive.
CLICK_THROUGH_WINDOW_SECONDS = (1, 5 * MINUTE)


def get_top_keywords_per_day(actions: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` keywords per date, ranked by session count, then search count."""
    counts = (
        actions.filter("search_keyword IS NOT NULL")
        .groupBy("date", col("search_keyword").alias("keyword"))
        .agg(
            count_distinct("session_id").alias("session_count"),
            count("*").alias("searches"),
        )
    )
    order = [desc("session_count"), desc("searches"), "keyword"]
    return top_k(counts, ["date"], order, k).select(
        "date", "rank_no", "keyword", "session_count", "searches"
    )


def compute_search_click_through(actions: DataFrame) -> DataFrame:
    """Compute the click-through rate for each keyword.

    A search is successful if a product click follows within the attribution window and no later
    than the next search.
    """
    type_flags = action_type_flags()
    events = (
        actions.filter(type_flags["search"] | type_flags["click"])
        .groupBy("session_id", "action_time", col("search_keyword").alias("keyword"))
        .agg(count("*").alias("copies"), bool_or(type_flags["click"]).alias("clicked"))
    )
    events_with_next = first_within(
        events,
        ["session_id"],
        "action_time",
        CLICK_THROUGH_WINDOW_SECONDS,
        next_click=when(col("clicked"), True),
        next_search=when(col("keyword").isNotNull(), True),
    )
    has_click = col("next_click.time") <= coalesce(
        "next_search.time", "next_click.time"
    )
    return (
        events_with_next.filter("keyword IS NOT NULL")
        .groupBy("keyword")
        .agg(
            F.sum("copies").alias("searches"),
            sum_if(has_click, col("copies")).alias("successes"),
        )
        .withColumn("click_rate", col("successes") / col("searches"))
    )
