"""Next-page prediction using a first-order Markov model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, stack, when

from shoptrail.operators.fanout import explode_range
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordering import running_sum, top_k
from shoptrail.operators.pages import VIEW_ORDER, count_page_views, with_adjacent_views
from shoptrail.workspace import materialize


def predict_next_pages(actions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the actual and predicted next page for each non-final action from ``cutoff`` on.

    The prediction is the page's most frequent successor before the cutoff. If the page has no
    observed transitions, the prediction falls back to the page itself.
    """
    views = materialize(with_adjacent_views(count_page_views(actions), next=1))
    model = _most_frequent_successors(views, cutoff)
    numbered_views = running_sum(views, ["session_id"], VIEW_ORDER, steps=col("copies"))
    holdout_views = materialize(numbered_views.filter(col("action_time") >= cutoff))
    next_is_repeat = col("copy") < col("copies")
    return (
        explode_range(
            lookup_join(holdout_views, model, "page_id", "left"), "copies", "copy"
        )
        .select(
            "session_id",
            (col("steps") - col("copies") + col("copy")).alias("step_no"),
            "page_id",
            when(next_is_repeat, col("page_id"))
            .otherwise(col("next.page_id"))
            .alias("next_page"),
            coalesce("likeliest", "page_id").alias("predicted_page"),
        )
        .filter("next_page IS NOT NULL")
    )


def _most_frequent_successors(views: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each page's most frequent successor among transitions completed before ``cutoff``."""
    next_view_count = (col("next.action_time") < cutoff).cast("bigint")
    repeat_count = col("copies") - 1
    successors = stack(lit(2), "next.page_id", next_view_count, "page_id", repeat_count)
    transition_counts = (
        views.filter(col("action_time") < cutoff)
        .select("page_id", successors.alias("likeliest", "moves"))
        .filter("moves > 0")
        .groupBy("page_id", "likeliest")
        .agg(F.sum("moves").alias("moves"))
    )
    top_successors = top_k(
        transition_counts, ["page_id"], [desc("moves"), "likeliest"], 1
    )
    return top_successors.select("page_id", "likeliest")
