"""Session aggregations. Actions are grouped by ``session_id``, with no inactivity timeout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    flatten,
    sort_array,
    when,
)

from shoptrail.functions.text import join_with_commas, null_if
from shoptrail.functions.times import format_timestamp, seconds_between
from shoptrail.operators.cleaning import ID_LIST_COLUMNS
from shoptrail.operators.joins import lookup_join

PROFILE_FIELDS = ("age", "professional", "sex", "city")
SESSION_LIST_COLUMNS = ("search_keywords", "click_category_ids")

_MAX_VALUES_AS_FLAGS = 32


def summarize_sessions(
    actions: DataFrame,
    by: Sequence[str] = (),
    keywords: Sequence[str] | None = None,
    category_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per session with its user, times, lengths, keywords and clicked categories.

    ``user_id`` is the session's minimum user id. ``visit_length`` is in seconds, ``step_length``
    is the row count, and ``last_date`` is the latest ``date`` value. ``by`` lists additional
    grouping columns.

    Every aggregate is combined map-side, so even a huge session shuffles one row per input
    partition. Only the two sorted arrays grow with the number of distinct values. Spark prunes them
    when they are not selected, and ``keywords`` and ``category_ids`` restrict them to given values.
    """
    return actions.groupBy(*by, "session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        seconds_between(F.min("action_time"), F.max("action_time")).alias(
            "visit_length"
        ),
        count("*").alias("step_length"),
        F.max("date").alias("last_date"),
        *build_session_list_aggs(keywords, category_ids),
    )


def build_session_list_aggs(
    keywords: Sequence[str] | None, category_ids: Sequence[int] | None
) -> list[Column]:
    """Build the keyword and clicked-category aggregates, optionally limited to the given values."""
    return [
        _collect_distinct_values("search_keyword", "string", keywords).alias(
            "search_keywords"
        ),
        _collect_distinct_values("click_category_id", "bigint", category_ids).alias(
            "click_category_ids"
        ),
    ]


def _collect_distinct_values(
    column: str, data_type: str, allowed_values: Sequence | None
) -> Column:
    value = col(column)
    if allowed_values is None:
        return sort_array(collect_set(value))
    if len(allowed_values) > _MAX_VALUES_AS_FLAGS:
        return sort_array(collect_set(when(value.isin(list(allowed_values)), value)))
    # Unlike collect_set, one flag per value keeps the aggregation in whole-stage codegen.
    matches = [
        when(bool_or(value == target), target) for target in sorted(set(allowed_values))
    ]
    return array_compact(array(*matches).cast(f"array<{data_type}>"))


def aggregate_session_keywords(actions: DataFrame) -> DataFrame:
    """Return the search count and first search time for each session and keyword.

    Unlike the array in :func:`summarize_sessions`, these rows do not grow with session size.
    """
    return _aggregate_session_values(actions, "search_keyword", "searches")


def aggregate_session_categories(actions: DataFrame) -> DataFrame:
    """Return the click count and first click time for each session and category."""
    return _aggregate_session_values(actions, "click_category_id", "clicks")


def _aggregate_session_values(
    actions: DataFrame, column: str, count_alias: str
) -> DataFrame:
    return (
        actions.filter(col(column).isNotNull())
        .groupBy("session_id", column)
        .agg(count("*").alias(count_alias), F.min("action_time").alias("first_time"))
    )


def merge_sessions(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge session summaries from disjoint batches, matching the result of a full recompute.

    ``parts`` may have any subset of the :func:`summarize_sessions` columns, but ``visit_length``
    requires both ``start_time`` and ``end_time``.
    """

    def union_arrays(column: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(column))))

    merge_aggs = {
        "user_id": F.min("user_id"),
        "start_time": F.min("start_time"),
        "end_time": F.max("end_time"),
        "visit_length": seconds_between(F.min("start_time"), F.max("end_time")),
        "step_length": F.sum("step_length"),
        "last_date": F.max("last_date"),
        **{column: union_arrays(column) for column in SESSION_LIST_COLUMNS},
    }
    selected_aggs = [
        agg.alias(name) for name, agg in merge_aggs.items() if name in parts.columns
    ]
    return parts.groupBy(*by, "session_id").agg(*selected_aggs)


def join_user_profile(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's age, profession, sex and city, dropping guests and unmatched users.

    ``user_id`` must be unique in ``users``. Spark broadcasts that table if it is small enough;
    otherwise AQE splits partitions skewed by users with very many sessions.
    """
    return sessions.join(users.select("user_id", *PROFILE_FIELDS), "user_id").select(
        *sessions.columns, *PROFILE_FIELDS
    )


def filter_actions_by_sessions(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep the actions whose ``session_id`` occurs in ``sessions``."""
    if "step_length" in sessions.columns:
        session_sizes = sessions.select("session_id", "step_length")
        return lookup_join(
            actions, session_sizes, "session_id", "left_semi", weight="step_length"
        )
    return lookup_join(
        actions, sessions.select("session_id"), "session_id", "left_semi"
    )


def session_detail(actions: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return all actions whose ``session_id`` is in ``chosen`` as flat report rows."""
    return filter_actions_by_sessions(actions, chosen).select(
        col("user_id").alias("userid"),
        col("session_id").alias("sessionid"),
        col("page_id").alias("pageid"),
        format_timestamp("action_time").alias("actiontime"),
        col("search_keyword").alias("searchkeyword"),
        col("click_category_id").alias("clickcategoryid"),
        col("click_product_id").alias("clickproductid"),
        *[
            null_if(join_with_commas(col(name)), "").alias(name.replace("_", ""))
            for name in ID_LIST_COLUMNS
        ],
    )
