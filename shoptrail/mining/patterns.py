"""Exact mining of frequent category sets and page sequences using prefix-based pattern growth."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from shoptrail.functions.text import join_with_commas
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.pages import count_page_views
from shoptrail.workspace import materialize, get_shuffle_partitions

LONGEST_PATTERN = 4

# Sessions with more views than this are compressed before being collected into a single row.
MOST_VIEWS_UNCONDENSED = 500


@dataclass(frozen=True)
class MinSupport:
    """Minimum support: both 1/``one_in`` of all sessions and ``at_least`` sessions are required."""

    one_in: int
    at_least: int

    def among(self, num_sessions: int) -> int:
        """Return the minimum support count for the given total number of sessions."""
        return max(-(-num_sessions // self.one_in), self.at_least)


def frequent_category_sets(actions: DataFrame, min_support: MinSupport) -> DataFrame:
    """Return the frequent sets of one to four categories clicked within a session.

    Each set is mined as a sorted sequence. Infrequent categories are filtered out before
    collecting each session's categories, which bounds the row size.
    """
    session_categories = materialize(
        actions.filter("click_category_id IS NOT NULL")
        .select("session_id", "click_category_id")
        .distinct()
    )
    min_count, frequent_categories = _find_frequent_items(
        session_categories, "click_category_id", min_support
    )
    baskets = (
        lookup_join(
            session_categories, frequent_categories, "click_category_id", "left_semi"
        )
        .groupBy("session_id")
        .agg(sort_array(collect_list("click_category_id")).alias("items"))
    )
    return _mine_frequent_subsequences(baskets, min_count).toDF(
        "category_ids", "set_size", "session_count"
    )


def frequent_page_sequences(actions: DataFrame, min_support: MinSupport) -> DataFrame:
    """Return the frequent sequences of two to four pages, allowing gaps between pages."""
    views = materialize(count_page_views(actions))
    session_pages = materialize(
        views.groupBy("session_id", "page_id").agg(
            F.min("action_time").alias("first"),
            F.max("action_time").alias("last"),
            count("*").alias("views"),
        )
    )
    min_count, frequent_pages = _find_frequent_items(
        session_pages, "page_id", min_support
    )
    compressed_views = _compress_long_sessions(
        lookup_join(views, frequent_pages, "page_id", "left_semi"),
        lookup_join(session_pages, frequent_pages, "page_id", "left_semi"),
    )
    page_run = array_repeat(
        "page_id", least("copies", lit(LONGEST_PATTERN)).cast("int")
    )
    sorted_runs = sort_array(collect_list(struct("action_time", page_run.alias("run"))))
    sequences = compressed_views.groupBy("session_id").agg(
        flatten(sorted_runs["run"]).alias("items")
    )
    patterns = _mine_frequent_subsequences(
        sequences.filter("size(items) > 1"), min_count
    )
    return patterns.toDF("page_ids", "page_count", "session_count").filter(
        "page_count > 1"
    )


def _compress_long_sessions(views: DataFrame, session_pages: DataFrame) -> DataFrame:
    """Compress long sessions while preserving all of their subsequences of up to four pages.

    Any such subsequence can be matched with its first two pages as early as possible and its last
    two as late as possible. Define a boundary as a second containing a page's first or last view.
    The outer two pages then fall on boundaries, and each inner page is either on a boundary or is
    the first or last view of that page between two boundaries. Keeping only those views bounds
    the session length by a function of the number of frequent pages.
    """
    boundary_times = sort_array(flatten(collect_list(array("first", "last"))))
    boundaries = (
        session_pages.groupBy("session_id")
        .agg(boundary_times.alias("marks"), F.sum("views").alias("views"))
        .filter(col("views") > MOST_VIEWS_UNCONDENSED)
    )
    views_with_boundaries = lookup_join(
        views, boundaries, "session_id", "left", weight="views"
    )
    action_time = col("action_time")
    interval_index = array_position(
        sort_array(concat("marks", array(action_time))), action_time
    )
    view = struct("action_time", "copies")
    compressed_views = (
        views_with_boundaries.filter("marks IS NOT NULL")
        .groupBy(
            "session_id",
            "page_id",
            interval_index,
            array_contains("marks", action_time),
        )
        .agg(array_distinct(array(F.min(view), F.max(view))).alias("kept"))
        .select("session_id", "page_id", inline("kept"))
    )
    return (
        views_with_boundaries.filter("marks IS NULL")
        .select(compressed_views.columns)
        .unionByName(compressed_views)
    )


def _find_frequent_items(
    session_items: DataFrame, item_col: str, min_support: MinSupport
) -> tuple[int, DataFrame]:
    """Return the minimum support count and frequent items, given distinct (session, item) rows."""
    min_count = min_support.among(session_items.select("session_id").distinct().count())
    return min_count, session_items.groupBy(item_col).count().filter(
        col("count") >= min_count
    ).select(item_col)


def _mine_frequent_subsequences(sequences: DataFrame, min_count: int) -> DataFrame:
    """Return (text, length, count) for subsequences of ``items`` in at least ``min_count`` rows.

    As in PrefixSpan (Pei et al., 2001), a frequent pattern is extended only by the items that
    follow its earliest occurrence. If the frequent patterns are small enough to broadcast, only
    counts are shuffled, not sequences; otherwise, the most frequent patterns are salted.
    """
    suffixes = materialize(
        sequences.groupBy("items")
        .agg(count("*").alias("rows"))
        .repartition(get_shuffle_partitions(sequences.sparkSession), "items")
    )
    pattern_cols, results = [], []
    for length in range(1, LONGEST_PATTERN + 1):
        pattern_cols.append(f"item_{length}")
        candidates = suffixes.withColumn(
            pattern_cols[-1], explode(array_distinct("items"))
        )
        support_counts = candidates.groupBy(pattern_cols).agg(
            F.sum("rows").alias("count")
        )
        frequent_patterns = materialize(
            support_counts.filter(col("count") >= min_count)
        )
        results.append(
            frequent_patterns.select(
                join_with_commas(array(pattern_cols)), lit(length), "count"
            )
        )
        if length < LONGEST_PATTERN:
            suffixes = project_suffixes(candidates, frequent_patterns, pattern_cols)
    return reduce(lambda acc, df: acc.union(df), results)


def project_suffixes(
    candidates: DataFrame, frequent_patterns: DataFrame, pattern_cols: list[str]
) -> DataFrame:
    """Keep rows with a frequent pattern and trim ``items`` to the suffix after that pattern."""
    join_key = array(pattern_cols).alias("pattern")
    pattern_counts = frequent_patterns.select(join_key, "count")
    matched = lookup_join(
        candidates.select("*", join_key),
        pattern_counts,
        "pattern",
        "left_semi",
        weight="count",
    )
    suffix_start = array_position("items", col(pattern_cols[-1])).cast("int") + 1
    return matched.drop("pattern").withColumn(
        "items", F.slice("items", suffix_start, size("items"))
    )
