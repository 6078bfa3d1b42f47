"""Validate and normalize raw input tables into the typed DataFrames used by all analyses."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from functools import lru_cache, reduce
from operator import or_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    rank,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.text import parse_id_list, parse_json_object, null_if
from shoptrail.functions.times import (
    parse_utc_timestamp,
    date_literal,
    is_valid_date,
    is_valid_timestamp,
    to_utc_date,
)
from shoptrail.operators.joins import HOT_KEY_FRACTION, summarize_frequencies
from shoptrail.workspace import fits_one_task, estimate_num_partitions

NULL_ID_SENTINEL = -1
OPTIONAL_ID_COLUMNS = ("user_id", "click_category_id", "click_product_id", "city_id")
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def _build_validation_rules() -> dict[str, Column]:
    """Return the conditions a raw action must satisfy, keyed by rejection reason."""
    return {
        "no_session": col("session_id").isNotNull() & (col("session_id") != ""),
        "bad_date": is_valid_date(col("date")),
        "bad_time": is_valid_timestamp(col("action_time")),
    }


def rejection_reason() -> Column:
    """Return the name of the first validation rule a raw action fails, or null if it is valid."""
    return coalesce(
        *[when(~rule, reason) for reason, rule in _build_validation_rules().items()]
    )


def scan_actions(actions: DataFrame, start: date, end: date) -> DataFrame:
    """Filter raw or typed actions to those with ``date`` from ``start`` to ``end``, inclusive.

    Raw dates are compared as strings, which orders valid dates correctly and allows predicate
    pushdown. Sessions that cross a range boundary are truncated.
    """
    if dict(actions.dtypes)["date"] == "string":
        return actions.filter(col("date").between(start.isoformat(), end.isoformat()))
    return actions.filter(col("date").between(date_literal(start), date_literal(end)))


def scan_time_ranges(
    actions: DataFrame, ranges: Sequence[tuple[datetime, datetime]]
) -> DataFrame:
    """Filter raw or typed actions to ``[start, end)`` time ranges, using predicate pushdown.

    Hours in raw timestamps are not always zero-padded, so only the date prefix can be compared as
    a string. For raw input, all rows of any day that overlaps a range are kept.
    """
    action_time = col("action_time")
    if dict(actions.dtypes)["action_time"] == "string":
        epsilon = timedelta(microseconds=1)
        # The date is followed by a space, and "!" is the next character in sort order.
        ranges = [
            (_format_utc_date(start), _format_utc_date(end - epsilon) + "!")
            for start, end in ranges
        ]
    return actions.filter(
        reduce(
            or_, [(action_time >= start) & (action_time < end) for start, end in ranges]
        )
    )


def _format_utc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(timezone.utc).date().isoformat()


def normalize_actions(raw: DataFrame) -> DataFrame:
    """Drop invalid raw actions and cast the rest to the typed schema, in batch or streaming mode.

    ``-1`` and empty strings become null, and comma-separated lists become arrays of ids. Session
    ids and keywords are preserved verbatim, and rows are not deduplicated.
    """
    is_valid, typed_columns = _get_normalization_rules(raw.sparkSession.sparkContext)
    return raw.filter(is_valid).withColumns(typed_columns)


@lru_cache(maxsize=1)
def _get_normalization_rules(_owner: SparkContext) -> tuple[Column, dict[str, Column]]:
    """Return the validity filter and the column conversions for raw actions.

    Cached per SparkContext: nearly every job needs them, and building them takes many JVM calls.
    """
    has_session, has_valid_date, has_valid_time = _build_validation_rules().values()
    return has_session & has_valid_date & has_valid_time, {
        "date": col("date").try_cast("date"),
        "action_time": parse_utc_timestamp(col("action_time")),
        "search_keyword": null_if(col("search_keyword"), ""),
        **{name: null_if(col(name), NULL_ID_SENTINEL) for name in OPTIONAL_ID_COLUMNS},
        **{name: parse_id_list(col(name)) for name in ID_LIST_COLUMNS},
    }


def rejected_actions(raw: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`normalize_actions` drops, with a ``reason`` column."""
    return raw.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def action_type_flags() -> dict[str, Column]:
    """Return a boolean flag per action type for typed actions. A row may match several types."""
    return {
        "search": col("search_keyword").isNotNull(),
        "click": col("click_product_id").isNotNull(),
        "order": size("order_product_ids") > 0,
        "pay": size("pay_product_ids") > 0,
    }


def normalize_products(raw: DataFrame) -> DataFrame:
    """Replace the JSON column with its integer ``product_status`` field, or null if missing."""
    details = parse_json_object(col("extend_info"), "product_status int")
    return raw.select(
        "product_id", "product_name", details["product_status"].alias("product_status")
    )


def count_duplicates(
    df: DataFrame, *columns: str, dealt_by: str | None = None, ranged: bool = False
) -> DataFrame:
    """Return one row per distinct value of ``columns`` (default: all), counted in ``copies``.

    Most rows are unique, so map-side aggregation would hold a whole input split in memory for no
    gain. Instead, a first pass counts the rows and detects hot keys. Only hot keys are
    pre-aggregated; the other rows are shuffled as is, with a partition count based on the row count.
    Set ``ranged`` to use range partitioning, which costs an extra pass over the input.

    If ``df`` is already partitioned by one of the columns, pass it as ``dealt_by`` to skip both the
    first pass and the shuffle. Duplicates are then counted by sorting on the other columns, and
    downstream windows with the same ordering reuse the sort.
    """
    keys = columns or df.columns

    def count_by_key(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(count("*").alias("copies"))

    if df.isStreaming:
        return count_by_key(df)
    if dealt_by:
        return _count_duplicates_by_sort(df.select(*keys), dealt_by)
    key_hash = xxhash64(*keys)
    row_count, frequent_items = summarize_frequencies(
        df.select(key_hash.alias("row")), "row", HOT_KEY_FRACTION
    ).first()
    if fits_one_task(row_count):
        return count_by_key(df)
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    hot_hashes = [entry["item"] for entry in frequent_items if entry["count"] > 1]

    def repartition_by_key(subset: DataFrame) -> DataFrame:
        return (
            subset.repartitionByRange(num_partitions, *keys)
            if ranged
            else subset.repartition(num_partitions, *keys)
        )

    if not hot_hashes:
        return count_by_key(repartition_by_key(df))
    is_hot = key_hash.isin(hot_hashes)
    return count_by_key(repartition_by_key(df.filter(~is_hot))).union(
        count_by_key(df.filter(is_hot))
    )


def _count_duplicates_by_sort(df: DataFrame, partition_col: str) -> DataFrame:
    """Deduplicate rows using a sorted window, with each row's occurrence count in ``copies``."""
    window = Window.partitionBy(partition_col).orderBy(
        *[name for name in df.columns if name != partition_col]
    )
    copies = count("*").over(window.rangeBetween(Window.currentRow, Window.currentRow))
    is_first = row_number().over(window) == rank().over(window)
    return (
        df.withColumns({"copies": copies, "_first": is_first})
        .filter("_first")
        .drop("_first")
    )


def quality_report(
    raw: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count the log's invalid, valid, duplicate, late-arriving and orphaned rows."""
    global_group = raw.sparkSession.range(1).drop("id")
    return quality_counts(
        count_duplicates(raw), col("copies") - 1, global_group, users, products, cities
    )


def quality_counts(
    deduplicated: DataFrame,
    duplicate_count: Column,
    groups: DataFrame,
    users: DataFrame,
    products: DataFrame,
    cities: DataFrame,
) -> DataFrame:
    """Return the row count of every data quality check for each row of ``groups``.

    ``deduplicated`` holds raw rows with their ``copies``, of which ``duplicate_count`` are reported
    as duplicates. Rows are aggregated by foreign key before joining the dimension tables, so a hot
    key such as a crawler's account or a best seller contributes a single row to the join.
    """
    dimensions = {
        "unknown_user": ("user_id", users.select("user_id")),
        "unknown_product": ("click_product_id", products.select("product_id")),
        "unknown_city": ("city_id", cities.select("city_id")),
    }
    copies = col("copies")
    is_valid = col("reason").isNull()
    is_late = col("date").try_cast("date") > to_utc_date(
        parse_utc_timestamp(col("action_time"))
    )

    def build_result(
        check: Column | str, row_count: Column, foreign_key: Column | None = None
    ) -> Column:
        return struct(
            lit(check).alias("check_name"),
            lit(foreign_key).cast("bigint").alias("id"),
            row_count.alias("row_count"),
        )

    check_results = [
        build_result(coalesce("reason", lit("valid")), copies),
        build_result("repeated", when(is_valid, duplicate_count)),
        build_result("filed_late", when(is_valid & is_late, copies)),
        *[
            build_result(
                check,
                when(is_valid & (col(column) != NULL_ID_SENTINEL), copies),
                col(column),
            )
            for check, (column, _) in dimensions.items()
        ],
    ]
    total = F.sum("row_count").alias("row_count")
    counts = (
        deduplicated.withColumn("reason", rejection_reason())
        .select(*groups.columns, inline(array(*check_results)))
        .filter("row_count > 0")
        .groupBy(*groups.columns, "check_name", "id")
        .agg(total)
    )
    for check, (_, ids) in dimensions.items():
        known_ids = ids.toDF("id").withColumn("check_name", lit(check))
        counts = counts.join(known_ids, ["check_name", "id"], "left_anti")

    checks = [
        *_build_validation_rules(),
        "valid",
        "repeated",
        "filed_late",
        *dimensions,
    ]
    zero_counts = groups.select(
        *groups.columns,
        explode(lit(checks)).alias("check_name"),
        lit(0).alias("row_count"),
    )
    return (
        counts.drop("id")
        .unionByName(zero_counts)
        .groupBy(*groups.columns, "check_name")
        .agg(total)
    )


def column_totals(df: DataFrame) -> DataFrame:
    """Profile each column: row count, null count and total length of its values as strings."""
    totals = ", ".join(
        f"named_struct('column_name', '{name}', 'row_count', count(*), "
        f"'null_count', count_if(`{name}` IS NULL), "
        f"'total_length', coalesce(sum(length(string(`{name}`))), 0))"
        for name in df.columns
    )
    return df.selectExpr(f"array({totals}) AS totals").select(inline("totals"))
