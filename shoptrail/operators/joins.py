"""Skew-resistant joins for data where one key holds a large fraction of the rows."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType

from shoptrail.operators.ordering import running_max
from shoptrail.workspace import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"

# Keys with at least this fraction of the rows are hot, so there are at most 1 / HOT_KEY_FRACTION.
HOT_KEY_FRACTION = 0.001

_SALT_COLUMN = "_salt"
_WORD_BYTES = 8
_NUM_HASH_BUCKETS = 64
_BYTE_SIZE_PATTERN = re.compile(r"(-?\d+)([kmgtp])?i?b?")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    weight: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large fact table to a ``lookup`` with few rows per key (inner, left, semi or anti).

    The lookup is materialized and measured. It is broadcast if its actual size is within the
    session's broadcast threshold; otherwise both sides are shuffled and hot keys are salted.
    ``weight`` optionally names a lookup column holding each key's fact count, which avoids scanning
    the facts to detect hot keys. ``tasks`` sets the number of shuffle partitions.
    """
    metric_exprs = {"bytes": F.sum(_estimate_row_bytes(lookup))}
    if weight:
        metric_exprs["facts"] = F.sum(weight)
    lookup, metrics = materialize_with_metrics(lookup, **metric_exprs)
    if fits_broadcast(facts.sparkSession, metrics["bytes"]):
        return facts.join(broadcast(lookup), key, how)
    if weight:
        hot_keys = lookup.filter(
            col(weight) > HOT_KEY_FRACTION * (metrics["facts"] or 0)
        )
    else:
        hot_keys = find_frequent_values(facts, key, HOT_KEY_FRACTION)
    salting = Salting(hot_keys, key, tasks)
    return salting.join(salting.spread(facts), lookup, how)


def is_small_lookup(lookup: DataFrame) -> bool:
    """Return whether :func:`lookup_join` would broadcast ``lookup`` instead of shuffling the facts."""
    (size_bytes,) = lookup.select(F.sum(_estimate_row_bytes(lookup))).first()
    return fits_broadcast(lookup.sparkSession, size_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it is small enough, else a sort-merge join."""
    df, metrics = materialize_with_metrics(df, bytes=F.sum(_estimate_row_bytes(df)))
    is_small = fits_broadcast(df.sparkSession, metrics["bytes"])
    return broadcast(df) if is_small else df.hint("merge")


def fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    amount, unit = _BYTE_SIZE_PATTERN.fullmatch(
        spark.conf.get(BROADCAST_THRESHOLD_CONF).strip().lower()
    ).groups()
    return (size_bytes or 0) <= int(amount) * 1024 ** "bkmgtp".index(unit or "b")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, overestimating for nested types."""
    size_bytes = lit(_WORD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_bytes += coalesce(octet_length(field.name), lit(0))
        elif not isinstance(field.dataType, AtomicType):
            string_bytes = octet_length(col(field.name).cast("string")).cast("bigint")
            size_bytes += coalesce(string_bytes, lit(0)) * _WORD_BYTES
    return size_bytes


def find_frequent_values(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values found in at least ``min_fraction`` of the non-null rows, with ``approx_count``.

    Uses a single-pass, fixed-size sketch (Misra-Gries). Values are hashed into buckets with one
    sketch each, so no task has to merge them all. Error comes only from a bucket's share of the
    long tail, which keeps it within about 5% of the threshold.
    """
    frequent_items = summarize_frequencies(df, column, min_fraction).select(
        inline("frequent")
    )
    return frequent_items.select(
        col("item").alias(column), col("count").alias("approx_count")
    )


def summarize_frequencies(
    df: DataFrame, column: str, min_fraction: float, enough: int | None = None
) -> DataFrame:
    """Return one row with the ``total`` non-null count and the ``frequent`` items with their counts.

    An item whose approximate count reaches ``enough`` is frequent even below ``min_fraction``.
    """
    num_counters = int(2 / min_fraction)
    threshold = least(min_fraction * col("total"), lit(enough))
    frequent_items = F.filter("top", lambda entry: entry["count"] >= threshold)
    return (
        df.filter(col(column).isNotNull())
        .groupBy(pmod(xxhash64(column), lit(_NUM_HASH_BUCKETS)))
        .agg(
            expr(f"approx_top_k(`{column}`, {num_counters}, {num_counters})").alias(
                "top"
            ),
            count("*").alias("rows"),
        )
        .agg(flatten(collect_list("top")).alias("top"), F.sum("rows").alias("total"))
        .select(
            coalesce("total", lit(0)).alias("total"), frequent_items.alias("frequent")
        )
    )


class Salting:
    """Salts hot and null join keys to distribute their fact rows across all tasks of a join.

    The salt is derived from the input partition id. It can separate even identical rows, and unlike
    a random salt it is deterministic across task retries.
    """

    def __init__(self, hot: DataFrame, key: str, tasks: int | None = None):
        """Collect the hot values of ``key`` from ``hot``, as hashes so that any key type works."""
        hash_sql = f"xxhash64(string(`{key}`))"
        hash_literals = ", ".join(
            f"{value}L" for (value,) in hot.selectExpr(hash_sql).collect()
        )
        self.keys = [key, _SALT_COLUMN]
        self.salts = tasks or get_shuffle_partitions(hot.sparkSession)
        self._tasks = tasks
        self._hot = (
            expr(f"{hash_sql} IN ({hash_literals})") if hash_literals else lit(False)
        )
        self._keyless = col(key).isNull()

    def spread(self, facts: DataFrame) -> DataFrame:
        """Add the salt column to ``facts``."""
        salt = when(
            self._hot | self._keyless, spark_partition_id() % self.salts
        ).otherwise(0)
        return facts.withColumn(_SALT_COLUMN, salt)

    def join(
        self, salted_facts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join facts salted by :meth:`spread` to ``lookup``, replicating its hot keys per salt."""
        all_salts = explode(
            sequence(lit(0), when(self._hot, self.salts - 1).otherwise(0))
        )
        # Without the hint, Spark might underestimate the lookup's size and broadcast it anyway.
        salted_lookup = lookup.withColumn(_SALT_COLUMN, all_salts).hint("merge")
        if self._tasks:
            salted_facts = salted_facts.repartition(self._tasks, *self.keys)
        return salted_facts.join(salted_lookup, self.keys, how).drop(_SALT_COLUMN)


def as_of_join(
    df: DataFrame, history: DataFrame, key: str, time_col: str, since: str
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key and ``since <= time_col``.

    A null ``since`` means valid from the beginning. Ties on ``since`` go to the history row with
    the greatest values, compared in column order. Unmatched rows are dropped.
    """
    history_cols = [
        since,
        *[name for name in history.columns if name not in (key, since)],
    ]
    entries = history.select(
        key, col(since).alias(time_col), struct(*history_cols).alias("_entry")
    )
    timeline = df.unionByName(entries, allowMissingColumns=True).filter(
        col(key).isNotNull()
    )
    return (
        running_max(materialize(timeline), [key], [time_col], _match=col("_entry"))
        .filter("_entry IS NULL AND _match IS NOT NULL")
        .select(*df.columns, "_match.*")
    )
