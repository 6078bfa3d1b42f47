"""DataFrame helpers for globally ordered operations that avoid a single-partition bottleneck."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    explode,
    from_json,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from shoptrail.workspace import (
    materialize,
    materialize_with_metrics,
    new_temp_path,
    get_shuffle_partitions,
)

# Inputs up to this size, such as per-source totals, are too small to be worth range partitioning.
ROWS_OF_ONE_RANGE = 8192


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``df`` to shared storage as compressed Parquet, which allows column pruning."""
    path = new_temp_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def array_literal(values: Sequence, kind: str = "bigint") -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{kind}>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it."""
    return transform(array(value), lambda x: func(x))[0]


def search_sorted(
    boundaries: Sequence, value: Column, kind: str = "bigint", inclusive: bool = False
) -> Column:
    """Count sorted ``boundaries`` below ``value`` (or equal, if ``inclusive``) by binary search."""
    boundary_array = array_literal(boundaries, kind)
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        boundary = get(boundary_array, index + stride - 1)
        return when(
            boundary <= value if inclusive else boundary < value, index + stride
        ).otherwise(index)

    return aggregate(array_literal(strides, "int"), lit(0), advance)


def add_running_totals(
    df: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each amount, and return the result with the grand totals.

    Each task sums one range partition, and only the partition totals are collected to the driver.
    Ties are broken by a generated row id, so even identical rows are spread across partitions.
    """
    indexed_df, metrics = materialize_with_metrics(
        df.withColumn("_row", monotonically_increasing_id()), count=count("*")
    )
    order = [*order, "_row"]
    if metrics["count"] <= ROWS_OF_ONE_RANGE:
        num_partitions, partitioned_df = 1, indexed_df.coalesce(1).withColumn(
            "_range", spark_partition_id()
        )
    else:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned_df = (
            indexed_df.repartitionByRange(num_partitions, *order)
            .withColumn("_range", spark_partition_id())
            .repartitionById(num_partitions, "_range")
        )
    window = Window.partitionBy("_range").orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_sums_df = materialize(
        partitioned_df.select(
            *df.columns,
            "_range",
            lead("_row").over(window).isNull().alias("_last"),
            *[
                F.sum(amount).over(cumulative_window).alias(name)
                for name, amount in amounts.items()
            ],
        )
    )
    partition_totals = {
        row["_range"]: row
        for row in local_sums_df.filter("_last").select("_range", *amounts).collect()
    }

    prefix_sums, totals = [], {}
    for name, amount in amounts.items():
        sums = (
            partition_totals[i][name] if i in partition_totals else 0
            for i in range(num_partitions)
        )
        *offsets, totals[name] = accumulate(sums, initial=0)
        prefix_sums.append(
            (array_literal(offsets)[col("_range")] + col(name) - amount).alias(name)
        )
    return local_sums_df.select(*df.columns, *prefix_sums), totals


def range_partition_with_overlap(df: DataFrame, key: str, overlap: int) -> DataFrame:
    """Assign rows to ranges of ``key`` (nulls first) that overlap by ``overlap`` distinct keys.

    Adds the partition id ``range`` and the flag ``is_guest``, which marks rows replicated from
    another range. A window partitioned by ``range`` can then access each row's global neighbors, at
    the cost of one shuffle. Only keys near the range boundaries are collected to the driver.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    window = Window.partitionBy("range").orderBy(key)
    lag_key, lead_key = (
        lead(key, offset).over(window) for offset in (-overlap, overlap)
    )
    boundary_rows = sorted(
        df.select(key)
        .dropna()
        .distinct()
        .repartitionByRange(num_partitions, key)
        .withColumn("range", spark_partition_id())
        .repartitionById(num_partitions, "range")
        .withColumn("near_end", lag_key.isNull() | lead_key.isNull())
        .filter("near_end")
        .collect()
    )
    keys = [row[key] for row in boundary_rows]
    start_indices = [
        i
        for i in range(1, len(boundary_rows))
        if boundary_rows[i]["range"] != boundary_rows[i - 1]["range"]
    ]
    key_type = dict(df.dtypes)[key]

    def get_boundaries(shift: int) -> list:
        return [keys[min(max(i + shift, 0), len(keys) - 1)] for i in start_indices]

    first_range = search_sorted(get_boundaries(overlap - 1), col(key), key_type)
    primary_range, last_range = (
        search_sorted(get_boundaries(n), col(key), key_type, inclusive=True)
        for n in (0, -overlap)
    )
    replicated_df = df.withColumn("range", explode(sequence(first_range, last_range)))
    return replicated_df.withColumn("is_guest", col("range") != primary_range)
