"""Skew-resistant window operations that avoid sorting a whole session or user in one task.

A crawler's session can hold a large fraction of the log, so a plain window over ``session_id``
would create a straggler task. These helpers split each key's rows into time slices and process the
slices in parallel. Only a few rows per slice are then shuffled by the key alone, so that step scales
with the length of the period rather than with traffic. The results match those of plain windows.
``order`` must always start with the timestamp column used for slicing.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from shoptrail.functions.times import HOUR, period_index, seconds_between

SLICE_SECONDS = HOUR

_SLICE = "_slice"
_SLICES_PER_COUNT_VALUE = 64


def top_k(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows per key ordered by ``sort_cols``, numbered from 1 in ``rank_no``.

    Spark applies a constant limit on ``row_number`` before the shuffle as well, so each input
    partition shuffles at most ``k`` rows per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tasks: int | None = None,
    whole: bool = False,
    **offsets: int,
) -> DataFrame:
    """Add a lead (or lag, if negative) of the ``order`` columns for each named offset.

    ``order`` must be unique within a key. Each new column is a struct, or null if there is no row
    at that offset. ``tasks`` is the number of shuffle partitions and defaults to the session's.
    Set ``whole`` to skip time slicing when every key is known to have few rows.
    """

    def maybe_repartition(
        subset: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        return subset.repartition(tasks, *partition_cols) if tasks else subset

    def has_neighbor(offset: int, window: WindowSpec) -> Column:
        return lead(lit(True), offset, False).over(window)

    def get_neighbor(offset: int, window: WindowSpec) -> Column:
        values = [lead(column, offset).over(window).alias(column) for column in order]
        return when(has_neighbor(offset, window), struct(*values))

    key_window = Window.partitionBy(*keys).orderBy(*order)
    if whole:
        return maybe_repartition(df, *keys).withColumns(
            {name: get_neighbor(offset, key_window) for name, offset in offsets.items()}
        )

    max_offset = max(abs(offset) for offset in offsets.values())
    slice_window = Window.partitionBy(*keys, _time_slice(order)).orderBy(*order)
    is_interior = has_neighbor(-max_offset, slice_window) & has_neighbor(
        max_offset, slice_window
    )
    neighbors = {
        name: get_neighbor(offset, slice_window) for name, offset in offsets.items()
    }

    # A neighbor outside the current slice must be near the boundary of another slice, so only
    # boundary rows are reshuffled by the key alone. Both branches reuse the same shuffle output.
    sliced = maybe_repartition(df, *keys, _time_slice(order)).withColumns(
        {**neighbors, "_inner": is_interior}
    )
    boundary_rows = maybe_repartition(sliced.filter("NOT _inner"), *keys).withColumns(
        {
            name: coalesce(name, get_neighbor(offset, key_window))
            for name, offset in offsets.items()
        }
    )
    return sliced.filter("_inner").union(boundary_rows).drop("_inner")


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a running sum per key for each named amount, including the current row and its ties."""
    return _running_aggregate(
        df.withColumn(_SLICE, _time_slice(order)),
        keys,
        order,
        amounts,
        F.sum,
        _null_safe_add,
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add a running maximum per key for each named value, including the current row and its ties."""
    sliced = df.withColumn(_SLICE, _time_slice(order))
    return _running_aggregate(sliced, keys, order, values, F.max, greatest)


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count: Column, item_col: str
) -> DataFrame:
    """Rank each key's distinct items by ascending integer ``count``, as a 1-based ``place``.

    Counts have low cardinality, so they serve as slices. Ties are broken by an item hash that is
    consistent across keys, which also splits the long tail of items with a count of 1.
    """
    bucket = pmod(xxhash64(item_col), lit(_SLICES_PER_COUNT_VALUE))
    sliced = df.withColumn(_SLICE, count * _SLICES_PER_COUNT_VALUE + bucket)
    return _running_aggregate(
        sliced, keys, [item_col], {"place": lit(1)}, F.sum, _null_safe_add
    )


def _time_slice(order: Sequence[str]) -> Column:
    return period_index(order[0], SLICE_SECONDS)


def _null_safe_add(here: str, carried: str) -> Column:
    return coalesce(here, lit(0)) + coalesce(carried, lit(0))


def _running_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: dict[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    """Compute a running aggregate per slice and ``combine`` it with that of all earlier slices."""
    prefix_cols = {name: f"_before_{name}" for name in values}

    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*[aggregate(value).alias(name) for name, value in values.items()])
        .select(
            *keys,
            _SLICE,
            *[aggregate(n).over(prefix_window).alias(prefix_cols[n]) for n in values],
        )
        .dropna(how="all", subset=list(prefix_cols.values()))
    )
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    return (
        sliced.withColumns(
            {
                name: aggregate(value).over(slice_window)
                for name, value in values.items()
            }
        )
        .join(prefix_aggregates, [*keys, _SLICE], "left")
        .withColumns({name: combine(name, prefix_cols[name]) for name in values})
        .drop(_SLICE, *prefix_cols.values())
    )


def first_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bounds: tuple[int, int],
    **values: Column,
) -> DataFrame:
    """For each row, find its key's first non-null occurrence of each value in a lookahead window.

    ``bounds`` is the minimum and maximum offset in seconds, inclusive. Each named value becomes a
    struct of the matching row's ``time`` and ``value``, or null. Ties go to the smaller value.
    """
    min_seconds, max_seconds = bounds
    lookahead_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(unix_seconds(time_col).desc())
        .rangeBetween(Window.unboundedPreceding, -min_seconds)
    )
    candidates = {
        name: when(
            value.isNotNull(), struct(col(time_col).alias("time"), value.alias("value"))
        )
        for name, value in values.items()
    }
    matches = _apply_over_overlapping_slices(
        df,
        time_col,
        max_seconds,
        {name: F.min(row).over(lookahead_window) for name, row in candidates.items()},
    )
    return matches.withColumns(
        {
            n: when(seconds_between(time_col, f"{n}.time") <= max_seconds, col(n))
            for n in values
        }
    )


def sum_within(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_seconds: int,
    **amounts: Column,
) -> DataFrame:
    """Add a per-key sum of each named amount over ``[time_col, time_col + window_seconds)``."""
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(unix_seconds(time_col))

    # Subtract two cumulative sums: they update incrementally, but a sliding frame is recomputed per row.
    def cumulative_sum(amount: Column, offset: int) -> Column:
        frame = slice_window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(amount).over(frame), lit(0))

    sums = {
        name: cumulative_sum(value, window_seconds - 1) - cumulative_sum(value, -1)
        for name, value in amounts.items()
    }
    return _apply_over_overlapping_slices(df, time_col, window_seconds - 1, sums)


def _apply_over_overlapping_slices(
    df: DataFrame, time_col: str, overlap_seconds: int, window_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate window expressions over time slices extended ``overlap_seconds`` past their end."""
    slice_width = max(SLICE_SECONDS, overlap_seconds)
    primary_slice = period_index(time_col, slice_width)
    first_slice = floor((unix_seconds(time_col) - overlap_seconds) / slice_width)
    return (
        df.withColumn(_SLICE, explode(sequence(first_slice, primary_slice)))
        .withColumns(window_exprs)
        .filter(col(_SLICE) == primary_slice)
        .drop(_SLICE)
    )
