"""Helpers for reading only the stored rows that a micro-batch affects."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, sort_array
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.operators.joins import broadcast_if_small
from shoptrail.sources.incremental import Transform
from shoptrail.streaming.run import foreach_batch
from shoptrail.workspace import materialize


def filter_by_changed_keys(changes: DataFrame, *keys: str) -> Transform:
    """Build a semi-join filter on the ``keys`` in ``changes``, skipping the scan if it is empty."""

    def apply_filter(stored_df: DataFrame) -> DataFrame:
        changed_keys = broadcast_if_small(changes.select(*keys).distinct())
        if changed_keys.isEmpty():
            return stored_df.limit(0)
        return stored_df.join(changed_keys, list(keys), "left_semi")

    return apply_filter


def foreach_indexed_batch(
    df: DataFrame,
    key_col: str,
    day_col: str,
    handler: Callable[[DataFrame, DataFrame, int], object],
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch's rows, an index of their keys, and the batch ID.

    The index maps each ``key_col`` value in the batch to all ``days`` on which it has occurred so
    far, identifying which days of a table may hold its earlier rows. It is kept as keyed streaming
    state, so its cost scales with the keys in the batch.
    """
    index_df = df.groupBy(key_col).agg(sort_array(collect_set(day_col)).alias("days"))

    def process_batch(combined_df: DataFrame, batch_id: int) -> None:
        combined_df = materialize(combined_df)
        batch_index_df = combined_df.filter("days IS NOT NULL").select(key_col, "days")
        handler(
            combined_df.filter("days IS NULL").drop("days"), batch_index_df, batch_id
        )

    return foreach_batch(
        df.unionByName(index_df, allowMissingColumns=True), process_batch
    )


def union_with_fresh_flag(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union existing and new rows, adding a ``fresh`` column that is true for the new ones."""
    return existing_df.withColumn("fresh", lit(False)).unionByName(
        new_df.withColumn("fresh", lit(True))
    )
