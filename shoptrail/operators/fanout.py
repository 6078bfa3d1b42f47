"""High fan-out explodes and joins, split into chunks of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shoptrail.workspace import get_shuffle_partitions

INDICES_PER_CHUNK = 4096
ROWS_PER_BLOCK = 128


def explode_range(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row with ``index_col`` running from 1 to ``count_col``, which must be at least 1.

    Large ranges are split into chunks and distributed across tasks. ``df`` is scanned twice.
    """
    last_index = col(count_col).cast("bigint")
    chunk_start = col("_first")
    one = lit(1).cast("bigint")
    single_chunk = df.filter(last_index <= INDICES_PER_CHUNK).withColumn("_first", one)
    multi_chunk = (
        df.filter(last_index > INDICES_PER_CHUNK)
        .withColumn(
            "_first", explode(sequence(one, last_index, lit(INDICES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    indices = sequence(
        chunk_start, least(last_index, chunk_start + INDICES_PER_CHUNK - 1)
    )
    return (
        single_chunk.unionByName(multi_chunk)
        .withColumn(index_col, explode(indices))
        .drop("_first")
    )


def block_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_right_rows: Column,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Inner join on keys with many rows on both sides, returning structs ``a`` and ``b``.

    ``max_right_rows`` is an upper bound on a key's right-side row count and must be equal on both
    sides. Right rows are hashed into blocks and left rows are replicated to every block, so each
    block forms a separate join group.
    """
    num_blocks = ceil(max_right_rows / rows_per_block)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1)).alias("_block")
    block_id = pmod(xxhash64(*right.columns), num_blocks).alias("_block")
    right_blocks = right.select(*keys, block_id, struct(*right.columns).alias("b"))
    # An explicit partition count stops AQE from coalescing partitions based on their small input.
    return (
        left.select(*keys, all_block_ids, struct(*left.columns).alias("a"))
        .repartition(get_shuffle_partitions(left.sparkSession), *keys, "_block")
        .join(right_blocks, [*keys, "_block"])
        .select("a", "b")
    )
