"""Size-balanced sharding in pure Spark SQL that keeps duplicate texts in the same shard.

Groups of identical texts are sorted by hash and assigned contiguous byte ranges. A binary search
with a greedy feasibility check finds the minimum shard capacity that fits all groups. Splitting at
that capacity minimizes the largest shard over all contiguous partitionings.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, struct, xxhash64

from shoptrail.llm.frames import array_literal, search_sorted, add_running_totals
from shoptrail.llm.text import text_or_empty
from shoptrail.workspace import materialize

# Fetch distance on either side of a candidate boundary, in average-sized documents.
_LOOKAROUND = 64


def assign_shards(
    docs: DataFrame, shards: int = 16, carry: Sequence[str] = ()
) -> DataFrame:
    """Assign each document to a shard and a slot within it.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``, followed by the ``carry``
    columns whose names do not collide with those five.

    The size is the text's UTF-8 byte length plus a separator, and slots are zero-based per shard.
    Null text is treated as empty. Duplicate rows each get a slot, and identical texts are ordered
    by id. An oversized group gets its own shard, and the other groups are balanced over the rest.
    With fewer groups than shards, the trailing shards stay empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    output_cols = ["doc_id", "size", "text_crc32", "shard", "slot"]
    passthrough_cols = [
        docs[f"`{name}`"] for name in carry if name.lower() not in output_cols
    ]
    text = text_or_empty().cast("binary")
    offsets_df, totals = add_running_totals(
        docs.select(
            "doc_id",
            (F.length(text).cast("long") + 1).alias("size"),
            crc32(text).alias("text_crc32"),
            xxhash64(text).alias("group"),
            struct(*passthrough_cols).alias("carried"),
        ),
        ["group", "doc_id"],
        start=col("size"),
        place=lit(1),
    )
    offset_index = _GroupOffsetIndex(offsets_df, totals["start"], totals["place"])
    boundaries = find_minimax_boundaries(offset_index, shards)
    row_offsets = array_literal(
        [0, *(offset_index.rows_before[offset] for offset in boundaries)]
    )
    return (
        offsets_df.withColumn(
            "shard", search_sorted(boundaries, col("start"), inclusive=True)
        )
        .withColumn("slot", col("place") - row_offsets[col("shard")])
        .select(*output_cols, "carried.*")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents to a new Parquet table, partitioned by shard and sorted by slot."""
    assigned = assign_shards(docs, shards, carry=docs.columns)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _GroupOffsetIndex:
    """Lazy index of group byte ranges that only fetches groups near candidate boundaries.

    In ranges that have not been fetched, every byte offset is assumed to be a valid boundary.
    """

    def __init__(self, offsets_df: DataFrame, length: int, count: int):
        self.length = length
        self.rows_before = {0: 0, length: count}
        self._reach = _LOOKAROUND * length // max(count, 1)
        self._ends: dict[int, int] = {}
        self._starts: list[int] = []
        self._groups = materialize(
            offsets_df.groupBy("group").agg(
                F.min("start").alias("start"),
                F.max(col("start") + col("size")).alias("end"),
                F.min("place").alias("first"),
                F.count("*").alias("rows"),
            )
        )

    def around(self, offset: int) -> tuple[int, int]:
        """Return the byte range of the group at ``offset``, or a one-byte range if not fetched."""
        idx = bisect_right(self._starts, offset) - 1
        if idx >= 0 and offset < self._ends[self._starts[idx]]:
            return self._starts[idx], self._ends[self._starts[idx]]
        return offset, offset + 1

    def fetch(self, boundaries: Sequence[int]) -> None:
        """Collect and cache the groups near the sorted ``boundaries`` in a single scan."""
        lower_idx = search_sorted(boundaries, col("start") - self._reach)
        upper_idx = search_sorted(boundaries, col("end") + self._reach)
        for group in self._groups.filter(upper_idx > lower_idx).collect():
            self._ends[group.start] = group.end
            self.rows_before |= {
                group.start: group.first,
                group.end: group.first + group.rows,
            }
        self._starts = sorted(self._ends)


def _find_greedy_shard_ends(
    line: _GroupOffsetIndex, capacity: int, shards: int
) -> list[int]:
    """Return 0 and each shard's end offset, packing greedily with at least one group per shard."""
    ends = [0]
    while len(ends) <= shards and ends[-1] < line.length:
        aligned_end, _ = line.around(min(ends[-1] + capacity, line.length))
        ends.append(max(aligned_end, line.around(ends[-1])[1]))
    return ends


def find_minimax_boundaries(line: _GroupOffsetIndex, shards: int) -> list[int]:
    """Return the starting byte offset of every shard after the first.

    The search repeats until the greedy passes at the chosen capacity, and at one byte less, split
    only on real group boundaries. This proves that the capacity is both feasible and minimal.
    """
    while True:
        capacity = bisect_left(
            range(line.length),
            line.length,
            key=lambda size: _find_greedy_shard_ends(line, size, shards)[-1],
        )
        ends = _find_greedy_shard_ends(line, capacity, shards)
        unverified = {
            *ends,
            *_find_greedy_shard_ends(line, capacity - 1, shards),
        } - line.rows_before.keys()
        if not unverified:
            return _split_largest_shards(line, ends, shards)[1:-1]
        line.fetch(sorted(unverified))


def _split_largest_shards(
    line: _GroupOffsetIndex, ends: list[int], shards: int
) -> list[int]:
    """Split the largest multi-group shards in two to fill shards left unused by greedy packing."""
    while len(ends) <= shards:
        line.fetch([(start + end) // 2 for start, end in pairwise(ends)])
        candidates = []
        for start, end in pairwise(ends):
            bounds = line.around((start + end) // 2)
            candidates.append(
                max((min(offset - start, end - offset), offset) for offset in bounds)
            )
        splits = [
            offset
            for min_size, offset in sorted(candidates, reverse=True)
            if min_size > 0
        ]
        if not splits:
            break
        ends = sorted(ends + splits[: shards + 1 - len(ends)])
    return ends
