"""Exact Hamming-distance self-join of 64-bit fingerprints, using bit subsets as join keys.

An index *scheme* generates tables, each keyed by a subset of the bits, such that any two
fingerprints within the radius share a key in at least one table. Fingerprints with the same key
form a bucket, and comparisons happen only within buckets. Oversized buckets are not truncated or
compared pairwise: they are split by reapplying the scheme to the remaining free bits.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    col,
    explode,
    forall,
    lit,
    pmod,
    xxhash64,
)

from shoptrail.llm.frames import array_literal
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 2048

# Oversized buckets are detected by sampling about this many rows from a bucket at the size limit.
_SAMPLES_PER_BUCKET = 32


class IndexTable(NamedTuple):
    """Bit masks for an index table: its ``key`` bits and the ``free`` bits left for child tables.

    A table emits only the candidate pairs that differ in at least one bit of every mask in
    ``differing``. The remaining pairs are emitted by another table in which they also collide.
    """

    key: int = 0
    free: int = (1 << FINGERPRINT_BITS) - 1
    differing: tuple[int, ...] = ()


IndexScheme = Callable[[IndexTable, int], list[IndexTable]]
PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def split_bit_mask(mask: int, num_segments: int) -> list[list[int]]:
    """Split the set bits of ``mask`` into ``num_segments`` segments of nearly equal length."""
    bits = [
        1 << position for position in range(FINGERPRINT_BITS) if mask >> position & 1
    ]
    return [
        bits[len(bits) * i // num_segments : len(bits) * (i + 1) // num_segments]
        for i in range(num_segments)
    ]


def hamming_self_join(
    fingerprints: DataFrame,
    radius: int,
    scheme: IndexScheme,
    aggregate_pairs: Callable[[PairBatches], Iterator[pa.RecordBatch]],
    schema: str,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs of the distinct ``fingerprint`` values that differ in at most ``radius`` bits.

    Each task passes its pairs to ``aggregate_pairs``, which yields rows matching ``schema``. This
    avoids materializing a row per pair in dense clusters. ``fingerprints`` is read several times.
    """
    if not 0 <= radius <= FINGERPRINT_BITS // 4:
        raise ValueError(f"The radius must be between 0 and {FINGERPRINT_BITS // 4}")
    pending = fingerprints.select("fingerprint", lit(0).alias("table"))
    parents, results = {0: IndexTable()}, []
    while parents:
        tables, entries = _build_index(pending, parents, scheme, radius)
        parents = {}
        if min(table.free.bit_count() for table in tables) > radius + 2:
            oversized, metrics = materialize_with_metrics(
                _find_oversized_buckets(entries, max_bucket_size), count=F.count("*")
            )
            if metrics["count"]:
                pending = _filter_candidate_buckets(
                    lookup_join(entries, oversized, "bucket", "semi"), tables
                )
                parents = {
                    table_id: tables[table_id]
                    for (table_id,) in pending.select("table").distinct().collect()
                }
                entries = lookup_join(entries, oversized, "bucket", "anti")
        results.append(
            entries.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                lambda batches, tables=tables: aggregate_pairs(
                    _pairs(batches, tables, radius)
                ),
                schema,
            )
        )
    return reduce(DataFrame.union, results)


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)


def _build_index(
    fingerprints: DataFrame,
    parents: dict[int, IndexTable],
    scheme: IndexScheme,
    radius: int,
) -> tuple[list[IndexTable], DataFrame]:
    """Index each parent table's fingerprints in every child table that the scheme generates."""
    tables, child_ids = [], [[] for _ in range(max(parents) + 1)]
    for parent_id, parent in parents.items():
        child_tables = scheme(parent, radius)
        child_ids[parent_id] = list(range(len(tables), len(tables) + len(child_tables)))
        tables += child_tables
    key_mask = array_literal([_to_signed_int64(table.key) for table in tables])[
        col("table")
    ]
    entries = fingerprints.select(
        "fingerprint",
        explode(array_literal(child_ids, "array<int>")[col("table")]).alias("table"),
    )
    bucket = xxhash64("table", col("fingerprint").bitwiseAND(key_mask))
    return tables, entries.withColumn("bucket", bucket)


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Detect oversized buckets by sampling. Estimation errors affect runtime, not correctness."""
    sample_interval = max(1, max_bucket_size // _SAMPLES_PER_BUCKET)
    sample = entries.filter(pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0)
    sample_counts = sample.groupBy("bucket").count()
    return sample_counts.filter(
        col("count") * sample_interval > max_bucket_size
    ).select("bucket")


def _filter_candidate_buckets(
    entries: DataFrame, tables: list[IndexTable]
) -> DataFrame:
    """Keep entries whose bucket varies in every ``differing`` mask; other buckets emit no pairs."""
    entries = materialize(entries)
    masks = array_literal(
        [list(map(_to_signed_int64, table.differing)) for table in tables],
        "array<bigint>",
    )
    candidate_buckets = (
        entries.groupBy("bucket", "table")
        .agg(
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
            F.count("*").alias("size"),
        )
        .filter(
            forall(
                masks[col("table")], lambda mask: mask.bitwiseAND(col("varying")) != 0
            )
        )
        .select("bucket", "size")
    )
    return materialize(
        lookup_join(entries, candidate_buckets, "bucket", "semi", weight="size")
    )


def _align_batches_to_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch sorted entries so that no bucket spans two arrays."""
    carryover = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = [
            batch[name].to_numpy() for name in ("bucket", "table", "fingerprint")
        ]
        entries = np.hstack([carryover, columns])
        last_bucket_start = np.searchsorted(entries[0], entries[0, -1])
        yield entries[:, :last_bucket_start]
        carryover = entries[:, last_bucket_start:]
    yield carryover


def _pairs(
    batches: Iterable[pa.RecordBatch], tables: list[IndexTable], radius: int
) -> PairBatches:
    """Self-join sorted entries on bucket with a merge join, and verify each candidate pair."""
    differing_masks = np.full(
        (len(tables), max(len(table.differing) for table in tables)), -1
    )
    for row, table in zip(differing_masks, tables):
        row[: len(table.differing)] = list(map(_to_signed_int64, table.differing))

    for bucket, table, fingerprint in _align_batches_to_buckets(batches):
        left = np.arange(len(bucket))
        for offset in range(1, len(bucket)):
            left = left[left + offset < len(bucket)]
            left = left[bucket[left] == bucket[left + offset]]
            if not len(left):
                break
            diff_bits = fingerprint[left] ^ fingerprint[left + offset]
            within_radius = np.bitwise_count(diff_bits.view(np.uint64)) <= radius
            matches = left[within_radius]
            diff_bits = diff_bits[within_radius]
            matches = matches[
                (differing_masks[table[matches]] & diff_bits[:, None]).all(axis=1)
            ]
            if len(matches):
                yield fingerprint[matches], fingerprint[matches + offset]


def chunk_pairs(pairs: PairBatches, chunk_size: int) -> Iterator[np.ndarray]:
    """Buffer pairs into two-row arrays of about ``chunk_size`` columns."""
    buffer, count = [], 0
    for batch in pairs:
        buffer.append(np.stack(batch))
        count += len(batch[0])
        if count >= chunk_size:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if count:
        yield np.hstack(buffer)
