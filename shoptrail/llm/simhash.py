"""SimHash fingerprints (Charikar, 2002) and search by permuted tables (Manku et al., 2007)."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    count,
    expr,
    lit,
    lower,
    lpad,
    struct,
)

from shoptrail.llm.frames import checkpoint_to_storage
from shoptrail.llm.hamming import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    PairBatches,
    IndexTable,
    split_bit_mask,
    chunk_pairs,
    hamming_self_join,
)
from shoptrail.llm.text import iter_text_bytes, hash_shingles
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize

_KEY_BLOCKS = 3
_TERM_BATCH_SIZE = 1 << 14
_PAIR_BATCH_SIZE = 1 << 20


def weighted_bit_majority(hashes: np.ndarray, weights: np.ndarray) -> int:
    """Return the weighted bitwise majority of ``hashes`` as a signed 64-bit value; ties give 0."""
    set_weight = np.zeros(FINGERPRINT_BITS)
    for start in range(0, len(hashes), _TERM_BATCH_SIZE):
        batch = slice(start, start + _TERM_BATCH_SIZE)
        bits = np.unpackbits(
            hashes[batch].astype("<u8").view(np.uint8), bitorder="little"
        )
        set_weight += weights[batch].astype(np.float32) @ bits.reshape(
            -1, FINGERPRINT_BITS
        ).astype(np.float32)
    unset_weight = weights.sum() - set_weight
    return int.from_bytes(
        np.packbits(set_weight > unset_weight, bitorder="little"), "little", signed=True
    )


def simhash(text: Column, shingle_size: int = 2) -> Column:
    """Compute the SimHash of a text as a long, or 0 if the text is null or has no words.

    Terms are shingles of ``shingle_size`` words, with ASCII letters lowercased. Each term has
    weight ``1 + floor(log2(count))``, so that frequent phrases do not dominate the fingerprint.
    """

    def compute_fingerprint(text: bytes) -> int:
        terms, counts = np.unique(
            hash_shingles(text.lower().split(), shingle_size), return_counts=True
        )
        return weighted_bit_majority(terms, weights=np.frexp(counts)[1])

    @arrow_udf("long")
    def weighted_simhash(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, iter_text_bytes(texts)), pa.int64())

    return weighted_simhash(text)


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints; about 0.5 for unrelated texts."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hex digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def permuted_block_tables(parent: IndexTable, radius: int) -> list[IndexTable]:
    """Split the free bits into ``radius + 3`` blocks and build a table keyed on each block triple.

    Fingerprints within the radius match on at least three blocks. Each pair is emitted exactly
    once, by the table keyed on its first three matching blocks.
    """
    blocks = [sum(bits) for bits in split_bit_mask(parent.free, radius + _KEY_BLOCKS)]
    tables = []
    for key_blocks in combinations(blocks, _KEY_BLOCKS):
        skipped = [
            block
            for block in blocks
            if block < key_blocks[-1] and block not in key_blocks
        ]
        key = sum(key_blocks)
        tables.append(
            IndexTable(
                parent.key | key, parent.free - key, (*parent.differing, *skipped)
            )
        )
    return tables


def find_similar_fingerprints(
    df: DataFrame, radius: int = 3, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within Hamming distance ``radius``.

    Returns ``low``, ``high`` and ``distance``. Fingerprints are deduplicated first, so duplicates
    add no pairs. Nulls are ignored.
    """

    def to_record_batches(pairs: PairBatches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_pairs(pairs, _PAIR_BATCH_SIZE):
            yield pa.record_batch({"low": chunk.min(axis=0), "high": chunk.max(axis=0)})

    fingerprints = materialize(df.select("fingerprint").dropna().distinct())
    return hamming_self_join(
        fingerprints,
        radius,
        permuted_block_tables,
        to_record_batches,
        "low long, high long",
        max_bucket_size,
    ).withColumn("distance", expr("bit_count(low ^ high)"))


def with_neighbors(
    df: DataFrame, radius: int = 3, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add counts of exact and near matches for each row's ``fingerprint``.

    Adds or replaces ``n_equal``, the number of other rows with the same fingerprint, and
    ``n_close``, the number of other distinct fingerprints within ``radius`` bits. Duplicate rows
    are kept and count as exact matches. A null fingerprint gets 0 for both.
    """

    def count_neighbors(pairs: PairBatches) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_pairs(pairs, _PAIR_BATCH_SIZE):
            yield pa.record_batch(
                list(np.unique(chunk, return_counts=True)), ["fingerprint", "n_close"]
            )

    df = checkpoint_to_storage(df.drop("n_equal", "n_close"), "fingerprints")
    fingerprints = materialize(
        df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(count("*").alias("rows"))
    )
    schema = "fingerprint long, n_close long"
    near_counts = hamming_self_join(
        fingerprints,
        radius,
        permuted_block_tables,
        count_neighbors,
        schema,
        max_bucket_size,
    )
    neighbor_counts = (
        fingerprints.filter("rows > 1")
        .unionByName(near_counts, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg((F.sum("rows") - 1).alias("n_equal"), F.sum("n_close").alias("n_close"))
    )
    packed = df.select("fingerprint", struct("*").alias("row"))
    return lookup_join(
        packed, neighbor_counts, "fingerprint", "left", weight="n_equal"
    ).select(
        "row.*",
        *[coalesce(name, lit(0)).alias(name) for name in ("n_equal", "n_close")]
    )
