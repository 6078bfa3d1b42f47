"""Near-duplicate clustering with SimHash and deletion-variant signatures (Zhang et al., 2013)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    xxhash64,
)

from shoptrail.llm.components import STAR_SCHEMA, connected_components, stars
from shoptrail.llm.frames import unique_column_name, checkpoint_to_storage
from shoptrail.llm.hamming import (
    MAX_BUCKET_SIZE,
    IndexTable,
    split_bit_mask,
    hamming_self_join,
)
from shoptrail.llm.simhash import weighted_bit_majority
from shoptrail.llm.text import iter_text_bytes, hash_shingles
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize


def shingle_simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text's word shingles, including repeats; 0 if it has no words."""

    def compute_fingerprint(text: bytes) -> int:
        hashes = hash_shingles(text.lower().split(), shingle_words)
        return weighted_bit_majority(hashes, np.ones(len(hashes)))

    @arrow_udf("long")
    def majority_simhash(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, iter_text_bytes(texts)), pa.int64())

    return majority_simhash(text)


def deletion_variant_tables(parent: IndexTable, radius: int) -> list[IndexTable]:
    """Split the free bits into ``radius // 2 + 1`` segments and build a table per wildcard bit.

    Fingerprints within the radius have a segment that differs in at most one bit, so they share the
    variant that masks that bit. Identical segments share all variants; only the first emits the pair.
    """
    return [
        IndexTable(
            parent.key | (sum(segment) - wildcard),
            parent.free - sum(segment),
            (
                parent.differing
                if wildcard == segment[0]
                else (*parent.differing, wildcard)
            ),
        )
        for segment in split_bit_mask(parent.free, radius // 2 + 1)
        for wildcard in segment
    ]


def cluster_fingerprints(
    df: DataFrame, max_distance: int = 2, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add ``leader``, the minimum ``member`` in the connected component of each ``fingerprint``.

    Fingerprints are deduplicated before the self-join, and tasks emit edges only as star graphs, so
    neither exact duplicates nor dense clusters produce a row per pair. ``df`` is read twice.
    """
    distinct_fingerprints = materialize(
        df.groupBy("fingerprint").agg(
            F.min("member").alias("least"), count("*").alias("rows")
        )
    )
    edges = hamming_self_join(
        distinct_fingerprints,
        max_distance,
        deletion_variant_tables,
        stars,
        STAR_SCHEMA,
        max_bucket_size,
    )
    labels = connected_components(
        edges.filter("node <> center").select("node", "center")
    )
    clustered = materialize(
        distinct_fingerprints.join(
            labels.toDF("fingerprint", "component").hint("merge"), "fingerprint", "left"
        )
        .filter("rows > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    clusters = clustered.groupBy("component").agg(
        F.min("least").alias("leader"), count("*").alias("size")
    )
    representatives = lookup_join(clustered, clusters, "component", weight="size")
    return lookup_join(
        df,
        representatives.select("fingerprint", "leader", "rows"),
        "fingerprint",
        "left",
        weight="rows",
    ).select("member", "fingerprint", coalesce("leader", "member").alias("leader"))


def _document_key() -> Column:
    """Build a composite document key that sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("content")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = shingle_simhash(col("text"), shingle_words)
    doc_fingerprints = docs.select(
        _document_key().alias("member"), fingerprint.alias("fingerprint")
    )
    return cluster_fingerprints(
        checkpoint_to_storage(doc_fingerprints, "fingerprints"), max_distance
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's minimum id) per row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Texts are never
    truncated. Null and empty texts have fingerprint 0 and are clustered normally. Duplicate rows are
    preserved, ``component_id`` is null only if every id in the cluster is null, and other columns
    are ignored.
    """
    return _cluster_documents(docs, shingle_words, max_distance).select(
        "member.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    Clusters match :func:`near_duplicate_groups`. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "identity")
    row_num_col = unique_column_name(docs, "copy")
    clusters = _cluster_documents(docs, shingle_words, max_distance)
    representatives = clusters.select(col("leader").alias(key_col)).distinct()
    dedup_window = Window.partitionBy(key_col).orderBy(lit(0))
    return (
        docs.withColumn(key_col, _document_key())
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .join(representatives.hint("merge"), key_col, "semi")
        .drop(key_col, row_num_col)
    )
