"""Set similarity join of sessions on their clicked products."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    xxhash64,
)

from shoptrail.operators.fanout import block_join
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordering import rank_by_count
from shoptrail.workspace import materialize


def similar_sessions(
    actions: DataFrame, threshold: float, min_products: int
) -> DataFrame:
    """Return session pairs whose product sets have a Jaccard similarity of at least ``threshold``.

    The join is exact. Identical sets are deduplicated and compared through one representative
    session. Prefix filtering (Xiao et al., 2008) orders each set by ascending product frequency
    and compares only sets whose prefixes overlap, so popular products don't inflate the candidates.
    Sets are never collected into a single row, so a crawler's set can be as large as the catalog.
    """
    session_products = materialize(
        actions.filter("click_product_id IS NOT NULL")
        .select("session_id", col("click_product_id").alias("product_id"))
        .distinct()
    )
    # Identify each set by an order-independent 128-bit hash of its products.
    hash_parts = [bit_xor(xxhash64(lit(seed), "product_id")) for seed in range(2)]
    sessions = materialize(
        session_products.groupBy("session_id")
        .agg(
            count("*").alias("size"),
            concat_ws("/", *map(F.hex, hash_parts)).alias("set_id"),
        )
        .filter(col("size") >= min_products)
    )
    distinct_sets = materialize(
        sessions.groupBy("set_id", "size").agg(
            F.min("session_id").alias("session_id"), count("*").alias("sessions")
        )
    )
    set_members = materialize(
        lookup_join(
            session_products,
            distinct_sets.drop("sessions"),
            "session_id",
            weight="size",
        ).drop("session_id")
    )
    candidates = _generate_candidate_pairs(set_members, Fraction(str(threshold)))
    similar_pairs = _compute_similarities(candidates, set_members).filter(
        col("similarity") >= threshold
    )
    identical_pairs = distinct_sets.filter("sessions > 1").select(
        "set_id", "set_id", lit(1.0)
    )
    return _expand_to_session_pairs(
        similar_pairs.union(identical_pairs), distinct_sets, sessions
    )


def _generate_candidate_pairs(set_members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the set pairs that pass the prefix, size and positional filters, smaller set first.

    The overlap of two sets is bounded by the shorter suffix starting at their first shared product.
    """

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    size, suffix_size = col("size"), col("left")
    prefixes = materialize(
        rank_by_count(
            _with_product_frequency(set_members, "holders"),
            ["set_id"],
            col("holders"),
            "product_id",
        )
        .withColumn("left", size - col("place") + 1)
        .filter((col("holders") > 1) & meets_threshold(suffix_size, size, suffix_size))
        .select("product_id", "set_id", "size", "left")
    )
    probe_prefixes = _with_product_frequency(prefixes, "sharers")
    index_prefixes = probe_prefixes.filter(meets_threshold(suffix_size, size, size))
    return (
        block_join(index_prefixes, probe_prefixes, ["product_id"], col("sharers"))
        .filter("(a.size, a.set_id) < (b.size, b.set_id)")
        .filter(
            meets_threshold(least("a.left", "b.left"), col("a.size"), col("b.size"))
        )
        .selectExpr(
            "a.set_id AS set_a", "b.set_id AS set_b", "a.size + b.size AS sizes"
        )
        .distinct()
    )


def _with_product_frequency(df: DataFrame, output_col: str) -> DataFrame:
    """Add the row count per product as ``output_col``."""
    counts = df.groupBy("product_id").agg(count("*").alias(output_col))
    return lookup_join(df, counts, "product_id", weight=output_col)


def _compute_similarities(candidates: DataFrame, set_members: DataFrame) -> DataFrame:
    products = set_members.select("set_id", "product_id")
    return (
        lookup_join(
            materialize(candidates), products.toDF("set_a", "product_id"), "set_a"
        )
        .join(products.toDF("set_b", "product_id"), ["set_b", "product_id"])
        .groupBy("set_a", "set_b", "sizes")
        .count()
        .selectExpr("set_a", "set_b", "count / (sizes - count) AS similarity")
    )


def _expand_to_session_pairs(
    set_pairs: DataFrame, distinct_sets: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Expand matching set pairs into session pairs, which need no further similarity check."""
    set_sessions = sessions.select("set_id", "session_id")
    session_counts = distinct_sets.select(col("set_id").alias("set_b"), "sessions")
    left_sessions = set_pairs.join(session_counts, "set_b").join(
        set_sessions.toDF("set_a", "session_id"), "set_a"
    )
    right_sessions = set_sessions.toDF("set_b", "session_id").join(
        session_counts, "set_b"
    )
    return (
        block_join(left_sessions, right_sessions, ["set_b"], col("sessions"))
        .filter("a.set_a <> a.set_b OR a.session_id < b.session_id")
        .select(
            least("a.session_id", "b.session_id").alias("session_a"),
            greatest("a.session_id", "b.session_id").alias("session_b"),
            "a.similarity",
        )
    )
