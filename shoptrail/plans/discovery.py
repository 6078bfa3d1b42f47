"""Data mining jobs on the action log: graph analysis, frequent patterns and session similarity."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.mining import (
    baskets,
    communities,
    components,
    page_value,
    pagerank,
    patterns,
    similarity,
)
from shoptrail.plans.inputs import read_actions


def products_ordered_together(
    spark: SparkSession, location: str, *, min_baskets: int = 3
) -> DataFrame:
    """Find the pairs of products that appear in the same order, with confidence and lift."""
    return baskets.products_ordered_together(read_actions(spark, location), min_baskets)


def product_click_rank(
    spark: SparkSession, location: str, *, iterations: int = 20
) -> DataFrame:
    """Rank products by PageRank over transitions between consecutively clicked products."""
    return pagerank.product_click_rank(read_actions(spark, location), iterations)


def product_communities(spark: SparkSession, location: str) -> DataFrame:
    """Detect communities of products that are browsed together, regardless of category."""
    return communities.product_communities(read_actions(spark, location))


def linked_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Find connected components of accounts linked by shared sessions, such as households."""
    return components.linked_accounts(read_actions(spark, location))


def page_payment_probability(
    spark: SparkSession, location: str, *, steps: int = 30
) -> DataFrame:
    """Estimate the probability that a visitor on each page goes on to pay."""
    return page_value.payment_probability(read_actions(spark, location), steps)


def frequent_category_sets(
    spark: SparkSession, location: str, *, one_in: int = 500, at_least: int = 10
) -> DataFrame:
    """Mine frequent itemsets of categories clicked within the same session."""
    min_support = patterns.MinSupport(one_in, at_least)
    return patterns.frequent_category_sets(read_actions(spark, location), min_support)


def frequent_page_sequences(
    spark: SparkSession, location: str, *, one_in: int = 50, at_least: int = 10
) -> DataFrame:
    """Mine frequent page sequences from sessions, allowing gaps between pages."""
    min_support = patterns.MinSupport(one_in, at_least)
    return patterns.frequent_page_sequences(read_actions(spark, location), min_support)


def similar_sessions(
    spark: SparkSession,
    location: str,
    *,
    threshold: float = 0.7,
    min_products: int = 10
) -> DataFrame:
    """Find session pairs that clicked nearly the same products, a sign of bot traffic."""
    return similarity.similar_sessions(
        read_actions(spark, location), threshold, min_products
    )
