"""Market basket analysis of products that are ordered together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    md5,
    size,
    sort_array,
    struct,
)

from shoptrail.functions.text import join_with_commas
from shoptrail.operators.cleaning import action_type_flags
from shoptrail.operators.fanout import block_join
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordering import top_k
from shoptrail.workspace import materialize, materialize_with_metrics

# Baskets up to this size generate few pairs per product, so pruning is not worth the overhead.
MAX_REGULAR_BASKET_SIZE = 16

_PAIR_COLUMNS = ("product_a", "product_b")


def products_ordered_together(actions: DataFrame, min_support: int) -> DataFrame:
    """Return product pairs found in at least ``min_support`` orders, with confidence and lift.

    Results are exact, but bulk orders are not expanded into all their pairs. Identical baskets are
    deduplicated, infrequent products are dropped, and each product's largest baskets, totaling
    fewer than ``min_support`` orders, are pruned from candidate generation. A frequent pair is
    still generated from the smallest basket that it shares (prefix filtering), and the pruned
    baskets are checked only for those candidate pairs.
    """
    items, total_orders = _build_basket_items(actions)
    frequent_products = materialize(
        items.groupBy("product_id")
        .agg(F.sum("orders").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    items = lookup_join(items, frequent_products, "product_id", weight="baskets")
    bulk_items = items.filter(col("size") > MAX_REGULAR_BASKET_SIZE)

    candidates = materialize(
        _count_cooccurrences(_prune_basket_items(items, bulk_items, min_support))
    )
    pruned_matches = candidates.drop("orders").select("*", inline("unseen"))
    for product_col in _PAIR_COLUMNS:
        product_baskets = bulk_items.select(
            "basket", col("product_id").alias(product_col)
        )
        pruned_matches = pruned_matches.join(
            product_baskets, ["basket", product_col], "left_semi"
        )

    support = col("basket_count")
    return (
        candidates.unionByName(pruned_matches.drop("basket"))
        .groupBy(*_PAIR_COLUMNS, "baskets_a", "baskets_b")
        .agg(F.sum("orders").alias("basket_count"))
        .filter(support >= min_support)
        .select(
            *_PAIR_COLUMNS,
            support,
            (support / col("baskets_a")).alias("confidence_a"),
            (support / col("baskets_b")).alias("confidence_b"),
            (support / col("baskets_a") * total_orders / col("baskets_b")).alias(
                "lift"
            ),
        )
    )


def _build_basket_items(actions: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``orders`` count per distinct basket and product, and the total order count."""
    baskets, metrics = materialize_with_metrics(
        actions.filter(action_type_flags()["order"])
        .groupBy(sort_array(array_distinct("order_product_ids")).alias("products"))
        .agg(count("*").alias("orders"))
        .withColumn("basket", md5(join_with_commas(col("products"))))
        .withColumn("size", size("products")),
        orders=F.sum("orders"),
    )
    items = baskets.select(
        "basket", "size", "orders", explode("products").alias("product_id")
    )
    return items, metrics["orders"] or 0


def _prune_basket_items(
    items: DataFrame, bulk_items: DataFrame, min_support: int
) -> DataFrame:
    """Apply the prefix filter, recording each product's pruned baskets in ``withheld``."""
    basket_entry = struct("basket", "orders")
    cumulative_orders = F.sum("orders").over(
        Window.partitionBy("product_id").orderBy("rank_no")
    )
    pruned_baskets = (
        top_k(bulk_items, ["product_id"], [desc("size"), "basket"], min_support)
        .withColumn("so_far", cumulative_orders)
        .filter(col("so_far") < min_support)
        .groupBy("product_id")
        .agg(collect_list(basket_entry).alias("withheld"))
    )
    return (
        lookup_join(items, pruned_baskets, "product_id", "left")
        .withColumn("withheld", coalesce("withheld", array()))
        .filter(~array_contains("withheld", basket_entry))
    )


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    """Count ``orders`` per pair, listing the baskets pruned for either product in ``unseen``."""
    return (
        block_join(items, items, ["basket"], col("size"))
        .filter("a.product_id < b.product_id")
        .groupBy(
            col("a.product_id").alias("product_a"),
            col("b.product_id").alias("product_b"),
            col("a.baskets").alias("baskets_a"),
            col("b.baskets").alias("baskets_b"),
            array_union("a.withheld", "b.withheld").alias("unseen"),
        )
        .agg(F.sum("a.orders").alias("orders"))
    )
