"""Personalized and item-to-item product recommendations.

Both models draw on *candidate pools* (the ``shelf`` column): one per category and one global pool,
each ranked by popularity. The best candidates are at the top of a few pools, which avoids scoring
against the whole catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
    when,
)

from shoptrail.mining.graphs import symmetrize_edges, click_successors
from shoptrail.operators.cleaning import NULL_ID_SENTINEL, count_duplicates
from shoptrail.operators.fanout import explode_range
from shoptrail.operators.joins import HOT_KEY_FRACTION, lookup_join
from shoptrail.operators.ordering import rank_by_count, top_k
from shoptrail.workspace import (
    materialize,
    materialize_with_metrics,
    estimate_num_partitions,
)

# Weight of the global popularity prior, as a pseudo-count of clicks per user.
GLOBAL_PRIOR_CLICKS = 15

# Prior weights for related products, as pseudo-counts of sessions with a click transition.
CATEGORY_PRIOR_SESSIONS = 30
GLOBAL_PRIOR_SESSIONS = 10

# Sentinel that cannot collide with a category id.
_GLOBAL_POOL_ID = NULL_ID_SENTINEL


def recommend_products(actions: DataFrame, k: int) -> DataFrame:
    """Return, for each user with a click, the top ``k`` products clicked only by other users.

    A product's score is its category share times the user's clicks in that category, plus its
    global share times a constant. Within a pool, the score increases with popularity, so retrieving
    ``k`` more products than the user has seen from each of their pools yields the exact top ``k``.
    """
    spark = actions.sparkSession
    clicks = _select_clicks(actions.filter("user_id IS NOT NULL"), "user_id")
    click_counts, click_metrics = materialize_with_metrics(
        count_duplicates(clicks), size=count("*")
    )
    catalog = _build_catalog(click_counts)
    num_partitions = estimate_num_partitions(spark, click_metrics["size"])
    seen_products = materialize(
        lookup_join(
            click_counts.repartition(num_partitions, "user_id", "product_id")
            .groupBy("user_id", "product_id")
            .agg(F.sum("copies").alias("clicks")),
            catalog.select("product_id", "category", "popularity"),
            "product_id",
            weight="popularity",
            tasks=num_partitions,
        )
    )
    user_pools, pool_metrics = materialize_with_metrics(
        _assign_candidate_pools(seen_products)
        .groupBy("user_id", "shelf")
        .agg(F.sum("clicks").alias("interest"), (count("*") + k).alias("depth")),
        places=F.sum("depth"),
    )
    num_candidates = pool_metrics["places"] or 0
    score = col("interest") * col("category_share") + GLOBAL_PRIOR_CLICKS * col(
        "shop_share"
    )
    candidates = retrieve_pool_candidates(
        user_pools,
        _rank_candidate_pools(catalog),
        estimate_num_partitions(spark, num_candidates),
    )
    hot_users = user_pools.filter(
        (col("shelf") == _GLOBAL_POOL_ID)
        & (col("depth") > HOT_KEY_FRACTION * num_candidates)
    )
    unseen_candidates = _filter_unseen_candidates(
        candidates.select("user_id", "product_id", score.alias("score")),
        seen_products.select("user_id", "product_id"),
        [user_id for (user_id,) in hot_users.select("user_id").collect()],
        estimate_num_partitions(spark, num_candidates + click_metrics["size"]),
    )
    top_products = top_k(
        unseen_candidates, ["user_id"], [desc("score"), "product_id"], k
    )
    return top_products.select("user_id", "rank_no", "product_id")


def _filter_unseen_candidates(
    candidates: DataFrame,
    seen_products: DataFrame,
    hot_user_ids: list[int],
    num_partitions: int,
) -> DataFrame:
    """Drop already seen products and keep the highest ``score`` per user and product.

    Rows are partitioned by user so that ranking can prune them before the next shuffle. Only rows
    for ``hot_user_ids`` are salted by product, to avoid skew.
    """
    salt = when(col("user_id").isin(hot_user_ids), col("product_id")).otherwise(0)
    return (
        candidates.withColumn("is_seen", lit(False))
        .unionByName(
            seen_products.withColumn("is_seen", lit(True)), allowMissingColumns=True
        )
        .withColumn("piece", salt)
        .repartition(num_partitions, "user_id", "piece")
        .groupBy("user_id", "piece", "product_id")
        .agg(F.max("score").alias("score"), bool_or("is_seen").alias("is_seen"))
        .filter("NOT is_seen")
        .select("user_id", "product_id", "score")
    )


def retrieve_pool_candidates(
    user_pools: DataFrame, ranked_pools: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Join each (user, pool) row to the top ``depth`` products of that pool.

    The top ranks of the global pool are hot keys shared by every user, so they are broadcast or
    salted. ``num_partitions`` sets the parallelism for exploding and joining the ranks.
    """
    join_key = concat_ws("/", "shelf", "place")
    max_depths = user_pools.groupBy("shelf").agg(F.max("depth").alias("deepest"))
    pruned_pools = lookup_join(ranked_pools, max_depths, "shelf").filter(
        "place <= deepest"
    )
    if num_partitions:
        user_pools = user_pools.repartition(num_partitions, "user_id", "shelf")
    return lookup_join(
        explode_range(user_pools, "depth", "place").withColumn("spot", join_key),
        pruned_pools.withColumn("spot", join_key).drop("shelf", "place", "deepest"),
        "spot",
        tasks=num_partitions,
    )


def related_products(actions: DataFrame, k: int) -> DataFrame:
    """Return, for each clicked product, the ``k`` other products most likely to be clicked next.

    Pairs are scored by the number of distinct sessions with a transition in either direction, so
    a crawler session counts only once. The top products in the source product's pools also get a
    popularity prior, which backfills the results for products with few transitions.
    """
    transition_counts = (
        symmetrize_edges(click_successors(actions).filter("target IS NOT NULL"))
        .groupBy("source", "target")
        .agg(
            count_distinct("session_id").alias("sessions"), lit(0.0).alias("head_start")
        )
    )
    catalog = _build_catalog(_select_clicks(actions))
    prior_score = CATEGORY_PRIOR_SESSIONS * col(
        "category_share"
    ) + GLOBAL_PRIOR_SESSIONS * col("shop_share")
    popular_products = top_k(
        _with_category_shares(catalog),
        ["shelf"],
        [desc("popularity"), "product_id"],
        k + 1,
    )
    pool_candidates = lookup_join(
        _assign_candidate_pools(catalog).select(
            col("product_id").alias("source"), "shelf"
        ),
        popular_products.select(
            "shelf", col("product_id").alias("target"), prior_score.alias("start")
        ),
        "shelf",
    )
    scored = (
        transition_counts.union(
            pool_candidates.select("source", "target", lit(0), "start").filter(
                "source <> target"
            )
        )
        .groupBy("source", "target")
        .agg((F.sum("sessions") + F.max("head_start")).alias("score"))
    )
    top_products = top_k(scored, ["source"], [desc("score"), "target"], k)
    return top_products.selectExpr(
        "source AS product_id", "rank_no", "target AS related_product_id"
    )


def _select_clicks(actions: DataFrame, *extra_cols: str) -> DataFrame:
    return actions.filter("click_product_id IS NOT NULL").selectExpr(
        *extra_cols, "click_product_id AS product_id", "click_category_id AS category"
    )


def _build_catalog(clicks: DataFrame) -> DataFrame:
    """Return each product's modal ``category``, ``popularity`` (row count) and ``shop_share``."""
    most_common_category = F.max(
        when(col("category").isNotNull(), struct("count", "category"))
    )["category"]
    products, metrics = materialize_with_metrics(
        clicks.groupBy("product_id", "category")
        .count()
        .groupBy("product_id")
        .agg(
            most_common_category.alias("category"), F.sum("count").alias("popularity")
        ),
        popularity=F.sum("popularity"),
    )
    return products.withColumn(
        "shop_share", col("popularity") / (metrics["popularity"] or 1)
    )


def _assign_candidate_pools(products: DataFrame) -> DataFrame:
    """Explode each row into one for its category pool, if any, and one for the global pool."""
    pool_ids = array_compact(array("category", lit(_GLOBAL_POOL_ID)))
    return products.withColumn("shelf", explode(pool_ids))


def _with_category_shares(catalog: DataFrame) -> DataFrame:
    """Assign products to pools and add ``category_share``, which is 0 in the global pool."""
    category_totals = catalog.groupBy(col("category").alias("shelf")).agg(
        F.sum("popularity").alias("all")
    )
    share = coalesce(col("popularity") / col("all"), lit(0.0))
    pool_products = lookup_join(
        _assign_candidate_pools(catalog), category_totals, "shelf", "left"
    )
    return pool_products.withColumn("category_share", share)


def _rank_candidate_pools(catalog: DataFrame) -> DataFrame:
    """Apply :func:`_with_category_shares` and add ``place``, the 1-based rank within each pool."""
    return rank_by_count(
        _with_category_shares(catalog), ["shelf"], -col("popularity"), "product_id"
    )
