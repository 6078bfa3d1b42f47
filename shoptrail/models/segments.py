"""User segmentation based on each user's share of searches, clicks, orders and payments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, lit

from shoptrail.operators.cleaning import action_type_flags
from shoptrail.workspace import materialize_with_metrics, get_shuffle_partitions


def user_segments(actions: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Return each active user's four action shares and k-means cluster (``segment``)."""
    shares = {
        f"{action_type}_share": count_if(flag) / count("*")
        for action_type, flag in action_type_flags().items()
    }
    # K-means samples initial centroids by row position, so fix the partitioning and sort order to
    # make results reproducible for a given seed.
    users, metrics = materialize_with_metrics(
        actions.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*[share.alias(name) for name, share in shares.items()])
        .repartition(get_shuffle_partitions(actions.sparkSession), "user_id")
        .sortWithinPartitions("user_id"),
        differ=greatest(*[F.max(name) > F.min(name) for name in shares]),
    )
    if not metrics["differ"]:
        return users.withColumn("segment", lit(0))
    user_vectors = VectorAssembler(
        inputCols=list(shares), outputCol="features"
    ).transform(users)
    model = KMeans(k=num_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
        user_vectors
    )
    return model.transform(user_vectors).select(*users.columns, "segment")
