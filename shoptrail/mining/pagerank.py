"""PageRank of products over the click transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shoptrail.mining.graphs import Edges, count_product_transitions
from shoptrail.workspace import materialize_with_metrics

DAMPING = 0.85


def product_click_rank(actions: DataFrame, iterations: int) -> DataFrame:
    """Return each clicked product's PageRank after ``iterations`` steps. The scores sum to 1.

    A product distributes its score in proportion to its outgoing edge weights. Dangling nodes,
    which have no outgoing edges, distribute theirs uniformly over all products. This dangling mass
    is one scalar per iteration, aggregated while the scores are materialized.
    """
    transitions = count_product_transitions(actions)
    is_dangling = col("outgoing") == 0
    nodes, metrics = materialize_with_metrics(
        transitions.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("outgoing")
        ),
        count=count("*"),
        dead_ends=count_if(is_dangling),
    )
    node_count = max(metrics["count"], 1)
    scores = nodes.withColumn("score", lit(1 / node_count))
    dangling_mass = metrics["dead_ends"] / node_count
    contribution = (col("score") * col("weight") / col("outgoing")).alias("share")

    with Edges(transitions.filter("target IS NOT NULL"), node_count) as edges:
        for _ in range(iterations):
            base_score = (1 - DAMPING + DAMPING * dangling_mass) / node_count
            incoming_score = coalesce(F.sum("share"), lit(0.0))
            scores, metrics = materialize_with_metrics(
                edges.carrying(scores)
                .select(col("target").alias("node"), contribution)
                .unionByName(nodes, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("outgoing").alias("outgoing"),
                    (base_score + DAMPING * incoming_score).alias("score"),
                ),
                stranded=F.sum(when(is_dangling, col("score"))),
            )
            dangling_mass = metrics["stranded"] or 0.0
    return scores.select(col("node").alias("product_id"), "score")
