"""Payment probability per page, estimated from a Markov chain of page transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from shoptrail.functions.ratios import sum_if
from shoptrail.mining.graphs import Edges
from shoptrail.operators.cleaning import action_type_flags
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.pages import compute_page_transitions, count_page_views
from shoptrail.workspace import (
    materialize,
    materialize_with_metrics,
    estimate_num_partitions,
)

_STEPS_PER_CHECKPOINT = 3


def payment_probability(actions: DataFrame, steps: int) -> DataFrame:
    """Return each page's outgoing ``moves`` and payment probability within ``steps`` transitions.

    Paying sessions are truncated just before their first payment, which becomes the target of
    their final transition.
    """
    first_payments = (
        actions.filter(action_type_flags()["pay"])
        .groupBy("session_id")
        .agg(F.min("action_time").alias("paid_at"))
    )
    views, view_metrics = materialize_with_metrics(
        count_page_views(actions), size=count("*")
    )
    num_partitions = estimate_num_partitions(actions.sparkSession, view_metrics["size"])
    pre_payment_views = (
        lookup_join(views, first_payments, "session_id", "left", tasks=num_partitions)
        .filter("paid_at IS NULL OR action_time < paid_at")
        .withColumn("pays", col("paid_at").isNotNull())
    )
    is_conversion = col("pays") & col("to_page").isNull()
    transitions, transition_metrics = materialize_with_metrics(
        compute_page_transitions(
            pre_payment_views, ["session_id", "pays"], tasks=num_partitions
        )
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("moves").alias("count"),
            sum_if(is_conversion, col("moves")).alias("paying"),
        ),
        size=count("*"),
    )
    pages = transitions.groupBy(col("from_page").alias("node")).agg(
        F.sum("count").alias("moves"), F.sum("paying").alias("paying")
    )
    # Reverse the edges so that each page's value propagates to its predecessors.
    reversed_edges = transitions.filter("to_page IS NOT NULL").select(
        col("to_page").alias("source"), col("from_page").alias("target"), "count"
    )
    values = _run_value_iteration(
        materialize(pages), Edges(reversed_edges, transition_metrics["size"]), steps
    )
    return values.select("node", "moves", "value").toDF(
        "page_id", "moves", "pay_probability"
    )


def _run_value_iteration(pages: DataFrame, edges: Edges, steps: int) -> DataFrame:
    values = pages.withColumn("value", lit(0.0))
    with edges:
        for remaining_steps in reversed(range(steps)):
            values = (
                edges.carrying(values)
                .select(col("target").alias("node"), expr("count * value AS paying"))
                .unionByName(pages, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("moves").alias("moves"),
                    expr("sum(paying) / max(moves) AS value"),
                )
            )
            if remaining_steps % _STEPS_PER_CHECKPOINT == 0:
                values = materialize(values)
    return values
