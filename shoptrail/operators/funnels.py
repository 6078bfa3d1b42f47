"""Session funnel analysis. Stages must occur in order, but other events may occur between them."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shoptrail.functions.times import period_index, to_utc_date
from shoptrail.operators.cleaning import action_type_flags, count_duplicates
from shoptrail.operators.ordering import SLICE_SECONDS

PURCHASE_STAGES = ("searched", "clicked", "ordered", "paid")


def funnel_depth(events: DataFrame, stages: Sequence[int]) -> DataFrame:
    """Return each session's ``start_time`` and ``depth``, the number of stages reached in order.

    ``events`` has ``session_id``, ``action_time`` and ``stage``; the last two define event order.
    Each hour of a session is reduced independently to a small transition table that maps every
    possible starting depth to an ending depth. The tables are then applied in order per session.
    An hour's state is bounded per second and stage, regardless of how many actions it contains.
    """
    stage_array = lit(list(stages))

    def advance_depths(depths: Column, stage: Column) -> Column:
        return transform(
            depths,
            lambda depth: depth + get(stage_array, depth).eqNullSafe(stage).cast("int"),
        )

    # Duplicate events matter only if consecutive stages are equal, and counting them costs a shuffle.
    dedup_cols = ["action_time", "stage"]
    if any(stage == next_stage for stage, next_stage in itertools.pairwise(stages)):
        copy_indices = sequence(lit(1), least("copies", lit(len(stages))))
        events = count_duplicates(events, "session_id", *dedup_cols).withColumn(
            "copy", explode(copy_indices)
        )
        dedup_cols.append("copy")
    event = when(col("stage").isin(list(stages)), struct(*dedup_cols))
    ordered_stages = sort_array(collect_set(event))["stage"]
    initial_depths = sequence(lit(0), lit(len(stages)))
    session_hours = events.groupBy(
        "session_id", period_index("action_time", SLICE_SECONDS).alias("hour")
    ).agg(
        F.min("action_time").alias("start_time"),
        aggregate(ordered_stages, initial_depths, advance_depths).alias("outcomes"),
    )
    transitions = sort_array(collect_list(struct("hour", "outcomes")))["outcomes"]
    return session_hours.groupBy("session_id").agg(
        F.min("start_time").alias("start_time"),
        aggregate(transitions, lit(0), lambda depth, outcomes: outcomes[depth]).alias(
            "depth"
        ),
    )


def page_flow_funnel(actions: DataFrame, flow: Sequence[int]) -> DataFrame:
    """Return the session count and conversion rate from the first step for each page of ``flow``."""
    events = actions.filter(col("page_id").isin(list(flow))).withColumnRenamed(
        "page_id", "stage"
    )
    step_counts = [
        expr(f"count_if(depth > {step_index})") for step_index in range(len(flow))
    ]
    step_index = col("place")
    return (
        funnel_depth(events, flow)
        .agg(array(*step_counts).alias("reached"))
        .select("reached", posexplode("reached").alias("place", "session_count"))
        .select(
            (step_index + 1).alias("step"),
            lit(list(flow))[step_index].cast("bigint").alias("page_id"),
            "session_count",
            try_divide("session_count", col("reached")[0]).alias("share"),
        )
    )


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count sessions reaching each stage of the search, click, order, pay funnel, by start day.

    Consecutive stages may occur in the same second, or even in the same row.
    """
    stage_exprs = [
        when(flag, stage) for stage, flag in enumerate(action_type_flags().values())
    ]
    events = (
        actions.select("*", posexplode(array(*stage_exprs)).alias("place", "stage"))
        # Keep at least one row per action, since an action with no stage may start the session.
        .filter("place = 0 OR stage IS NOT NULL")
    )
    return (
        funnel_depth(events, range(len(stage_exprs)))
        .groupBy(to_utc_date("start_time").alias("start_day"))
        .agg(
            count("*").alias("session_count"),
            *[
                count_if(col("depth") > stage).alias(name)
                for stage, name in enumerate(PURCHASE_STAGES)
            ],
        )
    )
