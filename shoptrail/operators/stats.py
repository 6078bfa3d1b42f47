"""Session distributions by visit length (seconds) and step length (action count)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    count,
    explode,
    expr,
    grouping,
    lit,
    when,
)

from shoptrail.functions.ratios import rounded_ratio


class Bucket(NamedTuple):
    """An inclusive range of a session measure; ``high`` is ``None`` if there is no upper bound."""

    measure: str
    label: str
    low: int
    high: int | None

    @property
    def name(self) -> str:
        """The name of the bucket's session count column."""
        return f"{self.measure}_{self.label}"

    @property
    def condition(self) -> str:
        """The SQL predicate that matches sessions in the bucket."""
        if self.high is None:
            return f"{self.measure} >= {self.low}"
        return f"{self.measure} BETWEEN {self.low} AND {self.high}"


# Report buckets. Zero-second sessions match no visit-length bucket but count toward the total.
VISIT_BUCKETS = (
    Bucket("visit_length", "1s_3s", 1, 3),
    Bucket("visit_length", "4s_6s", 4, 6),
    Bucket("visit_length", "7s_9s", 7, 9),
    Bucket("visit_length", "10s_30s", 10, 30),
    Bucket("visit_length", "30s_60s", 31, 60),
    Bucket("visit_length", "1m_3m", 61, 180),
    Bucket("visit_length", "3m_10m", 181, 600),
    Bucket("visit_length", "10m_30m", 601, 1800),
    Bucket("visit_length", "30m", 1801, None),
)
STEP_BUCKETS = (
    Bucket("step_length", "1_3", 1, 3),
    Bucket("step_length", "4_6", 4, 6),
    Bucket("step_length", "7_9", 7, 9),
    Bucket("step_length", "10_30", 10, 30),
    Bucket("step_length", "30_60", 31, 60),
    Bucket("step_length", "60", 61, None),
)
BUCKETS = VISIT_BUCKETS + STEP_BUCKETS
SESSION_COUNT = "session_count"
COUNT_COLUMNS = (SESSION_COUNT, *[bucket.name for bucket in BUCKETS])
SEGMENT_FIELDS = ("sex", "professional", "city")


def count_sessions_by_bucket(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``session_count`` and one count column per bucket, optionally grouped by ``by``."""
    counts = [
        expr(f"count_if({bucket.condition}) AS {bucket.name}") for bucket in BUCKETS
    ]
    return sessions.groupBy(*by).agg(count("*").alias(SESSION_COUNT), *counts)


def compute_bucket_ratios(counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert :func:`count_sessions_by_bucket` output to ratios, all 0 if there are no sessions."""
    zero = lit(0)
    return counts.select(
        *keep,
        coalesce(SESSION_COUNT, zero).alias(SESSION_COUNT),
        *[
            coalesce(rounded_ratio(bucket.name, SESSION_COUNT), zero).alias(
                f"{bucket.name}_ratio"
            )
            for bucket in BUCKETS
        ],
    )


def session_aggr_stat(sessions: DataFrame) -> DataFrame:
    """Build the main report: one row with the session count and each bucket's share."""
    return compute_bucket_ratios(count_sessions_by_bucket(sessions))


def compute_session_stats_by_group(sessions: DataFrame, groups: DataFrame) -> DataFrame:
    """Build the main report for each row of ``groups``, including groups with no sessions."""
    by = groups.columns
    return compute_bucket_ratios(
        groups.join(count_sessions_by_bucket(sessions, by), by, "left"), by
    )


def build_bucket_histogram(sessions: DataFrame, buckets: Sequence[Bucket]) -> DataFrame:
    """Return the label, session count and overall total for each bucket, including empty ones."""
    stack_args = ", ".join(f"'{bucket.label}', {bucket.name}" for bucket in buckets)
    return count_sessions_by_bucket(sessions).selectExpr(
        f"stack({len(buckets)}, {stack_args}) AS (bucket, {SESSION_COUNT})",
        f"{SESSION_COUNT} AS all_sessions",
    )


def build_visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Count the sessions in each of the nine visit-length buckets."""
    return build_bucket_histogram(sessions, VISIT_BUCKETS).drop("all_sessions")


def build_step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Count the sessions in each of the six step-length buckets."""
    return build_bucket_histogram(sessions, STEP_BUCKETS).drop("all_sessions")


def count_by_key(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Count occurrences of each non-null value of ``keys``, returning ``(counter, total)`` rows."""
    return (
        df.select(explode(array(*keys)).alias("counter"))
        .filter("counter IS NOT NULL")
        .groupBy("counter")
        .agg(count("*").alias("total"))
    )


def compute_session_counters(sessions: DataFrame) -> DataFrame:
    """Count sessions overall (``session_count``) and per bucket label, omitting empty buckets."""
    labels = [
        coalesce(*[when(expr(bucket.condition), bucket.label) for bucket in buckets])
        for buckets in (VISIT_BUCKETS, STEP_BUCKETS)
    ]
    return count_by_key(sessions, [lit(SESSION_COUNT), *labels])


def compute_stats_by_segment(enriched_sessions: DataFrame) -> DataFrame:
    """Compute session counts, user counts and mean lengths over a cube of sex, profession and city.

    Each user has one profile, so sessions are pre-aggregated by user. This shrinks the cube's input
    and replaces a distinct user count with a plain count.
    """
    blank = lit("")
    segments = [coalesce(field, blank).alias(field) for field in SEGMENT_FIELDS]
    user_totals = enriched_sessions.groupBy("user_id", *segments).agg(
        count("*").alias("sessions"),
        F.sum("visit_length").alias("seconds"),
        F.sum("step_length").alias("steps"),
    )
    grouping_label = concat_ws(
        ",", *[when(grouping(field) == 0, field) for field in SEGMENT_FIELDS]
    )
    measures = {
        SESSION_COUNT: F.sum("sessions"),
        "user_count": count("*"),
        "avg_visit_length": F.sum("seconds") / F.sum("sessions"),
        "avg_step_length": F.sum("steps") / F.sum("sessions"),
    }
    return (
        user_totals.cube(*SEGMENT_FIELDS)
        .agg(
            when(grouping_label == "", "all")
            .otherwise(grouping_label)
            .alias("grouped_by"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("grouped_by", *segments, *measures)
    )
