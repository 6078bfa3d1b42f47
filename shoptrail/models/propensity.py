"""Logistic regression models for session purchase propensity and user return propensity."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    struct,
    unix_seconds,
    when,
)

from shoptrail.functions.times import DAY, seconds_between
from shoptrail.operators.cleaning import action_type_flags
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordering import running_sum
from shoptrail.workspace import materialize, materialize_with_metrics

LOOKBACK_DAYS = (3, 7, 14, 28)

_NUM_HASHED_FEATURES = 1024
_REGULARIZATION = 0.01
_MAX_ITERATIONS = 25


def fit_and_score_logistic(
    training_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label: str,
) -> DataFrame:
    """Fit the boolean ``label`` and add its predicted probability to ``scoring_df`` as ``score``.

    String features are categorical, and null features are ignored. Identical training examples
    are aggregated into weighted rows, so each iteration scans only the distinct ones. If
    ``training_df`` is empty, the score is 0.5.
    """
    examples, metrics = materialize_with_metrics(
        training_df.groupBy(
            *feature_cols, col(label).cast("double").alias("label")
        ).count(),
        distinct=count("*"),
    )
    if not metrics["distinct"]:
        return scoring_df.withColumn("score", lit(0.5))
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=list(feature_cols),
        outputCol="features",
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_REGULARIZATION,
        maxIter=_MAX_ITERATIONS,
    )
    scored = estimator.fit(hasher.transform(examples)).transform(
        hasher.transform(scoring_df)
    )
    return scored.select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def _with_demographics(df: DataFrame, users: DataFrame) -> tuple[DataFrame, list[str]]:
    """Join categorical demographic features and return the result with their column names."""
    age_decade = when(col("age").between(1, 119), floor(col("age") / 10)).cast("string")
    profiles = users.select(
        "user_id", age_decade.alias("decade"), "professional", "sex"
    )
    return lookup_join(df, profiles, "user_id", "left"), profiles.columns[1:]


def purchase_propensity(
    actions: DataFrame, users: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the payment probability of each session starting at or after ``cutoff``.

    Features are computed as of the session start: its first second, the profile of the user signed
    in at that time, and that user's payment history. Training uses only data before ``cutoff``.
    """
    user_sessions = materialize(_summarize_user_sessions(actions))
    first_action = F.min(
        struct("time", isnull("user_id").alias("guest"), "user_id", "opening")
    )
    session_starts = (
        user_sessions.groupBy("session_id")
        .agg(first_action.alias("first"), F.min("paid_at").alias("paid_at"))
        .select("session_id", "paid_at", "first.*")
    )
    session_starts, demographic_cols = _with_demographics(session_starts, users)

    prior_session_count = col("begun") - 1
    paid_session_count = col("paying")
    history_features = {
        "paid_before": log1p(paid_session_count),
        "left_before": log1p(
            greatest(prior_session_count - paid_session_count, lit(0))
        ),
        "pay_rate": paid_session_count / (prior_session_count + 2),
    }
    sessions = materialize(
        session_starts.join(
            _build_payment_history(user_sessions), ["user_id", "time"], "left"
        ).withColumns(history_features)
    )
    paid_before_cutoff = coalesce(col("paid_at") < cutoff, lit(False))
    scored = fit_and_score_logistic(
        sessions.filter(col("time") < cutoff).withColumn("paid", paid_before_cutoff),
        sessions.filter(col("time") >= cutoff),
        [*history_features, *demographic_cols, "guest", "opening"],
        label="paid",
    )
    return scored.select(
        "session_id", col("paid_at").isNotNull().alias("paid"), "score"
    )


def _summarize_user_sessions(actions: DataFrame) -> DataFrame:
    """Return the first action's time and type, and the first payment time, per session and user."""
    type_flags = action_type_flags()
    type_ranks = [
        when(flag, rank) for rank, flag in enumerate(reversed(type_flags.values()))
    ]
    # Append the action type's rank to the epoch second as a final digit, so a single min() finds
    # the deepest funnel stage reached in the first second.
    sort_key = unix_seconds("action_time") * 10 + coalesce(
        *type_ranks, lit(len(type_flags))
    )
    return actions.groupBy("session_id", "user_id").agg(
        F.min("action_time").alias("time"),
        pmod(F.min(sort_key), lit(10)).cast("string").alias("opening"),
        F.min(when(type_flags["pay"], col("action_time"))).alias("paid_at"),
    )


def _build_payment_history(user_sessions: DataFrame) -> DataFrame:
    """Return running counts of started (``begun``) and paid (``paying``) sessions per user."""
    events = (
        user_sessions.filter("user_id IS NOT NULL")
        .selectExpr(
            "user_id", "stack(2, time, 1, 0, paid_at, 0, 1) AS (time, begins, pays)"
        )
        .filter("time IS NOT NULL")
        .groupBy("user_id", "time")
        .agg(F.sum("begins").alias("begins"), F.sum("pays").alias("pays"))
    )
    running_totals = running_sum(
        events, ["user_id"], ["time"], begun=col("begins"), paying=col("pays")
    )
    return running_totals.drop("begins", "pays")


def return_propensity(
    actions: DataFrame, users: DataFrame, cutoff: datetime, horizon_days: int
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` returns within the horizon.

    The model is trained on a snapshot taken ``horizon_days`` earlier, whose labels are known by
    the cutoff. Features are recency, active-day counts and demographics.
    """
    day_offset = floor(seconds_between(lit(cutoff), "action_time") / DAY)
    active_days = (
        actions.filter("user_id IS NOT NULL")
        .filter(col("action_time") < cutoff + timedelta(days=horizon_days))
        .select("user_id", day_offset.alias("day"))
        .distinct()
        .withColumn("asked_on", explode(lit([-horizon_days, 0])))
    )
    days_ago = col("asked_on") - col("day")
    activity_features = {
        f"days_in_last_{n}": log1p(count_if(days_ago.between(1, n)))
        for n in LOOKBACK_DAYS
    }
    activity_features["absence"] = log(
        F.min(when(days_ago >= 1, least(days_ago, lit(LOOKBACK_DAYS[-1]))))
    )
    snapshots = (
        active_days.groupBy("user_id", "asked_on")
        .agg(
            bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
            *[feature.alias(name) for name, feature in activity_features.items()],
        )
        .filter("absence IS NOT NULL")
    )
    snapshots, demographic_cols = _with_demographics(materialize(snapshots), users)
    scored = fit_and_score_logistic(
        snapshots.filter("asked_on < 0"),
        snapshots.filter("asked_on = 0"),
        [*activity_features, *demographic_cols],
        label="returned",
    )
    return scored.select("user_id", "returned", "score")
