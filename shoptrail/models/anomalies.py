"""Session anomaly detection based on Mahalanobis distance."""

import itertools
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.ratios import sum_if
from shoptrail.functions.times import MINUTE, period_index, seconds_between
from shoptrail.operators.cleaning import action_type_flags
from shoptrail.operators.joins import lookup_join
from shoptrail.workspace import materialize, materialize_with_metrics

SESSION_FEATURES = (
    "length",
    "pace",
    "burst",
    "page_rarity",
    "page_variety",
    "search",
    "click",
    "order",
    "pay",
)

# Sessions beyond this distance (0.1% under a normal distribution) are excluded from the refit.
MAX_INLIER_DISTANCE = 5.3

# Pseudo-count of average actions added to each session, so short sessions avoid extreme shares.
_SMOOTHING = 5

# Added to every variance so that a near-constant feature cannot dominate the distance.
_MIN_VARIANCE = 1e-4


class _GaussianModel(NamedTuple):
    """The mean and covariance of the session features."""

    mean: np.ndarray
    covariance: np.ndarray

    def distance(self) -> Column:
        """Return the Mahalanobis distance of a row's features from the mean."""
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(self.covariance))
        components = [
            " + ".join(
                f"{weight:.17e} * ({feature} - {mean:.17e})"
                for weight, feature, mean in zip(row, SESSION_FEATURES, self.mean)
            )
            for row in whitening_matrix
        ]
        return sqrt(
            expr(" + ".join(f"pow({component}, 2)" for component in components))
        )

    def oddest_trait(self) -> Column:
        """Return the feature with the largest absolute z-score, prefixed ``high_`` or ``low_``."""
        stddevs = np.sqrt(np.diag(self.covariance))
        z_scores = [
            struct(
                (F.abs(col(feature) - mean) / stddev).alias("size"),
                when(col(feature) > mean, f"high_{feature}")
                .otherwise(f"low_{feature}")
                .alias("name"),
            )
            for feature, mean, stddev in zip(
                SESSION_FEATURES, self.mean.tolist(), stddevs.tolist()
            )
        ]
        return greatest(*z_scores)["name"]


def session_anomaly_scores(actions: DataFrame) -> DataFrame:
    """Return each session's ``score`` (higher is more anomalous) and its most extreme feature.

    A Gaussian is fitted to the session features, then refitted without the outliers so that they
    cannot mask each other. The score is the Mahalanobis distance under the second fit.
    """
    sessions = materialize(_extract_session_features(actions))
    inlier_model = _fit_gaussian(
        sessions.filter(_fit_gaussian(sessions).distance() <= MAX_INLIER_DISTANCE)
    )
    return sessions.select(
        "session_id",
        "user_id",
        "step_length",
        "visit_length",
        inlier_model.distance().alias("score"),
        inlier_model.oddest_trait().alias("oddest_trait"),
    )


def _extract_session_features(actions: DataFrame) -> DataFrame:
    """Compute :data:`SESSION_FEATURES` from each session's totals per page and per clock minute."""
    type_flags = action_type_flags()
    is_page_row = col("page_id").isNotNull()
    is_minute_row = col("minute").isNotNull()
    dimensions = ("page_id", "minute")
    subtotals, global_metrics = materialize_with_metrics(
        actions.withColumns(
            {"minute": period_index("action_time", MINUTE), **type_flags}
        )
        .groupingSets(
            [["session_id", dimension] for dimension in dimensions],
            "session_id",
            *dimensions,
        )
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("action_time").alias("first"),
            F.max("action_time").alias("last"),
            count("*").alias("steps"),
            *[count_if(action_type).alias(action_type) for action_type in type_flags],
        ),
        visits=count("page_id"),
        **{
            action_type: try_divide(F.sum(action_type), F.sum("steps"))
            for action_type in type_flags
        },
    )
    page_rarity = subtotals.groupBy("page_id").agg(
        log(global_metrics["visits"] / count("*")).alias("rarity")
    )
    step_count = sum_if(is_page_row, col("steps"))
    duration_seconds = seconds_between(F.min("first"), F.max("last"))

    def compute_share_feature(action_type: str) -> Column:
        smoothed_count = sum_if(is_page_row, col(action_type)) + _SMOOTHING * (
            global_metrics[action_type] or 0
        )
        return sqrt(smoothed_count / (step_count + _SMOOTHING)).alias(action_type)

    return (
        lookup_join(subtotals, page_rarity, "page_id", "left")
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            step_count.alias("step_length"),
            duration_seconds.alias("visit_length"),
            sqrt(step_count).alias("length"),
            log(step_count / (duration_seconds + _SMOOTHING)).alias("pace"),
            F.max(when(is_minute_row, col("steps"))).cast("double").alias("burst"),
            avg("rarity").alias("page_rarity"),
            log(count("page_id") / step_count).alias("page_variety"),
            *map(compute_share_feature, type_flags),
        )
    )


def _fit_gaussian(sessions: DataFrame) -> _GaussianModel:
    feature_pairs = list(itertools.combinations_with_replacement(SESSION_FEATURES, 2))
    moments = sessions.selectExpr(
        *[f"avg({feature})" for feature in SESSION_FEATURES],
        *[f"avg({a} * {b})" for a, b in feature_pairs],
    ).first()
    mean, second_moments = np.split(
        np.array([value or 0.0 for value in moments]), [len(SESSION_FEATURES)]
    )
    upper_triangle = np.zeros((len(SESSION_FEATURES), len(SESSION_FEATURES)))
    upper_triangle[np.triu_indices(len(SESSION_FEATURES))] = second_moments
    covariance = upper_triangle + np.triu(upper_triangle, 1).T - np.outer(mean, mean)
    return _GaussianModel(
        mean, covariance + _MIN_VARIANCE * np.eye(len(SESSION_FEATURES))
    )
