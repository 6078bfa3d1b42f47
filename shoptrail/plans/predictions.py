"""Machine learning jobs on the action log. Jobs with a cutoff train only on actions before it."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.models import (
    anomalies,
    forecast,
    next_page,
    propensity,
    recommendations,
    search_intent,
    segments,
)
from shoptrail.plans.inputs import DEFAULT_SEED, read_actions, read_users
from shoptrail.sources.tables import read_table

CUTOFF = datetime(2019, 9, 23, tzinfo=timezone.utc)


def purchase_propensity(
    spark: SparkSession, location: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict at session start whether the session will include a payment."""
    actions = read_actions(spark, location)
    users = read_users(spark, location)
    return propensity.purchase_propensity(actions, users, cutoff)


def user_return_prediction(
    spark: SparkSession,
    location: str,
    *,
    cutoff: datetime = CUTOFF,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict which known users will return within ``horizon_days``."""
    actions = read_actions(spark, location)
    users = read_users(spark, location)
    return propensity.return_propensity(actions, users, cutoff, horizon_days)


def user_segments(
    spark: SparkSession, location: str, *, kinds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster users into segments by their mix of searches, clicks, orders and payments."""
    return segments.user_segments(read_actions(spark, location), kinds, seed)


def product_recommendations(
    spark: SparkSession, location: str, *, cutoff: datetime = CUTOFF, top: int = 10
) -> DataFrame:
    """Recommend the top products for each user, excluding those they have already clicked."""
    return recommendations.recommend_products(
        _read_actions_before(spark, location, cutoff), top
    )


def related_products(
    spark: SparkSession, location: str, *, cutoff: datetime = CUTOFF, top: int = 10
) -> DataFrame:
    """Learn item-to-item product recommendations from browsing sequences."""
    return recommendations.related_products(
        _read_actions_before(spark, location, cutoff), top
    )


def next_page_prediction(
    spark: SparkSession, location: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the page that a visitor opens next, for prefetching."""
    return next_page.predict_next_pages(read_actions(spark, location), cutoff)


def keyword_category_prediction(
    spark: SparkSession, location: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the intended category of a search query, including unseen spellings."""
    return search_intent.predict_keyword_categories(
        read_actions(spark, location), cutoff
    )


def hourly_traffic_forecast(
    spark: SparkSession,
    location: str,
    *,
    first_day: date = date(2019, 9, 30),
    half_life_weeks: float = 8.0,
) -> DataFrame:
    """Forecast hourly active sessions per city for one week."""
    actions = read_actions(spark, location)
    cities = read_table(spark, location, "city_info")
    return forecast.forecast_hourly_traffic(actions, cities, first_day, half_life_weeks)


def session_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Compute an anomaly score for each session from its action rate, pages and actions."""
    return anomalies.session_anomaly_scores(read_actions(spark, location))


def _read_actions_before(
    spark: SparkSession, location: str, cutoff: datetime
) -> DataFrame:
    return read_actions(spark, location).filter(col("action_time") < cutoff)
