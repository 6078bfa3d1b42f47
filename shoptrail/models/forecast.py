"""One-week forecast of hourly active sessions per city."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    when,
)

from shoptrail.functions.ratios import sum_if
from shoptrail.functions.times import HOUR, utc_midnight, period_index
from shoptrail.workspace import materialize_with_metrics

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Session count above which a city's history for an hour of the week outweighs global seasonality.
SEASONALITY_PRIOR_SESSIONS = 100

# Weight of the latest week. Weights are positive integers so that their sums are exact.
_WEIGHT_SCALE = 10_000


def forecast_hourly_traffic(
    actions: DataFrame, cities: DataFrame, start_date: date, half_life_weeks: float
) -> DataFrame:
    """Return actual and forecast sessions per city for the 168 hours from ``start_date``.

    The baseline is the global mean for that hour of the week times the city's share of traffic.
    It is adjusted towards the city's own history according to how much data the city has (the
    posterior mean of a gamma-Poisson model). All earlier weeks contribute, with weights that
    decay exponentially with a half-life of ``half_life_weeks``.
    """
    start_hour = int(utc_midnight(start_date).timestamp()) // HOUR
    is_past = col("week") < 0
    weighted_sessions = col("sessions") * col("weight")
    decayed_weight = ceil(
        _WEIGHT_SCALE * F.pow(2.0, (col("week") + 1) / half_life_weeks)
    )
    weight = when(is_past, greatest(decayed_weight, lit(1))).otherwise(1)
    traffic, metrics = materialize_with_metrics(
        _aggregate_weekly_traffic(actions, start_hour)
        .filter("week <= 0")
        .withColumn("weight", weight),
        past=sum_if(is_past, weighted_sessions),
    )
    history = traffic.filter(is_past)
    city_shares = history.groupBy("city_id").agg(
        (F.sum(weighted_sessions) / (metrics["past"] or 1)).alias("share")
    )
    city_hour_totals = traffic.groupBy("city_id", "hour").agg(
        sum_if(is_past, weighted_sessions).alias("own_sessions"),
        sum_if(~is_past, weighted_sessions).alias("actual"),
    )

    baseline = col("shop_sessions") * col("share")
    prior = SEASONALITY_PRIOR_SESSIONS * _WEIGHT_SCALE
    correction = (col("own_sessions") + prior) / (baseline + prior)
    hour_of_week = explode(sequence(lit(0).cast("bigint"), lit(HOURS_PER_WEEK - 1)))
    return (
        cities.select("city_id", hour_of_week.alias("hour"))
        .join(city_hour_totals, ["city_id", "hour"], "left")
        .join(city_shares, "city_id", "left")
        .join(_compute_global_seasonality(history), "hour", "left")
        .fillna(0, ["own_sessions", "actual"])
        .select(
            "city_id",
            timestamp_seconds((col("hour") + start_hour) * HOUR).alias("hour_start"),
            "actual",
            coalesce(baseline * correction / col("weeks"), lit(0.0)).alias("forecast"),
        )
    )


def _aggregate_weekly_traffic(actions: DataFrame, start_hour: int) -> DataFrame:
    """Count distinct sessions per city, ``week`` and ``hour`` of week, relative to ``start_hour``."""
    hour_offset = period_index("action_time", HOUR) - start_hour
    week = floor(hour_offset / HOURS_PER_WEEK)
    hour = pmod(hour_offset, lit(HOURS_PER_WEEK))
    return (
        actions.filter("city_id IS NOT NULL")
        .withColumns({"week": week, "hour": hour})
        .groupBy("city_id", "week", "hour")
        .agg(count_distinct("session_id").alias("sessions"))
    )


def _compute_global_seasonality(history: DataFrame) -> DataFrame:
    """Return the weighted session count and weighted number of ``weeks`` per hour of the week.

    A week counts only if it has data for that weekday. Empty days are treated as missing data
    rather than zero traffic, so they don't lower the mean.
    """
    history = history.withColumn("weekday", floor(col("hour") / HOURS_PER_DAY))
    observed_days = history.select("weekday", "week", "weight").distinct()
    weekday_weights = observed_days.groupBy("weekday").agg(
        F.sum("weight").alias("weeks")
    )
    hourly_totals = history.groupBy("weekday", "hour").agg(
        expr("sum(sessions * weight) AS shop_sessions")
    )
    return hourly_totals.join(weekday_weights, "weekday")
