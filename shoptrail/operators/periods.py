"""Aggregate actions by period and filter them by time range."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions import times

# Maps each time grain to its period length and key formatter.
GRAINS = {
    "day": (times.DAY, times.format_day),
    "day_key": (times.DAY, times.day_key),
    "hour": (times.HOUR, times.hour_key),
    "minute": (times.MINUTE, times.minute_key),
}


def count_activity_by_period(
    actions: DataFrame, grains: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Count actions and distinct sessions per period at each grain, in a single scan.

    Periods are grouped numerically, once per length; string keys are formatted after aggregation.
    """
    lengths = sorted({GRAINS[grain][0] for grain in grains})
    periods = [
        struct(
            lit(n).alias("length"), times.period_start("action_time", n).alias("start")
        )
        for n in lengths
    ]

    def build_label(grain: str) -> Column:
        length, format_key = GRAINS[grain]
        key = when(col("length") == length, format_key("start"))
        return struct(lit(grain).alias("grain"), key.alias("period_key"))

    return (
        actions.select("session_id", inline(array(*periods)))
        .groupBy("length", "start")
        .agg(
            count("*").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
        )
        .select(
            inline(array(*map(build_label, grains))), "action_count", "session_count"
        )
        .filter("period_key IS NOT NULL")
    )


@dataclass(frozen=True)
class TimeSlice:
    """A named time range with an exclusive ``end``. Both bounds must be timezone-aware."""

    name: str
    start: datetime
    end: datetime
    includes_start: bool

    @classmethod
    def between(cls, start: datetime, end: datetime) -> "TimeSlice":
        """Create a slice between two timestamps, excluding both bounds."""
        return cls("between", start, end, includes_start=False)

    @classmethod
    def of_day(cls, name: str, day: date) -> "TimeSlice":
        """Create a slice for one UTC day, with an inclusive start."""
        start = times.utc_midnight(day)
        return cls(name, start, start + timedelta(days=1), includes_start=True)

    @classmethod
    def of_day_key(cls, key: str) -> "TimeSlice":
        """Create a one-day slice from a ``yyyyMMdd`` key."""
        return cls.of_day("day_key", datetime.strptime(key, "%Y%m%d").date())

    def holds(self, timestamp: Column) -> Column:
        """Return whether ``timestamp`` falls within the slice."""
        has_started = (
            timestamp >= self.start if self.includes_start else timestamp > self.start
        )
        return has_started & (timestamp < self.end)


def slice_by_time(actions: DataFrame, slices: Sequence[TimeSlice]) -> DataFrame:
    """Return one row per action and matching slice, with the seconds since the slice's start."""
    action_time = col("action_time")
    slice_structs = [
        struct(
            when(time_slice.holds(action_time), time_slice.name).alias("slice_name"),
            times.seconds_between(lit(time_slice.start), action_time).alias(
                "elapsed_seconds"
            ),
        )
        for time_slice in slices
    ]
    return (
        actions.filter(
            reduce(or_, [time_slice.holds(action_time) for time_slice in slices])
        )
        .select("*", inline(array(*slice_structs)))
        .filter("slice_name IS NOT NULL")
        .select(
            "slice_name",
            "session_id",
            "user_id",
            "page_id",
            "action_time",
            "elapsed_seconds",
        )
    )
