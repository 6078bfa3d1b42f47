"""Date and timestamp helpers. All use UTC, regardless of the Spark session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# yyyy-MM-dd and yyyy-MM-dd HH:mm:ss; single-digit hours are common in the logs.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_date(text: Column) -> Column:
    """Check whether ``text`` is a valid date in strict ``yyyy-MM-dd`` format; never null."""
    return text.rlike(_DATE_PATTERN) & text.try_cast("date").isNotNull()


def is_valid_timestamp(text: Column) -> Column:
    """Check whether ``text`` is a valid, strict ``yyyy-MM-dd H:mm:ss`` timestamp; never null."""
    return text.rlike(_TIMESTAMP_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def parse_utc_timestamp(text: Column) -> Column:
    """Parse text already validated by :func:`is_valid_timestamp` as a UTC timestamp."""
    return timestamp_seconds(
        (text.try_cast("timestamp_ntz") - expr(_EPOCH)).cast("bigint")
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, or return null if it fails :func:`is_valid_date`."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp, or return null if it fails :func:`is_valid_timestamp`."""
    return when(text.rlike(_TIMESTAMP_PATTERN), parse_utc_timestamp(text))


def period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``instant``, counted from the epoch."""
    return floor(unix_seconds(instant) / period_seconds)


def period_start(instant: Column | str, period_seconds: int) -> Column:
    """Truncate ``instant`` to the start of its fixed-length period."""
    return timestamp_seconds(period_index(instant, period_seconds) * period_seconds)


def to_utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def format_timestamp(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyy-MM-dd HH:mm:ss``."""
    return timestamp_add("SECOND", unix_seconds(instant), expr(_EPOCH)).cast("string")


def format_day(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyy-MM-dd``."""
    return to_utc_date(instant).cast("string")


def day_key(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyyMMdd``."""
    return translate(format_day(instant), "-", "")


def hour_key(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyy-MM-dd_HH``."""
    return translate(substring_index(format_timestamp(instant), ":", 1), " ", "_")


def minute_key(instant: Column | str) -> Column:
    """Format ``instant`` as ``yyyyMMddHHmm``."""
    return translate(substring_index(format_timestamp(instant), ":", 2), "- :", "")


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal. Unlike ``lit``, this supports years before 1000."""
    return lit(day.isoformat()).cast("date")


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``, for use as a parameter."""
    return datetime.combine(day, time.min, timezone.utc)
