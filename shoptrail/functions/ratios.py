"""Ratio and conditional aggregation helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

REPORT_DECIMALS = 2


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio rounded half-up to two decimal places, or null if ``denominator`` is 0."""
    return F.round(try_divide(numerator, denominator), REPORT_DECIMALS)


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, amount)), lit(0))
