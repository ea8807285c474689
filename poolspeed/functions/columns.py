"""Small general-purpose column expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | float

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_BIGINT_LIMIT = 9e18


def as_column(value: ColumnLike) -> Column:
    """Convert to a Column, treating strings as column names and numbers as literals."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def clip_upper(value: Column, cap: float) -> Column:
    """Limit ``value`` to ``cap``. Unlike ``least``, preserves nulls instead of returning the cap."""
    return F.when(value > cap, cap).otherwise(value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a non-null value to [low, high]."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero, mapping NaN to null and clipping to avoid bigint overflow."""
    clipped = clip(value, -_BIGINT_LIMIT, _BIGINT_LIMIT)
    return F.when(value.isNotNull() & ~F.isnan(value), clipped.cast("bigint"))


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Return an aggregate expression for the mean of ``value`` weighted by ``weight``."""
    weight = as_column(weight)
    return F.try_divide(F.sum(as_column(value) * weight), F.sum(weight))


def double_array(values: Sequence[float]) -> Column:
    """Build a constant array of doubles, sent to Spark as a single literal regardless of length."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def explode_literals(values: Sequence) -> Column:
    """Explode a short list of literals, producing one copy of each row per value."""
    return F.explode(F.lit(list(values)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def month_index(date: ColumnLike) -> Column:
    """Return a date's calendar month index; consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date)


def utc_day(timestamp: ColumnLike) -> Column:
    """Return a timestamp's UTC date as days since 1970-01-01, regardless of session time zone."""
    return floor_div(F.unix_micros(timestamp), MICROS_PER_DAY)


def utc_hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a timestamp to the start of its UTC hour, regardless of session time zone."""
    return F.timestamp_micros(
        floor_div(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
