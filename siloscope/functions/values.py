"""Numeric and boolean column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return 100.0 * to_column(numerator) / to_column(denominator)


def format_fixed_point(value: Column | str, decimals: int) -> Column:
    """Format the value with exactly ``decimals`` decimal places, rounding half away from zero."""
    return F.format_string(f"%.{decimals}f", F.round(value, decimals))
