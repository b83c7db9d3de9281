"""UTC timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siloscope.functions.values import to_column
from siloscope.settings import BIN_MINUTES

# Durations in microseconds, the resolution of a timestamp.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
BIN = BIN_MINUTES * MINUTE


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def period_index(timestamp: Column | str, period: int) -> Column:
    """Return the number of periods since the Unix epoch, rounded down (negative before 1970)."""
    micros = F.unix_micros(timestamp)
    return F.call_function("div", micros - F.pmod(micros, F.lit(period)), F.lit(period))


def period_start(index: Column | str, period: int) -> Column:
    return F.timestamp_micros(to_column(index).cast("bigint") * period)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))
