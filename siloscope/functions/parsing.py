"""Strict parsing of numeric and timestamp strings sent by devices and the channel.

Spark's casts are too permissive (``77.0F``, ``inf``, a bare date), so a regex guards each cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siloscope.functions.values import to_column

MAX_MAGNITUDE = 1e9

_NUMBER = r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
_NAN = r"\A\s*+(?i:nan)\s*+\z"
_NAN_OR_BLANK = r"\A\s*+(?i:nan)?+\s*+\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET = r"[+-][0-9]{2}:[0-9]{2}"


def number(text: Column | str) -> Column:
    """Parse an ASCII decimal string as a double; return null if invalid or out of range."""
    text = to_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) < MAX_MAGNITUDE), value)


def is_malformed(
    text: Column | str, value: Column | str, blank_is_missing: bool = False
) -> Column:
    """Check whether the parsed ``value`` is null although ``text`` is not a missing value."""
    text = to_column(text)
    is_missing = text.isNull() | text.rlike(_NAN_OR_BLANK if blank_is_missing else _NAN)
    return to_column(value).isNull() & ~is_missing


def motion_flag(value: Column | str) -> Column:
    """Cast the motion value to an integer, defaulting null to 0 (no motion)."""
    return F.coalesce(to_column(value).cast("int"), F.lit(0))


def parse_feed_timestamp(text: Column | str) -> Column:
    """``2025-03-01T10:00:00Z`` or the same with a ``+HH:MM`` offset; null unless a real time."""
    text = to_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE}T{_TIME}(?:Z|{_OFFSET})\z"), text.try_cast("timestamp")
    )


def parse_csv_timestamp(text: Column | str) -> Column:
    """``2025-03-01 10:00:00``, in UTC unless an offset follows; null unless a real time."""
    text = to_column(text)
    text_with_tz = F.when(text.rlike(rf"\A{_DATE} {_TIME}{_OFFSET}\z"), text).when(
        text.rlike(rf"\A{_DATE} {_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return text_with_tz.try_cast("timestamp")
