"""Device rules for fan control and alarms.

The expressions read the columns ``humidity``, ``gas_value``, ``motion`` and ``status``.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from siloscope.functions.values import to_column, is_true
from siloscope.settings import (
    ALARM_GAS,
    ALARM_HUMIDITY,
    FAN_HUMIDITY,
    MOLD_HUMIDITY,
    MOLD_TEMPERATURE,
)


class Alarm(NamedTuple):
    cause: str
    status: str
    buzzer: str
    pulse_ms: int | None
    level: str
    sentence: str


SAFE = "SAFE"

# Alarms in descending priority order, with their user-facing messages and buzzer patterns.
ALARMS = (
    Alarm(
        cause="gas",
        status="SPOILAGE ALERT!",
        buzzer="solid",
        pulse_ms=None,
        level="CRITICAL ALERT",
        sentence="The gas level points to spoilage or smoke in the silo.",
    ),
    Alarm(
        cause="humidity",
        status="HIGH HUMIDITY ALERT!",
        buzzer="slow",
        pulse_ms=300,
        level="CLIMATE ALERT",
        sentence="The humidity is too high, so the fan is airing the silo.",
    ),
    Alarm(
        cause="motion",
        status="INTRUDER DETECTED!",
        buzzer="fast",
        pulse_ms=150,
        level="SECURITY ALERT",
        sentence="The hatch sensor has picked up motion.",
    ),
)
ALARM_STATUSES = tuple(alarm.status for alarm in ALARMS)


def alarm_conditions() -> dict[str, Column]:
    """Return the trigger condition for each alarm, keyed by cause."""
    return {
        "gas": F.col("gas_value") > ALARM_GAS,
        "humidity": F.col("humidity") > ALARM_HUMIDITY,
        "motion": F.col("motion") == 1,
    }


def fan_on() -> Column:
    return is_true(
        (F.col("humidity") > FAN_HUMIDITY) | (F.col("gas_value") > ALARM_GAS)
    )


def status() -> Column:
    """Return the status of the highest-priority triggered alarm, or ``SAFE`` if there is none."""
    conditions = alarm_conditions()
    return F.coalesce(
        *[F.when(conditions[a.cause], a.status) for a in ALARMS], F.lit(SAFE)
    )


def is_alarm() -> Column:
    return F.col("status") != SAFE


def _alarm_attribute(attribute: str) -> Column:
    """Look up an alarm attribute by the row's status; return null for ``SAFE`` rows."""
    return F.coalesce(
        *[F.when(F.col("status") == a.status, getattr(a, attribute)) for a in ALARMS]
    )


def buzzer() -> Column:
    return F.coalesce(_alarm_attribute("buzzer"), F.lit("off"))


def pulse_ms() -> Column:
    return _alarm_attribute("pulse_ms")


def alert_level() -> Column:
    return _alarm_attribute("level")


def message() -> Column:
    return F.concat(alert_level(), F.lit(": "), _alarm_attribute("sentence"))


def escape_spaces(text: Column | str) -> Column:
    return F.replace(text, F.lit(" "), F.lit("%20"))


def in_mold_zone(temperature: Column | str, humidity: Column | str) -> Column:
    return to_column(temperature).between(*MOLD_TEMPERATURE) & (
        to_column(humidity) >= MOLD_HUMIDITY
    )
