"""How a fan acts on humidity in one step, and what a step is worth."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from siloscope.functions.values import clip, to_column
from siloscope.settings import ALARM_HUMIDITY, FAN_HUMIDITY

# The range that modelled humidity stays in.
MIN_HUMIDITY = 10.0
MAX_HUMIDITY = 100.0

# What a controller can observe: the range of each sensor, and of the steps since the last toggle.
OBSERVED_RANGES = {
    "humidity": (0.0, 100.0),
    "temperature": (0.0, 60.0),
    "gas_value": (0.0, 1023.0),
}
MAX_STEPS_SINCE_TOGGLE = 500

# Rewards for ending a step under the fan level, under the alarm level, or above both; a bonus of
# up to 1 near the target; and the costs of running the fan and of switching it.
DRY_REWARD = 1.0
DAMP_REWARD = -0.5
WET_REWARD = -2.0
TARGET_HUMIDITY = 45.0
TARGET_TOLERANCE = 20.0
RUNNING_COST = 0.15
TOGGLE_COST = 0.5

# The device's plain threshold as hysteresis bounds: off at the fan level itself, on above it.
BASELINE_BOUNDS = (FAN_HUMIDITY, math.nextafter(FAN_HUMIDITY, math.inf))

# The plain threshold as the bias and weights of a linear controller.
BASELINE_WEIGHTS = [-FAN_HUMIDITY, 1.0, 0.0, 0.0, 0.0, 0.0]


def humidity_with_fan_on(humidity):
    """Humidity after a step with the fan on, unclipped. Takes a number, array or column."""
    return humidity - (0.3 + 0.5 * (humidity / 100))


def humidity_with_fan_off(humidity, outside):
    """Humidity after a step with the fan off, unclipped. Takes numbers, arrays or columns."""
    return humidity + (outside - humidity) * 0.1


def fan_cost(on_steps, toggles):
    """The cost of running and switching. Takes numbers, arrays or columns."""
    return RUNNING_COST * on_steps + TOGGLE_COST * toggles


def humidity_after_action(fan_on: bool) -> Column:
    """The outcome of one action on a row's ``humidity``, given its ``next_humidity``."""
    humidity = F.col("humidity")
    moved = (
        humidity_with_fan_on(humidity)
        if fan_on
        else humidity_with_fan_off(humidity, F.col("next_humidity"))
    )
    return clip(moved, MIN_HUMIDITY, MAX_HUMIDITY)


def comfort(humidity: Column | str) -> Column:
    """The reward for the humidity at the end of a step, before the fan's costs."""
    humidity = to_column(humidity)
    zone = (
        F.when(humidity < FAN_HUMIDITY, DRY_REWARD)
        .when(humidity < ALARM_HUMIDITY, DAMP_REWARD)
        .otherwise(WET_REWARD)
    )
    return zone + F.greatest(
        F.lit(0.0), 1 - F.abs(humidity - TARGET_HUMIDITY) / TARGET_TOLERANCE
    )


def comfort_numpy(humidity: np.ndarray) -> np.ndarray:
    """:func:`comfort` inside a task."""
    zone = DRY_REWARD + (DAMP_REWARD - DRY_REWARD) * (humidity >= FAN_HUMIDITY)
    zone += (WET_REWARD - DAMP_REWARD) * (humidity >= ALARM_HUMIDITY)
    return zone + np.maximum(
        0.0, 1 - np.abs(humidity - TARGET_HUMIDITY) / TARGET_TOLERANCE
    )


def saving_pct() -> Column:
    """The percentage by which ``duty`` lies below ``baseline_duty``, at least 0."""
    relative = F.col("duty") / F.greatest("baseline_duty", F.lit(0.001))
    return 100 * F.greatest(F.lit(0.0), 1 - relative)
