"""Closed-loop simulation of fan control and humidity, batched over reading sequences and rules.

Each step depends on the previous one, so the time axis cannot be vectorised. The other axes are:
one array operation advances every sequence under every rule.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from siloscope.functions.ventilation import (
    MAX_HUMIDITY,
    MAX_STEPS_SINCE_TOGGLE,
    MIN_HUMIDITY,
    OBSERVED_RANGES,
    humidity_with_fan_on,
    humidity_with_fan_off,
)

# State vector: humidity, fan on/off, and steps since the last toggle.
STATE_SIZE = 3

_BLOCK_VALUES = 1 << 16


class Block(NamedTuple):
    """Results for consecutive steps. The last three arrays are indexed by (step, sequence, rule)."""

    stretches: np.ndarray
    positions: np.ndarray
    humidity: np.ndarray
    fan_on: np.ndarray
    toggled: np.ndarray


def simulate_steps(
    readings: Sequence[np.ndarray],
    offsets: np.ndarray,
    rule_params: np.ndarray,
    state: np.ndarray,
) -> Iterator[Block]:
    """Simulate every sequence to completion, updating ``state`` in place.

    ``readings`` holds one array each for outside humidity, temperature and gas, split into
    sequences at ``offsets``. ``rule_params`` and ``state`` are indexed by (sequence, rule). A rule
    is either two hysteresis thresholds, which need only outside humidity, or a bias and five
    weights.
    """
    lengths, start = np.diff(offsets), 0
    while len(active := np.flatnonzero(lengths > start)):
        max_steps = max(_BLOCK_VALUES // (len(active) * rule_params.shape[1]), 1)
        end = min(start + max_steps, lengths[active].min())
        positions = offsets[active] + np.arange(start, end)[:, None]
        block_params = np.moveaxis(rule_params[active], 2, 0).copy()
        block_readings = [values[positions, None] for values in readings]
        *outputs, state[active] = _steps(block_readings, block_params, state[active])
        yield Block(active, positions, *outputs)
        start = end


def _steps(
    readings: Sequence[np.ndarray], rule_params: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, ...]:
    outside_humidity, *other_sensors = readings
    h = state[..., 0]
    is_on = state[..., 1] > 0
    since_toggle = state[..., 2]
    humidity = np.empty((len(outside_humidity), *h.shape))
    fan_states = np.broadcast_to(is_on, (len(outside_humidity) + 1, *h.shape)).copy()
    if is_hysteresis := len(rule_params) == 2:
        on_above, off_below = rule_params
    else:
        bias, w_humidity, w_temperature, w_gas, w_fan, w_since_toggle = rule_params
        temperature, gas = other_sensors
        temperature_term = w_temperature * temperature
        gas_term = w_gas * gas
    observed_h = h.clip(*OBSERVED_RANGES["humidity"])

    for step in range(len(outside_humidity)):
        if is_hysteresis:
            is_on = np.where(is_on, h >= off_below, h > on_above)
        else:
            sensor_score = (
                bias + w_humidity * observed_h + temperature_term[step] + gas_term[step]
            )
            is_on = sensor_score + w_fan * is_on + w_since_toggle * since_toggle > 0
            since_toggle = np.minimum(since_toggle + 1, MAX_STEPS_SINCE_TOGGLE) * (
                is_on == fan_states[step]
            )
        next_h = np.where(
            is_on,
            humidity_with_fan_on(h),
            humidity_with_fan_off(h, outside_humidity[step]),
        )
        observed_h = h = np.minimum(
            np.maximum(next_h, MIN_HUMIDITY), MAX_HUMIDITY, out=humidity[step]
        )
        fan_states[step + 1] = is_on
    return (
        humidity,
        fan_states[1:],
        fan_states[1:] != fan_states[:-1],
        np.stack([h, is_on, since_toggle], axis=2),
    )
