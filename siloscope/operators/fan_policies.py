"""Hysteresis settings and saved linear controllers."""

from collections.abc import Callable
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.functions.values import is_true, is_finite
from siloscope.operators.cleaning import newest

POLICIES_PER_PASS = 32

WEIGHTS = ("bias", "w_humidity", "w_temperature", "w_gas", "w_fan", "w_since")

# Controller evaluation grid: temperatures, humidity ranges, and fixed values for the other inputs.
PROBE_TEMPERATURES = (20, 25, 30, 35)
PROBE_ON_RANGE = (30, 89)
PROBE_OFF_RANGE = (31, 90)
PROBE_GAS = 50
PROBE_SINCE_TOGGLE = 50


class Policy(NamedTuple):
    """Humidity hysteresis: fan on above ``on_above``, off below ``off_below``, else unchanged."""

    policy: str
    on_above: float
    off_below: float


def _policy_validation_error() -> Column:
    return F.when(
        ~is_true(is_finite("on_above") & is_finite("off_below")), "missing_bound"
    ).when(F.col("off_below") > F.col("on_above"), "swapped_bounds")


def rejected_policies(policies: DataFrame) -> DataFrame:
    return policies.withColumn("reason", _policy_validation_error()).dropna(
        subset="reason"
    )


def replay_valid_policies(
    policies: DataFrame, replay: Callable[[list[Policy]], DataFrame]
) -> DataFrame:
    """Run ``replay`` on the valid policies in bounded batches and union the results.

    Policies are passed as literals so that each batch needs only one pass over the readings.
    """
    valid_policies = policies.where(_policy_validation_error().isNull()).select(
        *Policy._fields
    )
    results = [
        replay([Policy(*row) for row in batch])
        for batch in batched(valid_policies.toLocalIterator(), POLICIES_PER_PASS)
    ]
    return reduce(DataFrame.union, results or [replay([Policy("", 0.0, 0.0)]).limit(0)])


def finite_controllers(controllers: DataFrame) -> DataFrame:
    """Keep controllers whose weights are all finite, which excludes failed training runs."""
    return controllers.where(F.forall(F.array(*WEIGHTS), is_finite))


def latest_controllers(controllers: DataFrame) -> DataFrame:
    """Return each silo's latest controller with finite weights."""
    return newest(
        finite_controllers(controllers), ["silo_id"], ["saved_at", "controller_id"]
    )


def threshold_grid(controllers: DataFrame) -> DataFrame:
    """Find each controller's integer on and off humidity thresholds at each probe temperature."""

    def predicts_on(humidity: Column, fan: int) -> Column:
        inputs = (1, humidity, F.col("temperature"), PROBE_GAS, fan, PROBE_SINCE_TOGGLE)
        return sum(F.col(weight) * value for weight, value in zip(WEIGHTS, inputs)) > 0

    on_levels = F.filter(
        F.sequence(*map(F.lit, PROBE_ON_RANGE)), lambda h: predicts_on(h, fan=0)
    )
    off_levels = F.filter(
        F.sequence(*map(F.lit, PROBE_OFF_RANGE)), lambda h: ~predicts_on(h, fan=1)
    )
    thresholds = F.struct(
        F.array_min(on_levels).alias("on_humidity"),
        F.array_max(off_levels).alias("off_humidity"),
    )
    return (
        finite_controllers(controllers)
        .withColumn("temperature", F.explode(F.lit(list(PROBE_TEMPERATURES))))
        .select(
            "controller_id", "silo_id", "temperature", F.inline(F.array(thresholds))
        )
        .dropna(how="all", subset=["on_humidity", "off_humidity"])
    )


def device_settings(controllers: DataFrame) -> DataFrame:
    """Reduce each silo's latest controller to the on and off thresholds a device can store."""
    return (
        threshold_grid(latest_controllers(controllers))
        .groupBy("silo_id", "controller_id")
        .agg(
            *[
                F.avg(f"{kind}_humidity").alias(f"{kind}_threshold")
                for kind in ("on", "off")
            ]
        )
        .withColumn("hysteresis", F.col("on_threshold") - F.col("off_threshold"))
        .dropna(subset="hysteresis")
    )
