"""Device rules replayed on stored readings, since devices do not upload fan or alarm state."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.functions import rules
from siloscope.functions.clock import DAY, MILLISECOND, SECOND, period_index, utc_day
from siloscope.functions.values import format_fixed_point
from siloscope.operators.cleaning import (
    READING_ORDER,
    hold_last_valid,
    normalise,
    run_bounds,
    silo_series,
)
from siloscope.series import Series, following, previous
from siloscope.series.throttle import Timer, throttle
from siloscope.settings import CLIMATE, NOTIFICATION_COOLDOWN_MS


def apply_rules(
    series: Series, initial_values: Mapping[str, Column] | None = None
) -> Series:
    """Forward-fill invalid climate values, then add ``fan_on``, ``status`` and ``buzzer``."""
    return (
        hold_last_valid(series, initial_values)
        .with_columns(fan_on=rules.fan_on(), status=rules.status())
        .with_columns(buzzer=rules.buzzer())
    )


def reading_states(readings: DataFrame) -> Series:
    """Return each silo's readings with the reconstructed device state."""
    return apply_rules(silo_series(readings))


def state_counts(states: Series) -> DataFrame:
    """Count total and fan-on readings per silo and status, with each status's share."""
    counts = states.rows.groupBy("silo_id", "status").agg(
        F.count("*").alias("n_readings"), F.count_if("fan_on").alias("n_fan_on")
    )
    total = F.sum("n_readings").over(Window.partitionBy("silo_id"))
    return counts.withColumn("share", F.col("n_readings") / total)


def daily_alerting_silos(states: Series) -> DataFrame:
    """Count readings (exact) and distinct silos (HyperLogLog estimate) per UTC day and status."""
    n_silos = F.hll_sketch_estimate(F.hll_sketch_agg("silo_id", lgConfigK=14))
    return states.rows.groupBy(utc_day("ts").alias("utc_day"), "status").agg(
        F.count("*").alias("n_readings"), n_silos.alias("n_silos")
    )


def episodes(states: Series) -> DataFrame:
    """Summarise each run of the same alarm status, with its peak values and the next status."""
    with_runs = states.with_runs(
        "status", rules.ALARM_STATUSES, next_status=following("status")
    )
    runs = with_runs.per_run(
        *run_bounds(),
        F.first("status").alias("status"),
        F.max_by("next_status", states.sort_key).alias("next_status"),
        F.max("gas_value").alias("peak_gas"),
        F.max("humidity").alias("peak_humidity"),
    )
    leading_columns = ["silo_id", "start_entry_id", "status"]
    return runs.select(*leading_columns, *runs.drop(*leading_columns).columns)


def sent_alerts(
    states: Series, cooldown_ms: int = NOTIFICATION_COOLDOWN_MS
) -> DataFrame:
    """Return the alerts sent after throttling, each with the number its cooldown suppressed."""
    cooldown = Timer(wait=cooldown_ms * MILLISECOND + 1)
    alarms = states.where(rules.is_alarm()).keep("status")
    is_sent = F.col("sent")
    ts_micros = F.unix_micros("ts")
    return (
        throttle(alarms, ts_micros, sent=cooldown)
        .rows.groupBy(
            "silo_id",
            F.when(is_sent, ts_micros).otherwise(F.col("sent_before")).alias("at"),
        )
        .agg(
            F.max(F.when(is_sent, F.col("entry_id"))).alias("entry_id"),
            F.max(F.when(is_sent, F.col("status"))).alias("status"),
            F.count_if(~is_sent).alias("n_muted"),
        )
        .select(
            "silo_id",
            "entry_id",
            F.timestamp_micros("at").alias("ts"),
            "status",
            "n_muted",
        )
    )


def daily_fan_runtime(states: Series) -> DataFrame:
    """Compute the time covered by readings, fan runtime and fan starts per silo and UTC day."""
    intervals = states.scan(
        until=following("ts"), was_on=previous("fan_on")
    ).with_columns(
        until=F.coalesce("until", "ts"), was_on=F.coalesce("was_on", F.lit(False))
    )
    first_day = period_index("ts", DAY)
    day = F.col("day")
    overlap_micros = F.least(F.unix_micros("until"), (day + 1) * DAY) - F.greatest(
        F.unix_micros("ts"), day * DAY
    )
    is_fan_start = F.col("fan_on") & ~F.col("was_on") & (day == first_day)
    return (
        intervals.rows.withColumn(
            "day", F.explode(F.sequence(first_day, period_index("until", DAY)))
        )
        .groupBy("silo_id", F.date_from_unix_date(day.cast("int")).alias("utc_day"))
        .agg(
            (F.sum(overlap_micros) / SECOND).alias("covered_seconds"),
            (F.sum(overlap_micros * F.col("fan_on").cast("int")) / SECOND).alias(
                "on_seconds"
            ),
            F.count_if(is_fan_start).alias("n_starts"),
        )
    )


def current_state(readings: DataFrame) -> DataFrame:
    """Return each silo's latest reading with forward-filled climate values, fan state and status.

    Uses a single aggregation that is insensitive to row order and duplicates, so it also works on
    streaming DataFrames.
    """
    sort_key = F.struct(*READING_ORDER)
    last_valid_values = [
        F.coalesce(
            F.max_by(name, F.when(F.isnotnull(name), sort_key)), F.lit(0.0)
        ).alias(name)
        for name in CLIMATE
    ]
    latest_reading = F.max_by(
        F.struct("entry_id", "ts", "gas_value", "motion"), sort_key
    )
    return (
        normalise(readings)
        .groupBy("silo_id")
        .agg(latest_reading.alias("last"), *last_valid_values)
        .select(
            "silo_id",
            "last.entry_id",
            "last.ts",
            *CLIMATE,
            "last.gas_value",
            "last.motion",
        )
        .withColumns({"fan_on": rules.fan_on(), "status": rules.status()})
    )


def dashboard_cards(state: DataFrame) -> DataFrame:
    """Format the output of :func:`current_state` for display on a dashboard."""
    motion_text = F.when(
        rules.alarm_conditions()["motion"], "MOVEMENT DETECTED!"
    ).otherwise("No Motion")
    return state.select(
        "silo_id",
        "entry_id",
        "ts",
        *[format_fixed_point(name, 1).alias(f"{name}_text") for name in CLIMATE],
        "gas_value",
        "status",
        F.when(rules.is_alarm(), "danger").otherwise("safe").alias("banner"),
        F.when(F.col("fan_on"), "PURGING AIR").otherwise("OFF").alias("fan_text"),
        motion_text.alias("motion_text"),
    )
