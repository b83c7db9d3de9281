"""Reconstruct device behaviour from sampling loop logs.

Device state resets on power loss, so each boot is processed as a separate series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.functions import rules
from siloscope.functions.values import finite, percent
from siloscope.operators.alerts import apply_rules
from siloscope.series import Series, following, latest, running_count
from siloscope.series.throttle import Timer, throttle
from siloscope.session import checkpoint
from siloscope.settings import (
    ALARM_GAS,
    CLIMATE,
    NOTIFICATION_COOLDOWN_MS,
    UPLOAD_INTERVAL_MS,
)

BOOT = ("silo_id", "boot_id")
SAMPLE_ID = (*BOOT, "uptime_ms", "sampled_at")

# Both timers start at 0 on power-on, so nothing is sent during a boot's first minute.
UPLOAD_TIMER = Timer(wait=UPLOAD_INTERVAL_MS + 1, last_fired=0)


def notification_timer(due: Column, last_fired: Column | int = 0) -> Timer:
    """Build the cooldown timer shared by all alarms within a boot."""
    return Timer(wait=NOTIFICATION_COOLDOWN_MS + 1, due=due, last_fired=last_fired)


def boot_series(samples: DataFrame) -> Series:
    """Return each boot's distinct samples in order, with non-finite climate values set to null."""
    cleaned = samples.withColumns({name: finite(name) for name in CLIMATE})
    return Series.of(cleaned, BOOT, ["uptime_ms"])


def sample_states(samples: DataFrame) -> Series:
    """Return each boot's samples with forward-filled values, status, and fan and buzzer states."""
    return apply_rules(boot_series(samples))


def with_timers(states: Series, notify: bool = True, upload: bool = True) -> Series:
    """Flag the samples that were ``notified`` and those that were ``uploaded``."""
    timers = {}
    if notify:
        timers["notified"] = notification_timer(rules.is_alarm())
    if upload:
        timers["uploaded"] = UPLOAD_TIMER
    return throttle(states, F.col("uptime_ms"), **timers)


def messages(log: DataFrame) -> DataFrame:
    """Build the phone message for each notified sample, as plain text and escaped for a URL."""
    return log.where("notified").select(
        *SAMPLE_ID,
        "status",
        rules.alert_level().alias("alert_level"),
        rules.message().alias("message"),
        rules.escape_spaces(rules.message()).alias("message_escaped"),
    )


def uploaded_readings(log: DataFrame) -> DataFrame:
    """Convert uploaded samples to the ``readings`` schema, numbered per silo in arrival order."""
    order = ["sampled_at", "boot_id", "uptime_ms"]
    uploads = Series.of(log.where("uploaded"), ["silo_id"], order, distinct=False)
    return uploads.scan(entry_id=running_count()).select(
        "silo_id",
        "entry_id",
        F.col("sampled_at").alias("ts"),
        *CLIMATE,
        F.col("gas_value").cast("double"),
        "motion",
        F.col("sampled_at").alias("received_at"),
    )


def muted_gas_episodes(states: Series) -> DataFrame:
    """Find gas alarms whose first sample was not notified, with the suppression cause and delay."""
    alarms = states.with_runs("status", rules.ALARM_STATUSES).where(rules.is_alarm())
    sent_ms = F.when(F.col("notified"), F.col("uptime_ms"))
    episodes = checkpoint(
        with_timers(alarms.keep("run", "status", "gas_value"), upload=False).per_run(
            F.first("status").alias("status"),
            F.min("uptime_ms").alias("start_ms"),
            F.max("uptime_ms").alias("end_ms"),
            F.max("gas_value").alias("peak_gas"),
            (F.min(sent_ms) - F.min("uptime_ms")).alias("delay_ms"),
            F.min("notified_before").alias("muted_at"),
            F.max(sent_ms).alias("last_sent_ms"),
        )
    )
    suppressing_alarms = episodes.selectExpr(
        *BOOT, "last_sent_ms AS muted_at", "status AS muted_by"
    )
    return (
        episodes.where(
            (F.col("peak_gas") > ALARM_GAS) & ~F.col("delay_ms").eqNullSafe(0)
        )
        .join(suppressing_alarms.dropna(subset="muted_at"), [*BOOT, "muted_at"], "left")
        .fillna({"muted_by": "BOOT"})
        .select(*BOOT, "start_ms", "end_ms", "peak_gas", "muted_by", "delay_ms")
    )


def episodes_missed_by_uploads(states: Series) -> DataFrame:
    """Count the episodes that began and ended between two uploads, per silo and alarm status."""
    runs = states.with_runs("status", rules.ALARM_STATUSES).keep("run", "status")
    episodes = with_timers(runs, notify=False).per_run(
        F.first("status").alias("status"), F.bool_or("uploaded").alias("seen")
    )
    return (
        episodes.groupBy("silo_id", "status")
        .agg(
            F.count("*").alias("n_episodes"),
            F.count_if(~F.col("seen")).alias("n_missed"),
        )
        .withColumn("missed_pct", percent("n_missed", "n_episodes"))
    )


def misread_runs(samples: DataFrame) -> DataFrame:
    """Find runs of consecutive misreads per climate sensor, with the values before and after."""
    scans, misreads = {}, []
    for name in CLIMATE:
        scans[f"{name}_run"] = running_count(F.isnotnull(name))
        scans[f"{name}_held"] = latest(name)
        scans[f"{name}_next"] = following(name)
        run = F.struct(
            F.lit(name).alias("sensor"),
            F.col(f"{name}_run").alias("run"),
            F.coalesce(f"{name}_held", F.lit(0.0)).alias("held_value"),
            F.col(f"{name}_next").alias("next_value"),
        )
        misreads.append(F.when(F.isnull(name), run))
    return (
        boot_series(samples)
        .scan(**scans)
        .select(*BOOT, "uptime_ms", F.inline(F.array(*misreads)))
        .dropna(subset="sensor")
        .groupBy(*BOOT, "sensor", "run")
        .agg(
            F.min("uptime_ms").alias("start_ms"),
            F.max("uptime_ms").alias("end_ms"),
            F.count("*").alias("n_samples"),
            F.first("held_value").alias("held_value"),
            F.first("next_value").alias("next_value"),
        )
        .drop("run")
    )
