"""Queries for alarms, notifications and the on-device fan control rule."""

from pyspark.sql import DataFrame, SparkSession

from siloscope.functions import rules
from siloscope.jobs import monitor
from siloscope.operators import alerts, device
from siloscope.operators.cleaning import READING_ID
from siloscope.series import Series
from siloscope.settings import MEASURES
from siloscope.sources.storage import Workspace
from siloscope.sources.tables import read_readings, read_samples


def _load_states(spark: SparkSession, data_dir: str) -> Series:
    return alerts.reading_states(read_readings(spark, data_dir))


def reading_alert_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fan state, alarm status and buzzer pattern for each stored reading."""
    return _load_states(spark, data_dir).select(
        *READING_ID,
        *MEASURES,
        "fan_on",
        "status",
        "buzzer",
        rules.pulse_ms().alias("pulse_ms")
    )


def alarm_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fan-on readings per silo and alarm state."""
    return alerts.state_counts(_load_states(spark, data_dir))


def approx_alerting_silos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of silos per day and alarm state."""
    return alerts.daily_alerting_silos(_load_states(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive readings with the same alarm into episodes with start, end and peaks."""
    return alerts.episodes(_load_states(spark, data_dir))


def notification_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that would have sent an alert, and how many alerts each suppressed."""
    return alerts.sent_alerts(_load_states(spark, data_dir))


def fan_runtime_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fan runtime and starts per silo, as proxies for energy use and relay wear."""
    return alerts.daily_fan_runtime(_load_states(spark, data_dir))


def dashboard_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silo's latest values, status and dashboard card text."""
    return alerts.dashboard_cards(alerts.current_state(read_readings(spark, data_dir)))


def device_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward-filled device samples with fan, alarm, notification and upload status."""
    return monitor.monitor_devices(
        read_samples(spark, data_dir), Workspace.fresh(spark, "monitor")
    )


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone notifications that devices send, rate-limited by their cooldown."""
    return monitor.write_outbox(
        read_samples(spark, data_dir), Workspace.fresh(spark, "outbox")
    )


def upload_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one payload per 20 seconds of each boot session, in the channel's wire format."""
    return monitor.export_payloads(
        read_samples(spark, data_dir), Workspace.fresh(spark, "uploads")
    )


def muted_gas_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas alarms delayed or suppressed by the shared notification cooldown."""
    return device.muted_gas_episodes(
        device.sample_states(read_samples(spark, data_dir))
    )


def alerts_missed_by_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarm episodes missing from stored history because no upload occurred during them."""
    return device.episodes_missed_by_uploads(
        device.sample_states(read_samples(spark, data_dir))
    )
