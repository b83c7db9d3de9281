"""Queries that replay a stored table through a streaming job and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from siloscope.jobs.anomalies import train_fleet_detector
from siloscope.operators.features import feature_table
from siloscope.sources.storage import Workspace
from siloscope.sources.tables import read_readings, read_table
from siloscope.streaming.anomalies import AnomalyScoring, RollingFeatures
from siloscope.streaming.climate import LatestState, Resample
from siloscope.streaming.device import AlertSessions, DeviceRules, Notifications
from siloscope.streaming.ingest import FeedUpsert, UploadIngest
from siloscope.streaming.job import StreamJob


def _replay(job_cls: type[StreamJob], spark: SparkSession, data_dir: str) -> DataFrame:
    return job_cls(Workspace.fresh(spark, "stream")).replay(
        read_table(spark, data_dir, job_cls.source)
    )


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest live uploads as typed readings, storing each exactly once."""
    return _replay(UploadIngest, spark, data_dir)


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed responses into a readings table, handling out-of-order arrivals."""
    return _replay(FeedUpsert, spark, data_dir)


def stream_device_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a command whenever a device's fan or alarm state changes."""
    return _replay(DeviceRules, spark, data_dir)


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit notifications for alarms that are not suppressed by the cooldown."""
    return _replay(Notifications, spark, data_dir)


def stream_alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise gas, humidity and motion triggers into incidents."""
    return _replay(AlertSessions, spark, data_dir)


def stream_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-minute temperature and humidity means, including arbitrarily late readings."""
    return _replay(Resample, spark, data_dir)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each silo's latest dashboard state; late readings never overwrite newer values."""
    return _replay(LatestState, spark, data_dir)


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 anomaly features for each reading as it arrives."""
    return _replay(RollingFeatures, spark, data_dir)


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fleet-wide anomaly detector, then use it to score streaming readings."""
    readings = read_readings(spark, data_dir)
    workspace = Workspace.fresh(spark, "stream")
    train_fleet_detector(feature_table(readings, adaptive=False), workspace)
    return AnomalyScoring(workspace).replay(readings)
