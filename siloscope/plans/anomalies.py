"""Queries that detect and categorise anomalous readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siloscope.jobs import anomalies as jobs
from siloscope.operators import anomalies, features
from siloscope.operators.cleaning import READING_ID, lookback_cutoff
from siloscope.series import Series
from siloscope.settings import SENSORS
from siloscope.sources.storage import Workspace
from siloscope.sources.tables import read_readings


def _load_flagged_readings(spark: SparkSession, data_dir: str) -> Series:
    return anomalies.cut(anomalies.deviation_scores(read_readings(spark, data_dir)))


def _load_categorised_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    anomalous_readings = features.with_features(
        _load_flagged_readings(spark, data_dir)
    ).where(F.col("anomaly") == 1)
    return anomalous_readings.select(
        *READING_ID, *SENSORS, "score", anomalies.category().alias("category")
    )


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 features used to detect gradual anomalies, for each complete reading."""
    return features.feature_table(read_readings(spark, data_dir))


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features per silo and save the fitted scaler for reuse."""
    return jobs.scale_features(
        read_readings(spark, data_dir), Workspace.fresh(spark, "scaler")
    )


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fleet-wide isolation forest and return its tree nodes."""
    features_df = anomaly_features(spark, data_dir)
    return jobs.export_fleet_forest(features_df, Workspace.fresh(spark, "forest"))


def saved_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fleet-wide detector with the last day held out, then score all readings."""
    is_last_day = F.col("ts") >= lookback_cutoff(read_readings(spark, data_dir), days=1)
    features_df = anomaly_features(spark, data_dir).withColumn("is_new", is_last_day)
    return jobs.train_fleet_detector(
        features_df, Workspace.fresh(spark, "detector"), ~F.col("is_new")
    )


def anomaly_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each complete reading with a per-silo isolation forest."""
    workspace = Workspace.fresh(spark, "anomalies")
    scored_df = jobs.detect_anomalies(read_readings(spark, data_dir), workspace)
    return scored_df.select(
        *READING_ID, "raw_score", "anomaly_score", "anomaly", "category"
    )


def subthreshold_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report anomalies missed by fixed alarms and their lead time over gas alarms, per silo."""
    workspace = Workspace.fresh(spark, "subthreshold")
    return jobs.compare_with_alarms(read_readings(spark, data_dir), workspace)


def contamination_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each silo's readings as normal or anomalous using a model-free deviation score."""
    return _load_flagged_readings(spark, data_dir).select(
        *READING_ID, "score", "cutoff", "anomaly"
    )


def approx_contamination_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide deviation score cutoffs for contamination rates of 3% and 5%."""
    scores = anomalies.deviation_scores(read_readings(spark, data_dir))
    return anomalies.approximate_cutoffs(scores.rows)


def anomaly_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the anomalies flagged by deviation score, categorised by sensor behaviour."""
    return jobs.save_log(
        _load_categorised_anomalies(spark, data_dir),
        Workspace.fresh(spark, "anomaly-log"),
    )


def anomaly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies across the fleet by category (combination of causes)."""
    return anomalies.category_counts(_load_categorised_anomalies(spark, data_dir))


def anomaly_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily anomaly rate per silo."""
    return anomalies.daily_rate(_load_flagged_readings(spark, data_dir).rows)


def anomaly_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 2D histograms of normal and anomalous readings for each sensor pair."""
    return anomalies.pair_grids(_load_flagged_readings(spark, data_dir).rows)


def anomalous_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalies into incidents and find the most anomalous reading in each."""
    return anomalies.incidents(_load_flagged_readings(spark, data_dir))


def gas_creep_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings where gas rose by at least 40 within two hours without triggering the alarm."""
    return anomalies.detect_gas_creep(read_readings(spark, data_dir))


def early_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of elevated gas and its lead time to the alarm, if one was triggered."""
    return anomalies.warning_lead_times(read_readings(spark, data_dir))
