"""Queries that ingest feed responses and CSV files and export readings."""

from pyspark.sql import DataFrame, SparkSession

from siloscope.jobs import ingest, refresh
from siloscope.operators import cleaning
from siloscope.sources import csv_files, feeds
from siloscope.sources.storage import Workspace
from siloscope.sources.tables import (
    read_csv_archive,
    read_pulls,
    read_readings,
    read_table,
)


def feed_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch failed, was malformed, was empty or hit the size limit."""
    return feeds.audit(read_pulls(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable feed entries with their first invalid field and its raw value."""
    invalid_df = feeds.get_invalid_entries(feeds.parse(read_pulls(spark, data_dir)))
    return Workspace.fresh(spark, "feed-quarantine").save("quarantine", invalid_df)


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned readings from the archived responses as a snapshot and a latest copy."""
    return ingest.ingest_feeds(
        read_pulls(spark, data_dir), Workspace.fresh(spark, "feed-ingest")
    )


def feed_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched entries into the stored history and label each row's merge outcome."""
    readings = read_readings(spark, data_dir)
    pulls = read_pulls(spark, data_dir)
    return ingest.merge_feeds(readings, pulls, Workspace.fresh(spark, "feed-merge"))


def csv_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns and ragged row counts for each CSV snapshot."""
    return csv_files.audit(read_csv_archive(spark, data_dir))


def csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all CSV snapshots as typed readings."""
    return ingest.load_csv(
        read_csv_archive(spark, data_dir), Workspace.fresh(spark, "csv-load")
    )


def csv_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping CSV snapshots, resolving duplicates to the latest snapshot's row."""
    return ingest.merge_csv(
        read_csv_archive(spark, data_dir), Workspace.fresh(spark, "csv-merge")
    )


def readings_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored history to CSV and read back the published snapshot."""
    readings = read_readings(spark, data_dir)
    return ingest.export_snapshot(readings, Workspace.fresh(spark, "export"))


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1000 readings for each silo."""
    return cleaning.most_recent(read_readings(spark, data_dir), count=1000)


def last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings within seven days of the fleet's latest reading."""
    readings = read_readings(spark, data_dir)
    return cleaning.distinct_readings(cleaning.within_last_days(readings, days=7))


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, forecasting, anomaly detection and fan tuning, then summarise each silo."""
    pulls = read_pulls(spark, data_dir)
    policies = read_table(spark, data_dir, "fan_policies")
    return refresh.full_refresh(pulls, policies, Workspace.fresh(spark, "refresh"))
