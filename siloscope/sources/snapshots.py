"""Publish readings as CSV: one snapshot per run, plus a ``latest`` copy for downstream analyses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from siloscope.session import run_concurrently
from siloscope.sources.storage import Table, Workspace

SNAPSHOT_SCHEMA = (
    "silo_id bigint, entry_id bigint, ts timestamp, "
    "temperature double, humidity double, gas_value double, motion int"
)
SNAPSHOT_COLUMNS = tuple(field.split()[0] for field in SNAPSHOT_SCHEMA.split(","))


def get_csv_snapshot(spark: SparkSession, path: str) -> Table:
    """Return a CSV table of readings that uses an explicit schema and preserves precision."""
    return Table(spark, path, SNAPSHOT_SCHEMA, file_format="csv")


def get_latest_snapshot(workspace: Workspace) -> Table:
    return get_csv_snapshot(workspace.spark, workspace.path("latest"))


def publish(
    readings: DataFrame, workspace: Workspace, name: str | None = None
) -> DataFrame:
    """Write ``snapshots/<name>``, overwrite ``latest``, and return ``latest`` as read back.

    ``name`` defaults to one based on the run timestamp, so earlier snapshots are preserved.
    """
    name = name or f"readings_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    df = readings.select(*SNAPSHOT_COLUMNS)
    snapshot = get_csv_snapshot(workspace.spark, workspace.path(f"snapshots/{name}"))
    latest = get_latest_snapshot(workspace)
    return run_concurrently(
        workspace.spark, lambda: snapshot.replace(df), lambda: latest.replace(df)
    )[1]
