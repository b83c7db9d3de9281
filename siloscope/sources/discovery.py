"""Detect the format of a job's input path and load its data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siloscope.errors import EmptyInputError
from siloscope.sources import csv_files, feeds, snapshots, tables
from siloscope.sources.storage import CSV_OPTIONS, require_path

log = logging.getLogger(__name__)


def load_readings(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from a directory of tables, a published CSV snapshot or a ``.csv`` file.

    The file is either a snapshot part file or a single silo's export with a ``timestamp`` column.
    """
    require_path(spark, path, "The data")
    if not path.endswith(".csv"):
        snapshot = snapshots.get_csv_snapshot(spark, path)
        return (
            snapshot.read() if snapshot.exists() else tables.read_readings(spark, path)
        )
    if spark.read.text(path).first() == (",".join(snapshots.SNAPSHOT_COLUMNS),):
        return spark.read.load(path, "csv", snapshots.SNAPSHOT_SCHEMA, **CSV_OPTIONS)
    return _load_silo_file(spark, path)


def _load_silo_file(spark: SparkSession, path: str) -> DataFrame:
    parsed_df = csv_files.parse(csv_files.read_files(spark, path))
    counts = dict(parsed_df.groupBy("reason").count().collect())
    n_valid = counts.pop(None, 0)
    reject_summary = ", ".join(
        f"{reason}: {count}" for reason, count in sorted(counts.items())
    )
    if not n_valid:
        raise EmptyInputError(
            f"{path} has no valid line ({reject_summary or 'it is empty'})."
        )
    if reject_summary:
        log.warning(
            "Some lines of %s are left out (%s); load-csv lists them.",
            path,
            reject_summary,
        )
    valid_df = csv_files.get_valid_lines(parsed_df).withColumn(
        "entry_id", F.col("line_no").cast("bigint")
    )
    return valid_df.select(*snapshots.SNAPSHOT_COLUMNS)


def load_pulls(spark: SparkSession, path: str) -> DataFrame:
    """Load feed responses from a directory of tables or a single ``.json`` file."""
    return (feeds.read_files if path.endswith(".json") else tables.read_pulls)(
        spark, path
    )


def load_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Load the CSV archive from a directory of tables, or a single ``.csv`` file."""
    return (csv_files.read_files if path.endswith(".csv") else tables.read_csv_archive)(
        spark, path
    )
