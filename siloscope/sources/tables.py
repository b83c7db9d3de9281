"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from siloscope.session import ensure_min_parallelism
from siloscope.sources.storage import require_path

SCHEMAS = {
    "readings": (
        "silo_id bigint, entry_id bigint, ts timestamp, temperature double, humidity double, "
        "gas_value double, motion int, received_at timestamp"
    ),
    "loop_samples": (
        "silo_id bigint, boot_id bigint, uptime_ms bigint, sampled_at timestamp, "
        "temperature double, humidity double, gas_value int, motion int"
    ),
    "upload_posts": "post_id bigint, silo_id bigint, received_at timestamp, body string",
    "feed_pulls": (
        "pull_id bigint, silo_id bigint, fetched_at timestamp, http_status int, body string"
    ),
    "csv_snapshots": "snapshot_id bigint, silo_id bigint, saved_at timestamp, content string",
    "fan_controllers": (
        "controller_id bigint, silo_id bigint, saved_at timestamp, bias double, "
        "w_humidity double, w_temperature double, w_gas double, w_fan double, w_since double"
    ),
    "fan_policies": "policy string, on_above double, off_below double",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (file or directory) with its declared schema."""
    path = require_path(
        spark, table_path(data_dir, table_name), f"The table '{table_name}'"
    )
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loop_samples")


def read_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived responses, partitioned across all cores as they are small but slow to parse."""
    return ensure_min_parallelism(read_table(spark, data_dir, "feed_pulls"), "pull_id")


def read_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV files, partitioned across all cores as they are small but slow to parse."""
    return ensure_min_parallelism(
        read_table(spark, data_dir, "csv_snapshots"), "snapshot_id"
    )
