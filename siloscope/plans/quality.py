"""Data-quality queries for telemetry completeness, timeliness and reliability."""

from pyspark.sql import DataFrame, SparkSession

from siloscope.operators import cleaning, device, profiling
from siloscope.series import running_count
from siloscope.settings import SENSORS
from siloscope.sources.tables import read_readings, read_samples


def readings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, reading count and duplicate count for each silo."""
    return profiling.summarise(read_readings(spark, data_dir))


def sensor_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per silo and sensor."""
    return profiling.describe(
        cleaning.distinct_readings(read_readings(spark, data_dir))
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of missing values for each affected sensor."""
    readings = cleaning.distinct_readings(read_readings(spark, data_dir), SENSORS)
    return profiling.missing_values(readings)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fleet-wide quartiles per day and sensor."""
    return profiling.daily_quartiles(read_readings(spark, data_dir))


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps and number the readings within each silo.

    Readings still missing temperature or humidity are dropped before numbering.
    """
    filled = cleaning.fill_gaps(
        cleaning.silo_series(read_readings(spark, data_dir), SENSORS)
    )
    return filled.scan(seq=running_count()).select(
        *cleaning.READING_ID, "seq", *SENSORS, "temperature_filled", "humidity_filled"
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps that are much longer than the silo's median reporting interval."""
    return profiling.outages(read_readings(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order arrivals per silo to help choose a watermark delay."""
    return profiling.lateness(read_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of 30 or more consecutive identical sensor values."""
    return profiling.stuck_runs(read_readings(spark, data_dir))


def sensor_misread_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of failed sensor reads during which the device used a forward-filled value."""
    return device.misread_runs(read_samples(spark, data_dir))
