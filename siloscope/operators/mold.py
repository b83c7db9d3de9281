"""Mold risk: measured exposure, forecast-based warnings, and backtests of those warnings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.functions.clock import seconds_between, utc_day
from siloscope.functions.rules import in_mold_zone
from siloscope.functions.values import percent
from siloscope.models.arima import first_order_prediction, first_order_states
from siloscope.operators.cleaning import distinct_readings
from siloscope.operators.resampling import SERIES_ID, in_bin_order
from siloscope.series import Series, latest, previous, running_count
from siloscope.session import checkpoint
from siloscope.settings import BIN_MINUTES, CLIMATE, FORECAST_STEPS, MOLD_HUMIDITY

BINS_PER_HOUR = 60 // BIN_MINUTES
BINS_PER_DAY = 24 * BINS_PER_HOUR


def reaches_mold_level(humidity: Column | str) -> Column:
    """Check humidity against the mold threshold at 6 decimals, to ignore floating-point error."""
    return F.round(humidity, 6) >= MOLD_HUMIDITY


def daily_exposure(readings: DataFrame) -> DataFrame:
    """Compute each silo's daily percentage of readings in the mold zone, ranked within the day.

    Each day has a row for every silo in the fleet, so ranking uses a series, not a single window.
    """
    exposure = (
        distinct_readings(readings, CLIMATE)
        .dropna(subset=CLIMATE)
        .groupBy("silo_id", utc_day("ts").alias("utc_day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(in_mold_zone(*CLIMATE)).alias("n_zone"),
        )
        .withColumn("zone_pct", percent("n_zone", "n_readings"))
    )
    rows = checkpoint(exposure).withColumn("descending", -F.col("zone_pct"))
    is_new_rank = ~F.col("zone_pct").eqNullSafe(F.col("higher"))
    return (
        Series.of(rows, ["utc_day"], ["descending", "silo_id"], distinct=False)
        .scan(place=running_count(), higher=previous("zone_pct"))
        .scan(day_rank=latest(F.when(is_new_rank, F.col("place"))))
        .select(*exposure.columns, "day_rank")
    )


def summarise_warnings(forecast: DataFrame, is_breach: Column) -> DataFrame:
    """Summarise whether, when and for how long ``is_breach`` holds in each silo's forecast."""
    first_breach = F.min(F.when(is_breach, F.col("ts")))
    return forecast.groupBy("silo_id").agg(
        first_breach.isNotNull().alias("at_risk"),
        first_breach.alias("first_breach"),
        (seconds_between(F.min("ts"), first_breach) / 3600).alias("hours_until"),
        (F.count_if(is_breach) / BINS_PER_HOUR).alias("duration_hours"),
    )


def backtest_warnings(humidity: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Compare mold warnings with actual breaches once per day of each resampled humidity series."""
    horizon = F.col("bin") + steps
    warned = F.exists(
        F.sequence(F.lit(1), F.lit(steps)),
        lambda step: reaches_mold_level(first_order_prediction(step)),
    )
    return (
        first_order_states(humidity)
        .withColumn("breach", F.when(reaches_mold_level("value"), F.col("bin")))
        .withColumn(
            "next_breach", F.expr("lead(breach) IGNORE NULLS").over(in_bin_order())
        )
        .withColumn("last_bin", F.max("bin").over(Window.partitionBy(*SERIES_ID)))
        .where((F.col("n_bins") % BINS_PER_DAY == 0) & (horizon <= F.col("last_bin")))
        .select(
            "silo_id",
            F.col("bucket_ts").alias("origin_ts"),
            warned.alias("warned"),
            F.coalesce(F.col("next_breach") <= horizon, F.lit(False)).alias("occurred"),
        )
    )


def predicted_zone_shares(predictions: DataFrame) -> DataFrame:
    """Compare the predicted and actual percentage of readings in the mold zone for each silo."""
    actual = in_mold_zone(*[F.round(name, 6) for name in CLIMATE])
    predicted = in_mold_zone(*[F.round(f"{name}_predicted", 6) for name in CLIMATE])
    n_test = F.count("*")
    return predictions.groupBy("silo_id").agg(
        n_test.alias("n_test"),
        percent(F.count_if(actual), n_test).alias("actual_pct"),
        percent(F.count_if(predicted), n_test).alias("predicted_pct"),
        percent(F.count_if(actual == predicted), n_test).alias("agreement_pct"),
    )
