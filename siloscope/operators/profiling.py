"""Data profiling and data quality reports for the readings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.functions.clock import seconds_between, utc_day
from siloscope.functions.values import percent
from siloscope.operators.cleaning import distinct_readings, silo_series
from siloscope.series import (
    Series,
    following,
    latest,
    previous,
    running_count,
    running_max,
    total,
)
from siloscope.series.quantiles import quantile, ranked, value_counts, with_quantile
from siloscope.settings import MEASURES, SENSORS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarise(readings: DataFrame) -> DataFrame:
    """Return each silo's time range and its total, distinct and duplicate row counts."""
    return (
        readings.groupBy("silo_id", "entry_id", "ts")
        .count()
        .groupBy("silo_id")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_readings"),
            (F.sum("count") - F.count("*")).alias("n_repeats"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn("span_hours", seconds_between("first_ts", "last_ts") / 3600)
    )


def describe(readings: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per silo and sensor.

    Expects deduplicated readings. All statistics are derived from value counts, so the input is
    scanned only once.
    """
    keys = ["silo_id", "sensor"]
    counts = value_counts(
        readings.unpivot("silo_id", MEASURES, "sensor", "value"), keys, "value"
    )
    ranked_counts = ranked(
        counts, keys, overall=total("sum", F.col("value") * F.col("count"))
    )
    counts_with_nulls = ranked_counts.unionByName(
        counts.where("value IS NULL").select(*keys), allowMissingColumns=True
    )
    sum_of_squares = "if(min(value) < max(value), sum(count * pow(value - overall / n_values, 2)), 0)"
    return counts_with_nulls.groupBy(*keys).agg(
        F.expr("nvl(sum(count), 0) AS n"),
        F.expr("max(overall / n_values) AS mean"),
        F.expr(f"sqrt(try_divide({sum_of_squares}, sum(count) - 1)) AS std"),
        F.min("value").alias("min_value"),
        *[quantile(probability).alias(name) for name, probability in QUARTILES.items()],
        F.max("value").alias("max_value"),
    )


def missing_values(readings: DataFrame) -> DataFrame:
    """Report non-zero null counts and rates per silo and sensor. Expects deduplicated readings."""
    null_counts = [F.count_if(F.isnull(sensor)).alias(sensor) for sensor in SENSORS]
    return (
        readings.groupBy("silo_id")
        .agg(F.count("*").alias("n_readings"), *null_counts)
        .unpivot(["silo_id", "n_readings"], list(SENSORS), "sensor", "n_missing")
        .where(F.col("n_missing") > 0)
        .select("silo_id", "sensor", "n_readings", "n_missing")
        .withColumn("missing_pct", percent("n_missing", "n_readings"))
    )


def daily_quartiles(readings: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute fleet-wide approximate quartiles and exact min and max per day and sensor."""
    approx_quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / relative_error)
    )
    return (
        distinct_readings(readings, SENSORS)
        .unpivot(utc_day("ts").alias("utc_day"), list(SENSORS), "sensor", "value")
        .dropna(subset="value")
        .groupBy("utc_day", "sensor")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            *[
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ],
            F.max("value").alias("max_value"),
        )
    )


def outages(
    readings: DataFrame, min_seconds: float = 60, factor: float = 5
) -> DataFrame:
    """Find gaps exceeding both ``min_seconds`` and ``factor`` times the silo's median interval."""
    intervals = (
        silo_series(readings, measures=())
        .scan(gap_end=following("ts"))
        .with_columns(
            gap_start=F.col("ts"), gap_seconds=seconds_between("ts", "gap_end")
        )
    )
    gap_threshold = F.greatest(F.lit(min_seconds), factor * F.col("median_seconds"))
    return (
        with_quantile(intervals, "gap_seconds", 0.5, "median_seconds")
        .where(F.col("gap_seconds") > gap_threshold)
        .select(
            "silo_id",
            "entry_id",
            "gap_start",
            "gap_end",
            "gap_seconds",
            "median_seconds",
        )
    )


def lateness(readings: DataFrame) -> DataFrame:
    """Summarise late-arriving readings per silo, relative to the max event time seen so far."""
    arrivals = readings.select("silo_id", "received_at", "entry_id", "ts")
    late_seconds = seconds_between("ts", "frontier")
    return (
        Series.of(arrivals, ["silo_id"], ["received_at", "entry_id"])
        .scan(frontier=running_max("ts"))
        .rows.groupBy("silo_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(late_seconds > 0).alias("n_late"),
            F.count_if(late_seconds > 600).alias("n_over_10min"),
            F.max(late_seconds).alias("max_late_seconds"),
            F.max(seconds_between("ts", "received_at")).alias("max_delay_seconds"),
        )
    )


def stuck_runs(readings: DataFrame, min_readings: int = 30) -> DataFrame:
    """Find runs of at least ``min_readings`` identical sensor values, ignoring nulls.

    Nearly every reading starts a new run, so grouping by run would not reduce the data. Instead,
    each run's start is forward-filled to its last reading, where short runs are filtered out.
    """
    window_exprs, run_starts, run_ends = {}, {}, []
    for sensor in SENSORS:
        value = F.col(sensor)
        rank = F.col(f"{sensor}_rank")
        start = F.col(f"{sensor}_start")
        window_exprs[f"{sensor}_before"] = previous(value)
        window_exprs[f"{sensor}_after"] = following(value)
        window_exprs[f"{sensor}_rank"] = running_count(value.isNotNull())
        is_run_start = value.isNotNull() & ~value.eqNullSafe(F.col(f"{sensor}_before"))
        is_run_end = value.isNotNull() & ~value.eqNullSafe(F.col(f"{sensor}_after"))
        start_struct = F.struct("entry_id", "ts", rank.alias("rank"))
        run_starts[f"{sensor}_start"] = latest(F.when(is_run_start, start_struct))
        run_length = rank - start["rank"] + 1
        run_struct = F.struct(
            F.lit(sensor).alias("sensor"),
            start["entry_id"].alias("start_entry_id"),
            start["ts"].alias("start_ts"),
            F.col("ts").alias("end_ts"),
            run_length.alias("n_readings"),
            value.alias("stuck_value"),
        )
        run_ends.append(F.when(is_run_end & (run_length >= min_readings), run_struct))
    return (
        silo_series(readings, SENSORS)
        .scan(**window_exprs)
        .scan(**run_starts)
        .select("silo_id", F.inline(F.array(*run_ends)))
        .dropna(subset="sensor")
    )
