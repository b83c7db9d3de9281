"""Thresholding, explaining and summarising anomaly scores, plus rule-based early warnings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.errors import JobError
from siloscope.functions.clock import HOUR, seconds_between, add_micros, utc_day
from siloscope.functions.rules import is_alarm
from siloscope.functions.values import is_true, percent
from siloscope.operators.cleaning import (
    READING_ID,
    READING_ORDER,
    normalise,
    run_bounds,
    silo_series,
)
from siloscope.operators.features import complete_series
from siloscope.series import Series, previous
from siloscope.series.asof import first_at_or_after
from siloscope.series.quantiles import with_quantile
from siloscope.session import checkpoint
from siloscope.settings import (
    ALARM_GAS,
    CONTAMINATION,
    SENSORS,
    WARNING_GAS,
    WARNING_HUMIDITY,
)

# Anomaly reasons in reporting order, each mapped to a feature and the threshold it must exceed.
REASONS = {
    "ELEVATED_GAS": ("gas_value", WARNING_GAS),
    "GAS_SPIKE": ("gas_value_rate", 5),
    "HIGH_HUMIDITY": ("humidity", WARNING_HUMIDITY),
    "HUMIDITY_SPIKE": ("humidity_rate", 2),
    "TEMP_SPIKE": ("temperature_rate", 2),
    "UNSTABLE_GAS": ("round(gas_value_rolling_std, 6)", 15),
}
NO_SINGLE_REASON = "MULTI_SENSOR_PATTERN"

SENSOR_PAIRS = (
    ("gas_value", "humidity"),
    ("temperature", "humidity"),
    ("gas_value", "temperature"),
)


def deviation_scores(readings: DataFrame) -> Series:
    """Add a model-free ``score``: the negated maximum absolute per-silo z-score across sensors."""
    stats, z_scores = {}, []
    for name in SENSORS:
        for agg_fn in (F.avg, F.stddev_pop, F.min, F.max):
            stats[f"_{name}_{agg_fn.__name__}"] = agg_fn(name)
        has_variance = F.col(f"_{name}_min") < F.col(f"_{name}_max")
        abs_deviation = F.abs(F.col(name) - F.col(f"_{name}_avg"))
        z_scores.append(
            F.when(has_variance, F.try_divide(abs_deviation, f"_{name}_stddev_pop"))
        )
    score = F.round(-F.greatest(*z_scores, F.lit(0.0)), 6)
    return (
        complete_series(readings)
        .with_totals(**stats)
        .with_columns(score=score)
        .drop(*stats)
    )


def validate_contamination(contamination: float) -> None:
    if not 0 < contamination <= 0.5:
        raise JobError(
            f"The contamination must be above 0 and at most 0.5, not {contamination}."
        )


def cut(scores: Series, contamination: float = CONTAMINATION) -> Series:
    """Add a per-silo ``cutoff`` at the contamination quantile; flag lower scores as ``anomaly``."""
    validate_contamination(contamination)
    return with_quantile(scores, "score", contamination, "cutoff").with_columns(
        anomaly=F.expr("int(score < cutoff)")
    )


def verdict(cutoff: Column) -> dict[str, Column]:
    """Return ``anomaly_score`` (``raw_score`` minus the cutoff) and ``anomaly`` (1 if negative)."""
    margin = F.col("raw_score") - cutoff
    return {"anomaly_score": margin, "anomaly": (margin < 0).cast("int")}


def approximate_cutoffs(
    scores: DataFrame, percentiles: tuple[int, ...] = (3, 5)
) -> DataFrame:
    """Compute approximate fleet-wide cutoffs and the exact number of scores below each."""
    scores = checkpoint(scores.select("score"))
    approx_percentiles = F.percentile_approx(
        "score", [p / 100 for p in percentiles], accuracy=10_000
    )
    cutoffs = scores.agg(approx_percentiles).first()[0] or [0.0] * len(percentiles)
    rows = [
        F.struct(
            F.lit(p).alias("contamination_pct"),
            F.count("*").alias("n_scored"),
            F.lit(cutoff).alias("cutoff"),
            F.count_if(F.col("score") < cutoff).alias("n_anomalies"),
        )
        for p, cutoff in zip(percentiles, cutoffs)
    ]
    return (
        scores.agg(F.array(*rows).alias("rows"))
        .select(F.inline("rows"))
        .where("n_scored > 0")
    )


def category() -> Column:
    """Return an anomaly's reasons, or null for normal readings. Requires the feature columns."""
    reasons = [
        F.when(F.expr(feature) > threshold, name)
        for name, (feature, threshold) in REASONS.items()
    ]
    label = F.nullif(F.concat_ws(" + ", *reasons), F.lit(""))
    return F.when(F.col("anomaly") == 1, F.coalesce(label, F.lit(NO_SINGLE_REASON)))


def category_counts(anomaly_log: DataFrame) -> DataFrame:
    """Count anomalies and distinct silos for each combination of reasons."""
    return anomaly_log.groupBy("category").agg(
        F.count("*").alias("n_anomalies"), F.count_distinct("silo_id").alias("n_silos")
    )


def rate_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_readings"),
        F.sum("anomaly").alias("n_anomalies"),
        percent(F.sum("anomaly"), F.count("*")).alias("anomaly_pct"),
    ]


def daily_rate(flagged: DataFrame) -> DataFrame:
    """Compute the anomaly rate and minimum score per silo and UTC day."""
    return flagged.groupBy("silo_id", utc_day("ts").alias("utc_day")).agg(
        *rate_aggregates(), F.min("score").alias("min_score")
    )


def pair_grids(flagged: DataFrame) -> DataFrame:
    """Build a 2D histogram of normal and anomalous readings per sensor pair, with unit bins."""
    cells = [
        F.struct(
            F.lit(x).alias("x_sensor"),
            F.lit(y).alias("y_sensor"),
            F.floor(x).alias("x_cell"),
            F.floor(y).alias("y_cell"),
        )
        for x, y in SENSOR_PAIRS
    ]
    return (
        flagged.select(F.inline(F.array(*cells)), "anomaly")
        .groupBy("x_sensor", "y_sensor", "x_cell", "y_cell")
        .agg(
            F.sum(1 - F.col("anomaly")).alias("n_normal"),
            F.sum("anomaly").alias("n_anomalies"),
        )
    )


def incidents(flagged: Series) -> DataFrame:
    """Summarise each run of consecutive anomalies, including its lowest-scoring reading."""
    return flagged.with_runs("anomaly", of=[1]).per_run(
        *run_bounds(),
        F.min("score").alias("min_score"),
        F.min_by("entry_id", F.struct("score", *READING_ORDER)).alias("worst_entry_id"),
    )


def detect_gas_creep(
    readings: DataFrame, hours: float = 2, min_rise: float = 40
) -> DataFrame:
    """Find readings whose gas rose by at least ``min_rise`` over ``hours`` but is not in alarm.

    Rising temperature and falling humidity over the same window indicate ``fermentation``.
    """
    complete_readings = normalise(readings, SENSORS).dropna(subset=SENSORS)
    with_baseline = first_at_or_after(
        probes=complete_readings.where(F.col("gas_value") <= ALARM_GAS),
        at=add_micros("ts", -round(hours * HOUR)),
        readings=complete_readings,
        columns=["entry_id", *SENSORS],
    )
    deltas = {name: F.col(name) - F.col("found")[name] for name in SENSORS}
    return with_baseline.where(deltas["gas_value"] >= min_rise).select(
        *READING_ID,
        F.col("found.entry_id").alias("base_entry_id"),
        "gas_value",
        deltas["gas_value"].alias("gas_rise"),
        deltas["temperature"].alias("temperature_change"),
        deltas["humidity"].alias("humidity_change"),
        ((deltas["temperature"] > 0) & (deltas["humidity"] < 0)).alias("fermentation"),
    )


def warning_lead_times(readings: DataFrame) -> DataFrame:
    """Summarise each run of gas above the warning threshold, with its lead time to the alarm."""
    gas = F.col("gas_value")
    series = silo_series(readings, ["gas_value"], required=["gas_value"])
    runs = series.with_runs(gas > WARNING_GAS).per_run(
        *run_bounds(),
        F.max(gas).alias("peak_gas"),
        F.min(F.when(gas > ALARM_GAS, F.col("ts"))).alias("alarm_ts"),
    )
    return runs.withColumn("lead_seconds", seconds_between("start_ts", "alarm_ts"))


def is_subthreshold() -> Column:
    """Return whether a reading is an anomaly that triggers no device alarm."""
    return (F.col("anomaly") == 1) & ~is_alarm()


def alarm_comparison(scored: DataFrame, hours: float = 2) -> DataFrame:
    """Compare anomalies with device alarms per silo. Requires ``anomaly`` and ``status`` columns.

    An onset is a gas alarm with no other in the preceding ``hours``. It counts as forewarned if an
    anomaly precedes it within that window; lead time is measured from the first such anomaly.
    """
    lookback_start = add_micros("ts", -round(hours * HOUR))
    gas_alarms = scored.where(F.col("gas_value") > ALARM_GAS).select(*READING_ID)
    onsets = (
        Series.of(gas_alarms, ["silo_id"], READING_ORDER, distinct=False)
        .scan(last_alarm=previous("ts"))
        .where(~is_true(F.col("last_alarm") >= lookback_start))
        .select(*READING_ID)
    )
    anomalies = scored.where(F.col("anomaly") == 1)
    with_first_anomaly = first_at_or_after(
        checkpoint(onsets), lookback_start, anomalies, READING_ORDER
    )
    lead_seconds = F.when(
        F.col("found") < F.struct(*READING_ORDER), seconds_between("found.ts", "ts")
    )
    lead_stats = with_first_anomaly.groupBy("silo_id").agg(
        F.count("*").alias("n_onsets"),
        F.count(lead_seconds).alias("n_forewarned"),
        F.avg(lead_seconds).alias("mean_lead_seconds"),
    )
    counts = scored.groupBy("silo_id").agg(
        F.count("*").alias("n_scored"),
        F.count_if(is_alarm()).alias("n_alarmed"),
        F.sum("anomaly").alias("n_anomalies"),
        F.count_if(is_subthreshold()).alias("n_subthreshold"),
    )
    return counts.join(lead_stats, "silo_id", "left").fillna(
        0, ["n_onsets", "n_forewarned"]
    )
