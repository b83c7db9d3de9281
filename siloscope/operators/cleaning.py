"""Clean raw readings: deduplicate, handle invalid values, fill gaps and pick latest versions."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.functions.clock import DAY
from siloscope.functions.parsing import motion_flag
from siloscope.functions.values import finite
from siloscope.series import Series, following, latest, located
from siloscope.session import repartition_by_row_count
from siloscope.settings import CLIMATE, MEASURES, SENSORS

READING_ID = ("silo_id", "entry_id", "ts")
READING_ORDER = ("ts", "entry_id")
FETCH_ORDER = ("fetched_at", "pull_id", "entry_pos")
MAX_FILLED = 5


def normalise(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Select the given measures, setting non-finite values to null and missing motion to 0."""
    values = [
        (finite if name in SENSORS else motion_flag)(name).alias(name)
        for name in measures
    ]
    return readings.select(*READING_ID, *values)


def distinct_readings(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Normalise and deduplicate readings without sorting them.

    Deduplication runs after the shuffle, as on the map side it needs a hash table of a whole split.
    """
    dedup_keys = ["silo_id", "entry_id"]
    return repartition_by_row_count(
        normalise(readings, measures), *dedup_keys
    ).dropDuplicates(dedup_keys)


def silo_series(
    readings: DataFrame,
    measures: Sequence[str] = MEASURES,
    required: Sequence[str] = (),
) -> Series:
    """Return each silo's distinct readings in time order, dropping nulls in ``required``."""
    return Series.of(
        normalise(readings, measures), ["silo_id"], READING_ORDER, required=required
    )


def run_bounds() -> list[Column]:
    """Return aggregates for a run's first entry ID, start and end times, and reading count."""
    return [
        F.min_by("entry_id", F.struct(*READING_ORDER)).alias("start_entry_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_readings"),
    ]


def hold_last_valid(
    series: Series, initial_values: Mapping[str, Column] | None = None
) -> Series:
    """Forward-fill null climate values as a device does, using 0 before the first valid value.

    To continue a previous series, pass its last filled values as ``initial_values``.
    """
    filled = series.scan(**{name: latest(name) for name in CLIMATE})
    for name in CLIMATE:
        fallbacks = [initial_values[name]] if initial_values else []
        filled = filled.with_columns(**{name: F.coalesce(name, *fallbacks, F.lit(0.0))})
    return filled


def fill_gaps(series: Series, limit: int = MAX_FILLED) -> Series:
    """Fill the first ``limit`` nulls of each climate gap and drop readings that stay incomplete.

    Values are linearly interpolated by row position. Trailing gaps are forward-filled and leading
    gaps are not filled. ``<sensor>_filled`` flags the imputed values.
    """
    position = F.col("_position")
    neighbours = {}
    fill_columns = {}
    is_complete = F.lit(True)
    for name in CLIMATE:
        value = F.col(name)
        known = F.when(
            value.isNotNull(), F.struct(position.alias("at"), value.alias("value"))
        )
        neighbours[f"_{name}_before"] = located(latest(known))
        neighbours[f"_{name}_after"] = located(following(known))
        before = F.col(f"_{name}_before")
        after = F.col(f"_{name}_after")
        distance = position - before["at"]
        delta = (
            (after["value"] - before["value"]) * distance / (after["at"] - before["at"])
        )
        interpolated = before["value"] + F.coalesce(delta, F.lit(0.0))
        fill_columns[f"{name}_filled"] = value.isNull()
        fill_columns[name] = F.coalesce(value, interpolated)
        is_complete &= value.isNotNull() | (distance <= limit)
    # Filtering on the filled values would duplicate their expressions, and a narrower position type
    # would add a cast per neighbour. Together they make the generated code too large for the JVM.
    indexed = series.with_columns(
        _position=F.row_number().over(series.window).cast("bigint")
    )
    filled = indexed.scan(**neighbours).where(is_complete).with_columns(**fill_columns)
    return filled.drop("_position", *neighbours)


def climate_series(readings: DataFrame) -> Series:
    """Return each silo's temperature and humidity with short gaps filled, for forecasting."""
    return fill_gaps(silo_series(readings, CLIMATE)).drop(
        *[f"{name}_filled" for name in CLIMATE]
    )


def newest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any ``aggregates`` over the key's rows."""
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_winner")
    agg_exprs = [value.alias(name) for name, value in aggregates.items()]
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *agg_exprs)
        .select(*keys, "_winner.*", *aggregates)
    )


def deduplicate_entries(entries: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate feed entries across pulls, keeping the most recently fetched version."""
    return newest(entries, ["silo_id", "entry_id"], FETCH_ORDER, **aggregates)


def most_recent(readings: DataFrame, count: int) -> DataFrame:
    """Return each silo's latest ``count`` readings, ranked by ``recency`` starting at 1.

    Up to the window group limit threshold, Spark applies the limit on the map side. Above it, a
    window would shuffle a whole silo into one task, so readings are numbered by segment instead.
    Duplicates share a rank, so deduplication can wait until after the limit.
    """
    threshold = readings.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if count <= int(threshold):
        recency_window = Window.partitionBy("silo_id").orderBy(
            *map(F.desc, READING_ORDER)
        )
        rows = normalise(readings)
        recency = F.dense_rank().over(recency_window)
    else:
        rows = silo_series(readings).numbered().rows
        recency = F.expr("length - position + 1")
    recent = rows.withColumn("recency", recency).where(F.col("recency") <= count)
    return recent.select(
        *READING_ID, *MEASURES, F.col("recency").cast("int")
    ).distinct()


def lookback_cutoff(readings: DataFrame, days: float) -> Column:
    """Return the timestamp ``days`` before the maximum ``ts``, as a literal for filter pushdown."""
    max_ts_micros = readings.agg(F.unix_micros(F.max("ts"))).first()[0] or 0
    return F.timestamp_micros(F.lit(max_ts_micros - round(days * DAY)))


def within_last_days(
    readings: DataFrame, days: float, as_of: datetime | None = None
) -> DataFrame:
    """Keep rows at most ``days`` older than ``as_of``, which defaults to the maximum ``ts``."""
    cutoff = as_of - timedelta(days) if as_of else lookback_cutoff(readings, days)
    return readings.where(F.col("ts") >= cutoff)
