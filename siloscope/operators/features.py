"""Compute and standardise the 14 features used for anomaly detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.operators.cleaning import READING_ID, silo_series
from siloscope.series import Series
from siloscope.settings import SENSORS

FEATURES = (
    *SENSORS,
    *[
        f"{name}_{kind}"
        for name in SENSORS
        for kind in ("rolling_mean", "rolling_std", "rate")
    ],
    "gas_temp_ratio",
    "temp_hum_diff",
)

# Rolling window size in readings. A short series uses a quarter of its length, within these bounds.
MIN_FRAME = 3
MAX_FRAME = 30

# Number of readings in each chunk of a rolling window.
_PIECE = 6

# Features with a standard deviation below this are treated as constant.
MIN_DEVIATION = 1e-9


def complete_series(readings: DataFrame) -> Series:
    """Return each silo's readings that have all three sensor values."""
    return silo_series(readings, SENSORS, required=SENSORS)


def with_features(series: Series, adaptive: bool = True) -> Series:
    """Add the rolling, rate and cross-sensor features, and ``position`` and ``length``.

    Each window frame consists of short chunks, built once and retrieved with ``lag``. A sliding
    aggregate would be recomputed for every row and could not vary its width by silo.
    """
    series = series.with_overlap(MAX_FRAME - 1)
    width = (
        f"greatest({MIN_FRAME}, least({MAX_FRAME}, length div 4))"
        if adaptive
        else MAX_FRAME
    )
    window = series.window
    lagged_values = [
        F.lag(name, lag).over(window) for lag in range(1, _PIECE) for name in SENSORS
    ]
    helper_columns = {
        "_piece_0": F.array(*SENSORS, *lagged_values),
        "_width": F.expr(f"int(least(position, {width}))"),
    }
    lagged_chunks = {
        f"_piece_{lag // _PIECE}": F.lag("_piece_0", lag).over(window)
        for lag in range(_PIECE, MAX_FRAME, _PIECE)
    }

    features = {}
    for name in SENSORS:
        features[f"{name}_rolling_mean"], features[f"{name}_rolling_std"] = _moments(
            name
        )
        features[f"{name}_rate"] = f"{name} - {_before(name, 1)}"
    features["gas_temp_ratio"] = "try_divide(gas_value, temperature + 1e-6)"
    features["temp_hum_diff"] = "temperature - humidity"
    return (
        series.with_columns(**helper_columns)
        .with_columns(**lagged_chunks)
        .where("NOT borrowed")
        .with_columns(
            **{
                name: F.expr(f"coalesce({value}, 0)")
                for name, value in features.items()
            }
        )
        .drop("borrowed", *helper_columns, *lagged_chunks)
    )


def _before(sensor: str, lag: int) -> str:
    """Build SQL for a sensor's value ``lag`` readings ago, or null before the first reading."""
    return f"get(_piece_{lag // _PIECE}, {lag % _PIECE * len(SENSORS) + SENSORS.index(sensor)})"


def _moments(sensor: str) -> tuple[str, str]:
    """Build SQL for a sensor's rolling mean and sample standard deviation over ``_width`` readings.

    Unrolled sums compile to straight-line code, over twice as fast as a sliding ``stddev_samp``.
    Using offsets from the current value preserves precision and gives exactly 0 for equal values.
    """
    offsets = [
        f"coalesce(if(_width > {lag}, {_before(sensor, lag)} - {sensor}, NULL), 0D)"
        for lag in range(MAX_FRAME - 1, 0, -1)
    ]
    total = f"({' + '.join(offsets)})"
    sum_of_squares = " + ".join(f"pow({offset}, 2D)" for offset in offsets)
    variance = f"try_divide({sum_of_squares} - pow({total}, 2) / _width, _width - 1)"
    return f"{sensor} + {total} / _width", f"sqrt({variance})"


def only_features(complete: Series, adaptive: bool = True) -> Series:
    """Select the features, ``motion``, ``position`` and silo ``length`` of complete readings."""
    return with_features(complete, adaptive).keep(
        *FEATURES, "motion", "position", "length"
    )


def feature_series(readings: DataFrame, adaptive: bool = True) -> Series:
    """Return each silo's complete readings with features, ``position`` and silo ``length``."""
    complete = silo_series(readings, required=SENSORS)
    return complete.each_apart(lambda part: only_features(part, adaptive))


def feature_table(readings: DataFrame, adaptive: bool = True) -> DataFrame:
    """Return the key columns and features of each complete reading."""
    return feature_series(readings, adaptive).select(*READING_ID, *FEATURES)


def fit_scaler(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_readings`` and the ``mean`` and ``deviation`` structs of all features per key."""
    # Merging partial aggregates can give constant values a tiny non-zero standard deviation.
    stddev_sql = "if(min({0}) < max({0}), stddev_pop({0}), 0) AS {0}"
    return features.groupBy(*keys).agg(
        F.count("*").alias("n_readings"),
        F.struct(*[F.expr(f"avg({name}) AS {name}") for name in FEATURES]).alias(
            "mean"
        ),
        F.struct(*[F.expr(stddev_sql.format(name)) for name in FEATURES]).alias(
            "deviation"
        ),
    )


def standardised() -> dict[str, Column]:
    """Return a z-score expression per feature, for rows that include the scaler columns."""
    z_score_sql = "if(deviation.{0} < {1}, 0, ({0} - mean.{0}) / deviation.{0})"
    return {name: F.expr(z_score_sql.format(name, MIN_DEVIATION)) for name in FEATURES}
