"""ARIMA models for every regularly spaced time series in the fleet.

The first-order model needs only two sums and runs in Spark SQL. Higher orders are fitted with one
series per group; group size depends on the series' time span, not its number of readings.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.functions.clock import BIN, period_start
from siloscope.functions.values import clip
from siloscope.models import arma
from siloscope.operators.resampling import SERIES_ID, in_bin_order, with_difference
from siloscope.session import repartition_by_keys
from siloscope.settings import FORECAST_STEPS, TRAIN_SHARE

MIN_BINS = 40
MIN_BACKTEST_BINS = 50
MIN_RANGE = 1e-6
MIN_VARIANCE = 1e-12


def first_order_states(series: DataFrame) -> DataFrame:
    """Fit ARIMA(1,1,0) over an expanding window, adding ``phi`` and ``n_bins`` to each bin."""
    window = in_bin_order()
    expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)
    lagged_diff = F.col("earlier_difference")
    can_fit = (F.col("n_bins") >= MIN_BINS) & (F.col("variance") >= MIN_VARIANCE)
    phi = F.when(
        can_fit, clip(F.try_divide("covariance", "variance"), -1.0, 1.0)
    ).otherwise(0.0)
    return (
        with_difference(series)
        .withColumn("earlier_difference", F.lag("difference").over(window))
        .withColumns(
            {
                "n_bins": F.row_number().over(window),
                "is_last": F.lead("bin").over(window).isNull(),
                "covariance": F.sum(F.col("difference") * lagged_diff).over(
                    expanding_window
                ),
                "variance": F.sum(lagged_diff * lagged_diff).over(expanding_window),
            }
        )
        .withColumn("phi", phi)
        .drop("earlier_difference", "covariance", "variance")
    )


def first_order_prediction(step: Column) -> Column:
    """Predict the value ``step`` bins ahead from a row of :func:`first_order_states`."""
    phi = F.col("phi")
    geometric_sum = F.coalesce(
        F.try_divide(phi * (1 - F.pow(phi, step)), 1 - phi), step
    )
    return F.col("value") + F.coalesce("difference", F.lit(0.0)) * geometric_sum


def first_order_forecast(series: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Forecast the next ``steps`` bins of each series with ARIMA(1,1,0)."""
    step = F.col("step")
    return (
        first_order_states(series)
        .where("is_last")
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .select(
            *SERIES_ID,
            step,
            period_start(F.col("bin") + step, BIN).alias("ts"),
            "phi",
            first_order_prediction(step).alias("predicted"),
        )
    )


def _apply_per_series(
    series: DataFrame, func: Callable[[np.ndarray], list[tuple]], result_schema: str
) -> DataFrame:
    """Map each series' values to ``result_schema`` rows, adding ``n_bins`` and ``last_bin``."""

    def apply_to_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bin_ids = pdf["bin"].to_numpy()
        values = pdf["value"].to_numpy()[np.argsort(bin_ids)]
        return pd.DataFrame(
            [(*key, len(values), bin_ids.max(), *row) for row in func(values)]
        )

    schema = f"silo_id bigint, target string, n_bins bigint, last_bin bigint, {result_schema}"
    bins = repartition_by_keys(series.select(*SERIES_ID, "bin", "value"), *SERIES_ID)
    return bins.groupBy(*SERIES_ID).applyInPandas(apply_to_group, schema)


def _can_be_fitted(values: np.ndarray) -> bool:
    return len(values) >= MIN_BINS and np.ptp(values) > MIN_RANGE


def _with_fit_metrics(fits: DataFrame, n_coefficients: Column) -> DataFrame:
    """Add ``n``, ``mse`` and ``aic``; the error variance counts as an extra parameter."""
    n = F.greatest(F.col("n_bins") - 1 - arma.AR_TERMS, F.lit(0))
    mse = clip(F.try_divide("sse", n), MIN_VARIANCE, math.inf)
    return fits.withColumns(
        {"n": n, "mse": mse, "aic": n * F.log(mse) + 2 * (n_coefficients + 1)}
    )


def compare_orders(series: DataFrame) -> DataFrame:
    """Fit AR orders 1 to 5 to the same differences and flag the best by AIC."""

    def fit_orders(values: np.ndarray) -> list[tuple]:
        orders = range(1, arma.AR_TERMS + 1) if len(values) >= MIN_BINS else ()
        return [(order, arma.fit_ar(np.diff(values), order).sse) for order in orders]

    fits = _apply_per_series(series, fit_orders, "ar_order int, sse double")
    rank = F.row_number().over(
        Window.partitionBy(*SERIES_ID).orderBy("aic", "ar_order")
    )
    return _with_fit_metrics(fits, F.col("ar_order")).select(
        *SERIES_ID, "ar_order", "n", "mse", "aic", (rank == 1).alias("is_best")
    )


def fit_coefficients(series: DataFrame) -> DataFrame:
    """Return ARIMA(5,1,2) coefficients and fit metrics, skipping short or constant series."""

    def fit_series(values: np.ndarray) -> list[tuple]:
        if not _can_be_fitted(values):
            return []
        fit = arma.fit_arma(np.diff(values))
        return [(fit.ar, fit.ma, fit.sse)]

    fits = _apply_per_series(
        series, fit_series, "ar array<double>, ma array<double>, sse double"
    )
    return _with_fit_metrics(fits, F.size("ar") + F.size("ma")).select(
        *SERIES_ID, "n", "ar", "ma", "sse", "aic"
    )


def fit_forecasters(series: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Return one row per series with its stable model, fit metrics and forecast ``path``.

    Short or constant series get no coefficients and fall back to repeating their last value.
    """

    def fit_and_forecast(values: np.ndarray) -> list[tuple]:
        if not _can_be_fitted(values):
            return [(np.zeros(0), np.zeros(0), None, np.full(steps, values[-1]))]
        differences = np.diff(values)
        fit = arma.fit_stable(differences)
        forecast = values[-1] + np.cumsum(
            arma.forecast_differences(differences, fit, steps)
        )
        return [(fit.ar, fit.ma, fit.sse, forecast)]

    result_schema = "ar array<double>, ma array<double>, sse double, path array<double>"
    fits = _with_fit_metrics(
        _apply_per_series(series, fit_and_forecast, result_schema),
        F.size("ar") + F.size("ma"),
    )
    return fits.withColumn(
        "order_used", F.format_string("(%d,1,%d)", F.size("ar"), F.size("ma"))
    )


def forecast_steps(forecasters: DataFrame) -> DataFrame:
    """Explode the forecasts from :func:`fit_forecasters` into one row per step."""
    step = F.col("index") + 1
    return forecasters.select(
        "*", F.posexplode("path").alias("index", "predicted")
    ).select(
        *SERIES_ID,
        step.alias("step"),
        period_start(F.col("last_bin") + step, BIN).alias("ts"),
        "predicted",
    )


def backtest(series: DataFrame) -> DataFrame:
    """Compare one-step errors on each series' held-out tail with a naive last-value baseline."""

    def compute_mae_rmse(errors: np.ndarray) -> tuple[float, float]:
        return np.abs(errors).mean(), np.sqrt(np.square(errors).mean())

    def evaluate_series(values: np.ndarray) -> list[tuple]:
        if len(values) < MIN_BACKTEST_BINS:
            return []
        train_values = values[: math.floor(TRAIN_SHARE * len(values))]
        n_test = len(values) - len(train_values)
        errors = differences = np.diff(values)
        if _can_be_fitted(train_values):
            errors = arma.one_step_errors(
                differences, arma.fit_stable(np.diff(train_values))
            )
        return [
            (
                n_test,
                *compute_mae_rmse(errors[-n_test:]),
                *compute_mae_rmse(differences[-n_test:]),
            )
        ]

    result_schema = (
        "n_test bigint, mae double, rmse double, naive_mae double, naive_rmse double"
    )
    return _apply_per_series(series, evaluate_series, result_schema).drop(
        "n_bins", "last_bin"
    )
