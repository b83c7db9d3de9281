"""Queries that resample and forecast each silo's climate and flag mold risk."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from siloscope.jobs import forecast, outlook
from siloscope.models import arima
from siloscope.models.linear import LinearForecaster
from siloscope.models.recurrent import Training
from siloscope.operators import mold, sequences
from siloscope.operators.cleaning import READING_ID
from siloscope.operators.resampling import SERIES_ID, recent_bins, regular_series
from siloscope.session import checkpoint
from siloscope.settings import CLIMATE
from siloscope.sources.storage import Workspace
from siloscope.sources.tables import read_readings


def _load_regular_series(
    spark: SparkSession, data_dir: str, targets: tuple[str, ...] = CLIMATE
) -> DataFrame:
    return regular_series(read_readings(spark, data_dir), targets)


@contextmanager
def _held_out_predictions(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    with sequences.examples(read_readings(spark, data_dir)).cached() as examples:
        yield sequences.predict_held_out(
            examples, LinearForecaster.fit(examples).predict
        )


def resample_20min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperature and humidity to 20-minute intervals and fill gaps."""
    return _load_regular_series(spark, data_dir).select(
        *SERIES_ID, "bucket_ts", "n_readings", "value"
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three days of each resampled series, with first differences."""
    return recent_bins(_load_regular_series(spark, data_dir))


def arima_110_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series 48 hours ahead with a lightweight ARIMA(1,1,0) model."""
    workspace = Workspace.fresh(spark, "quick-forecast")
    return forecast.quick_forecast(read_readings(spark, data_dir), workspace)


def arima_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare autoregressive orders 1 to 5 by AIC for each series."""
    return arima.compare_orders(_load_regular_series(spark, data_dir))


def arima_512_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(5,1,2) to each series and return the coefficients and goodness of fit."""
    coefficients = arima.fit_coefficients(_load_regular_series(spark, data_dir))
    return Workspace.fresh(spark, "arima").save("coefficients", coefficients)


def arima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ARIMA holdout errors with a naive last-value baseline."""
    return arima.backtest(_load_regular_series(spark, data_dir))


def climate_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each silo's temperature and humidity for 48 hours and flag steps with mold risk."""
    workspace = Workspace.fresh(spark, "forecast")
    return forecast.forecast_climate(read_readings(spark, data_dir), workspace)


def mold_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live and holdout 48-hour climate and mold zone forecasts from a saved fleet model."""
    return outlook.forecast_mold_outlook(
        read_readings(spark, data_dir), Workspace.fresh(spark, "outlook")
    )


def mold_risk_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report if, when and for how long each silo's forecast humidity reaches the mold threshold."""
    forecast_df = arima.first_order_forecast(
        _load_regular_series(spark, data_dir, ("humidity",))
    )
    return mold.summarise_warnings(forecast_df, mold.reaches_mold_level("predicted"))


def mold_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily mold warnings against observed outcomes."""
    return mold.backtest_warnings(_load_regular_series(spark, data_dir, ("humidity",)))


def mold_zone_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank silos each day by the share of their readings in the mold zone."""
    return mold.daily_exposure(read_readings(spark, data_dir))


def minmax_scaled_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale temperature and humidity to [0, 1] per silo, with bounds for inverse scaling."""
    scaled = sequences.scaled_climate(read_readings(spark, data_dir))
    Workspace.fresh(spark, "bounds").save(
        "scaling_bounds", sequences.scaling_bounds(scaled)
    )
    return scaled.select(*READING_ID, *sequences.SCALED, *sequences.BOUNDS)


def lookback_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples with a 72-reading lookback window and a chronological train/test split."""
    return sequences.with_histories(sequences.examples(read_readings(spark, data_dir)))


def fleet_lookback_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fleet-wide linear one-step-ahead model and return its weights."""
    examples = sequences.examples(read_readings(spark, data_dir))
    return forecast.fit_linear(examples, Workspace.fresh(spark, "regression")).table(
        spark
    )


def sequence_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step-ahead predictions for each silo's 20% holdout set."""
    workspace = Workspace.fresh(spark, "sequences")
    predictions = forecast.forecast_next_readings(
        read_readings(spark, data_dir), workspace
    )
    prediction_cols = [f"{sensor}_predicted" for sensor in CLIMATE]
    return predictions.select(*READING_ID, *CLIMATE, *prediction_cols, "mold_zone")


def sequence_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-step-ahead holdout errors per silo with a naive last-value baseline."""
    with _held_out_predictions(spark, data_dir) as predictions:
        errors = checkpoint(
            sequences.prediction_errors(predictions, "silo_id", "n_train")
        )
    return errors.select(*SERIES_ID, *errors.drop(*SERIES_ID).columns)


def predicted_mold_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and actual share of each silo's holdout readings in the mold zone."""
    with _held_out_predictions(spark, data_dir) as predictions:
        return checkpoint(mold.predicted_zone_shares(predictions))


def recurrent_forecaster_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the two-layer recurrent network with early stopping and return its loss curve."""
    examples = sequences.examples(read_readings(spark, data_dir))
    workspace = Workspace.fresh(spark, "recurrent")
    return forecast.fit_recurrent(examples, workspace, Training()).loss_curve(spark)
