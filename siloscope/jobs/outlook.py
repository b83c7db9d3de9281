"""Job that forecasts temperature and humidity to give early warning of mold risk."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.errors import JobError
from siloscope.functions.rules import in_mold_zone
from siloscope.models.outlook import OutlookModel
from siloscope.operators import mold
from siloscope.operators.resampling import regular_bins
from siloscope.session import cached
from siloscope.settings import CLIMATE, FORECAST_STEPS, LOOKBACK
from siloscope.sources.storage import Workspace

log = logging.getLogger(__name__)


def forecast_mold_outlook(
    readings: DataFrame,
    workspace: Workspace,
    horizon: int = FORECAST_STEPS,
    lookback: int = LOOKBACK,
) -> DataFrame:
    """Forecast ``horizon`` bins from the last ``lookback`` bins using a fleet-wide model.

    Saves ``outlook_model`` and forecasts with the reloaded model. Writes and returns ``outlook``.
    Also writes ``outlook_warnings`` for the live forecasts, and the reports ``holdout_errors``
    and ``too_short`` (silos with insufficient history to forecast).
    """
    if min(horizon, lookback) < 1:
        raise JobError("The horizon and the lookback must each be at least one bin.")
    reports = workspace.child("reports")
    with cached(regular_bins(readings)) as bins:
        fitted = OutlookModel.fit(bins, lookback, horizon)
        model = OutlookModel.load(
            workspace.save("outlook_model", fitted.table(workspace.spark))
        )
        has_mold_risk = in_mold_zone(*[f"{name}_predicted" for name in CLIMATE])
        outlook = workspace.save(
            "outlook", model.forecast(bins).withColumn("mold_zone", has_mold_risk)
        )
        skipped_silos = reports.save(
            "too_short", _find_short_history_silos(readings, bins, lookback)
        )
    live, holdout = (
        outlook.where(F.col("kind") == kind) for kind in ("live", "holdout")
    )
    workspace.save(
        "outlook_warnings", mold.summarise_warnings(live, F.col("mold_zone"))
    )
    error_metrics = reports.save("holdout_errors", _compute_error_metrics(holdout))
    if log.isEnabledFor(logging.INFO):
        log.info("%d silos are too short to forecast.", skipped_silos.count())
        for row in error_metrics.take(len(CLIMATE)):
            log.info("%s: MAE %.3f, RMSE %.3f", row.target, row.mae, row.rmse)
    return outlook


def _find_short_history_silos(
    readings: DataFrame, bins: DataFrame, lookback: int
) -> DataFrame:
    bin_counts = bins.groupBy("silo_id").agg(F.count("*").alias("n_bins"))
    silos = readings.select("silo_id").distinct().join(bin_counts, "silo_id", "left")
    return silos.fillna({"n_bins": 0}).where(F.col("n_bins") < lookback)


def _compute_error_metrics(holdout: DataFrame) -> DataFrame:
    error_cols = [
        (F.col(f"{name}_predicted") - F.col(name)).alias(name) for name in CLIMATE
    ]
    return (
        holdout.unpivot([], error_cols, "target", "error")
        .groupBy("target")
        .agg(
            F.count("*").alias("n_test"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
        )
    )
