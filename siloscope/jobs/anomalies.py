"""Jobs that detect, categorise and log anomalous readings."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.functions import rules
from siloscope.models.detectors import (
    FleetDetector,
    detect_in_unsplit_silos,
    fit_fleet_forest,
    fit_forests,
    node_table,
    score_per_silo,
)
from siloscope.operators import anomalies
from siloscope.operators.cleaning import READING_ID, silo_series
from siloscope.operators.features import (
    FEATURES,
    feature_series,
    fit_scaler,
    only_features,
    standardised,
)
from siloscope.series import Series
from siloscope.series.quantiles import overall_quantile, quantile_table
from siloscope.session import broadcast_if_small, cached, checkpoint, run_concurrently
from siloscope.settings import CONTAMINATION, MEASURES, SENSORS
from siloscope.sources.storage import Workspace

log = logging.getLogger(__name__)

# Each scaler is about 300 bytes.
MAX_BROADCAST_SCALERS = 250_000

_SCORED_COLUMNS = (*READING_ID, *FEATURES, "motion", "raw_score", "cutoff")


def detect_anomalies(
    readings: DataFrame, workspace: Workspace, contamination: float = CONTAMINATION
) -> DataFrame:
    """Fit a forest per silo and return every complete reading with features, score and category.

    Writes the result as ``annotated``, along with the models (``scalers``, ``forests``,
    ``cutoffs``), the ``anomaly_log``, and the ``anomaly_rate`` and ``category_counts`` reports.
    """
    anomalies.validate_contamination(contamination)
    unsplit, *split = map(
        only_features, silo_series(readings, required=SENSORS).apart()
    )
    detected = detect_in_unsplit_silos(unsplit, contamination).select(
        *_SCORED_COLUMNS, "model"
    )
    scored = detected.drop("model")
    models = detected.select("silo_id", F.inline("model"), "cutoff")
    for features in split:
        split_scored, split_models = _detect_in_split_silos(features, contamination)
        scored = scored.unionByName(split_scored)
        models = models.unionByName(split_models)
    # Reading a disk cache loads every column, so extract the models once and cache them separately.
    with cached(detected), cached(models):
        annotated = workspace.save("annotated", _annotate(scored, F.col("cutoff")))
        workspace.save("forests", models.drop("cutoff"))
        workspace.save_all(
            scalers=models.drop("forest", "cutoff"),
            cutoffs=models.select("silo_id", "cutoff"),
        )
    anomaly_rows = save_log(annotated.where(F.col("anomaly") == 1), workspace)
    reports = workspace.child("reports").save_all(
        anomaly_rate=annotated.groupBy("silo_id").agg(*anomalies.rate_aggregates()),
        category_counts=anomalies.category_counts(anomaly_rows),
    )
    if log.isEnabledFor(logging.INFO):
        totals = (
            reports["anomaly_rate"]
            .agg(F.sum("n_anomalies"), F.sum("n_readings"))
            .first()
        )
        log.info("%s of %s readings are anomalies.", *totals)
    return annotated


def _detect_in_split_silos(
    features: Series, contamination: float
) -> tuple[DataFrame, DataFrame]:
    """Run the steps of ``detect_in_unsplit_silos`` in order, distributing each across segments.

    Returns the scored readings and the per-silo models.
    """
    with cached(features.rows):
        forests = checkpoint(
            fit_forests(features, fit_scaler(features.rows, ["silo_id"]))
        )
        scored = features.with_rows(checkpoint(score_per_silo(features, forests).rows))
    cutoffs = checkpoint(quantile_table(scored, "raw_score", contamination, "cutoff"))
    joined = scored.rows.join(
        broadcast_if_small(scored.per_segment(cutoffs)), scored.parts
    )
    return joined.select(*_SCORED_COLUMNS), forests.join(cutoffs, "silo_id")


def compare_with_alarms(
    readings: DataFrame, workspace: Workspace, contamination: float = CONTAMINATION
) -> DataFrame:
    """Report each silo's anomalies that trigger no fixed-threshold alarm, and their lead time.

    Runs :func:`detect_anomalies`, then writes ``scored_readings`` (with alarm status),
    ``subthreshold_log`` (anomalies with a safe status) and ``alarm_comparison``.
    """
    annotated = detect_anomalies(readings, workspace, contamination)
    anomaly_log = workspace.table("anomaly_log")
    anomaly_rows = _with_status(
        anomaly_log.read() if anomaly_log.exists() else annotated.limit(0)
    )
    scored, _ = run_concurrently(
        workspace.spark,
        partial(
            workspace.save, "scored_readings", _with_status(annotated).drop("category")
        ),
        partial(
            save_log,
            anomaly_rows.where(anomalies.is_subthreshold()),
            workspace,
            "subthreshold_log",
        ),
    )
    return workspace.save("alarm_comparison", anomalies.alarm_comparison(scored))


def _with_status(annotated: DataFrame) -> DataFrame:
    return annotated.withColumn("status", rules.status()).select(
        *READING_ID,
        *MEASURES,
        "raw_score",
        "anomaly_score",
        "anomaly",
        "status",
        "category",
    )


def _annotate(scored: DataFrame, cutoff: Column) -> DataFrame:
    prediction_cols = anomalies.verdict(cutoff)
    category = anomalies.category().alias("category")
    return scored.withColumns(prediction_cols).select(
        *READING_ID, *FEATURES, "motion", "raw_score", *prediction_cols, category
    )


def save_log(
    found: DataFrame, workspace: Workspace, name: str = "anomaly_log"
) -> DataFrame:
    """Write the log if it is non-empty, or to overwrite a stale log from an earlier run."""
    table = workspace.table(name)
    with cached(found):
        if found.count() or table.exists():
            return table.replace(found)
    return found.limit(0)


def scale_features(readings: DataFrame, workspace: Workspace) -> DataFrame:
    """Write ``features`` and the per-silo ``scalers``, and return the standardised features."""
    series = feature_series(readings)
    features = workspace.save("features", series.rows)
    scalers = workspace.save("scalers", fit_scaler(features, ["silo_id"]))
    if scalers.count() <= MAX_BROADCAST_SCALERS:
        joined = features.join(F.broadcast(scalers), "silo_id")
    else:
        joined = features.join(series.per_segment(scalers), series.parts)
    return joined.withColumns(standardised()).select(*READING_ID, *FEATURES)


def train_fleet_detector(
    features: DataFrame,
    workspace: Workspace,
    is_training: Column | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Fit a scaler, forest and cutoff on the training rows and save them as ``detector``.

    Returns all rows scored by the reloaded model, without the feature columns.
    """
    anomalies.validate_contamination(contamination)
    is_training = F.lit(True) if is_training is None else is_training
    with cached(features):
        train_features = features.where(is_training)
        scaler = workspace.save("scaler", fit_scaler(train_features))
        forest = workspace.save("forest", fit_fleet_forest(train_features, scaler))
        scored = FleetDetector.load(workspace, "forest").score(features)
        scores = workspace.save("raw_scores", scored.drop(*FEATURES))
    cutoff = overall_quantile(scores.where(is_training), "raw_score", contamination)
    workspace.save(
        "detector", forest.withColumn("cutoff", F.lit(cutoff).cast("double"))
    )
    return scores.withColumns(anomalies.verdict(FleetDetector.load(workspace).cutoff))


def export_fleet_forest(features: DataFrame, workspace: Workspace) -> DataFrame:
    """Fit a fleet-wide forest, write its ``scaler`` and ``nodes``, and return the nodes."""
    with cached(features):
        scaler = workspace.save("scaler", fit_scaler(features))
        forest = fit_fleet_forest(features, scaler).select("forest")
        return workspace.save("nodes", node_table(forest))


def score_with_saved_detector(readings: DataFrame, workspace: Workspace) -> DataFrame:
    """Score readings with the fleet detector saved in ``workspace``, and write ``scores``."""
    detector = FleetDetector.load(workspace)
    scored = detector.score(feature_series(readings).rows)
    return workspace.save("scores", _annotate(scored, detector.cutoff))
