"""Full refresh job: ingestion, forecasting, anomaly detection and fan tuning."""

import logging
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.jobs import anomalies, fans, forecast, ingest
from siloscope.session import computed_once, run_concurrently
from siloscope.sources import snapshots, storage
from siloscope.sources.storage import Workspace

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


def full_refresh(
    pulls: DataFrame, policies: DataFrame, workspace: Workspace
) -> DataFrame:
    """Run each stage in its own subdirectory and return one ``summary`` row per silo.

    A workspace holds a single refresh. Rerunning in the same workspace skips completed stages.
    """

    @cache
    def get_readings() -> DataFrame:
        return snapshots.get_latest_snapshot(workspace.child("ingest")).read()

    stages = {
        "ingest": lambda stage_workspace: ingest.ingest_feeds(pulls, stage_workspace),
        "forecast": lambda stage_workspace: forecast.forecast_climate(
            get_readings(), stage_workspace
        ),
        "anomalies": lambda stage_workspace: anomalies.detect_anomalies(
            get_readings(), stage_workspace
        ),
        "fans": lambda stage_workspace: fans.optimise_fans(
            get_readings(), policies, stage_workspace
        ),
    }

    def run_stage(name: str) -> None:
        stage_workspace = workspace.child(name)
        if storage.exists(workspace.spark, stage_workspace.path(FINISHED_MARKER)):
            log.info("The stage '%s' has finished before.", name)
            return
        stages[name](stage_workspace)
        storage.touch(workspace.spark, stage_workspace.path(FINISHED_MARKER))

    ingest_stage, *analysis_stages = stages
    run_stage(ingest_stage)
    # Each analysis scans its input several times, so materialise it to avoid reparsing the CSV.
    with computed_once(get_readings()):
        run_concurrently(
            workspace.spark, *[partial(run_stage, name) for name in analysis_stages]
        )
        return workspace.save("summary", _build_summary(get_readings(), workspace))


def _build_summary(readings: DataFrame, workspace: Workspace) -> DataFrame:
    reading_stats = readings.groupBy("silo_id").agg(
        F.count("*").alias("n_readings"), F.max("ts").alias("last_ts")
    )
    anomaly_counts = workspace.read("anomalies/reports/anomaly_rate").select(
        "silo_id", F.col("n_readings").alias("n_scored"), "n_anomalies"
    )
    outlook = (
        forecast.steps_with_risk(workspace.read("forecast/forecasters"))
        .groupBy("silo_id")
        .agg(
            F.min("ts").alias("forecast_start"),
            F.bool_or("mold_risk").alias("mold_risk"),
        )
    )
    settings = workspace.read("fans/recommended_settings").select(
        "silo_id", "policy", "saving_pct"
    )
    return (
        reading_stats.join(anomaly_counts, "silo_id", "left")
        .fillna({"n_scored": 0, "n_anomalies": 0})
        .join(outlook, "silo_id", "left")
        .join(settings, "silo_id", "left")
    )
