"""Streaming jobs that compute features and anomaly scores from each silo's in-order readings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.functions.values import is_true
from siloscope.models.detectors import FleetDetector
from siloscope.operators.anomalies import category, verdict
from siloscope.operators.cleaning import READING_ID, READING_ORDER, normalise
from siloscope.operators.features import (
    FEATURES,
    MAX_FRAME,
    complete_series,
    with_features,
)
from siloscope.operators.upserts import KeyedTable
from siloscope.session import cached, run_concurrently
from siloscope.settings import SENSORS
from siloscope.sources.storage import Workspace, hash_bucket
from siloscope.streaming.job import StreamJob

_TAIL_SCHEMA = (
    "silo_id bigint, tail array<struct<ts: timestamp, entry_id: bigint, "
    "temperature: double, humidity: double, gas_value: double>>"
)


class RollingFeatures(StreamJob):
    """Appends each complete reading's features to ``features``.

    Each silo's last 29 readings are stored in ``tails`` and prepended to its next batch. A stream
    is unbounded, so window frames use their full width instead of adapting to the series length.
    Late or redelivered readings that precede the last one seen and are not in the tail go to
    ``late``.
    """

    source = "readings"
    arrival = "ts"
    table_name = "features"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.tails = KeyedTable(
            workspace, "tails", ["silo_id"], _TAIL_SCHEMA, hash_bucket("silo_id")
        )
        self.table = workspace.table(self.table_name)
        self.late = workspace.table("late")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.tails.read_before(batch_id, batch_df)) as tails_df:
            history_df = tails_df.select("silo_id", F.inline("tail"))
            last_seen = F.array_max("tail").dropFields(*SENSORS).alias("last_seen")
            seen_df = tails_df.select(
                "silo_id", last_seen, F.col("tail.entry_id").alias("tail_ids")
            )
            is_fresh = ~is_true(F.struct(*READING_ORDER) <= F.col("last_seen"))
            is_late = ~is_fresh & ~F.array_contains("tail_ids", F.col("entry_id"))
            readings = (
                complete_series(normalise(batch_df, SENSORS).unionByName(history_df))
                .attach(seen_df)
                .keep(*SENSORS, is_fresh.alias("is_fresh"), is_late.alias("is_late"))
            )
            with cached(readings.rows) as readings_df:
                self.late.append(
                    readings_df.where("is_late").select(*READING_ID, *SENSORS), batch_id
                )
                on_time_readings = readings.where("NOT is_late")
                features = on_time_readings.each_apart(
                    partial(with_features, adaptive=False)
                )
                self._commit(features.rows, batch_id)

    def _commit(self, features_df: DataFrame, batch_id: int) -> None:
        # The tails reference no feature columns, so column pruning skips computing them.
        new_tails_df = (
            features_df.where(F.col("length") - F.col("position") < MAX_FRAME - 1)
            .groupBy("silo_id")
            .agg(F.collect_list(F.struct(*READING_ORDER, *SENSORS)).alias("tail"))
        )
        run_concurrently(
            self.spark,
            partial(self.tails.upsert, new_tails_df, batch_id),
            partial(self._append, features_df.where("is_fresh"), batch_id),
        )

    def _append(self, features_df: DataFrame, batch_id: int) -> None:
        self.table.append(features_df.select(*READING_ID, *FEATURES), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class AnomalyScoring(RollingFeatures):
    """Appends to ``live_scores`` and ``live_anomalies`` using the workspace's saved detector."""

    table_name = "live_scores"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.detector = FleetDetector.load(workspace)
        self.verdict = verdict(self.detector.cutoff)
        self.log = workspace.table("live_anomalies")

    def _append(self, features_df: DataFrame, batch_id: int) -> None:
        columns = [*READING_ID, "raw_score", *self.verdict]
        scored_df = self.detector.score(features_df).withColumns(self.verdict)
        with cached(
            scored_df.select(*columns, *SENSORS, category().alias("category"))
        ) as output_df:
            self.table.append(output_df.select(*columns), batch_id)
            self.log.append(output_df.where("anomaly = 1"), batch_id)
