"""Streaming aggregations over readings that may arrive late and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.functions.clock import DAY, period_index
from siloscope.operators.alerts import current_state
from siloscope.operators.cleaning import READING_ID, normalise
from siloscope.operators.resampling import climate_means
from siloscope.operators.upserts import KeyedTable
from siloscope.settings import BIN_MINUTES, CLIMATE
from siloscope.sources.storage import Workspace
from siloscope.streaming.job import StreamJob

_BIN_SCHEMA = "silo_id bigint, bucket_ts timestamp, n_readings bigint, temperature double, humidity double"


class _UpsertedAggregate(StreamJob):
    """A streaming aggregation whose changed rows are upserted into a table."""

    source = "readings"
    arrival = "received_at"
    output_mode = "update"

    def __init__(self, workspace: Workspace, table: KeyedTable):
        super().__init__(workspace)
        self.table = table

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestState(_UpsertedAggregate):
    """Maintains one dashboard row per silo in ``state``; late data never overwrites newer data."""

    def __init__(self, workspace: Workspace):
        super().__init__(workspace, KeyedTable(workspace, "state", ["silo_id"]))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return current_state(stream_df)


class Resample(_UpsertedAggregate):
    """Maintains 20-minute means in ``bins``, which is partitioned by day.

    Readings can arrive days late, so there is no watermark by default. A ``watermark_delay`` such
    as '3 days' bounds the state, at the cost of dropping readings older than the watermark.
    """

    def __init__(self, workspace: Workspace, watermark_delay: str | None = None):
        keys = ["silo_id", "bucket_ts"]
        day_partition = period_index("bucket_ts", DAY)
        super().__init__(
            workspace, KeyedTable(workspace, "bins", keys, _BIN_SCHEMA, day_partition)
        )
        self.lateness = watermark_delay

    def transform(self, stream_df: DataFrame) -> DataFrame:
        if self.lateness:
            stream_df = stream_df.withWatermark("ts", self.lateness)
        return (
            normalise(stream_df, CLIMATE)
            .dropDuplicates(list(READING_ID))
            .groupBy("silo_id", F.window("ts", f"{BIN_MINUTES} minutes"))
            .agg(*climate_means())
            .select(
                "silo_id",
                F.col("window.start").alias("bucket_ts"),
                "n_readings",
                *CLIMATE,
            )
        )
