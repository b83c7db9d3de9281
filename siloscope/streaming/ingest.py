"""Streaming jobs that ingest uploads and feeds into readings tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.operators.cleaning import READING_ID, deduplicate_entries
from siloscope.session import computed_once, run_concurrently, ensure_min_parallelism
from siloscope.settings import MEASURES
from siloscope.sources import feeds, uploads
from siloscope.sources.snapshots import SNAPSHOT_SCHEMA
from siloscope.sources.storage import Workspace, hash_bucket
from siloscope.streaming.job import StreamJob

_ENTRY_SCHEMA = (
    f"{SNAPSHOT_SCHEMA}, "
    "pull_id bigint, fetched_at timestamp, entry_pos int, first_fetched_at timestamp"
)


class UploadIngest(StreamJob):
    """Appends valid uploads to ``readings`` and invalid ones to ``quarantine``, exactly once.

    A gateway may redeliver a post at any time, so the deduplication state never expires.
    """

    source = "upload_posts"
    arrival = "received_at"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.readings = workspace.table("readings")
        self.quarantine = workspace.table("quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return uploads.parse(stream_df.dropDuplicates(["post_id"]))

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            valid_df = batch_df.where(F.isnull("reason")).drop("reason", "body")
            invalid_df = batch_df.dropna(subset="reason").drop(*MEASURES)
            run_concurrently(
                self.spark,
                partial(self.readings.append, valid_df, batch_id),
                partial(self.quarantine.append, invalid_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self.readings.read()


class FeedUpsert(StreamJob):
    """Upserts feed entries into ``readings``, keeping the latest fetch regardless of arrival order.

    The same deduplication applies within and across batches, so no additional state is needed.
    """

    source = "feed_pulls"
    arrival = "pull_id"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.readings = workspace.table(
            "readings",
            schema=_ENTRY_SCHEMA,
            merge=self._winners,
            partition=hash_bucket("silo_id"),
        )
        self.quarantine = workspace.table("quarantine")

    @staticmethod
    def _winners(entries_df: DataFrame) -> DataFrame:
        return deduplicate_entries(
            entries_df, first_fetched_at=F.min("first_fetched_at")
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(
            feeds.parse(ensure_min_parallelism(batch_df, "pull_id"))
        ) as parsed_df:
            entries_df = feeds.get_valid_entries(parsed_df).selectExpr(
                "*", "fetched_at AS first_fetched_at"
            )
            run_concurrently(
                self.spark,
                partial(self.readings.append, self._winners(entries_df), batch_id),
                partial(self.quarantine.append, feeds.rejects(parsed_df), batch_id),
            )

    def result(self) -> DataFrame:
        return self.readings.read().select(
            *READING_ID, *MEASURES, "pull_id", "first_fetched_at"
        )
