"""Base class for streaming jobs: source setup, checkpointing and replay of stored tables."""

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siloscope.sources.storage import Workspace, require_path
from siloscope.sources.tables import SCHEMAS

REPLAY_BATCHES = 2

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that reads one input table and writes to tables in a workspace.

    After a restart, Spark replays the unfinished batch with the same id. Writes are idempotent
    on that id, so no rows are lost or duplicated.

    ``source`` names the input table, and ``arrival`` names the column that defines arrival order.
    """

    source: str
    arrival: str
    output_mode = "append"

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.spark = workspace.spark

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run incrementally with Spark-managed state."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def read_landing(self, landing_dir: str, max_bytes: int | None = None) -> DataFrame:
        """Read the Parquet files in ``landing_dir`` as a stream with the declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        if max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(
            require_path(self.spark, landing_dir, "The landing folder")
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or process available data and stop.

        State is kept in RocksDB rather than on the heap, unless the session sets another provider.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.workspace.path("checkpoint"))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.write)
        )
        # A query copies the session config on start, so the defaults can be unset afterwards.
        unset_keys = [
            key
            for key in _STATE_STORE_DEFAULTS
            if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def replay(self, df: DataFrame, n_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Backfill from a stored table and return the result.

        The rows are split into ``n_batches`` by arrival order. The job resumes from its checkpoint
        for each batch, and can then continue with live files in the same ``landing`` directory.
        """
        landing_dir = self.workspace.path("landing")
        quantiles = [index / n_batches for index in range(1, n_batches + 1)]
        arrival = F.col(self.arrival)
        is_timestamp = dict(df.dtypes)[self.arrival] == "timestamp"
        numeric_arrival = F.unix_micros(arrival) if is_timestamp else arrival
        bounds = (
            df.agg(F.percentile_approx(numeric_arrival, quantiles, 100)).first()[0]
            or []
        )[:-1]
        # Compare the column in its stored type so that predicate pushdown can skip other batches.
        predicates = [
            arrival <= (F.timestamp_micros(F.lit(b)) if is_timestamp else b)
            for b in bounds
        ]
        for up_to_previous, up_to_current in pairwise(
            [F.lit(False), *predicates, F.lit(True)]
        ):
            df.where(up_to_current & ~up_to_previous).write.parquet(
                landing_dir, mode="append"
            )
            self.start(self.read_landing(landing_dir)).awaitTermination()
        return self.result()
