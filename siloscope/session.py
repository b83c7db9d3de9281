"""SparkSession setup and execution helpers shared by all jobs."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from siloscope.errors import JobError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

MAX_BROADCAST_ROWS = 1_000_000
ROWS_PER_TASK = 500_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("siloscope")
    spark = builder.config(map=SESSION_DEFAULTS | (settings or {})).getOrCreate()
    if _is_single_machine(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which uses a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if shared_dir is None:
        if not _is_single_machine(spark):
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="siloscope-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if current_dir is None or urlsplit(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but eager, so concurrent actions do not race to populate the cache."""
    with cached(rows):
        rows.write.save(format="noop", mode="append")
        yield rows


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if there are at most ``MAX_BROADCAST_ROWS`` rows.

    This triggers a count, so ``rows`` should be narrow and cheap to compute.
    """
    return rows.hint("broadcast") if rows.count() <= MAX_BROADCAST_ROWS else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_PARTITIONS_SETTING))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the configured shuffle partition count, regardless of data size.

    AQE coalesces partitions by byte size, which leaves CPU-bound stages with too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_row_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by high-cardinality ``keys``, targeting up to ``ROWS_PER_TASK`` rows per task.

    Byte size is a poor proxy for memory use: a compressed split can hold ten million readings.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, rows.count() // ROWS_PER_TASK + 1), *keys)


def ensure_min_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique ``key`` only if it has fewer partitions than cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows if rows.rdd.getNumPartitions() >= cores else rows.repartition(cores, key)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
