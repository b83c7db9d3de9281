"""Helpers to free disk space between phases of jobs that shuffle the whole corpus repeatedly."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from siloscope.sources.storage import Workspace

_PHASE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def checkpoint_phase(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
    """Save ``df`` and let Spark clean up its shuffle files, which are no longer needed."""
    conf = workspace.spark.conf
    original_settings = {key: conf.get(key) for key in _PHASE_SETTINGS}
    try:
        for key, value in _PHASE_SETTINGS.items():
            conf.set(key, value)
        return workspace.save(name, df)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a uniquely named temporary workspace in the shared directory and delete it on exit."""
    workspace = Workspace.fresh(spark, "scratch")
    try:
        yield workspace
    finally:
        root_path = spark._jvm.org.apache.hadoop.fs.Path(workspace.root)
        root_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            root_path, True
        )
