"""Corpus table readers and shared helpers for adding columns to and filtering documents."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siloscope.llm.arrays import iter_with_memory_release
from siloscope.session import broadcast_if_small, ensure_min_parallelism
from siloscope.sources.storage import require_path
from siloscope.sources.tables import table_path

MetricsFn = Callable[[Iterator[pa.Array]], Iterator[dict]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without transforming it."""
    return spark.read.parquet(
        require_path(spark, table_path(data_dir, name), f"The table '{name}'")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``source`` and any extra columns, with at least one task per core."""
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: ``doc_id`` and ``quality`` (1 for good, 0 for bad)."""
    return read_table(spark, data_dir, "labels")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return read_table(spark, data_dir, "embeddings")


def text_or_empty() -> Column:
    """Normalise ``text`` for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_text_metrics(
    docs: DataFrame, metrics_fn: MetricsFn, schema_ddl: str
) -> DataFrame:
    """Add the columns defined by ``schema_ddl``, replacing existing columns with the same names.

    ``metrics_fn`` maps a task's text batches to batches of those columns. It must preserve row
    order but may change batch sizes. Only the text is sent to Python; the rest stays in the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for metrics in metrics_fn(iter_with_memory_release(batches)):
            yield pa.record_batch(
                {name: metrics[name] for name in schema.names}
            ).to_struct_array()

    # The optimiser would re-evaluate a deterministic UDF for each filter on its result.
    metrics_udf = F.arrow_udf(compute_metrics, schema).asNondeterministic()
    metrics_col = temp_column_name()
    return (
        docs.withColumn(metrics_col, metrics_udf(text_or_empty()))
        .withColumns({name: F.col(metrics_col)[name] for name in schema.names})
        .drop(metrics_col)
    )


def row_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, as ids may be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("id"), F.xxhash64(*columns).alias("hash")
    )


def filter_by_keys(
    docs: DataFrame, join_key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Keep ('semi') or drop ('anti') documents whose ``join_key`` is in ``keys_df.row_key``."""
    key_col = temp_column_name()
    keys = broadcast_if_small(keys_df.select(F.col("row_key").alias(key_col)))
    return docs.join(keys, join_key == F.col(key_col), how)
