"""Helpers for running NumPy code on Spark groups and partitions through Arrow."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return ``schema`` with the columns in ``columns_ddl`` appended."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])


def _make_schema_caster(schema: StructType) -> Callable[[pa.Table | None], pa.Table]:
    """Return a function that casts an Arrow table to ``schema``.

    Spark sends timestamps tagged with the session time zone but only accepts them back as UTC.
    """
    arrow_schema = to_arrow_schema(schema)
    return lambda table: (
        table.select(arrow_schema.names).cast(arrow_schema)
        if table
        else arrow_schema.empty_table()
    )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    schema = schema.toNullable()
    cast_to_schema = _make_schema_caster(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: cast_to_schema(func(group)), schema
    )


def apply_per_cogroup(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Like :func:`apply_per_group`, but for cogroups whose key is present in both DataFrames."""
    schema = schema.toNullable()
    cast_to_schema = _make_schema_caster(schema)
    # toDF assigns new expression IDs, avoiding ambiguous columns if both sides share a lineage.
    left, right = (df.toDF(*df.columns).groupBy(*keys) for df in (left_df, right_df))
    cogrouped = left.cogroup(right)
    return cogrouped.applyInArrow(
        lambda a, b: cast_to_schema(func(a, b) if a and b else None), schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(1)


def ascending(table: pa.Table, *column_names: str) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in column_names])


def chunk_slices(length: int, chunk_size: int) -> list[slice]:
    """Return consecutive slices of at most ``chunk_size`` that cover ``length`` items."""
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_partitions(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partition_func`` computes for each partition.

    The sum runs in Spark, so the driver collects one vector regardless of the partition count.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = partition_func(batches).ravel().astype(np.float64)
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"index": nonzero_indices, "value": values[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(compute_partial_sums, "index bigint, value double")
        .groupBy("index")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return total
