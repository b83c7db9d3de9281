"""Skew-resistant joins, prefix sums and sampling for tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.llm.corpus import temp_column_name
from siloscope.session import broadcast_if_small, checkpoint

HOT_KEYS = 10_000


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, whose ``count_col`` holds the row count per ``key``.

    The ``HOT_KEYS`` most frequent keys use a broadcast join, so no shuffled key holds more than
    1 / ``HOT_KEYS`` of the rows. Both inputs are read more than once and should be materialised.
    """
    if lookup_df.count() <= HOT_KEYS:
        return df.join(F.broadcast(lookup_df), key)
    hot_keys = F.broadcast(
        checkpoint(lookup_df.orderBy(F.desc(count_col), key).limit(HOT_KEYS))
    )
    return df.join(hot_keys, key).unionByName(
        df.join(hot_keys, key, "anti").join(lookup_df, key)
    )


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``. ``order_by`` must define a total ordering.

    Each range partition is summed independently, then offset by the totals of earlier partitions.
    """
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(partition_col).agg(F.sum(value).alias("total"))
    offset = F.sum("total").over(Window.orderBy(partition_col)) - F.col("total")
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(output_col, F.sum(value).over(window) - value)
        .join(
            F.broadcast(totals.select(partition_col, offset.alias(offset_col))),
            partition_col,
        )
        .withColumn(output_col, F.col(output_col) + F.col(offset_col))
        .drop(partition_col, offset_col)
    )


def number_hot_key_rows(
    df: DataFrame,
    key: str,
    hot_keys: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a global zero-based row number, sorted by ``order_by``, to rows with a hot ``key``.

    ``hot_keys`` must have a single column. Rows with other keys get null. Tied rows must be
    interchangeable: they get distinct numbers without being shuffled to a single task, so even a
    heavily duplicated row can then be spread across partitions.
    """
    hot_keys = broadcast_if_small(hot_keys.toDF(key))
    tiebreaker = temp_column_name()
    hot_rows = df.join(hot_keys, key, "semi").withColumn(
        tiebreaker, F.monotonically_increasing_id()
    )
    numbered = with_prefix_sum(
        checkpoint(hot_rows), [*order_by, tiebreaker], F.lit(1), output_col
    ).drop(tiebreaker)
    return df.join(hot_keys, key, "anti").unionByName(
        numbered, allowMissingColumns=True
    )


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes, independent of partitioning."""
    key_hash = F.xxhash64(key, F.lit("sample"))
    # Pre-filter so that each task does not send its own top ``size`` rows.
    fraction = min(1.0, (2 * size + 100) / max(df.count(), 1))
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(size)
    )
