"""A forward as-of join within each silo."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.series.scans import following
from siloscope.series.segmented import Series


def first_at_or_after(
    probes: DataFrame, at: Column, readings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each probe row to its silo's first reading at or after ``at``.

    Adds ``found``, a struct of the matched reading's ``columns``, or null if there is no match.
    Both inputs are unioned and sorted by time, so the join costs one shuffle regardless of reading
    density. Both sides are keyed by ``silo_id`` and ``entry_id``, and duplicate rows are dropped.
    """
    left_df = probes.select(
        "silo_id",
        at.alias("at"),
        F.lit(False).alias("is_reading"),
        "entry_id",
        F.struct(*probes.drop("silo_id", "entry_id").columns).alias("probe"),
    )
    right_df = readings.select(
        "silo_id",
        F.col("ts").alias("at"),
        F.lit(True).alias("is_reading"),
        "entry_id",
        F.struct(*columns).alias("found"),
    )
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return (
        Series.of(combined_df, ["silo_id"], ["at", "is_reading", "entry_id"])
        .scan(found=following("found"))
        .where(~F.col("is_reading"))
        .select("silo_id", "entry_id", "probe.*", "found")
    )
