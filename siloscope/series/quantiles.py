"""Exact, linearly interpolated quantiles for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.series.scans import Scan, running_sum, total
from siloscope.series.segmented import Series
from siloscope.series.segments import SEGMENT, UNSPLIT
from siloscope.session import checkpoint

_SKETCH_ACCURACY = 2000


def value_counts(rows: DataFrame, keys: Sequence[str], input_col: str) -> DataFrame:
    """Return the ``count`` of each ``value`` per group, checkpointed to avoid recomputation."""
    return checkpoint(rows.groupBy(*keys, F.col(input_col).alias("value")).count())


def ranked(counts: DataFrame, keys: Sequence[str], **scans: Scan) -> DataFrame:
    """Rank the non-null values from :func:`value_counts` within each group.

    Adds ``n_up_to`` (inclusive cumulative count), ``n_values`` (group total) and any ``scans``.
    """
    series = Series.of(counts, keys, ["value"], distinct=False, required=["value"])
    ranks = series.scan(
        n_up_to=running_sum("count"), n_values=total("sum", "count"), **scans
    )
    return ranks.select(*counts.columns, "n_up_to", "n_values", *scans)


def quantile(level: float) -> Column:
    """Build an aggregate over :func:`ranked` that interpolates at position ``level * (n - 1)``."""
    position = (F.col("n_values") - 1) * level
    lower = F.min(F.when(F.col("n_up_to") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("n_up_to") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def overall_quantile(rows: DataFrame, input_col: str, level: float) -> float | None:
    """Return the exact quantile of a column, or None if it has no non-null values.

    An approximate quantile sketch gives lower and upper bounds. Values outside them are replaced
    with -inf or +inf, so they only need to be counted. If the quantile falls outside the bounds,
    the result is non-finite and the function falls back to ranking all values.
    """
    value = F.col(input_col)
    n_values = rows.agg(F.count(value)).first()[0]
    if not n_values:
        return None
    if n_values <= _SKETCH_ACCURACY:
        # At this size a sketch would retain every value and only add an extra pass.
        return _pooled_quantile(rows, value, level)
    margin = 2 / _SKETCH_ACCURACY + 2 / n_values
    levels = [max(level - margin, 0.0), min(level + margin, 1.0)]
    lower, upper = rows.agg(
        F.percentile_approx(value, levels, _SKETCH_ACCURACY)
    ).first()[0]
    bracketed = (
        F.when(value < lower, -math.inf).when(value > upper, math.inf).otherwise(value)
    )
    result = _pooled_quantile(rows, bracketed, level)
    return result if math.isfinite(result) else _pooled_quantile(rows, value, level)


def _pooled_quantile(rows: DataFrame, value: Column, level: float) -> float:
    counts = value_counts(
        rows.select(F.lit(0).alias("_pool"), value.alias("x")), ["_pool"], "x"
    )
    return ranked(counts, ["_pool"]).agg(quantile(level)).first()[0]


def _split_series_quantiles(
    series: Series, input_col: str, level: float, output_col: str
) -> DataFrame:
    """Compute the quantile of each split series from ranked value counts.

    Avoids Spark's ``percentile``, which collects all of a group's values in a single task.
    """
    ranked_df = ranked(
        value_counts(series.split_rows, series.keys, input_col), series.keys
    )
    return ranked_df.groupBy(*series.keys).agg(quantile(level).alias(output_col))


def quantile_table(
    series: Series, input_col: str, level: float, output_col: str
) -> DataFrame:
    """Return one row per series with the quantile of ``input_col``."""
    unsplit_df = series.unsplit_rows.groupBy(*series.keys).agg(
        F.percentile(input_col, level).alias(output_col)
    )
    return (
        unsplit_df.union(_split_series_quantiles(series, input_col, level, output_col))
        if series.segments
        else unsplit_df
    )


def with_quantile(
    series: Series, input_col: str, level: float, output_col: str
) -> Series:
    """Add the per-series quantile of ``input_col`` to each row as ``output_col``."""
    window = Window.partitionBy(*series.parts)
    if not series.segments:
        return series.with_columns(
            **{output_col: F.percentile(input_col, level).over(window)}
        )
    unsplit_quantile = F.percentile(
        F.when(F.col(SEGMENT) == UNSPLIT, F.col(input_col)), level
    ).over(window)
    return (
        series.with_columns(**{output_col: unsplit_quantile})
        .attach(
            checkpoint(_split_series_quantiles(series, input_col, level, "_of_split"))
        )
        .with_columns(**{output_col: F.coalesce(output_col, "_of_split")})
        .drop("_of_split")
    )
