"""Range-partition long series into segments that each fit in one task.

Fixed time buckets do not bound partition size: a silo can report at any rate, or emit many rows
with the same timestamp. Segment boundaries are therefore sampled quantiles of the full sort key.
Sampling only affects partitioning; every row is processed and results do not depend on the sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siloscope.session import checkpoint, get_shuffle_partitions

SEGMENT = "segment"
UNSPLIT = 0

SEGMENT_ROWS_SETTING = "spark.siloscope.segmentRows"
DEFAULT_SEGMENT_ROWS = 100_000

# Splitting costs extra passes, so it applies only when the longest series exceeds the average
# shuffle partition size. That threshold is clamped to this (min, max) number of segments.
FAIR_SHARE_SEGMENTS = (4, 10)

# More samples per segment give more even segments. Each series' samples are sorted in one task, so
# the sampling rate drops if a series would exceed MAX_SAMPLES; the mean segment size is unchanged.
SAMPLES_PER_SEGMENT = (4, 64)
MAX_SAMPLES = 30_000_000

MAX_BROADCAST_CUTS = 1_000_000

_SEARCH_WIDTH = 16
_STRIDES = tuple(_SEARCH_WIDTH**level for level in range(7))
_FIRST_NODE = f"{SEGMENT} = {UNSPLIT} AND stride = 1"
_LAST_OF_NODE = f"{SEGMENT} + stride * size(_cuts)"


@dataclass(frozen=True)
class Segments:
    """Segment boundaries for the long series of a table. Segments are numbered from 1.

    ``tree`` is a search tree per series with one level per base-16 digit of the segment number. A
    node's ``_cuts`` are the lower bounds of segments ``segment + stride``, ``segment + 2 * stride``
    and so on. ``has_heavy_copies`` is true if some row has thousands of duplicates.
    """

    tree: DataFrame
    keys: tuple[str, ...]
    n_series: int
    n_cuts: int
    most_per_series: int
    has_heavy_copies: bool

    def assign(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add the ``segment`` column, which is 0 for unsplit series.

        Rows of split series are checkpointed, while the rest get a literal 0. Filtering for split
        rows therefore prunes the source from the query plan, even after further transformations.
        """
        keys = list(self.keys)
        roots_df = self.tree.where(_FIRST_NODE).select(*keys)
        split_keys_df = self._broadcast_if_few(roots_df, self.n_series)
        split_df = checkpoint(self._search(df.join(split_keys_df, keys, "semi"), order))
        unsplit_df = df.join(split_keys_df, keys, "anti").withColumn(
            SEGMENT, F.lit(UNSPLIT)
        )
        return unsplit_df.unionByName(split_df)

    @staticmethod
    def _broadcast_if_few(df: DataFrame, n_entries: float) -> DataFrame:
        return F.broadcast(df) if n_entries <= MAX_BROADCAST_CUTS else df

    def _search(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Look up each row's segment with one join per tree level.

        Levels too large to broadcast use a shuffle join. That join has no hot keys, because the
        higher levels have already subdivided the long series.
        """
        child_index = f"if(_cuts IS NULL, 0, {_binary_search(0, _SEARCH_WIDTH - 1)})"
        df = df.withColumns({SEGMENT: F.lit(UNSPLIT), "_sort_key": F.struct(*order)})
        for stride in reversed([s for s in _STRIDES if s <= self.most_per_series]):
            level_df = self.tree.where(f"stride = {stride}").select(
                *self.keys, SEGMENT, "_cuts"
            )
            level_df = self._broadcast_if_few(level_df, self.n_cuts / stride)
            df = (
                df.join(level_df, [*self.keys, SEGMENT], "left")
                .withColumn(SEGMENT, F.expr(f"{SEGMENT} + {stride} * {child_index}"))
                .drop("_cuts")
            )
        return df.drop("_sort_key")

    def repeat(self, per_series_df: DataFrame) -> DataFrame:
        """Replicate each row of a per-series table for every segment of its series."""
        ids_sql = f"explode(sequence({SEGMENT} + stride, {_LAST_OF_NODE}, stride)) AS {SEGMENT}"
        segments_df = self.tree.selectExpr(*self.keys, ids_sql)
        return per_series_df.join(segments_df, list(self.keys), "left").fillna(
            {SEGMENT: UNSPLIT}
        )


def _binary_search(low: int, high: int) -> str:
    """Build SQL counting the sorted ``_cuts`` at or below ``_sort_key``, clamped to [low, high]."""
    if low == high:
        return str(low)
    middle = (low + high) // 2
    upper_sql = _binary_search(middle + 1, high)
    lower_sql = _binary_search(low, middle)
    return f"if(get(_cuts, {middle}) <= _sort_key, {upper_sql}, {lower_sql})"


def plan_segments(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Segments | None:
    """Choose segment boundaries, or return None if no series would cause a straggler task.

    The skew check costs one scan of the key columns.
    """
    spark = df.sparkSession
    segment_rows = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    min_samples, segment_samples = (
        min(count, segment_rows) for count in SAMPLES_PER_SEGMENT
    )
    fraction = segment_samples / segment_rows
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    max_count, total_count = counts_df.selectExpr("max(count)", "sum(count)").first()
    if max_count is None:
        return None
    lower_bound, upper_bound = (
        n_segments * segment_samples for n_segments in FAIR_SHARE_SEGMENTS
    )
    if max_count <= min(
        max(total_count / get_shuffle_partitions(spark), lower_bound), upper_bound
    ):
        return None

    segment_samples = min(
        max(segment_samples * MAX_SAMPLES // max_count, min_samples), segment_samples
    )
    sample_df = df.select(*keys, *order).sample(segment_samples / segment_rows, seed=0)
    tree = checkpoint(
        _search_tree(_cuts(sample_df, keys, order, segment_samples), keys)
    )
    *stats, max_dups = tree.selectExpr(
        f"count_if({_FIRST_NODE})",
        "sum(size(_cuts))",
        f"max({_LAST_OF_NODE})",
        "max(copies)",
    ).first()
    return (
        Segments(tree, tuple(keys), *stats, has_heavy_copies=max_dups > 2)
        if max_dups
        else None
    )


def _cuts(
    sample_df: DataFrame, keys: Sequence[str], order: Sequence[str], step: int
) -> DataFrame:
    """Select every ``step``-th distinct sampled sort key of each long series as a boundary.

    The first boundary is all nulls, so it sorts before every row.
    """
    series_window = Window.partitionBy(*keys)
    cut_fields = ", ".join(f"if(_rank > 0, {name}, NULL) AS {name}" for name in order)
    return (
        sample_df.groupBy(*keys, *order)
        .count()
        .withColumns(
            {
                "_rank": F.row_number().over(series_window.orderBy(*order)) - 1,
                "_sampled": F.sum("count").over(series_window),
                "copies": F.max("count").over(series_window),
            }
        )
        .where(f"_sampled > {step} AND _rank % {step} = 0")
        .selectExpr(
            *keys,
            f"int(_rank div {step}) + 1 AS number",
            f"struct({cut_fields}) AS cut",
            "copies",
        )
    )


def _search_tree(cuts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group segment boundaries into search tree nodes.

    A boundary's level is the position of the lowest nonzero base-16 digit of its segment number.
    """
    stride = f"array_max(filter(array{_STRIDES}, stride -> number % stride = 0))"
    parent = F.expr(f"number - number % (stride * {_SEARCH_WIDTH})")
    return (
        cuts_df.withColumn("stride", F.expr(stride))
        .groupBy(*keys, "stride", parent.alias(SEGMENT))
        .agg(
            F.sort_array(F.collect_list("cut")).alias("_cuts"),
            F.max("copies").alias("copies"),
        )
    )
