"""Skew-tolerant window functions that split long, ordered series into segments."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siloscope.functions.values import to_column
from siloscope.series.scans import ROWS_BEFORE, Scan, running_count, total
from siloscope.series.segments import SEGMENT, UNSPLIT, Segments, plan_segments
from siloscope.session import checkpoint


@dataclass(frozen=True)
class Series:
    """Rows grouped into one series per ``keys`` and sorted by the non-null ``order`` columns.

    If every series fits in one task, ``segments`` is None and each method is a plain window
    function over a single shuffle. Otherwise windows run per segment, and state is carried across
    segment boundaries in a summary table with one row per segment. That table costs an extra pass
    over the checkpointed rows of the split series, and is itself checkpointed so that the query
    plan does not double in size with each step.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    segments: Segments | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = True,
        required: Sequence[str] = (),
    ) -> "Series":
        """Build a Series from ``df``, dropping rows that are missing any ``required`` value.

        If ``distinct`` is set, rows are deduplicated on the key and order columns.
        """
        segments = plan_segments(df, keys, order)
        if required:
            df = df.dropna(subset=list(required))
        if distinct and segments and segments.has_heavy_copies:
            df = df.dropDuplicates([*keys, *order])
            distinct = False
        if segments:
            df = segments.assign(df, order)
        series = cls(df, tuple(keys), tuple(order), segments)
        return series._without_copies() if distinct else series

    def _without_copies(self) -> "Series":
        """Deduplicate adjacent rows, reusing the window's sort to avoid an extra shuffle."""
        window = (
            f"(PARTITION BY {', '.join(self.parts)} ORDER BY {', '.join(self.order)})"
        )
        is_duplicate = " AND ".join(
            f"lag({name}) OVER {window} <=> {name}" for name in self.order
        )
        return (
            self.with_columns(_is_copy=F.expr(is_duplicate))
            .where("NOT _is_copy")
            .drop("_is_copy")
        )

    @property
    def parts(self) -> list[str]:
        """The window partition columns, which identify a group of bounded size."""
        return [*self.keys, SEGMENT] if self.segments else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one segment; it does not cross segment boundaries."""
        return Window.partitionBy(*self.parts).orderBy(*self.order)

    @property
    def sort_key(self) -> Column:
        return F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])

    @property
    def split_rows(self) -> DataFrame:
        """The rows of the series that are split into segments."""
        return self.rows.where(F.col(SEGMENT) != UNSPLIT)

    @property
    def unsplit_rows(self) -> DataFrame:
        return (
            self.rows.where(F.col(SEGMENT) == UNSPLIT) if self.segments else self.rows
        )

    def apart(self) -> list["Series"]:
        """Return the unsplit series, which need no cross-segment work, then any split ones."""
        if not self.segments:
            return [self]
        unsplit = Series(self.unsplit_rows, tuple(self.parts), self.order)
        return [unsplit, self.with_rows(self.split_rows)]

    def each_apart(self, transform: Callable[["Series"], "Series"]) -> "Series":
        """Apply ``transform`` to each subset from :meth:`apart` and union the results.

        Use this as a final step, because the union loses the partitioning.
        """
        results = [transform(subset).rows for subset in self.apart()]
        return self.with_rows(reduce(lambda acc, df: acc.unionByName(df), results))

    def with_rows(self, df: DataFrame) -> "Series":
        """Return a copy backed by ``df``, which must retain the ``parts`` and ``order`` columns."""
        return replace(self, rows=df)

    def with_columns(self, **columns: Column) -> "Series":
        return self.with_rows(self.rows.withColumns(columns))

    def where(self, condition: Column | str) -> "Series":
        return self.with_rows(self.rows.where(condition))

    def drop(self, *names: str) -> "Series":
        return self.with_rows(self.rows.drop(*names))

    def keep(self, *columns: Column | str) -> "Series":
        """Select the partition and order columns plus ``columns``, e.g. before a Python UDF."""
        return self.with_rows(self.rows.select(*self.parts, *self.order, *columns))

    def by(self, key: str) -> "Series":
        """Subdivide each series by an additional key."""
        return replace(self, keys=(*self.keys, key))

    def select(self, *columns: Column | str) -> DataFrame:
        return self.rows.select(*columns)

    def scan(self, **scans: Scan) -> "Series":
        """Add or replace columns computed over preceding or following rows of the whole series."""
        value_cols = {name: f"_value_{name}" for name in scans}
        staged = self.with_columns(
            **{value_cols[name]: scan.value for name, scan in scans.items()}
        )
        window = self.window
        df = staged.rows.withColumns(
            {
                name: scan.within(value_cols[name], window)
                for name, scan in scans.items()
            }
        ).drop(*value_cols.values())
        if self.segments:
            carry_df = staged._inherited(
                {value_cols[name]: scan for name, scan in scans.items()}
            )
            combined = {
                name: F.expr(scan.combine.format(own=name, inherited=value_cols[name]))
                for name, scan in scans.items()
            }
            df = df.join(carry_df, self.parts, "left").withColumns(combined)
        return self.with_rows(df.drop(*value_cols.values()))

    def _inherited(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute each segment's carry-over from the other segments for every scanned column."""
        summaries = [
            F.expr(scan.summary.format(name)).alias(name)
            for name, scan in scans.items()
        ]
        series_window = Window.partitionBy(*self.keys).orderBy(SEGMENT)
        return checkpoint(
            self.split_rows.withColumn("_place", F.row_number().over(self.window))
            .groupBy(*self.parts)
            .agg(F.count("*").alias("_rows"), *summaries)
            .withColumn(
                ROWS_BEFORE, F.sum("_rows").over(series_window) - F.col("_rows")
            )
            .withColumns(
                {name: scan.across(name, series_window) for name, scan in scans.items()}
            )
            .select(*self.parts, *scans)
        )

    def numbered(self, **scans: Scan) -> "Series":
        """Add the 1-based row ``position``, the series ``length``, and any ``scans``."""
        return self.scan(
            position=running_count(), length=total("sum", F.lit(1)), **scans
        )

    def with_totals(self, **aggregates: Column) -> "Series":
        """Add aggregates of the whole series to each of its rows."""
        window = Window.partitionBy(*self.parts)
        series = self.with_columns(
            **{name: agg.over(window) for name, agg in aggregates.items()}
        )
        if not self.segments:
            return series
        total_cols = {name: f"_overall_{name}" for name in aggregates}
        totals_df = self.split_rows.groupBy(*self.keys).agg(
            *[agg.alias(total_cols[name]) for name, agg in aggregates.items()]
        )
        return (
            series.attach(checkpoint(totals_df))
            .with_columns(
                **{name: F.coalesce(total_cols[name], name) for name in aggregates}
            )
            .drop(*total_cols.values())
        )

    def per_segment(self, per_series_df: DataFrame) -> DataFrame:
        """Replicate a per-series table for each segment to avoid hot keys when joining it."""
        return self.segments.repeat(per_series_df) if self.segments else per_series_df

    def attach(self, per_series_df: DataFrame) -> "Series":
        """Left-join a table with one row per series, reusing the existing partitioning."""
        return self.with_rows(
            self.rows.join(self.per_segment(per_series_df), self.parts, "left")
        )

    def with_overlap(self, n_rows: int, **scans: Scan) -> "Series":
        """Apply :meth:`numbered` and copy the preceding ``n_rows`` rows into each segment.

        Frames over :attr:`window` that look back at most ``n_rows`` are then exact. The overlap
        rows are flagged as ``borrowed``, and the caller must drop them afterwards.
        """
        if not self.segments:
            return self.numbered(**scans).with_columns(borrowed=F.lit(False))

        def find_overlap_targets(size_col: str, series_window: WindowSpec) -> Column:
            """List the later segments that need rows from this one.

            There may be many, since filtering can shrink segments to a single row.
            """
            lookback = F.expr(
                f"struct({SEGMENT}, {ROWS_BEFORE} - {n_rows} AS needs_after)"
            )
            following = F.collect_list(lookback).over(
                series_window.rowsBetween(1, n_rows)
            )
            segment_end = F.col(ROWS_BEFORE) + F.col(size_col)
            return F.filter(
                following, lambda segment: segment["needs_after"] < segment_end
            )

        overlap_scan = Scan(
            F.lit(1), lambda *_: F.lit(None), "count({})", find_overlap_targets
        )
        overlap_sql = (
            f"filter(_borrowers, other -> other.needs_after < position).{SEGMENT}"
        )
        target_segments = F.expr(
            f"explode(concat(array({SEGMENT}), nvl({overlap_sql}, array())))"
        )
        return (
            self.numbered(_borrowers=overlap_scan, **scans)
            .with_columns(_home=target_segments)
            .with_columns(
                borrowed=F.col("_home") != F.col(SEGMENT), **{SEGMENT: F.col("_home")}
            )
            .drop("_borrowers", "_home")
        )

    def with_runs(
        self, label: Column | str, of: Sequence = (True,), **scans: Scan
    ) -> "Series":
        """Add a ``run`` ID for each maximal run of consecutive rows sharing a label in ``of``.

        Uses gaps-and-islands: rows in a run have the same running count of rows with other labels.
        Rows outside any run get null. Any ``scans`` are computed in the same pass.
        """
        label = to_column(label)
        counters = {f"_others_{index}": value for index, value in enumerate(of)}
        counts = {
            name: running_count(~label.eqNullSafe(value))
            for name, value in counters.items()
        }
        run_ids = [
            F.when(label == value, F.expr(f"{name} * {len(of)} + {index}"))
            for index, (name, value) in enumerate(counters.items())
        ]
        return (
            self.scan(**counts, **scans)
            .with_columns(run=F.coalesce(*run_ids))
            .drop(*counters)
        )

    def per_run(self, *aggregates: Column) -> DataFrame:
        """Return the keys and ``aggregates`` of each run identified by :meth:`with_runs`."""
        runs = self.rows.dropna(subset="run").groupBy(*self.keys, "run")
        return runs.agg(*aggregates).drop("run")
