"""Window computations (scans) over all preceding or following rows of a series.

Each scan is associative: applying it to per-segment summaries yields the value carried into each
segment from the others. Scans are evaluated by :meth:`Series.scan`.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from siloscope.functions.values import to_column

# Row offset stored with each segment summary: the number of rows in the series before the segment.
ROWS_BEFORE = "_rows_before"

Frame = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class Scan:
    """Specification of a segmented scan over ``value``. String fields are SQL templates.

    ``within`` runs over the rows of one segment. ``summary`` aggregates those rows, ordered by
    ``_place``. ``across`` runs over the segment summaries of a series. ``combine`` merges a row's
    ``own`` result with the ``inherited`` one, which is null if the series is not split.
    """

    value: Column
    within: Frame
    summary: str
    across: Frame
    combine: str = "coalesce({own}, {inherited})"


def _cumulative_frame(frame_end: int, agg_template: str) -> Frame:
    return lambda value, window: F.expr(agg_template.format(value)).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _next_non_null(value: str, window: WindowSpec) -> Column:
    # lead() is linear in the row count, whereas first() over the following rows is quadratic.
    return F.expr(f"lead({value}) IGNORE NULLS").over(window)


def _last_non_null_scan(value: Column | str, frame_end: int) -> Scan:
    agg_template = "last({}) IGNORE NULLS"
    summary = "max_by({0}, nvl2({0}, _place, NULL))"
    return Scan(
        to_column(value),
        _cumulative_frame(frame_end, agg_template),
        summary,
        _cumulative_frame(-1, agg_template),
    )


def latest(value: Column | str) -> Scan:
    """Build a scan for the last non-null value up to and including the current row."""
    return _last_non_null_scan(value, Window.currentRow)


def previous(value: Column | str) -> Scan:
    """Build a scan for the last non-null value before the current row."""
    return _last_non_null_scan(value, -1)


def following(value: Column | str) -> Scan:
    """Build a scan for the first non-null value after the current row."""
    return Scan(
        to_column(value),
        _next_non_null,
        "min_by({0}, nvl2({0}, _place, NULL))",
        _next_non_null,
    )


def located(scan: Scan) -> Scan:
    """Adapt a scan of ``struct(at, value)`` to rebase row positions across segments.

    ``at`` is a segment-local row position. Values carried from another segment have it rebased to
    the current segment, so distances are correct without an extra pass to number the whole series.
    """

    def across(column: str, window: WindowSpec) -> Column:
        global_point = f"struct({column}.at + {ROWS_BEFORE} AS at, {column}.value)"
        inherited = scan.across(f"nvl2({column}, {global_point}, NULL)", window)
        return inherited.withField("at", inherited["at"] - F.col(ROWS_BEFORE))

    return replace(scan, across=across)


def _running_scan(agg_template: str, value: Column | str, combine: str) -> Scan:
    return Scan(
        to_column(value),
        _cumulative_frame(0, agg_template),
        agg_template,
        _cumulative_frame(-1, agg_template),
        combine,
    )


def running_max(value: Column | str) -> Scan:
    """Build a scan for the cumulative maximum, including the current row."""
    return _running_scan("max({})", value, "greatest({own}, {inherited})")


def running_sum(value: Column | str) -> Scan:
    """Build a scan for the cumulative sum, including the current row. Values must be non-null."""
    return _running_scan("sum({})", value, "{own} + nvl({inherited}, 0)")


def running_count(condition: Column | str | None = None) -> Scan:
    """Build a scan for the cumulative count of rows matching ``condition``.

    The condition must not evaluate to null. If omitted, the scan yields the 1-based row number.
    """
    return running_sum(
        F.lit(1) if condition is None else to_column(condition).cast("int")
    )


def total(agg_name: str, value: Column | str) -> Scan:
    """Build a scan for the ``sum``, ``min`` or ``max`` over the entire series."""
    agg_template = agg_name + "({})"
    unbounded_frame = _cumulative_frame(Window.unboundedFollowing, agg_template)
    return Scan(
        to_column(value),
        unbounded_frame,
        agg_template,
        unbounded_frame,
        "coalesce({inherited}, {own})",
    )
