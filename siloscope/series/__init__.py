"""Order-dependent operations that stay exact and parallel under heavy data skew."""

from siloscope.series.scans import (
    following,
    latest,
    located,
    previous,
    running_count,
    running_max,
    running_sum,
    total,
)
from siloscope.series.segmented import Series
from siloscope.series.segments import SEGMENT, SEGMENT_ROWS_SETTING

__all__ = [
    "SEGMENT",
    "SEGMENT_ROWS_SETTING",
    "Series",
    "following",
    "latest",
    "located",
    "previous",
    "running_count",
    "running_max",
    "running_sum",
    "total",
]
