"""Compare series operations with plain Python loops, both unsplit and at several segment sizes."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from siloscope.series import (
    SEGMENT,
    Series,
    following,
    latest,
    previous,
    running_count,
    running_max,
    total,
)
from siloscope.series.quantiles import overall_quantile, with_quantile
from siloscope.series.throttle import NEVER_FIRED, Timer, throttle

SCHEMA = "key string, clock bigint, id bigint, value bigint"


@pytest.fixture(scope="module")
def ordered():
    """Return sorted rows per key, with tied timestamps, bursts, gaps and long runs of nulls."""
    rng, rows_by_key = random.Random(1), {}
    for key, count in {"long": 1400, "medium": 90, "single": 1}.items():
        clocks = accumulate(rng.choice([0, 0, 1, 1, 2, 3, 40]) for _ in range(count))
        rows_by_key[key] = [
            (
                key,
                clock - 50,
                row_id,
                None if 200 < row_id < 420 else rng.choice([None, *range(9)]),
            )
            for row_id, clock in enumerate(clocks)
        ]
    return rows_by_key


@pytest.fixture(
    params=[100_000, 150, 4], ids=["whole", "few segments", "hundreds of segments"]
)
def series(request, spark, segment_rows, ordered):
    segment_rows(request.param)
    rows = [row for key_rows in ordered.values() for row in key_rows]
    rows += rows[::7]
    random.Random(2).shuffle(rows)
    result = Series.of(spark.createDataFrame(rows, SCHEMA), ["key"], ["clock", "id"])
    assert (result.segments is None) == (request.param == 100_000)
    return result


def collect_by_row(series, *columns):
    rows = series.select("key", "id", *columns).collect()
    values_by_row = {row[:2]: row[2:] for row in rows}
    assert len(values_by_row) == len(rows)
    return values_by_row


def test_scans_span_all_segments(series, ordered):
    scans = {
        "held": latest("value"),
        "before": previous("value"),
        "after": following("value"),
        "place": running_count(),
        "peak": running_max("value"),
        "total": total("sum", "clock"),
    }
    expected = {}
    for key, rows in ordered.items():
        non_null = [
            (row_id, value) for _, _, row_id, value in rows if value is not None
        ]
        clock_sum = sum(row[1] for row in rows)
        for row_id in range(len(rows)):
            prefix_values = [value for index, value in non_null if index <= row_id]
            expected[key, row_id] = (
                next(reversed(prefix_values), None),
                next(
                    (value for index, value in reversed(non_null) if index < row_id),
                    None,
                ),
                next((value for index, value in non_null if index > row_id), None),
                row_id + 1,
                max(prefix_values, default=None),
                clock_sum,
            )
    assert collect_by_row(series.scan(**scans), *scans) == expected


def test_overlap_spans_sparse_segments(series, ordered):
    sparse = series.where(F.col("value") > 5).with_overlap(12)
    history = F.collect_list("id").over(sparse.window.rowsBetween(-12, -1))
    without_overlap = sparse.with_columns(history=history).where(~F.col("borrowed"))
    expected = {}
    for key, rows in ordered.items():
        ids = [row_id for _, _, row_id, value in rows if (value or 0) > 5]
        for index, row_id in enumerate(ids):
            expected[key, row_id] = (
                ids[max(0, index - 12) : index],
                index + 1,
                len(ids),
            )
    assert collect_by_row(without_overlap, "history", "position", "length") == expected


def test_runs_span_segment_boundaries(series, ordered):
    label = F.coalesce(F.col("value") % 2, F.lit(2))
    runs = (
        series.with_runs(label, of=[1, 2]).per_run(F.min("id"), F.count("*")).collect()
    )
    expected = []
    for key, rows in ordered.items():
        for run_label, run in groupby(
            rows, lambda row: 2 if row[3] is None else row[3] % 2
        ):
            ids = [row[2] for row in run]
            expected += [(key, ids[0], len(ids))] if run_label else []
    assert sorted(map(tuple, runs)) == sorted(expected)


def test_totals_and_quantiles_span_all_segments(series, ordered):
    with_mean = series.with_totals(mean=F.avg("clock"))
    stats_df = (
        with_quantile(with_mean, "clock", 0.3, "cut")
        .select("key", "mean", "cut")
        .distinct()
    )
    actual = stats_df.collect()
    assert len(actual) == len(ordered)
    for key, mean, quantile in actual:
        clocks = [row[1] for row in ordered[key]]
        assert (mean, quantile) == pytest.approx(
            (np.mean(clocks), np.quantile(clocks, 0.3))
        )


def test_timers_match_a_sequential_loop(series, ordered):
    timers = {
        "brief": Timer(wait=5),
        "lasting": Timer(wait=700, due=F.col("value") > 3, last_fired=0),
    }
    expected = {}
    for key, rows in ordered.items():
        short_fired_at, long_fired_at = NEVER_FIRED, 0
        for _, clock, row_id, value in rows:
            is_due = (value or 0) > 3
            fires = clock - short_fired_at >= 5, is_due and clock - long_fired_at >= 700
            expected[key, row_id] = (
                *fires,
                short_fired_at,
                long_fired_at if is_due else None,
            )
            short_fired_at = clock if fires[0] else short_fired_at
            long_fired_at = clock if fires[1] else long_fired_at
    throttled = throttle(series, F.col("clock"), **timers)
    assert (
        collect_by_row(throttled, *timers, "brief_before", "lasting_before") == expected
    )


def test_overall_quantile(spark, segment_rows):
    segment_rows(50)
    df = spark.range(1000).select(F.pow("id", 2).alias("value"))
    assert overall_quantile(df, "value", 0.05) == pytest.approx(
        np.quantile(np.arange(1000) ** 2, 0.05)
    )
    assert overall_quantile(df.limit(0), "value", 0.05) is None


def test_segment_size_is_bounded_with_identical_timestamps(spark, segment_rows):
    segment_rows(2000)
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 300) AS key", "0 AS clock", "id"
    )
    sizes_df = (
        Series.of(df, ["key"], ["clock", "id"]).rows.groupBy("key", SEGMENT).count()
    )
    max_size, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_size < 4000 and total_rows == 90_000


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, segment_rows):
    segment_rows(2000)
    df = spark.range(30_000).selectExpr("0 AS key", "if(id % 3 = 0, 0, id) AS id")
    series = Series.of(df, ["key"], ["id"])
    assert series.segments.has_heavy_copies
    assert series.rows.count() == 20_001


def test_segment_size_is_preserved_when_broadcast_and_sample_limits_are_exceeded(
    spark, segment_rows, monkeypatch
):
    monkeypatch.setattr("siloscope.series.segments.MAX_BROADCAST_CUTS", 10)
    monkeypatch.setattr("siloscope.series.segments.MAX_SAMPLES", 10)
    segment_rows(1000)
    series = Series.of(
        spark.range(100_000).selectExpr("0 AS key", "id"), ["key"], ["id"]
    )
    assert 80 < series.segments.most_per_series < 120
    assert series.numbered().where("position = id + 1").rows.count() == 100_000
