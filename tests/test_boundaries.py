"""Boundary-value tests with manually calculated expected results."""

import math

import pytest
from pyspark.sql import functions as F

from siloscope.functions import parsing
from siloscope.functions.clock import BIN, period_index, utc_day
from siloscope.functions.rules import in_mold_zone
from siloscope.functions.values import format_fixed_point
from siloscope.operators import alerts, cleaning, device, fan_replay, features, mold
from siloscope.operators.fan_policies import Policy
from siloscope.sources import feeds
from siloscope.sources.synthetic import generate_synthetic_readings
from tests.awkward import at, silo


def values(df, column, order_by="entry_id"):
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]


def evaluate(spark, expression, inputs, schema):
    return [
        row[0]
        for row in spark.createDataFrame(inputs, schema).select(expression).collect()
    ]


def test_thresholds_are_exclusive_and_gas_alert_takes_priority(rows_of):
    readings = silo(
        humidity=[math.nan, 50.0, 50.01, 60.0, 60.01, None, 70.0, 40.0],
        gas_value=[math.nan, 90.0, None, 30.0, 30.0, math.inf, 91.0, 91.0],
        motion=[None, 0, 0, 1, 1, 0, 1, 0],
    )
    states_df = alerts.reading_states(rows_of("readings", readings)).rows
    assert values(states_df, "humidity") == [0, 50, 50.01, 60, 60.01, 60.01, 70, 40]
    assert values(states_df, "fan_on") == [False, False] + [True] * 6
    assert values(states_df, "buzzer") == ["off"] * 3 + [
        "fast",
        "slow",
        "slow",
        "solid",
        "solid",
    ]


def test_alerts_are_suppressed_until_cooldown_is_exceeded(rows_of):
    readings = silo(seconds=[0, 60, 61, 121, 122, 500], motion=[1] * 6)
    sent_df = alerts.sent_alerts(alerts.reading_states(rows_of("readings", readings)))
    assert values(sent_df, F.struct("entry_id", "n_muted")) == [
        (1, 1),
        (3, 1),
        (5, 0),
        (6, 0),
    ]


def test_timers_start_at_zero_on_boot(rows_of):
    uptimes = [20_000, 20_001, 40_001, 60_000, 60_001, 120_001, 120_002]
    samples = [(1, 1, ms, at(ms / 1000), 20.0, 40.0, 99, 0) for ms in uptimes]
    log_df = device.with_timers(
        device.sample_states(rows_of("loop_samples", samples))
    ).rows
    assert values(log_df.where("notified"), "uptime_ms", "uptime_ms") == [
        60_001,
        120_002,
    ]
    assert values(log_df.where("uploaded"), "uptime_ms", "uptime_ms") == [
        20_001,
        60_000,
        120_001,
    ]


def test_gap_filling_is_limited_to_five_values(rows_of):
    readings = silo(humidity=[None, None, 0.0, *[None] * 8, 9.0, *[None] * 7])
    filled_df = cleaning.climate_series(rows_of("readings", readings)).rows
    assert values(filled_df, "humidity") == [0, 1, 2, 3, 4, 5] + [9] * 6
    assert values(filled_df, "entry_id") == [*range(3, 9), *range(12, 18)]


def test_rolling_window_size_adapts_to_series_length(rows_of):
    expected = {1: 1, 8: 3, 12: 3, 16: 4, 119: 29, 120: 30, 200: 30}
    readings = [
        row for n in expected for row in silo(n, gas_value=list(map(float, range(n))))
    ]
    latest_df = features.feature_table(rows_of("readings", readings)).where(
        "entry_id = silo_id"
    )
    window_size = 2 * (F.col("gas_value") - F.col("gas_value_rolling_mean")) + 1
    assert dict(latest_df.select("silo_id", window_size).collect()) == expected


def test_rolling_std_is_numerically_stable_for_large_values(rows_of):
    readings = silo(gas_value=[1e9 + offset for offset in (1, 2, 4, 4, 4)])
    features_df = features.feature_table(rows_of("readings", readings))
    expected = [0, 0.5**0.5, (7 / 3) ** 0.5, (4 / 3) ** 0.5, 0]
    assert values(features_df, "gas_value_rolling_std") == pytest.approx(
        expected, abs=1e-12
    )


def test_hysteresis_preserves_fan_state_between_thresholds(rows_of):
    readings = silo(humidity=[40.0, 51.0, 48.0, 45.0, 44.0, 50.0, 51.0, 30.0])
    series = fan_replay.fan_series(rows_of("readings", readings))
    runs_df = fan_replay.fan_runs(series, [Policy("band", 50, 45)])
    actual = values(
        runs_df, F.struct("start_entry_id", "n_steps", "still_on"), "start_ts"
    )
    assert actual == [(2, 3, False), (7, 1, True)]


def test_mold_warning_counts_all_steps_at_or_above_threshold(spark):
    steps = [
        (1, at(1200 * n), value) for n, value in enumerate([64.0, 65.0, 64.0, 66.0])
    ]
    forecast_df = spark.createDataFrame(
        steps, "silo_id bigint, ts timestamp, predicted double"
    )
    warning = mold.summarise_warnings(
        forecast_df, mold.reaches_mold_level("predicted")
    ).first()
    assert (warning.hours_until, warning.duration_hours) == pytest.approx(
        (1 / 3, 2 / 3)
    )


def test_mold_zone_bounds_are_inclusive(spark):
    points = [(19.99, 70.0), (20.0, 65.0), (40.0, 65.0), (40.01, 70.0), (30.0, 64.99)]
    in_zone = evaluate(spark, in_mold_zone("t", "h"), points, "t double, h double")
    assert in_zone == [False, True, True, False, False]


def test_parses_only_plain_decimal_numbers(spark):
    # The malformed strings are synthetic test data.
    cases = {
        "22.": 22,
        ".5": 0.5,
        " +1e2\r\n": 100,
        "999999999.9": 999999999.9,
        "1e9": None,
    }
    cases |= dict.fromkeys(
        ["", ".", "77.0F", "1d", "inf", "nan", "24,5", "２５", "0x1p3", "1\x00"]
    )
    assert evaluate(spark, parsing.number("value"), list(cases), "string") == list(
        cases.values()
    )


def test_formatting_rounds_half_away_from_zero(spark):
    cases = {
        0.25: "0.3",
        -0.25: "-0.3",
        22.35: "22.4",
        1234567.0: "1234567.0",
        -0.01: "0.0",
    }
    assert evaluate(
        spark, format_fixed_point("value", 1), list(cases), "double"
    ) == list(cases.values())


def test_pre_epoch_periods_are_floored(spark):
    ts = F.timestamp_micros("value")
    periods = F.struct(period_index(ts, BIN), utc_day(ts).cast("string"))
    assert evaluate(spark, periods, [-1, 0], "long") == [
        (-1, "1969-12-31"),
        (0, "1970-01-01"),
    ]


def test_response_at_entry_limit_is_flagged(rows_of):
    bodies = ['{"feeds":[' + ",".join(["{}"] * count) + "]}" for count in (7999, 8000)]
    pulls_df = rows_of(
        "feed_pulls", [(n, 1, at(0), 200, body) for n, body in enumerate(bodies)]
    )
    assert values(feeds.audit(pulls_df), "at_limit", "pull_id") == [False, True]


def test_most_recent_with_count_above_window_group_limit_threshold(
    rows_of, segment_rows
):
    segment_rows(200)
    recent_df = cleaning.most_recent(
        rows_of("readings", silo(humidity=[40.0] * 1500)), count=1200
    )
    assert values(recent_df, "entry_id", "recency") == list(range(1500, 300, -1))


def test_within_last_days_respects_as_of_timestamp(rows_of):
    readings_df = rows_of("readings", silo(seconds=[0, 1, 2]))
    assert values(
        cleaning.within_last_days(readings_df, 1, as_of=at(86_401)), "entry_id"
    ) == [2, 3]


def test_synthetic_waves_include_both_endpoints(spark):
    noiseless_df = generate_synthetic_readings(spark, n_readings=17, noise=0)
    assert values(noiseless_df, "humidity") == pytest.approx(
        [40, 60, 40, 20] * 4 + [40]
    )
    assert values(noiseless_df, "temperature")[::2] == pytest.approx(
        [25, 33, 25, 17] * 2 + [25]
    )
