"""Tests for physical plan properties that determine query cost at scale."""

import re

import pytest

from siloscope.jobs import fans as fan_jobs
from siloscope.plans import alerts, anomalies, fans, forecasts, ingest, quality
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        alerts.alarm_state_counts,
        alerts.alert_episodes,
        alerts.fan_runtime_daily,
        quality.gap_interpolation,
        quality.stuck_sensor_runs,
        anomalies.anomaly_features,
        anomalies.anomalous_regions,
        forecasts.mold_risk_warning,
        forecasts.lookback_sequences,
        fans.fan_policy_comparison,
        fans.hysteresis_fan_runs,
    ],
)
def test_unsplit_series_use_one_shuffle_and_no_python_udfs(
    spark, small_fleet, plan_of, query
):
    plan = plan_of(query(spark, small_fleet))
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_time_filter_is_pushed_down(spark, small_fleet, plan_of):
    assert "GreaterThanOrEqual(ts," in plan_of(
        ingest.last_days(spark, small_fleet), "formatted"
    )


def test_unused_sensor_columns_are_pruned(spark, small_fleet, plan_of):
    plan = plan_of(alerts.fan_runtime_daily(spark, small_fleet), "formatted")
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "silo_id",
        "entry_id",
        "ts",
        "humidity",
        "gas_value",
    ]


def test_recent_readings_applies_partial_limit_before_single_shuffle(
    spark, small_fleet, plan_of
):
    _, before_shuffle = plan_of(ingest.recent_readings(spark, small_fleet)).split(
        "Exchange"
    )
    assert "1000, Partial" in before_shuffle


@pytest.mark.parametrize(
    "query",
    [
        alerts.alarm_state_counts,
        alerts.notification_replay,
        alerts.muted_gas_alerts,
        anomalies.anomalous_regions,
        anomalies.anomaly_category_counts,
        forecasts.lookback_sequences,
        fans.fan_baseline_replay,
    ],
)
def test_cross_segment_operations_do_not_rescan_source(
    spark, awkward_fleet, segment_rows, plan_of, monkeypatch, query
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    segment_rows(150)
    plans.append(plan_of(query(spark, awkward_fleet)))
    boundary_scans, split_scans, *later_scans = [
        plan.count("FileScan") for plan in plans
    ]
    # The only later scan reads the unsplit series.
    assert (boundary_scans, split_scans, sum(later_scans)) == (1, 1, 1) and len(
        later_scans
    ) > 1


def test_deduplication_avoids_map_side_aggregation(spark, small_fleet, plan_of):
    after_shuffle, before_shuffle = plan_of(ingest.last_days(spark, small_fleet)).split(
        "Exchange"
    )
    assert "Aggregate" in after_shuffle and "Aggregate" not in before_shuffle


def test_rolling_features_avoid_collect_list_and_sort_once(spark, small_fleet, plan_of):
    plan = plan_of(anomalies.anomaly_features(spark, small_fleet))
    assert "collect_list" not in plan and plan.count("Sort [") == 1


def test_refresh_caches_latest_snapshot(spark, awkward_fleet, plan_of, monkeypatch):
    plans = []
    original_optimise = fan_jobs.optimise_fans

    def optimise_spy(readings_df, *args):
        plans.append(plan_of(readings_df.select("silo_id")))
        return original_optimise(readings_df, *args)

    monkeypatch.setattr(fan_jobs, "optimise_fans", optimise_spy)
    ingest.full_refresh_job(spark, awkward_fleet)
    assert re.search("InMemoryTableScan.*FileScan csv", plans[0], re.DOTALL)


def test_cross_segment_gaps_are_interpolated_once(
    spark, awkward_fleet, segment_rows, plan_of
):
    segment_rows(150)
    plan = plan_of(forecasts.lookback_sequences(spark, awkward_fleet))
    assert "as struct<at" not in plan and not re.search(
        "Filter .*_humidity_after", plan
    )


def test_features_are_shuffled_only_when_scalers_exceed_broadcast_limit(
    spark, awkward_fleet, plan_of, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    broadcast_join_df = anomalies.standard_scaled_features(session, awkward_fleet)
    assert "Exchange hashpartitioning" not in plan_of(broadcast_join_df)
    monkeypatch.setattr("siloscope.jobs.anomalies.MAX_BROADCAST_SCALERS", 1)
    shuffle_join_df = anomalies.standard_scaled_features(session, awkward_fleet)
    assert "Exchange hashpartitioning" in plan_of(shuffle_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_export_task_count_scales_with_row_count(spark, small_fleet, monkeypatch):
    monkeypatch.setattr("siloscope.session.ROWS_PER_TASK", 200)
    exported_df = ingest.readings_snapshot_export(spark, small_fleet)
    rows_per_file_df = exported_df.groupBy("_metadata.file_path").count()
    assert 0 < rows_per_file_df.groupBy().max("count").first()[0] < 300


def test_export_task_count_scales_with_row_count(spark, small_fleet, monkeypatch):
    monkeypatch.setattr("siloscope.session.ROWS_PER_TASK", 200)
    exported_df = ingest.readings_snapshot_export(spark, small_fleet)
    rows_per_file_df = exported_df.groupBy("_metadata.file_path").count()
    assert 0 < rows_per_file_df.groupBy().max("count").first()[0] < 300
