"""Tests for persisted job outputs and rerun behavior."""

import json
import math
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from siloscope.errors import EmptyInputError
from siloscope.jobs import ingest, monitor, refresh
from siloscope.models import arma
from siloscope.plans import fans_sql, forecasts_sql, ingest_sql
from siloscope.sources import snapshots
from siloscope.sources.storage import list_dir
from siloscope.sources.tables import (
    SCHEMAS,
    read_pulls,
    read_readings,
    read_samples,
    read_table,
)
from tests.awkward import at
from tests.comparing import assert_same_rows, to_pandas, run_sql


def list_files_recursive(path):
    return sorted(Path(path).rglob("*"))


def stop(*_):
    raise RuntimeError("power cut")


def test_ingest_accounts_for_every_pull_and_entry(spark, awkward_fleet, workspace):
    latest_df = ingest.ingest_feeds(read_pulls(spark, awkward_fleet), workspace)
    audit_pdf = to_pandas(run_sql(ingest_sql.FEED_PULL_AUDIT, awkward_fleet))
    n_invalid = len(run_sql(ingest_sql.FEED_QUARANTINE, awkward_fleet))
    assert (
        workspace.read("quarantine").count()
        == (audit_pdf.verdict != "ok").sum() + n_invalid
    )
    assert (
        to_pandas(workspace.read("reports/time_range")).n_readings.sum()
        == latest_df.count()
    )
    assert workspace.read("reports/statistics").count() == 4 * 3
    assert not workspace.read("reports/missing_values").isEmpty()


def test_ingest_without_entries_fails_and_publishes_nothing(rows_of, workspace):
    pulls_df = rows_of(
        "feed_pulls", [(1, 1, at(0), 200, '{"feeds":[]}'), (2, 1, at(0), 500, None)]
    )
    with pytest.raises(EmptyInputError, match="No response holds any entry"):
        ingest.ingest_feeds(pulls_df, workspace)
    assert {row.reason for row in workspace.read("quarantine").collect()} == {
        "empty",
        "http_error",
    }
    assert not snapshots.get_latest_snapshot(workspace).exists()


def test_export_retains_snapshots_and_overwrites_latest(
    spark, awkward_fleet, workspace
):
    readings_df = read_readings(spark, awkward_fleet)
    ingest.export_snapshot(readings_df.where("silo_id = 3"), workspace)
    ingest.export_snapshot(readings_df, workspace)
    latest_df = ingest.export_snapshot(readings_df, workspace, output="spring")
    *timestamped_dirs, named_dir = list_dir(spark, workspace.path("snapshots"))
    assert (len(timestamped_dirs), named_dir) == (2, "spring")
    expected = run_sql(ingest_sql.READINGS_SNAPSHOT_EXPORT, awkward_fleet)
    for snapshot_df in (
        latest_df,
        snapshots.get_csv_snapshot(spark, workspace.path("snapshots/spring")).read(),
    ):
        assert_same_rows(snapshot_df, expected, tolerance=0)


def test_merges_are_idempotent(spark, awkward_fleet, workspace):
    inputs = read_readings(spark, awkward_fleet), read_pulls(spark, awkward_fleet)
    archive_df = read_table(spark, awkward_fleet, "csv_snapshots")
    first_run = ingest.merge_feeds(*inputs, workspace), ingest.merge_csv(
        archive_df, workspace
    )
    files_before = [
        list_files_recursive(workspace.path(name))
        for name in ("history", "csv_history")
    ]
    second_run = ingest.merge_feeds(*inputs, workspace), ingest.merge_csv(
        archive_df, workspace
    )
    assert [
        list_files_recursive(workspace.path(name))
        for name in ("history", "csv_history")
    ] == files_before
    assert second_run[0].where("outcome != 'unchanged'").isEmpty()
    for before_df, after_df in zip(first_run, second_run):
        assert_same_rows(after_df.drop("outcome"), before_df.drop("outcome"))


def test_merging_stale_csv_only_increments_copy_count(rows_of, workspace):
    def merge_files(*files):
        content = "timestamp,temperature,humidity\n2025-03-01 10:00:00,{},50"
        rows = [
            (snapshot_id, 1, at(saved_at), content.format(value))
            for snapshot_id, saved_at, value in files
        ]
        history_df = ingest.merge_csv(rows_of("csv_snapshots", rows), workspace)
        return history_df.select("temperature", "snapshot_id", "n_copies").collect()

    assert merge_files((1, 50, 22)) == [(22, 1, 1)]
    assert merge_files((2, 10, 11)) == [(22, 1, 2)]
    assert merge_files((1, 50, 22), (2, 10, 11), (3, 60, 33)) == [(33, 3, 3)]


def test_interrupted_csv_merge_recovers_without_data_loss(
    rows_of, workspace, monkeypatch
):
    content = "timestamp,temperature,humidity\n2025-03-01 10:00:00,22,50"
    files_df = rows_of("csv_snapshots", [(n, 1, at(n), content) for n in range(3)])
    ingest.merge_csv(files_df.where("snapshot_id = 0"), workspace)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr("siloscope.sources.storage.Table.append", stop)
        ingest.merge_csv(files_df.where("snapshot_id = 1"), workspace)
    ingest.merge_csv(files_df.where("snapshot_id = 2"), workspace)
    assert ingest.merge_csv(files_df, workspace).first().n_copies == 3


def test_merging_stale_pull_is_a_noop(rows_of, workspace):
    def merge_pull(fetched_at, value):
        entry = {"created_at": "2025-03-01T10:00:00Z", "entry_id": 4, "field1": value}
        pulls_df = rows_of(
            "feed_pulls", [(0, 1, at(fetched_at), 200, json.dumps({"feeds": [entry]}))]
        )
        history_df = ingest.merge_feeds(rows_of("readings", []), pulls_df, workspace)
        return history_df.select("temperature", "outcome").collect()

    assert merge_pull(50, "22") == [(22, "inserted")]
    assert merge_pull(10, "11") == [(22, "unchanged")]
    assert merge_pull(60, "33") == [(33, "updated")]


def test_load_csv_quarantines_invalid_rows_and_files(rows_of, workspace):
    # Synthetic, deliberately malformed CSV files.
    lines = [
        "timestamp,temperature,humidity",
        "2025-03-01 10:00:00,22,50",
        "soon,22,50",
        "1,2",
    ]
    files = [(1, 1, at(0), "\n".join(lines)), (2, 1, at(0), "time,heat\n1,2")]
    assert ingest.load_csv(rows_of("csv_snapshots", files), workspace).count() == 1
    rejected_df = workspace.read("quarantine").select("reason", "snapshot_id", "line")
    assert sorted(rejected_df.collect()) == [
        ("bad_timestamp", 1, "soon,22,50"),
        ("missing_columns", 2, None),
        ("ragged", 1, "1,2"),
    ]


def test_monitor_converts_uploads_to_readings(spark, awkward_fleet, workspace):
    log_df = monitor.monitor_devices(read_samples(spark, awkward_fleet), workspace)
    readings_df = workspace.read("readings")
    assert ", ".join(map(" ".join, readings_df.dtypes)) == SCHEMAS["readings"]
    keys_df = readings_df.select("silo_id", "entry_id").distinct()
    assert keys_df.count() == log_df.where("uploaded").count()
    assert workspace.read("outbox").count() == log_df.where("notified").count() > 0


def test_refresh_summary_is_consistent_with_ingested_readings(
    spark, medium_fleet, workspace, tmp_path
):
    policies_df = read_table(spark, medium_fleet, "fan_policies")
    summary_df = refresh.full_refresh(
        read_pulls(spark, medium_fleet), policies_df, workspace
    )
    ingested = run_sql(ingest_sql.FEED_INGEST_JOB, medium_fleet)
    ingested = ingested.append_column("received_at", ingested["ts"])
    pq.write_table(ingested, tmp_path / "readings.parquet")
    pq.write_table(policies_df.toArrow(), tmp_path / "fan_policies.parquet")

    columns = ["silo_id", "policy", "saving_pct"]
    expected_policies = run_sql(fans_sql.FAN_OPTIMIZATION_JOB, tmp_path).select(columns)
    assert_same_rows(summary_df.select(columns).dropna(), expected_policies)
    outlook_pdf = to_pandas(summary_df).set_index("silo_id")
    bins_pdf = to_pandas(run_sql(forecasts_sql.RESAMPLE_20MIN, tmp_path)).query(
        "target == 'humidity'"
    )
    for silo_id, silo_pdf in bins_pdf.sort_values("bucket_ts").groupby("silo_id"):
        diffs = np.diff(silo_pdf.value)
        forecast = silo_pdf.value.iloc[-1:].to_numpy()
        if len(silo_pdf) >= 40 and np.ptp(silo_pdf.value) > 1e-6:
            forecast = (
                forecast
                + arma.forecast_differences(diffs, arma.fit_stable(diffs), 144).cumsum()
            )
        assert outlook_pdf.forecast_start[
            silo_id
        ] == silo_pdf.bucket_ts.max() + np.timedelta64(20, "m")
        assert outlook_pdf.mold_risk[silo_id] == (forecast >= 65).any()
    assert set(outlook_pdf.mold_risk.dropna()) == {False, True}
