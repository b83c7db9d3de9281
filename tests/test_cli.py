import json
from pathlib import Path

import pyarrow as pa
import pytest

from siloscope.cli import main
from siloscope.plans import ingest_sql
from siloscope.sources import snapshots
from siloscope.sources.discovery import load_readings
from siloscope.sources.storage import list_dir
from siloscope.sources.tables import read_readings
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture
def run(workspace):
    return lambda *args: main([*map(str, args), "--out", workspace.root])


@pytest.mark.parametrize(
    "command",
    [
        "ingest",
        "load-csv",
        "anomalies",
        "forecast",
        "fans",
        "refresh",
        "outlook",
        "subthreshold",
    ],
)
def test_missing_input_prints_error_message(run, tmp_path, capsys, command):
    assert run(command, "--data", tmp_path / "nowhere") == 1
    assert "was not found at" in capsys.readouterr().err


def test_evaluation_without_saved_controller_prints_error_message(run, capsys):
    assert run("controllers", "--evaluate-only") == 1
    assert "No fan controller is saved" in capsys.readouterr().err


def test_downstream_job_reads_snapshot_published_by_ingest(
    spark, run, small_fleet, workspace
):
    options = ["--results", 12, "--days", 1, "--output", "today"]
    assert run("ingest", "--data", small_fleet, *options) == 0
    assert list_dir(spark, workspace.path("snapshots")) == ["today"]
    latest_df = snapshots.get_latest_snapshot(workspace).read()
    expected_sql = f"""{ingest_sql.FEED_INGEST_JOB} QUALIFY ts >= max(ts) OVER () - INTERVAL 24 HOURS
        AND row_number() OVER (PARTITION BY silo_id ORDER BY ts DESC, entry_id DESC) <= 12"""
    assert_same_rows(latest_df, run_sql(expected_sql, small_fleet))
    assert run("forecast", "--data", workspace.path("latest"), "--model", "arima") == 0
    assert (
        workspace.read("mold_warnings").count()
        == latest_df.select("silo_id").distinct().count()
    )


def test_ingests_single_json_response_file(run, tmp_path, workspace):
    entry = {"created_at": "2025-03-01T10:00:00Z", "entry_id": 4, "field2": "48.5"}
    (tmp_path / "feed.json").write_text(
        json.dumps({"channel": {"id": 77}, "feeds": [entry]})
    )
    assert run("ingest", "--data", tmp_path / "feed.json") == 0
    latest_df = snapshots.get_latest_snapshot(workspace).read()
    assert latest_df.drop("ts").first() == (77, 4, None, 48.5, None, 0)


def test_detects_spike_in_plain_csv(run, tmp_path, workspace):
    lines = [
        f"2025-03-01 {n // 60:02}:{n % 60:02}:00,22.{n % 3},{90 if n == 150 else 40 + n % 2}"
        for n in range(300)
    ]
    (tmp_path / "silo.csv").write_text(
        "\n".join(["timestamp,temperature,humidity", *lines])
    )
    assert (
        run("anomalies", "--data", tmp_path / "silo.csv", "--contamination", 0.01) == 0
    )
    anomalies = {
        row.entry_id: row.category for row in workspace.read("anomaly_log").collect()
    }
    assert len(anomalies) <= 3 and anomalies[151] == "HIGH_HUMIDITY + HUMIDITY_SPIKE"


@pytest.mark.parametrize(
    "command",
    ["forecast --model arima", "controllers --generations 1", "export", "merge-csv"],
)
def test_jobs_accept_plain_csv(run, tmp_path, capsys, command):
    lines = [f"2025-03-01 10:0{minute}:00,22,55" for minute in range(3)]
    (tmp_path / "silo.csv").write_text(
        "\n".join(["timestamp,temperature,humidity", *lines])
    )
    assert run(*command.split(), "--data", tmp_path / "silo.csv") == 0
    assert "\n|0 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [("forecast --model arima", "forecast_humidity"), ("outlook", "outlook")],
)
def test_horizon_and_lookback_are_configurable(
    run, tmp_path, workspace, command, table
):
    lines = [f"2025-03-01 1{hour}:00:00,22,55" for hour in range(2)]
    (tmp_path / "silo.csv").write_text(
        "\n".join(["timestamp,temperature,humidity", *lines])
    )
    options = ["--data", tmp_path / "silo.csv", "--horizon", 7, "--lookback", 3]
    assert run(*command.split(), *options) == 0
    file_format = "csv" if table.startswith("forecast") else "parquet"
    assert workspace.table(table, file_format=file_format).read().count() == 7


def test_exported_files_round_trip_when_loaded_by_path(
    spark, run, awkward_fleet, workspace
):
    assert run("export", "--data", awkward_fleet) == 0
    files = Path(workspace.path("latest")).glob("*/*.csv")
    reloaded = pa.concat_tables(
        load_readings(spark, str(file)).toArrow() for file in files
    )
    assert_same_rows(
        reloaded, run_sql(ingest_sql.READINGS_SNAPSHOT_EXPORT, awkward_fleet), 0
    )


def test_rejected_csv_rows_are_reported(run, tmp_path, capsys, caplog):
    # Synthetic row with a deliberately malformed timestamp.
    text = "timestamp,temperature,humidity\nsoon,22,55\n"
    (tmp_path / "bad.csv").write_text(text)
    (tmp_path / "mixed.csv").write_text(text + "2025-03-01 10:00:00,22,55")
    assert run("export", "--data", tmp_path / "bad.csv") == 1
    assert "has no valid line (bad_timestamp: 1)" in capsys.readouterr().err
    assert run("export", "--data", tmp_path / "mixed.csv") == 0
    assert "left out (bad_timestamp: 1)" in caplog.text


def test_controllers_train_on_synthetic_readings_and_are_saved(run, workspace):
    assert run("controllers", "--generations", 1) == 0
    assert run("controllers", "--evaluate-only") == 0
    (comparison,) = workspace.read("comparison").collect()
    assert comparison.reward == workspace.read("training").first().reward
    assert comparison.reward > comparison.baseline_reward
    assert workspace.read("device_settings").first().hysteresis > 0
    grid_df = workspace.read("threshold_grid").dropna()
    assert sorted(row.temperature for row in grid_df.collect()) == [20, 25, 30, 35]


def test_stream_processes_files_in_landing_directory(
    spark, run, small_fleet, tmp_path, workspace
):
    readings_df = read_readings(spark, small_fleet)
    readings_df.repartition(2).write.parquet(str(tmp_path / "landing"))
    assert (
        run("stream", "latest-state", "--data", tmp_path / "landing", "--max-bytes", 1)
        == 0
    )
    assert len(workspace.table("state").versions()) == 2
