import numpy as np
import pytest

from siloscope.jobs.anomalies import compare_with_alarms, save_log
from siloscope.operators.anomalies import alarm_comparison
from siloscope.plans import alerts_sql
from siloscope.sources.tables import read_readings
from tests.awkward import at, silo
from tests.comparing import to_pandas, run_sql

LEAD_WINDOW = np.timedelta64(2, "h")


def reference_comparison(pdf):
    n_onsets, lead_times = 0, []
    for alarm_idx in np.flatnonzero(pdf.gas_value > 90):
        alarm_ts, preceding = pdf.ts.iloc[alarm_idx], pdf[:alarm_idx]
        window = preceding[preceding.ts >= alarm_ts - LEAD_WINDOW]
        if not (window.gas_value > 90).any():
            n_onsets += 1
            lead_times += [
                (alarm_ts - ts).total_seconds()
                for ts in window.ts[window.anomaly == 1][:1]
            ]
    is_safe = pdf.status == "SAFE"
    counts = len(pdf), (~is_safe).sum(), pdf.anomaly.sum(), pdf.anomaly[is_safe].sum()
    return (
        *counts,
        n_onsets,
        len(lead_times),
        np.mean(lead_times) if lead_times else None,
    )


@pytest.mark.parametrize(
    ("name", "rows"), [("medium_fleet", 100_000), ("awkward_fleet", 100)]
)
def test_alarm_comparison_matches_reference(
    spark, request, workspace, segment_rows, name, rows
):
    fleet = request.getfixturevalue(name)
    segment_rows(rows)
    result = compare_with_alarms(read_readings(spark, fleet), workspace).collect()
    scored_pdf = to_pandas(workspace.read("scored_readings"))
    matched_pdf = scored_pdf.merge(
        to_pandas(run_sql(alerts_sql.READING_ALERT_STATUS, fleet))
    )
    assert len(matched_pdf) == len(scored_pdf) and {"motion", "status"} <= set(
        scored_pdf
    )
    silo_groups = scored_pdf.sort_values(["ts", "entry_id"]).groupby("silo_id")
    assert len(result) == silo_groups.ngroups and any(
        row.n_forewarned for row in result
    )
    for row in result:
        assert row[1:] == pytest.approx(
            reference_comparison(silo_groups.get_group(row.silo_id))
        )
    log_pdf = to_pandas(workspace.read("subthreshold_log"))
    assert list(log_pdf) == [*scored_pdf, "category"] and set(log_pdf.status) == {
        "SAFE"
    }
    assert log_pdf.category.count() == sum(row.n_subthreshold for row in result)


def test_lead_window_includes_lower_bound_and_excludes_alarm_row(spark):
    events_by_silo = {
        1: [(0, 30, 1), (1, 30, 1), (7201, 91, 0), (14_401, 91, 0), (21_602, 91, 1)],
        2: [(5, 30, 1), (5, 91, 0)],
        3: [(5, 91, 0), (5, 90, 1)],
    }
    rows = [
        (silo_id, entry_id, at(second), float(gas), anomaly, "SAFE")
        for silo_id, events in events_by_silo.items()
        for entry_id, (second, gas, anomaly) in enumerate(events)
    ]
    columns = ["silo_id", "entry_id", "ts", "gas_value", "anomaly", "status"]
    result = (
        alarm_comparison(spark.createDataFrame(rows, columns))
        .orderBy("silo_id")
        .collect()
    )
    assert [row[-3:] for row in result] == [(2, 1, 7200), (1, 1, 0), (1, 0, None)]


def test_no_log_is_written_without_subthreshold_anomalies(rows_of, workspace):
    result_df = compare_with_alarms(
        rows_of("readings", silo(humidity=[40.0] * 9)), workspace
    )
    assert result_df.collect() == [(1, 9, 0, 0, 0, 0, 0, None)]
    assert not workspace.table("subthreshold_log").exists()


def test_subthreshold_log_is_derived_from_current_run_anomaly_log(
    rows_of, workspace, monkeypatch
):
    source_tables = {}

    def save_log_spy(anomalies_df, log_workspace, name="anomaly_log"):
        source_tables[name] = {
            path.split("/")[-3] for path in anomalies_df.inputFiles()
        }
        return save_log(anomalies_df, log_workspace, name)

    monkeypatch.setattr("siloscope.jobs.anomalies.save_log", save_log_spy)
    for latest, expected_rows in [(49.0, [(60,)]), (40.0, [])]:
        compare_with_alarms(
            rows_of("readings", silo(humidity=[40.0] * 59 + [latest])), workspace
        )
        assert (
            workspace.read("subthreshold_log").select("entry_id").collect()
            == expected_rows
        )
        assert source_tables["subthreshold_log"] == {"anomaly_log"}
