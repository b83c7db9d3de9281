import math

import numpy as np
import pytest

from siloscope.jobs.outlook import forecast_mold_outlook
from siloscope.plans import forecasts_sql
from siloscope.settings import CLIMATE
from siloscope.sources.tables import read_readings
from tests.awkward import at, silo
from tests.comparing import to_pandas, run_sql


def make_regular_series(silo_id, humidity, **sensors):
    seconds = list(range(0, 1200 * len(humidity), 1200))
    return silo(silo_id, seconds, humidity=humidity, **sensors)


def test_holdout_forecast_beats_naive_baseline(spark, large_fleet, workspace):
    outlook_pdf = to_pandas(
        forecast_mold_outlook(read_readings(spark, large_fleet), workspace)
    )
    bins_pdf = to_pandas(run_sql(forecasts_sql.RESAMPLE_20MIN, large_fleet))
    bins_pdf = bins_pdf.pivot(
        index=["silo_id", "bucket_ts"], columns="target", values="value"
    )
    forecasts = dict(list(outlook_pdf.sort_values("step").groupby(["silo_id", "kind"])))
    naive_errors_by_silo = []
    for silo_id, silo_pdf in bins_pdf[list(CLIMATE)].groupby("silo_id"):
        for kind, n_holdout in {"live": 0, "holdout": 144}.items():
            forecast_pdf = forecasts.pop((silo_id, kind), None)
            assert (forecast_pdf is None) == (len(silo_pdf) < 72 + n_holdout)
            if forecast_pdf is not None:
                assert list(forecast_pdf.step) == list(range(1, 145))
                _, origin_ts = silo_pdf.index[-1 - n_holdout]
                assert (
                    forecast_pdf.ts
                    == origin_ts + forecast_pdf.step * np.timedelta64(20, "m")
                ).all()
                actual = silo_pdf[-n_holdout:] if n_holdout else np.nan
                np.testing.assert_allclose(
                    forecast_pdf[list(CLIMATE)], actual, atol=1e-9
                )
                naive_errors_by_silo += (
                    [silo_pdf[-n_holdout:] - silo_pdf.iloc[-1 - n_holdout]]
                    if n_holdout
                    else []
                )
    assert not forecasts

    holdout_pdf = outlook_pdf[outlook_pdf.kind == "holdout"]
    metrics_pdf = to_pandas(workspace.read("reports/holdout_errors")).set_index(
        "target"
    )
    for target, naive_errors in zip(CLIMATE, np.vstack(naive_errors_by_silo).T):
        errors = holdout_pdf[f"{target}_predicted"] - holdout_pdf[target]
        assert metrics_pdf.mae[target] == pytest.approx(errors.abs().mean())
        assert metrics_pdf.rmse[target] == pytest.approx(math.sqrt(np.mean(errors**2)))
        assert metrics_pdf.rmse[target] < 0.85 * math.sqrt(np.mean(naive_errors**2))
    in_zone = outlook_pdf.temperature_predicted.between(20, 40) & (
        outlook_pdf.humidity_predicted >= 65
    )
    assert (outlook_pdf.mold_zone == in_zone).all()


@pytest.mark.parametrize(("changed", "learned"), [(6, False), (7, True)])
def test_training_excludes_exactly_the_last_horizon(
    rows_of, workspace, changed, learned
):
    humidity = [50 + 9 * math.sin(n) for n in range(40)]
    weights = []
    for values in (humidity, humidity[:-changed] + [99.0] * changed):
        forecast_mold_outlook(
            rows_of("readings", make_regular_series(1, values)),
            workspace,
            horizon=6,
            lookback=4,
        )
        weights.append(workspace.read("outlook_model").first().weights)
    assert np.allclose(*weights) != learned


def test_short_history_uses_naive_forecast_and_reports_skipped_silos(
    rows_of, workspace
):
    readings = make_regular_series(1, [50.0, 60.0, 70.0]) + make_regular_series(
        2, [70.0] * 3, temperature=[10.0] * 3
    )
    readings += make_regular_series(3, [70.0] * 2) + make_regular_series(4, [None] * 9)
    outlook_df = forecast_mold_outlook(
        rows_of("readings", readings), workspace, horizon=6, lookback=3
    )
    assert (
        outlook_df.select("kind", "humidity_predicted").collect()
        == [("live", 70.0)] * 12
    )
    assert sorted(workspace.read("reports/too_short").collect()) == [(3, 2), (4, 0)]
    warnings_pdf = to_pandas(workspace.read("outlook_warnings")).set_index("silo_id")
    assert list(warnings_pdf.loc[1]) == [True, at(3600), 0, 2]
    assert not warnings_pdf.at_risk[2]


def test_empty_input_returns_empty_outlook(rows_of, workspace):
    assert forecast_mold_outlook(rows_of("readings", []), workspace).isEmpty()
