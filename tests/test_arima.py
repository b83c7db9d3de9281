import math
from itertools import product

import numpy as np
import pytest

from siloscope.models import arma
from siloscope.plans import forecasts, forecasts_sql
from tests.comparing import to_pandas, run_sql


@pytest.fixture(params=["medium_fleet", "awkward_fleet"])
def fleet(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def series(fleet):
    bins = to_pandas(run_sql(forecasts_sql.RESAMPLE_20MIN, fleet)).sort_values(
        "bucket_ts"
    )
    return {
        key: group.to_numpy()
        for key, group in bins.groupby(["silo_id", "target"]).value
    }


def reference_residuals(diffs, ar, ma):
    errors = [0.0, 0.0]
    for t in range(5, len(diffs)):
        ar_term = sum(a * diffs[t - lag] for lag, a in enumerate(ar, 1))
        errors.append(
            diffs[t] - ar_term - sum(m * errors[-lag] for lag, m in enumerate(ma, 1))
        )
    return np.array(errors[2:])


def fit_autoregression(diffs, order):
    lags = np.array(
        [[diffs[t - lag] for lag in range(1, order + 1)] for t in range(5, len(diffs))]
    )
    ar = np.linalg.lstsq(lags, diffs[5:])[0]
    return ar, np.square(reference_residuals(diffs, ar, [])).sum()


def compute_min_sse(diffs, ma_candidates):
    """Yield the sum of squared errors of the best AR fit for each pair of MA coefficients."""
    filtered = [np.zeros((len(ma_candidates), 6))] * 2
    ma1, ma2 = np.transpose(ma_candidates)[..., None]
    for t in range(5, len(diffs)):
        filtered.append(
            diffs[t - np.arange(6)] - ma1 * filtered[-1] - ma2 * filtered[-2]
        )
    for rows in np.swapaxes(filtered[2:], 0, 1):
        ar = np.linalg.lstsq(rows[:, 1:], rows[:, 0])[0]
        yield np.square(rows[:, 0] - rows[:, 1:] @ ar).sum()


def is_allowed(ma):
    return abs(ma[0]) - 1 - 1e-9 <= ma[1] <= 1 + 1e-9


def test_known_coefficients_are_recovered():
    noise = np.random.default_rng(3).normal(size=20_000)
    d = np.zeros(20_000)
    for t in range(5, len(d)):
        d[t] = (
            0.4 * d[t - 1]
            - 0.3 * d[t - 5]
            + noise[t]
            + 0.5 * noise[t - 1]
            + 0.3 * noise[t - 2]
        )
    fit = arma.fit_arma(d)
    assert [*fit.ar, *fit.ma] == pytest.approx([0.4, 0, 0, 0, -0.3, 0.5, 0.3], abs=0.05)
    extended = np.concatenate([d, arma.forecast_differences(d, fit, 10)])
    assert reference_residuals(extended, fit.ar, fit.ma)[-10:] == pytest.approx(
        0, abs=1e-9
    )


def test_forecast_of_explosive_series_is_bounded():
    diffs = 1.1 ** np.arange(60) + np.random.default_rng(0).normal(0, 0.01, 60)
    assert (
        np.abs(arma.forecast_differences(diffs, arma.fit_stable(diffs), 144)).max()
        <= diffs[-1]
    )


def test_order_selection(spark, fleet, series):
    orders_pdf = to_pandas(forecasts.arima_order_selection(spark, fleet)).sort_values(
        "ar_order"
    )
    groups = orders_pdf.groupby(["silo_id", "target"])
    assert set(groups.groups) == {
        key for key, values in series.items() if len(values) >= 40
    }
    for key, group in groups:
        diffs = np.diff(series[key])
        n = len(diffs) - 5
        mse = [
            max(fit_autoregression(diffs, order)[1] / n, 1e-12) for order in range(1, 6)
        ]
        aic = n * np.log(mse) + 2 * np.arange(2, 7)
        np.testing.assert_allclose([group.n, group.mse, group.aic], [[n] * 5, mse, aic])
        assert list(group.is_best) == list(np.arange(5) == aic.argmin())


def test_fits_are_local_minima_and_beat_ar_baseline(spark, fleet, series):
    rows = forecasts.arima_512_fit(spark, fleet).collect()
    eligible = {
        key
        for key, values in series.items()
        if len(values) >= 40 and np.ptp(values) > 1e-6
    }
    assert {row[:2] for row in rows} == eligible
    sse_ratios = []
    for row in rows:
        diffs = np.diff(series[row[:2]])
        assert (row.n, len(row.ar), len(row.ma)) == (len(diffs) - 5, 5, 2)
        assert row.sse == pytest.approx(
            np.square(reference_residuals(diffs, row.ar, row.ma)).sum(), rel=1e-9
        )
        assert row.aic == pytest.approx(
            row.n * math.log(max(row.sse / row.n, 1e-12)) + 16
        )
        ma_grid = row.ma + np.array(
            list(product(np.linspace(-1e-4, 1e-4, 7), repeat=2))
        )
        assert is_allowed(row.ma)
        assert min(
            compute_min_sse(diffs, list(filter(is_allowed, ma_grid)))
        ) >= row.sse * (1 - 1e-5)
        sse_ratios.append(row.sse / fit_autoregression(diffs, 5)[1])
    assert max(sse_ratios) <= 1 + 1e-9 and np.median(sse_ratios) <= 0.999


def test_first_forecast_step_is_close_to_ar_baseline(spark, fleet, series):
    pdf = to_pandas(forecasts.climate_forecast_job(spark, fleet)).sort_values("step")
    assert len(pdf) == 144 * len(series) and np.isfinite(pdf.predicted).all()
    assert (pdf.mold_risk == ((pdf.target == "humidity") & (pdf.predicted >= 65))).all()
    is_close = []
    for key, group in pdf.groupby(["silo_id", "target"]):
        values, diffs = series[key], np.diff(series[key])
        assert (group.ts.diff().dropna() == np.timedelta64(20, "m")).all()
        if len(values) < 40 or np.ptp(values) <= 1e-6:
            np.testing.assert_allclose(group.predicted, values[-1])
        else:
            expected = values[-1] + fit_autoregression(diffs, 5)[0] @ diffs[:-6:-1]
            is_close.append(
                abs(group.predicted.iloc[0] - expected)
                <= 0.3 * np.sqrt(np.mean(diffs**2))
            )
    assert np.mean(is_close) >= 0.7


def test_backtest_holds_out_last_20_percent(spark, fleet, series):
    rows = forecasts.arima_backtest(spark, fleet).collect()
    assert {row[:2] for row in rows} == {
        key for key, values in series.items() if len(values) >= 50
    }
    for row in rows:
        values = series[row[:2]]
        test_diffs = np.diff(values)[len(values) * 4 // 5 - 1 :]
        naive_metrics = (
            len(test_diffs),
            np.abs(test_diffs).mean(),
            np.sqrt(np.mean(test_diffs**2)),
        )
        assert (row.n_test, row.naive_mae, row.naive_rmse) == pytest.approx(
            naive_metrics, abs=1e-9
        )
        train_values = values[: -row.n_test]
        errors = test_diffs
        if np.ptp(train_values) > 1e-6:
            fit = arma.fit_stable(np.diff(train_values))
            errors = reference_residuals(np.diff(values), fit.ar, fit.ma)[-row.n_test :]
        metrics = np.abs(errors).mean(), np.sqrt(np.mean(errors**2))
        assert (row.mae, row.rmse) == pytest.approx(metrics, rel=1e-4, abs=1e-9)
    assert np.mean([row.rmse <= 1.15 * row.naive_rmse for row in rows]) >= 0.5
    assert np.mean([row.rmse < 0.99 * row.naive_rmse for row in rows]) >= 0.25
