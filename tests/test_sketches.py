"""Check that approximate queries stay within their documented error bounds."""

import pytest

from siloscope.plans import alerts, alerts_sql, anomalies, anomalies_sql, quality
from siloscope.plans.shared_sql import READINGS, UTC_DAY
from tests.comparing import to_pandas, run_sql


@pytest.fixture(params=["medium_fleet", "awkward_fleet"])
def fleet(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values, estimate, level, error):
    assert (values < estimate).sum() <= (level + error) * len(values) + 1
    assert (values <= estimate).sum() >= (level - error) * len(values) - 1


def test_daily_quartiles(spark, fleet):
    readings_pdf = to_pandas(
        run_sql(f"WITH {READINGS} SELECT {UTC_DAY} AS day, * FROM clean", fleet)
    )
    long_pdf = readings_pdf.melt(
        "day", ["temperature", "humidity", "gas_value"]
    ).dropna()
    groups = long_pdf.groupby(["day", "variable"]).value
    rows = quality.approx_sensor_quantiles(spark, fleet).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.utc_day, row.sensor))
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for level, estimate in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert_near_rank(values, estimate, level, error=0.01)


def test_alerting_silos(spark, fleet):
    exact_pdf = to_pandas(run_sql(alerts_sql.EXACT_ALERTING_SILOS, fleet))
    joined_pdf = to_pandas(alerts.approx_alerting_silos(spark, fleet)).merge(
        exact_pdf, "outer", ["utc_day", "status", "n_readings"], suffixes=("", "_exact")
    )
    assert (
        (joined_pdf.n_silos - joined_pdf.n_silos_exact).abs()
        <= 0.05 * joined_pdf.n_silos_exact
    ).all()


def test_fleet_cutoffs(spark, fleet):
    scores = to_pandas(run_sql(anomalies_sql.CONTAMINATION_CUT, fleet)).score
    rows = anomalies.approx_contamination_cut(spark, fleet).collect()
    assert [row.contamination_pct for row in rows] == [3, 5]
    for row in rows:
        assert (row.n_scored, row.n_anomalies) == (
            len(scores),
            (scores < row.cutoff).sum(),
        )
        assert_near_rank(scores, row.cutoff, row.contamination_pct / 100, error=0.001)
