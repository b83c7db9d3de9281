import math
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from siloscope.plans import forecasts, quality_sql
from siloscope.session import run_concurrently
from siloscope.settings import CLIMATE
from siloscope.sources.tables import read_readings
from tests.awkward import silo
from tests.comparing import assert_same_rows, to_pandas, run_sql


def held_out(fleet):
    """Return the unscaled test set with the first difference of each target."""
    pdf = to_pandas(run_sql(quality_sql.GAP_INTERPOLATION, fleet)).sort_values("seq")
    by_silo = pdf.groupby("silo_id")
    pdf["n_train"] = (by_silo.seq.transform("size") - 72) * 4 // 5
    pdf = pdf.join(by_silo[list(CLIMATE)].diff(), rsuffix="_change")
    return pdf[(pdf.seq > 72) & (pdf.seq - 72 > pdf.n_train)]


def test_predictions_beat_naive_baseline(spark, medium_fleet):
    expected_pdf = held_out(medium_fleet)
    predictions_pdf = to_pandas(forecasts.sequence_forecast_job(spark, medium_fleet))
    joined_pdf = expected_pdf.merge(
        predictions_pdf, on=["silo_id", "entry_id"], suffixes=("", "_given")
    )
    assert len(joined_pdf) == len(expected_pdf) == len(predictions_pdf)
    for target in CLIMATE:
        np.testing.assert_allclose(
            joined_pdf[f"{target}_given"], joined_pdf[target], atol=1e-9
        )
        mse = np.square(joined_pdf[f"{target}_predicted"] - joined_pdf[target]).mean()
        assert mse < np.square(joined_pdf[f"{target}_change"]).mean()
    in_zone = joined_pdf.temperature_predicted.between(20, 40) & (
        joined_pdf.humidity_predicted >= 65
    )
    assert (joined_pdf.mold_zone == in_zone).all()


def test_error_metrics_per_silo(spark, awkward_fleet):
    holdout_by_silo = held_out(awkward_fleet).groupby("silo_id")
    rows = forecasts.sequence_forecast_errors(spark, awkward_fleet).collect()
    predictions_by_silo = to_pandas(
        forecasts.sequence_forecast_job(spark, awkward_fleet)
    ).groupby("silo_id")
    assert len(rows) == 2 * holdout_by_silo.ngroups
    for row in rows:
        silo_pdf = holdout_by_silo.get_group(row.silo_id)
        diffs = silo_pdf[f"{row.target}_change"]
        naive_metrics = diffs.abs().mean(), math.sqrt(np.square(diffs).mean())
        assert (row.n_train, row.n_test) == (silo_pdf.n_train.iloc[0], len(silo_pdf))
        assert (row.naive_mae, row.naive_rmse) == pytest.approx(naive_metrics, abs=1e-9)
        errors = predictions_by_silo.get_group(row.silo_id).eval(
            f"{row.target}_predicted - {row.target}"
        )
        model_metrics = errors.abs().mean(), math.sqrt(np.square(errors).mean())
        assert (row.mae, row.rmse) == pytest.approx(model_metrics, abs=1e-9)
    assert sum(row.rmse for row in rows) < 0.95 * sum(row.naive_rmse for row in rows)


def test_predicted_mold_zone_share(spark, medium_fleet):
    holdout_pdf = held_out(medium_fleet).round(dict.fromkeys(CLIMATE, 6))
    in_zone = holdout_pdf.temperature.between(20, 40) & (holdout_pdf.humidity >= 65)
    shares_pdf = to_pandas(
        forecasts.predicted_mold_zone_share(spark, medium_fleet)
    ).sort_values("silo_id")
    np.testing.assert_allclose(
        shares_pdf.actual_pct, 100 * in_zone.groupby(holdout_pdf.silo_id).mean()
    )
    predictions_by_silo = to_pandas(
        forecasts.sequence_forecast_job(spark, medium_fleet)
    ).groupby("silo_id")
    np.testing.assert_allclose(
        shares_pdf.predicted_pct, 100 * predictions_by_silo.mold_zone.mean()
    )
    assert np.average(shares_pdf.agreement_pct, weights=shares_pdf.n_test) >= 90


def test_loss_curve_is_invariant_to_shuffle_partitions(spark, small_fleet):
    def compute_loss_curve(n_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        return forecasts.recurrent_forecaster_training(session, small_fleet).toArrow()

    curve_4, curve_64 = run_concurrently(
        spark, partial(compute_loss_curve, 4), partial(compute_loss_curve, 64)
    )
    assert_same_rows(curve_4, curve_64)
    curve_pdf = to_pandas(curve_4).set_index("epoch")
    assert list(curve_pdf.index[curve_pdf.is_best]) == [curve_pdf.val_loss.idxmin()]
    assert curve_pdf.val_loss.min() < 0.95 * curve_pdf.val_loss[0]
    assert curve_pdf.index.max() == min(curve_pdf.val_loss.idxmin() + 8, 50)


@pytest.mark.parametrize(
    "query", [forecasts.sequence_forecast_errors, forecasts.predicted_mold_zone_share]
)
def test_readings_are_preprocessed_once_for_training_and_inference(
    spark, rows_of, monkeypatch, query
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(value):
        rows_read.add(1)
        return value

    readings_df = rows_of("readings", silo(humidity=[40.0, 50.0] * 100))
    readings_df = readings_df.withColumn("humidity", count_reads("humidity"))
    monkeypatch.setattr(forecasts, "read_readings", lambda *_: readings_df)
    assert {row.n_test for row in query(spark, "").collect()} == {26}
    assert rows_read.value == 200
