import numpy as np
import pytest
from pyspark.sql import functions as F

from siloscope.series import quantiles

VALUES = np.sqrt(np.arange(50_000))


@pytest.fixture
def scores(spark):
    return spark.range(len(VALUES)).select(F.sqrt("id").alias("score"))


@pytest.mark.parametrize("level", [0.0, 0.05, 1.0])
def test_only_values_near_the_quantile_are_ranked(scores, monkeypatch, level):
    original_ranked, row_counts = quantiles.ranked, []

    def ranked_spy(counts_df, keys):
        row_counts.append(counts_df.count())
        return original_ranked(counts_df, keys)

    monkeypatch.setattr(quantiles, "ranked", ranked_spy)
    actual = quantiles.overall_quantile(scores, "score", level)
    assert actual == pytest.approx(np.quantile(VALUES, level), rel=1e-14)
    assert sum(row_counts) < len(VALUES) / 100


def test_quantile_is_exact_when_outside_approximate_bounds(scores, monkeypatch):
    monkeypatch.setattr(
        F, "percentile_approx", lambda *_: F.first(F.lit([200.0, 201.0]))
    )
    actual = quantiles.overall_quantile(scores, "score", 0.05)
    assert actual == pytest.approx(np.quantile(VALUES, 0.05), rel=1e-14)
