import os

import pytest

from siloscope.series.segments import (
    DEFAULT_SEGMENT_ROWS,
    SEGMENT_ROWS_SETTING,
    plan_segments,
)
from siloscope.session import CHECKPOINT_SETTING, build_session
from siloscope.sources.storage import Workspace
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_fleet():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_fleet():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_fleet(data_dir)
    return str(data_dir)


@pytest.fixture
def segment_rows(spark, monkeypatch):
    """Yield a segment size setter; on teardown, assert that a non-default size caused a split."""
    plans = []

    def plan_segments_spy(*args):
        plans.append(plan_segments(*args))
        return plans[-1]

    monkeypatch.setattr("siloscope.series.segmented.plan_segments", plan_segments_spy)
    yield lambda num_rows: spark.conf.set(SEGMENT_ROWS_SETTING, num_rows)
    size = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    spark.conf.unset(SEGMENT_ROWS_SETTING)
    assert any(plans) or size == DEFAULT_SEGMENT_ROWS


@pytest.fixture
def rows_of(spark):
    """Return a factory that builds a DataFrame from tuples using the named table's schema."""
    return lambda name, rows: spark.createDataFrame(awkward.table(name, rows))


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, tmp_path / "out")
