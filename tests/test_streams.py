"""Test that streams recovering from a crash between write and commit match an uninterrupted run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from siloscope.errors import MissingInputError
from siloscope.jobs.anomalies import train_fleet_detector
from siloscope.operators.features import feature_table
from siloscope.plans import streams_sql
from siloscope.sources.tables import read_table
from siloscope.streaming.anomalies import AnomalyScoring, RollingFeatures
from siloscope.streaming.climate import LatestState, Resample
from siloscope.streaming.device import AlertSessions, DeviceRules, Notifications
from siloscope.streaming.ingest import FeedUpsert, UploadIngest
from tests.awkward import at, silo, table
from tests.comparing import assert_same_rows, run_sql

ANY_ORDER = "hash(*) > 0"

# (job class, SQL for the expected result, predicate selecting the rows that arrive first)
JOBS = [
    (UploadIngest, streams_sql.STREAM_UPLOAD_INGEST, ANY_ORDER),
    (FeedUpsert, streams_sql.STREAM_FEED_UPSERT, ANY_ORDER),
    (AlertSessions, streams_sql.STREAM_ALERT_SESSIONS, ANY_ORDER),
    (Resample, streams_sql.STREAM_RESAMPLE, ANY_ORDER),
    (LatestState, streams_sql.STREAM_LATEST_STATE, ANY_ORDER),
    (DeviceRules, streams_sql.STREAM_DEVICE_RULES, "uptime_ms < 300000"),
    (Notifications, streams_sql.STREAM_NOTIFICATIONS, "uptime_ms < 300000"),
    (
        RollingFeatures,
        streams_sql.STREAM_ROLLING_FEATURES,
        "ts < '2025-03-01T00:20:00Z'",
    ),
]


def run_stream_job(job, df):
    landing_dir = job.workspace.path("landing")
    df.write.parquet(landing_dir, mode="append")
    job.start(job.read_landing(landing_dir)).awaitTermination()


def run_stream_job_with_crash(job_cls, workspace, df, first_batch_filter):
    class CrashingJob(job_cls):
        def write(self, batch_df, batch_id):
            super().write(batch_df, batch_id)
            raise RuntimeError("power cut")

    run_stream_job(job_cls(workspace), df.where(first_batch_filter))
    with pytest.raises(Exception, match="power cut"):
        run_stream_job(CrashingJob(workspace), df.where(f"NOT ({first_batch_filter})"))
    run_stream_job(job_cls(workspace), df)


@pytest.mark.parametrize(
    ("job", "sql", "early"), JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_crash_between_write_and_commit_produces_no_duplicates(
    spark, awkward_fleet, workspace, job, sql, early
):
    source_df = read_table(spark, awkward_fleet, job.source)
    run_stream_job_with_crash(job, workspace, source_df, early)
    assert_same_rows(job(workspace).result(), run_sql(sql, awkward_fleet))
    run_stream_job(job(workspace), source_df.where(early))
    assert_same_rows(job(workspace).result(), run_sql(sql, awkward_fleet))


def test_live_scores_and_anomaly_log_recover_after_crash(
    spark, awkward_fleet, workspace
):
    readings_df = read_table(spark, awkward_fleet, "readings")
    expected_df = train_fleet_detector(
        feature_table(readings_df, adaptive=False), workspace
    )
    run_stream_job_with_crash(
        AnomalyScoring, workspace, readings_df, "ts < '2025-03-01T00:20:00Z'"
    )
    assert_same_rows(AnomalyScoring(workspace).result(), expected_df)
    log_df = workspace.read("live_anomalies").dropna(subset="category")
    assert_same_rows(
        log_df.select(*expected_df.columns), expected_df.where("anomaly = 1")
    )
    assert log_df.count() > 0


def test_invalid_uploads_and_pulls_are_quarantined_once(rows_of, workspace):
    # Synthetic payloads, deliberately malformed for this test.
    posts = [
        (1, 1, at(0), "field1=22"),
        (2, 1, at(0), "field1=ovf"),
        (3, None, at(0), "field1=2"),
    ]
    pulls = [
        (1, 1, at(0), 500, None),
        (2, 1, at(0), 200, '{"feeds":[{"entry_id":"x"}]}'),
    ]
    uploads = workspace.child("uploads")
    feeds = workspace.child("feeds")
    run_stream_job_with_crash(
        UploadIngest, uploads, rows_of("upload_posts", posts), "post_id < 3"
    )
    run_stream_job(FeedUpsert(feeds), rows_of("feed_pulls", pulls))
    assert sorted(uploads.read("quarantine").select("post_id").collect()) == [
        (2,),
        (3,),
    ]
    reasons_df = feeds.read("quarantine").select("pull_id", "reason", "raw_value")
    assert sorted(reasons_df.collect()) == [
        (1, "http_error", None),
        (2, "bad_entry_id", "x"),
    ]


@pytest.mark.parametrize("job", [DeviceRules, Notifications])
def test_out_of_order_gas_alarm_is_routed_to_late_table(rows_of, workspace, job):
    def make_samples(*gas_by_second):
        rows = [(1, 1, 1000 * s, at(s), 20.0, 40.0, gas, 0) for s, gas in gas_by_second]
        return rows_of("loop_samples", rows)

    run_stream_job(job(workspace), make_samples((100, 30), (300, 30)))
    run_stream_job(job(workspace), make_samples((200, 99), (300, 30), (400, 30)))
    late_df = workspace.read("late").select("uptime_ms", "status")
    assert late_df.collect() == [(200_000, "SPOILAGE ALERT!")]
    assert job(workspace).result().where("status != 'SAFE'").isEmpty()


def test_late_reading_is_routed_to_late_table_and_excluded_from_windows(
    rows_of, workspace
):
    first, late, second, third = silo(humidity=[40.0, 99.0, 42.0, 44.0])
    job = RollingFeatures(workspace)
    run_stream_job(job, rows_of("readings", [first, second]))
    run_stream_job(job, rows_of("readings", [late, second, third]))
    assert workspace.read("late").select("entry_id", "humidity").collect() == [
        (2, 99.0)
    ]
    means_df = job.result().select("entry_id", "humidity_rolling_mean")
    assert sorted(means_df.collect()) == [(1, 40), (3, 41), (4, 42)]


def test_long_run_preserves_idle_state_partitions_and_bounds_directory_count(
    workspace, tmp_path
):
    def ingest_batch(batch, boots):
        rows = [
            (1, boot, 1000 * batch, at(batch), 20.0, 40.0, batch % 2 * 99, 0)
            for boot in boots
        ]
        pq.write_table(table("loop_samples", rows), landing_dir / "_draft")
        (landing_dir / "_draft").rename(landing_dir / f"{batch}.parquet")
        query.processAllAvailable()

    def list_state_files():
        return set(Path(workspace.path("boots")).glob("*/part=*/*.parquet"))

    (landing_dir := tmp_path / "landing").mkdir()
    job = DeviceRules(workspace)
    query = job.start(job.read_landing(str(landing_dir)), every="0 seconds")
    try:
        ingest_batch(0, boots=range(10))
        initial_files = list_state_files()
        for batch in range(1, 41):
            ingest_batch(batch, boots=[0])
    finally:
        query.stop()
    (hot_dir,) = {path.parent.name for path in list_state_files() - initial_files}
    assert {
        path for path in initial_files if path.parent.name != hot_dir
    } <= list_state_files()
    for table_name in ("boots", "commands", "late"):
        assert len(list(Path(workspace.path(table_name)).iterdir())) <= 16
    assert job.result().count() == 10 + 40


def test_late_alert_merges_two_sessions(rows_of, workspace):
    def make_alert_samples(*seconds):
        samples = [
            (1, 1, 1000 * second, at(second), 20.0, 40.0, 99, 0) for second in seconds
        ]
        return rows_of("loop_samples", samples)

    job = AlertSessions(workspace)
    run_stream_job(job, make_alert_samples(0, 120, 181))
    assert job.result().count() == 3
    run_stream_job(job, make_alert_samples(60))
    assert [row.n_samples for row in job.result().orderBy("start_ts").collect()] == [
        3,
        1,
    ]


@pytest.mark.parametrize(("lateness", "mean"), [(None, 50), ("1 hour", 40)])
def test_resample_excludes_late_rows_only_when_lateness_is_set(
    rows_of, workspace, lateness, mean
):
    *on_time, late = silo(seconds=[0, 86_400, 60], humidity=[40.0, 45.0, 60.0])
    job = Resample(workspace, lateness)
    run_stream_job(job, rows_of("readings", on_time))
    run_stream_job(job, rows_of("readings", [late]))
    assert [row.humidity for row in job.result().orderBy("bucket_ts").collect()] == [
        mean,
        45,
    ]


def test_live_scoring_requires_saved_detector(workspace):
    with pytest.raises(MissingInputError, match="No detector is saved"):
        AnomalyScoring(workspace)


@pytest.fixture
def cached_columns(spark, monkeypatch):
    """Record the column names of every DataFrame persisted during a test."""
    dataframe_cls = type(spark.range(0))
    column_names = set()
    original_persist = dataframe_cls.persist

    def persist_spy(df):
        column_names.update(df.columns)
        return original_persist(df)

    monkeypatch.setattr(dataframe_cls, "persist", persist_spy)
    return column_names


def test_live_scoring_caches_scores_but_not_features(
    rows_of, workspace, cached_columns
):
    readings_df = rows_of("readings", silo(humidity=[40.0] * 59 + [90.0]))
    expected_df = train_fleet_detector(
        feature_table(readings_df, adaptive=False), workspace
    )
    cached_columns.clear()
    run_stream_job(AnomalyScoring(workspace), readings_df)
    assert (
        "raw_score" in cached_columns and "humidity_rolling_std" not in cached_columns
    )
    assert_same_rows(workspace.read("live_scores"), expected_df)


def test_rolling_features_are_written_without_caching(
    rows_of, workspace, cached_columns
):
    job = RollingFeatures(workspace)
    run_stream_job(job, rows_of("readings", silo(humidity=[40.0, 42.0])))
    assert "humidity_rolling_std" not in cached_columns
    assert sorted(job.result().select("humidity_rolling_mean").collect()) == [
        (40,),
        (41,),
    ]
