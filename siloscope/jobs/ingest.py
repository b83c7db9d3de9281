"""Jobs that ingest readings from archived responses and CSV files."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siloscope.errors import EmptyInputError
from siloscope.operators import cleaning, profiling
from siloscope.operators.upserts import KeyedTable
from siloscope.session import cached, computed_once, run_concurrently
from siloscope.settings import MEASURES
from siloscope.sources import csv_files, feeds, snapshots
from siloscope.sources.storage import Workspace

log = logging.getLogger(__name__)

_FETCH_SCHEMA = "struct<fetched_at: timestamp, pull_id: bigint, entry_pos: int>"


def ingest_feeds(
    pulls: DataFrame,
    workspace: Workspace,
    max_readings: int | None = None,
    days: float | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish the latest valid version of each feed entry and return the latest snapshot.

    ``days`` limits the data to the last N days, ``max_readings`` caps the readings per silo, and
    ``output`` names the snapshot. Also writes ``quarantine`` and three profiling reports.
    """
    with cached(feeds.parse(pulls)) as parsed:
        workspace.save("quarantine", feeds.rejects(parsed))
        if parsed.dropna(subset="entry_pos").isEmpty():
            raise EmptyInputError(
                f"No response holds any entry; {workspace.path('quarantine')} tells why."
            )
        entries = cleaning.deduplicate_entries(feeds.get_valid_entries(parsed))
        if days is not None:
            entries = cleaning.within_last_days(entries, days)
        if max_readings is not None:
            entries = cleaning.most_recent(entries, max_readings)
        with computed_once(entries.select(*snapshots.SNAPSHOT_COLUMNS)) as readings:
            latest_snapshot, _ = run_concurrently(
                workspace.spark,
                partial(snapshots.publish, readings, workspace, output),
                partial(_write_reports, readings, workspace.child("reports")),
            )
    return latest_snapshot


def _write_reports(readings: DataFrame, reports: Workspace) -> None:
    saved = reports.save_all(
        time_range=profiling.summarise(readings),
        statistics=profiling.describe(readings),
        missing_values=profiling.missing_values(readings),
    )
    if log.isEnabledFor(logging.INFO):
        summary_exprs = (
            "nvl(sum(n_readings), 0)",
            "string(min(first_ts))",
            "string(max(last_ts))",
        )
        summary = saved["time_range"].selectExpr(*summary_exprs).first()
        log.info("Ingested %d readings from %s to %s.", *summary)


def merge_feeds(
    readings: DataFrame, pulls: DataFrame, workspace: Workspace
) -> DataFrame:
    """Upsert fetched entries into the ``history`` table, initialising it from ``readings``.

    Rows are versioned by their source ``fetch``, so an older pull never overwrites a newer one,
    even across runs. Returns the table with each row's merge ``outcome`` for this run.
    """
    history = KeyedTable(workspace, "history", ["silo_id", "entry_id"])
    if not history.exists():
        initial_rows = cleaning.distinct_readings(readings)
        history.upsert(
            initial_rows.withColumn("fetch", F.lit(None).cast(_FETCH_SCHEMA)),
            batch_id=0,
        )
    with cached(feeds.parse(pulls)) as parsed:
        workspace.save("quarantine", feeds.rejects(parsed))
        deduplicated = cleaning.deduplicate_entries(feeds.get_valid_entries(parsed))
        fetch = F.struct(*cleaning.FETCH_ORDER).alias("fetch")
        return history.merge(
            deduplicated.select(*snapshots.SNAPSHOT_COLUMNS, fetch), version="fetch"
        )


def export_snapshot(
    readings: DataFrame, workspace: Workspace, output: str | None = None
) -> DataFrame:
    """Publish the stored history as CSV, then read back and return the latest snapshot."""
    with cached(cleaning.distinct_readings(readings)) as deduplicated:
        return snapshots.publish(deduplicated, workspace, output)


def load_csv(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Write valid CSV lines to ``loaded`` and rejected files and lines to ``quarantine``."""
    with cached(csv_files.parse(files)) as parsed:
        saved = workspace.save_all(
            loaded=csv_files.get_valid_lines(parsed).drop("saved_at"),
            quarantine=csv_files.get_rejects(parsed),
        )
    return saved["loaded"]


def merge_csv(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Merge overlapping CSV files into ``csv_history``, keeping the latest row per key across runs.

    ``merged_files`` tracks processed files to prevent double counting.
    """

    def deduplicate_lines(lines: DataFrame) -> DataFrame:
        order_cols = ["saved_at", "snapshot_id", "line_no"]
        return cleaning.newest(
            lines, ["silo_id", "ts"], order_cols, n_copies=F.sum("n_copies")
        )

    history = workspace.table("csv_history", merge=deduplicate_lines)
    manifest = workspace.table("merged_files")
    run_number = history.next_number()
    file_keys = ["silo_id", "snapshot_id", "saved_at"]
    if run_number:
        # The manifest is written first, so ignore entries from runs not committed to the history.
        merged_files = manifest.read().where(F.col("run") < run_number)
        files = files.join(merged_files, file_keys, "anti")
    if not run_number or not files.isEmpty():
        new_files = files.select(*file_keys, F.lit(run_number).alias("run"))
        manifest.replace(merged_files.union(new_files) if run_number else new_files)
        lines = csv_files.get_valid_lines(csv_files.parse(files))
        history.append(
            deduplicate_lines(lines.withColumn("n_copies", F.lit(1))), run_number
        )
    return history.read().select("silo_id", "ts", *MEASURES, "snapshot_id", "n_copies")
