"""Streaming jobs over live device samples.

Order-dependent jobs store one state row per boot in a table and run the batch operators on each
micro-batch. A keyed state function would process an entire boot in one task; this approach splits
a high-volume boot into segments and avoids duplicating the rule logic.
"""

from abc import abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.functions import rules
from siloscope.functions.clock import MINUTE, period_index, add_micros
from siloscope.functions.values import finite, is_true
from siloscope.operators.alerts import apply_rules
from siloscope.operators.device import BOOT, SAMPLE_ID, boot_series, notification_timer
from siloscope.operators.upserts import KeyedTable
from siloscope.series import Series, previous, running_count
from siloscope.series.throttle import throttle
from siloscope.session import cached, computed_once, run_concurrently
from siloscope.settings import CLIMATE, MEASURES
from siloscope.sources.storage import Workspace, hash_bucket
from siloscope.streaming.job import StreamJob

SESSION_GAP = MINUTE

_SESSION_SCHEMA = "silo_id bigint, cause string, start_ts timestamp, end_ts timestamp, n_samples bigint"


class _BootStateJob(StreamJob):
    """Appends to the table ``log_name`` and persists ``memory_columns`` as per-boot state.

    A sample older than its boot's last processed sample can no longer be applied. Whether late or
    redelivered, it is written to ``late`` with a status derived from its own values.
    """

    source = "loop_samples"
    arrival = "uptime_ms"
    log_name: str
    memory_columns: str

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        schema = (
            "silo_id bigint, boot_id bigint, last_uptime_ms bigint, "
            f"last_temperature double, last_humidity double, {self.memory_columns}"
        )
        self.memory = KeyedTable(workspace, "boots", BOOT, schema, hash_bucket(*BOOT))
        self.log = workspace.table(self.log_name)
        self.late = workspace.table("late")

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        samples = boot_series(batch_df).attach(
            self.memory.read_before(batch_id, batch_df)
        )
        uptime = F.col("uptime_ms")
        last_uptime = F.col("last_uptime_ms")
        with cached(samples.rows) as samples_df:
            late_df = samples_df.where(uptime < last_uptime).withColumn(
                "status", rules.status()
            )
            self.late.append(late_df.select(*SAMPLE_ID, *MEASURES, "status"), batch_id)
            last_climate = {name: F.col(f"last_{name}") for name in CLIMATE}
            self._process(
                apply_rules(
                    samples.where(~is_true(uptime <= last_uptime)), last_climate
                ),
                batch_id,
            )

    @abstractmethod
    def _process(self, states: Series, batch_id: int) -> None:
        """Process the device states of new samples, joined with their boot's persisted state."""

    def _commit(
        self,
        states_df: DataFrame,
        log_df: DataFrame,
        batch_id: int,
        **state_columns: Column,
    ) -> None:
        """Append ``log_df`` and upsert ``state_columns`` as of each boot's latest sample."""
        state_columns = {
            f"last_{name}": F.col(name) for name in ("uptime_ms", *CLIMATE)
        } | state_columns
        boot_state_df = states_df.groupBy(*BOOT).agg(
            *[
                F.max_by(value, "uptime_ms").alias(name)
                for name, value in state_columns.items()
            ]
        )
        run_concurrently(
            self.spark,
            partial(self.log.append, log_df, batch_id),
            partial(self.memory.upsert, boot_state_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.log.read()


class DeviceRules(_BootStateJob):
    """Appends to ``commands`` at a boot's start and whenever its fan or alarm state changes."""

    log_name = "commands"
    memory_columns = "last_command struct<fan_on: boolean, status: string>"

    def _process(self, states: Series, batch_id: int) -> None:
        command = F.struct("fan_on", "status")
        with computed_once(states.scan(before=previous(command)).rows) as states_df:
            changes_df = states_df.where(
                ~command.eqNullSafe(F.coalesce("before", "last_command"))
            )
            commands_df = changes_df.select(
                *SAMPLE_ID, *CLIMATE, "fan_on", "status", "buzzer"
            )
            self._commit(states_df, commands_df, batch_id, last_command=command)


class Notifications(_BootStateJob):
    """Appends alarms that pass the cooldown to ``outbox``, with the count muted since the last one.

    Alarm samples are numbered per boot, so the count is derived from two sequence numbers.
    """

    log_name = "outbox"
    memory_columns = "n_alarms bigint, last_sent_ms bigint, last_sent_alarm bigint"

    def _process(self, states: Series, batch_id: int) -> None:
        zero, is_sent = F.lit(0), F.col("sent")
        timer = notification_timer(rules.is_alarm(), F.coalesce("last_sent_ms", zero))
        counted = states.scan(alarm=running_count(rules.is_alarm()))
        numbered = counted.with_columns(
            alarm=F.col("alarm") + F.coalesce("n_alarms", zero)
        )
        current_sent = F.when(is_sent, F.struct("uptime_ms", "alarm"))
        stored_last_sent = F.struct(
            timer.last_fired.alias("uptime_ms"),
            F.coalesce("last_sent_alarm", zero).alias("alarm"),
        )
        throttled = (
            throttle(numbered, F.col("uptime_ms"), sent=timer)
            .scan(before=previous(current_sent))
            .with_columns(before=F.coalesce("before", stored_last_sent))
        )
        with computed_once(throttled.rows) as throttled_df:
            n_muted = (F.col("alarm") - F.col("before.alarm") - 1).alias(
                "n_muted_before"
            )
            last_sent = F.coalesce(current_sent, "before")
            self._commit(
                throttled_df,
                throttled_df.where(is_sent).select(*SAMPLE_ID, "status", n_muted),
                batch_id,
                n_alarms=F.col("alarm"),
                last_sent_ms=last_sent["uptime_ms"],
                last_sent_alarm=last_sent["alarm"],
            )


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge partial sessions that overlap or are within ``SESSION_GAP`` of each other.

    A batch has at most one partial session per minute, silo and cause, which bounds the size of
    the window partitions.
    """
    keys = ["silo_id", "cause"]
    window = Window.partitionBy(*keys).orderBy("start_ts")
    max_previous_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "opens", F.col("start_ts") > add_micros(max_previous_end, SESSION_GAP)
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*keys, "session")
        .agg(*_session_aggregates("start_ts", "end_ts", F.col("n_samples")))
        .drop("session")
    )


def _session_aggregates(
    start_col: str, end_col: str, n_samples: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("start_ts"),
        F.max(end_col).alias("end_ts"),
        F.sum(n_samples).alias("n_samples"),
    ]


class AlertSessions(StreamJob):
    """Sessionises alarm events into ``sessions``, including sessions that are still open.

    Spark's session windows emit only once the watermark closes them, and drop later rows. Here each
    batch stores partial sessions that the table merges, so any event can bridge two sessions.
    """

    source = "loop_samples"
    arrival = "uptime_ms"

    def __init__(self, workspace: Workspace):
        super().__init__(workspace)
        self.sessions = workspace.table(
            "sessions",
            schema=_SESSION_SCHEMA,
            merge=merge_sessions,
            partition=hash_bucket("silo_id"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        causes = F.array(
            *[
                F.when(condition, cause)
                for cause, condition in rules.alarm_conditions().items()
            ]
        )
        return (
            stream_df.withColumn("humidity", finite("humidity"))
            .select(*SAMPLE_ID, F.explode(causes).alias("cause"))
            .dropna(subset="cause")
            .dropDuplicates([*BOOT, "uptime_ms", "cause"])
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        minute = period_index("sampled_at", SESSION_GAP).alias("minute")
        partial_sessions_df = batch_df.groupBy("silo_id", "cause", minute).agg(
            *_session_aggregates("sampled_at", "sampled_at", F.lit(1))
        )
        self.sessions.append(merge_sessions(partial_sessions_df), batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()
