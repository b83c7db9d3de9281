"""Closed-loop backtests, where the fan affects the humidity used for its next decision.

The simulation is sequential, but it converges: two runs over the same readings from different
initial states become bitwise identical within a few thousand steps. The segments of a long series
therefore run in parallel from an estimated state, then rerun from the previous segment's end state.
Where boundary states still differ, e.g. with a stuck sensor, each chain of affected segments is
streamed in order through one task. The result exactly matches a single sequential run.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.functions import ventilation
from siloscope.functions.values import clip, is_true
from siloscope.functions.ventilation import OBSERVED_RANGES
from siloscope.models.fan_loop import STATE_SIZE, Block, simulate_steps
from siloscope.operators.cleaning import READING_ORDER
from siloscope.operators.fan_replay import fan_series, steps
from siloscope.series import SEGMENT, Series
from siloscope.series.segments import UNSPLIT
from siloscope.session import cached, checkpoint
from siloscope.tasks import to_vectors

TOTALS = (
    "n_steps",
    *[
        f"{prefix}{name}"
        for prefix in ("", "baseline_")
        for name in ("reward", "duty", "toggles")
    ],
    "saving_pct",
)

_OBSERVED = ("temperature", "gas_value")
_LOGGED = ("next_humidity", *_OBSERVED)
_SUMS = ("on_steps", "toggles", "comfort")
_SEGMENT_KEYS = ["silo_id", SEGMENT]
_SEGMENT_RESULT_SCHEMA = (
    f"silo_id bigint, {SEGMENT} int, settings array<array<double>>, n_steps int, "
    "start array<double>, end array<double>, "
    + ", ".join(f"{s} array<bigint>" for s in _SUMS)
)

# Sum comfort in fixed-point units of this size so that rewards do not depend on segment boundaries.
_COMFORT_UNIT = 2.0**-36

# Number of segments a chain reruns from a boundary mismatch; grows by this factor each iteration.
_MAX_CHAIN_SPAN = 8


def build_observation_segments(readings: DataFrame) -> Series:
    """Collect controller observations into one ordered ``steps`` array per silo and segment."""
    observations = [
        clip(F.coalesce(name, F.lit(0.0)), *OBSERVED_RANGES[name]).alias(name)
        for name in _OBSERVED
    ]
    series = steps(fan_series(readings))
    step = F.struct(*READING_ORDER, "humidity", "next_humidity", *observations)
    rows = series.rows.groupBy(*series.parts).agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )
    return series.with_rows(
        rows if series.segments else rows.withColumn(SEGMENT, F.lit(UNSPLIT))
    )


def with_shared_settings(
    segments: Series, settings: Sequence[Sequence[float]]
) -> Series:
    """Attach the same candidate ``settings`` to every silo."""
    candidates = F.array(
        *[F.lit([float(value) for value in candidate]) for candidate in settings]
    )
    return segments.with_columns(settings=candidates)


def with_silo_settings(segments: Series, silos: DataFrame, settings: Column) -> Series:
    """Join per-silo ``settings`` (same count and type for all), dropping silos not in ``silos``."""
    candidates = segments.per_segment(
        silos.select("silo_id", settings.alias("settings"))
    )
    return segments.with_rows(segments.rows.join(candidates, segments.parts))


def backtest(trials: Series) -> DataFrame:
    """Compute totals per silo and zero-based ``candidate``, with the first as the baseline."""
    on_steps = F.sum("on_steps")
    toggles = F.sum("toggles")
    n_steps = F.sum("n_steps")
    comfort = F.sum(F.col("comfort").cast("decimal(28)")).cast("double") * _COMFORT_UNIT
    per_rule = F.posexplode(F.arrays_zip("settings", *_SUMS)).alias("candidate", "leg")
    totals = (
        _converge_segment_totals(trials)
        .select("silo_id", "n_steps", per_rule)
        .select("silo_id", "n_steps", "candidate", "leg.*")
        .groupBy("silo_id", "candidate", "settings")
        .agg(
            n_steps.alias("n_steps"),
            (comfort - ventilation.fan_cost(on_steps, toggles)).alias("reward"),
            (on_steps / n_steps).alias("duty"),
            toggles.alias("toggles"),
        )
    )
    window = Window.partitionBy("silo_id").orderBy("candidate")
    baseline = {
        f"baseline_{n}": F.first(n).over(window) for n in ("reward", "duty", "toggles")
    }
    return totals.withColumns(baseline).withColumn(
        "saving_pct", ventilation.saving_pct()
    )


def trace(trials: Series) -> DataFrame:
    """Return the fan state and resulting humidity for each step and ``candidate``."""

    def trace_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = _initial_states(batch)
            entry_ids = batch["entry_id"].flatten()
            humidity = np.empty((len(entry_ids), state.shape[1]))
            fan_on = np.empty(humidity.shape, bool)
            for block in _simulate_segments(batch, state):
                humidity[block.positions], fan_on[block.positions] = (
                    block.humidity,
                    block.fan_on,
                )
            yield pa.record_batch(
                {
                    "silo_id": np.repeat(
                        batch["silo_id"], batch["entry_id"].value_lengths()
                    ),
                    "entry_id": entry_ids,
                    "ts": batch["ts"].flatten().cast(pa.timestamp("us", "UTC")),
                    "fan_on": to_vectors(fan_on),
                    "humidity": to_vectors(humidity),
                }
            )

    segments = _loop_inputs(trials, *READING_ORDER).rows
    if trials.segments:
        segments = segments.join(
            _converge_segment_totals(trials).select(*_SEGMENT_KEYS, "start"),
            _SEGMENT_KEYS,
        )
    id_schema = "silo_id bigint, entry_id bigint, ts timestamp"
    traced = segments.mapInArrow(
        trace_batches, f"{id_schema}, fan_on array<boolean>, humidity array<double>"
    )
    per_rule = F.posexplode(F.arrays_zip("fan_on", "humidity")).alias(
        "candidate", "step"
    )
    return traced.select("*", per_rule).select(
        "silo_id", "entry_id", "ts", "candidate", "step.*"
    )


def _loop_inputs(trials: Series, *extra_fields: str) -> Series:
    """Replace ``steps`` with one array per field the rules need, plus any ``extra_fields``.

    Tasks read these arrays without copying. Hysteresis rules need only one of a step's six fields.
    """
    step = F.col("steps")
    is_linear = F.size(F.col("settings")[0]) > 2
    return trials.with_columns(
        first_humidity=step[0]["humidity"],
        **{name: step[name] for name in ("next_humidity", *extra_fields)},
        **{name: F.when(is_linear, step[name]) for name in _OBSERVED},
    ).drop("steps")


def _converge_segment_totals(trials: Series) -> DataFrame:
    """Compute totals per segment, rerunning until each starts from its predecessor's end state."""
    trials = _loop_inputs(trials)
    initial_totals = trials.rows.mapInArrow(_run_side_by_side, _SEGMENT_RESULT_SCHEMA)
    if not trials.segments:
        return initial_totals

    initial_totals = checkpoint(initial_totals)
    totals = initial_totals.where(F.col(SEGMENT) != UNSPLIT)
    chain_span = 1
    window = Window.partitionBy("silo_id").orderBy(SEGMENT)
    is_stale = is_true(F.col("handed") != F.col("start"))
    since_stale = F.col(SEGMENT) - F.max(F.when(is_stale, F.col(SEGMENT))).over(window)
    with cached(trials.split_rows) as rows:
        while True:
            to_rerun = (
                totals.withColumn("handed", F.lag("end").over(window))
                .withColumn("since_stale", since_stale)
                .where(F.col("since_stale") < chain_span)
                .withColumn("chain", F.col(SEGMENT) - F.row_number().over(window))
                .select(*_SEGMENT_KEYS, "chain", F.col("handed").alias("start"))
            )
            if to_rerun.isEmpty():
                return initial_totals.where(F.col(SEGMENT) == UNSPLIT).union(totals)
            updated = _rerun_segments(
                rows.join(to_rerun, _SEGMENT_KEYS), in_chains=chain_span > 1
            )
            totals = checkpoint(
                totals.join(to_rerun, _SEGMENT_KEYS, "anti").unionByName(updated)
            )
            chain_span *= _MAX_CHAIN_SPAN


def _rerun_segments(segments: DataFrame, in_chains: bool) -> DataFrame:
    if not in_chains:
        return segments.mapInArrow(_run_side_by_side, _SEGMENT_RESULT_SCHEMA)
    chains = segments.repartition("silo_id", "chain").sortWithinPartitions(
        *_SEGMENT_KEYS
    )
    return chains.mapInArrow(_simulate_segment_chains, _SEGMENT_RESULT_SCHEMA)


def _run_side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (_run(batch, _initial_states(batch)) for batch in batches)


def _simulate_segment_chains(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_key = state = None
    for segment in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        if current_key != (chain_key := (segment["silo_id"][0], segment["chain"][0])):
            current_key = chain_key
            state = _initial_states(segment)
        yield _run(segment, state)


def _initial_states(batch: pa.RecordBatch) -> np.ndarray:
    """Return ``start`` if present, else the cold-start state (an estimate for later segments)."""
    if "start" in batch.schema.names:
        return np.array(batch["start"].flatten()).reshape(len(batch), -1, STATE_SIZE)
    state = np.zeros((len(batch), len(batch["settings"][0]), STATE_SIZE))
    state[..., 0] = batch["first_humidity"].to_numpy()[:, None]
    return state


def _simulate_segments(batch: pa.RecordBatch, state: np.ndarray) -> Iterator[Block]:
    offsets = batch["next_humidity"].offsets.to_numpy()
    settings = (
        batch["settings"].flatten().flatten().to_numpy().reshape(*state.shape[:2], -1)
    )
    columns = [
        batch[name].flatten().to_numpy()
        for name in _LOGGED
        if not batch[name].null_count
    ]
    return simulate_steps(columns, offsets - offsets[0], settings, state)


def _run(batch: pa.RecordBatch, state: np.ndarray) -> pa.RecordBatch:
    """Simulate a batch of segments and return their totals, advancing ``state`` in place."""
    start = state.copy()
    sums = np.zeros((len(_SUMS), *state.shape[:2]), np.int64)
    for block in _simulate_segments(batch, state):
        comfort = np.rint(ventilation.comfort_numpy(block.humidity) / _COMFORT_UNIT)
        metrics = (block.fan_on, block.toggled, comfort.astype(np.int64))
        sums[:, block.stretches] += [values.sum(axis=0) for values in metrics]
    results = {"start": start, "end": state.copy(), **dict(zip(_SUMS, sums))}
    return pa.record_batch(
        {name: batch[name] for name in (*_SEGMENT_KEYS, "settings")}
        | {"n_steps": batch["next_humidity"].value_lengths()}
        | {
            name: to_vectors(values.reshape(len(batch), -1))
            for name, values in results.items()
        }
    )
