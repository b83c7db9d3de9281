"""Cooldown timers that enforce a minimum interval between the rows that fire in a series.

Whether a row fires depends on all earlier rows, but the only state a segment needs is the last
fire time. That state determines which of the segment's leading rows fires first, so a segment
compacts to a few *transitions*, each mapping a first fire time (``at``) to the state on exit
(``leaves``). Transitions of adjacent segments are compacted in the same way, level by level. A
top-down pass then gives each segment its exact initial state.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.series.segmented import Series
from siloscope.series.segments import SEGMENT
from siloscope.session import checkpoint
from siloscope.tasks import ascending, extend_schema, apply_per_group

NEVER_FIRED = -(2**62)
BLOCKS_PER_TASK = 64


@dataclass(frozen=True)
class Timer:
    """A cooldown under which ``due`` rows (all by default) fire at least ``wait`` ticks apart.

    ``last_fired`` is the initial state before a series' first row: a number, or a column that is
    constant within each series.
    """

    wait: int
    due: Column | None = None
    last_fired: Column | int = NEVER_FIRED


def throttle(series: Series, clock: Column, **timers: Timer) -> Series:
    """Evaluate timers against an integer ``clock`` that is non-decreasing within each series.

    Each timer adds two columns: ``<name>`` flags the rows that fire, and ``<name>_before`` holds
    the last fire time before the row, or null if the row is not due.
    """
    waits = {name: timer.wait for name, timer in timers.items()}
    if min(waits.values()) < 1:
        raise ValueError("A timer must wait at least one clock tick.")
    series = series.with_columns(_clock=clock)
    for name, timer in timers.items():
        due = F.lit(True) if timer.due is None else F.coalesce(timer.due, F.lit(False))
        start = F.lit(timer.last_fired).cast("bigint")
        series = series.with_columns(**{f"_due_{name}": due, f"_start_{name}": start})
    df = series.rows
    if series.segments:
        for name, wait in waits.items():
            df = (
                df.join(_segment_timers(series, name, wait), series.parts, "left")
                .withColumn(f"_start_{name}", F.coalesce("start", f"_start_{name}"))
                .drop("start")
            )

    order = series.order
    temp_cols = [
        "_clock",
        *[f"_{kind}_{name}" for name in waits for kind in ("due", "start")],
    ]
    timer_fields = ", ".join(f"{name} boolean, {name}_before bigint" for name in waits)

    def run_timers(segment: pa.Table) -> pa.Table:
        segment = ascending(segment, *order)
        times = segment["_clock"].to_numpy()
        result = segment.drop_columns(temp_cols)
        for name, wait in waits.items():
            due = segment[f"_due_{name}"].to_numpy()
            start = segment[f"_start_{name}"][0].as_py()
            fired = np.zeros(len(times), dtype=bool)
            fired[
                np.flatnonzero(due)[
                    _select_transitions(times[due], times[due], wait, start)
                ]
            ] = True
            last_fired = np.append(start, times[fired])[np.cumsum(fired) - fired]
            result = result.append_column(name, pa.array(fired))
            result = result.append_column(
                f"{name}_before", pa.array(last_fired, mask=~due)
            )
        return result

    schema = extend_schema(df.drop(*temp_cols).schema, timer_fields)
    return series.with_rows(apply_per_group(df, series.parts, run_timers, schema))


def _select_transitions(
    times: np.ndarray, exit_states: np.ndarray, wait: int, last_fired: int
) -> list[int]:
    """Return the indices of the transitions that fire.

    A single row is a transition whose exit state is its own time.
    """
    successor = np.searchsorted(times, exit_states + wait)
    selected = []
    index = np.searchsorted(times, last_fired + wait)
    while index < len(times):
        selected.append(index)
        index = successor[index]
    return selected


def _segment_timers(series: Series, name: str, wait: int) -> DataFrame:
    """Compute the initial state (``start``) of each split segment in which a row may fire."""
    may_fire = F.col(f"_due_{name}") & (
        F.col("_clock") >= F.col(f"_start_{name}") + wait
    )
    candidates_df = series.split_rows.where(may_fire).select(
        *series.parts,
        F.col(f"_start_{name}").alias("start"),
        F.col("_clock").alias("at"),
        F.col("_clock").alias("leaves"),
    )
    transitions = _compact_transitions(candidates_df, series.parts, wait)
    return checkpoint(
        _block_timers(transitions, series.keys, wait, series.segments.most_per_series)
    )


def _compact_transitions(
    transitions: DataFrame, group_cols: Sequence[str], wait: int
) -> DataFrame:
    """Reduce each block to one transition per distinct exit state."""

    def compact_block(block: pa.Table) -> pa.Table:
        block = ascending(block, "at", "leaves")
        times = block["at"].to_numpy()
        exit_states = block["leaves"].to_numpy()
        successor = np.searchsorted(times, exit_states + wait)
        terminal = np.where(successor < len(times), successor, np.arange(len(times)))
        for _ in range(len(times).bit_length()):
            terminal = terminal[terminal]
        exits = exit_states[terminal[: np.searchsorted(times, times[0] + wait) + 1]]
        indices = np.flatnonzero(np.append(exits[1:] != exits[:-1], True))
        return (
            block.take(indices)
            .drop_columns("leaves")
            .append_column("leaves", [exits[indices]])
        )

    return apply_per_group(transitions, group_cols, compact_block, transitions.schema)


def _block_timers(
    transitions: DataFrame, keys: Sequence[str], wait: int, last_block: int
) -> DataFrame:
    """Compute each block's initial timer state, recursively merging blocks if there are many."""
    transitions = transitions.withColumn(
        "parent", (F.col(SEGMENT) / BLOCKS_PER_TASK).cast("int")
    )
    if last_block >= BLOCKS_PER_TASK:
        transitions = checkpoint(transitions)
        merged_df = transitions.withColumn(SEGMENT, F.col("parent")).drop("parent")
        parent_states_df = _block_timers(
            _compact_transitions(merged_df, [*keys, SEGMENT], wait),
            keys,
            wait,
            last_block // BLOCKS_PER_TASK,
        )
        parent_states_df = parent_states_df.withColumnRenamed(SEGMENT, "parent")
        transitions = transitions.drop("start").join(
            parent_states_df, [*keys, "parent"]
        )
    block_keys = [*keys, SEGMENT]

    def propagate_state(blocks: pa.Table) -> pa.Table:
        blocks = ascending(blocks, SEGMENT, "at")
        exit_states = blocks["leaves"].to_numpy()
        start = blocks["start"][0].as_py()
        selected = _select_transitions(
            blocks["at"].to_numpy(), exit_states, wait, start
        )
        _, block_offsets = np.unique(blocks[SEGMENT].to_numpy(), return_index=True)
        starts = np.append(start, exit_states[selected])[
            np.searchsorted(selected, block_offsets)
        ]
        return (
            blocks.select(block_keys)
            .take(block_offsets)
            .append_column("start", [starts])
        )

    return apply_per_group(
        transitions,
        [*keys, "parent"],
        propagate_state,
        transitions.select(*block_keys, "start").schema,
    )
