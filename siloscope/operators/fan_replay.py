"""Open-loop replay of fan rules, where the simulated fan does not affect the logged humidity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siloscope.functions import ventilation
from siloscope.functions.clock import MINUTE, seconds_between, add_micros
from siloscope.functions.values import clip, is_true
from siloscope.operators.cleaning import READING_ID, normalise, silo_series
from siloscope.operators.fan_policies import Policy
from siloscope.series import Series, following, latest, previous, running_count
from siloscope.series.asof import first_at_or_after
from siloscope.series.throttle import Timer, throttle
from siloscope.session import checkpoint
from siloscope.settings import CLIMATE, FAN_HUMIDITY, SENSORS

SWEEP_LEVELS = range(40, 71, 5)

Bounds = tuple[float, float]


def fan_series(readings: DataFrame) -> Series:
    """Return each silo's readings that have both temperature and humidity."""
    return silo_series(readings, SENSORS, required=CLIMATE)


def is_step() -> Column:
    return F.col("next_humidity").isNotNull()


def steps(series: Series) -> Series:
    """Add ``next_humidity`` from the following reading and drop each silo's last reading."""
    return series.scan(next_humidity=following("humidity")).where(is_step())


def baseline_steps(series: Series) -> DataFrame:
    """Return per-step observations, toggles, running totals and reward for the baseline policy."""
    fan_on = F.col("fan_on")
    toggled = F.col("toggled")
    step = F.col("step")
    replayed = (
        series.with_columns(fan_on=F.col("humidity") > FAN_HUMIDITY)
        .scan(
            next_humidity=following("humidity"),
            was_on=previous(fan_on),
            step=running_count(),
        )
        .where(is_step())
        .with_columns(toggled=fan_on != is_true(F.col("was_on")))
        .scan(
            last_toggle=latest(F.when(toggled, step)),
            on_steps=running_count(fan_on),
            toggles=running_count(toggled),
        )
    )
    since_toggle = step - F.coalesce("last_toggle", F.lit(0))
    cost = ventilation.fan_cost(fan_on.cast("int"), toggled.cast("int"))
    ranges = ventilation.OBSERVED_RANGES
    return replayed.select(
        *READING_ID,
        clip("humidity", *ranges["humidity"]).alias("obs_humidity"),
        clip("temperature", *ranges["temperature"]).alias("obs_temperature"),
        clip("gas_value", *ranges["gas_value"]).alias("obs_gas"),
        fan_on,
        toggled,
        clip(since_toggle, 0, ventilation.MAX_STEPS_SINCE_TOGGLE)
        .cast("int")
        .alias("since_toggle"),
        "on_steps",
        "toggles",
        (ventilation.comfort("next_humidity") - cost).alias("reward"),
    )


def _with_fan_states(series: Series, bounds: Sequence[Bounds]) -> Series:
    """Add the current (``on_<i>``) and previous (``was_<i>``) fan state for each pair of bounds.

    With hysteresis, the state equals the most recent on/off command, so no recursion is needed.
    """
    commands = [
        f"CASE WHEN humidity > {on}D THEN true WHEN humidity < {off}D THEN false END"
        for on, off in bounds
    ]
    scanned = series.scan(
        next_humidity=following("humidity"),
        position=running_count(),
        **{
            f"was_{index}": previous(F.expr(command))
            for index, command in enumerate(commands)
        },
    )
    states = {}
    for index, command in enumerate(commands):
        states[f"was_{index}"] = F.expr(f"coalesce(was_{index}, false)")
        states[f"on_{index}"] = F.expr(f"coalesce({command}, was_{index}, false)")
    return scanned.with_columns(**states)


def _switching_totals(index: int) -> list[Column]:
    return [
        F.expr(f"sum(int(on_{index})) AS on_steps"),
        F.expr(f"sum(int(on_{index} != was_{index})) AS toggles"),
    ]


def compare_policies(series: Series, policies: Sequence[Policy]) -> DataFrame:
    """Compare reward, duty cycle and toggle count with the baseline, per silo and policy."""
    bounds = [
        ventilation.BASELINE_BOUNDS,
        *[(p.on_above, p.off_below) for p in policies],
    ]
    totals = [
        F.struct(F.lit(policy.policy).alias("policy"), *_switching_totals(index))
        for index, policy in enumerate(policies, start=1)
    ]

    def compute_reward(prefix: str) -> Column:
        cost = ventilation.fan_cost(
            F.col(f"{prefix}on_steps"), F.col(f"{prefix}toggles")
        )
        return F.col("comfort") - cost

    return (
        _with_fan_states(series, bounds)
        .rows.where(is_step())
        .groupBy("silo_id")
        .agg(
            F.count("*").alias("n_steps"),
            F.sum(ventilation.comfort("next_humidity")).alias("comfort"),
            F.struct(*_switching_totals(0)).alias("baseline"),
            F.array(*totals).alias("totals"),
        )
        .select("*", F.inline("totals"))
        .select(
            "silo_id",
            "policy",
            "n_steps",
            "on_steps",
            "toggles",
            compute_reward("").alias("reward"),
            (F.col("on_steps") / F.col("n_steps")).alias("duty"),
            F.col("baseline.toggles").alias("baseline_toggles"),
            compute_reward("baseline.").alias("baseline_reward"),
            (F.col("baseline.on_steps") / F.col("n_steps")).alias("baseline_duty"),
        )
        .withColumn("saving_pct", ventilation.saving_pct())
    )


def sweep_thresholds(series: Series, levels: Sequence[int] = SWEEP_LEVELS) -> DataFrame:
    """Compute fleet-wide running cost and unventilated humid steps for each pair of ``levels``."""
    bounds = [(on, off) for on in levels for off in levels if off <= on]
    structs_sql = ", ".join(
        f"struct({on} AS on_above, {off} AS off_below, on_{index} AS is_on, was_{index} AS was_on)"
        for index, (on, off) in enumerate(bounds)
    )
    state_columns = [
        f"{state}_{index}" for index in range(len(bounds)) for state in ("on", "was")
    ]
    exact_cost = F.expr(
        f"{ventilation.RUNNING_COST}BD * on_steps + {ventilation.TOGGLE_COST}BD * toggles"
    )
    # Aggregate before exploding: fan states are highly correlated, so few combinations occur.
    return (
        _with_fan_states(series, bounds)
        .rows.where(is_step())
        .groupBy((F.col("humidity") > FAN_HUMIDITY).alias("humid"), *state_columns)
        .count()
        .selectExpr("humid", "count", f"inline(array({structs_sql}))")
        .groupBy("on_above", "off_below")
        .agg(
            F.expr("sum(count) AS n_steps"),
            F.expr("sum(if(is_on, count, 0)) AS on_steps"),
            F.expr("sum(if(is_on != was_on, count, 0)) AS toggles"),
            F.expr("sum(if(humid AND NOT is_on, count, 0)) AS unvented_steps"),
        )
        .withColumns(
            {
                "duty": F.col("on_steps") / F.col("n_steps"),
                "cost": exact_cost.cast("double"),
                "cost_rank": F.rank().over(
                    Window.partitionBy("n_steps").orderBy(exact_cost)
                ),
            }
        )
    )


def fan_runs(series: Series, policies: Sequence[Policy]) -> DataFrame:
    """Return the intervals during which the fan runs under each policy.

    Only on/off transitions are kept, and each start is paired with the next transition.
    """
    transitions = []
    for index, policy in enumerate(policies):
        is_on = F.col(f"on_{index}") & is_step()
        transition = F.struct(
            F.lit(policy.policy).alias("policy"), is_on.alias("starts")
        )
        transitions.append(F.when(is_on != F.col(f"was_{index}"), transition))
    event = F.struct("ts", "position", (~is_step()).alias("is_last"))
    return (
        _with_fan_states(series, [(p.on_above, p.off_below) for p in policies])
        .keep(event.alias("moment"), F.inline(F.array(*transitions)))
        .where(F.col("policy").isNotNull())
        .by("policy")
        .scan(stop=following("moment"))
        .where("starts")
        .select(
            "policy",
            "silo_id",
            F.col("entry_id").alias("start_entry_id"),
            F.col("ts").alias("start_ts"),
            F.col("stop.ts").alias("end_ts"),
            (F.col("stop.position") - F.col("moment.position")).alias("n_steps"),
            seconds_between("ts", "stop.ts").alias("run_seconds"),
            F.col("stop.is_last").alias("still_on"),
        )
    )


def timed_runs(
    readings: DataFrame, run_minutes: int = 8, rest_minutes: int = 5
) -> DataFrame:
    """Return the runs of a fan that follows a fixed run/rest cycle once triggered by humidity."""
    cycle = (run_minutes + rest_minutes) * MINUTE
    valid = normalise(readings, CLIMATE).dropna(subset=CLIMATE)
    humid = silo_series(valid.where(F.col("humidity") > FAN_HUMIDITY), ["humidity"])
    starts = throttle(humid, F.unix_micros("ts"), starts=Timer(wait=cycle)).where(
        "starts"
    )
    run_starts = checkpoint(starts.select(*READING_ID, "humidity"))
    return first_at_or_after(
        run_starts, add_micros("ts", cycle), valid, ["humidity"]
    ).select(
        "silo_id",
        "entry_id",
        F.col("ts").alias("start_ts"),
        add_micros("ts", run_minutes * MINUTE).alias("stop_ts"),
        "humidity",
        F.col("found.humidity").alias("recheck_humidity"),
    )
