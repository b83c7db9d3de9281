"""DuckDB SQL reference implementations of the fan queries that require no training."""

from siloscope.plans.shared_sql import READINGS, SILO_ORDER, timer_firings, seconds


def _clip(expr: str, lower: int, upper: int) -> str:
    return f"greatest({lower}, least({upper}, {expr}))"


def _reward(humidity: str, fan_on: str, toggled: str) -> str:
    return f"""(CASE WHEN {humidity} < 50 THEN 1e0 WHEN {humidity} < 60 THEN -0.5e0 ELSE -2e0 END
        + greatest(0, 1 - abs({humidity} - 45) / 20)
        - 0.15e0 * ({fan_on})::INT - 0.5e0 * ({toggled})::INT)"""


def _after(fan_on: str, humidity: str, ambient_humidity: str) -> str:
    humidity_if_on = f"{humidity} - (0.3e0 + 0.5e0 * ({humidity} / 100))"
    return _clip(
        f"if({fan_on}, {humidity_if_on}, {humidity} + ({ambient_humidity} - {humidity}) * 0.1e0)",
        10,
        100,
    )


_SAVING = "100 * greatest(0, 1 - duty / greatest(baseline_duty, 0.001e0)) AS saving_pct"

_STEPS = f"""{READINGS},
kept AS (FROM clean WHERE temperature IS NOT NULL AND humidity IS NOT NULL),
steps AS (
    SELECT *, lead(humidity) OVER ({SILO_ORDER}) AS next_humidity,
        lead(ts) OVER ({SILO_ORDER}) AS next_ts, row_number() OVER ({SILO_ORDER}) AS step
    FROM kept QUALIFY next_ts IS NOT NULL)"""

_POLICIES = """
policies AS (
    FROM fan_policies WHERE isfinite(on_above) AND isfinite(off_below) AND off_below <= on_above)"""

_GRID_POLICIES = """
policies AS (
    SELECT *, (on_above, off_below) AS policy
    FROM (SELECT range::INT AS on_above, unnest(range(40, range + 1, 5))::INT AS off_below
        FROM range(40, 71, 5)))"""

_HYSTERESIS = """
each_policy AS (SELECT *, unnest((SELECT list(p) FROM policies p), max_depth := 2) FROM steps),
decided AS (
    SELECT *, coalesce(last_value(
        CASE WHEN humidity > on_above THEN true WHEN humidity < off_below THEN false END
        IGNORE NULLS) OVER (PARTITION BY silo_id, policy ORDER BY step), false) AS fan_on
    FROM each_policy),
replayed AS (
    SELECT *, fan_on <> lag(fan_on, 1, false) OVER (PARTITION BY silo_id, policy ORDER BY step)
        AS toggled
    FROM decided)"""

_BASELINE = f"""
baseline AS (
    SELECT *, humidity > 50 AS fan_on,
        fan_on <> lag(humidity > 50, 1, false) OVER ({SILO_ORDER}) AS toggled,
        {_reward("next_humidity", "fan_on", "toggled")} AS reward
    FROM steps)"""

_CONTROLLERS = """
finite AS (
    FROM fan_controllers WHERE isfinite(bias) AND isfinite(w_humidity) AND isfinite(w_temperature)
        AND isfinite(w_gas) AND isfinite(w_fan) AND isfinite(w_since)),
newest AS (
    FROM finite
    QUALIFY 1 = row_number() OVER (
        PARTITION BY silo_id ORDER BY saved_at DESC, controller_id DESC))"""


def _grid(controllers_table: str) -> str:
    base_score = "bias + w_humidity * h + w_temperature * temperature + w_gas * 50"
    return f"""
grid AS (
    SELECT controller_id, silo_id, temperature,
        list_min([h FOR h IN range(30, 90) IF {base_score} + w_since * 50 > 0])::INT AS on_humidity,
        list_max([h FOR h IN range(31, 91) IF {base_score} + w_fan + w_since * 50 <= 0])::INT
            AS off_humidity
    FROM (SELECT *, unnest([20, 25, 30, 35]) AS temperature FROM {controllers_table}))"""


def _closed_loop(rules_query: str, decision_expr: str) -> str:
    """Build CTEs that simulate each rule and the baseline: ``loop`` (per step) and ``totals``."""
    return f"""
tracks AS MATERIALIZED (SELECT * EXCLUDE (humidity) FROM steps),
loop AS (
    SELECT silo_id, rule, unnest([false, true]) AS plain, 0::BIGINT AS done, humidity AS h,
        false AS fan, false AS toggled, 0 AS since
    FROM steps JOIN ({rules_query}) USING (silo_id) WHERE step = 1
    UNION ALL
    SELECT silo_id, rule, plain, step, {_after("wanted", "h", "next_humidity")}, wanted,
        wanted <> fan, if(wanted <> fan, 0, least(since + 1, 500))
    FROM (SELECT l.*, step, next_humidity, if(plain, h > 50, {decision_expr}) AS wanted
        FROM loop l JOIN tracks t ON l.silo_id = t.silo_id AND step = done + 1)),
sums AS (
    SELECT silo_id, rule, plain, count(*) AS n_steps,
        fsum({_reward("h", "fan", "toggled")}) AS reward,
        avg(fan::INT) AS duty, count(*) FILTER (toggled) AS toggles
    FROM loop WHERE done > 0 GROUP BY ALL),
totals AS (
    SELECT a.* EXCLUDE (plain), b.reward AS baseline_reward, b.duty AS baseline_duty,
        b.toggles AS baseline_toggles
    FROM sums a JOIN sums b USING (silo_id, rule) WHERE b.plain AND NOT a.plain)"""


_POLICY_LOOP = _closed_loop(
    "SELECT silo_id, unnest((SELECT list(p) FROM policies p)) AS rule FROM steps WHERE step = 1",
    "CASE WHEN h > rule.on_above THEN true WHEN h < rule.off_below THEN false ELSE fan END",
)

_CONTROLLER_LOOP = _closed_loop(
    "SELECT silo_id, newest AS rule FROM newest",
    f"""rule.bias + rule.w_humidity * {_clip("h", 0, 100)}
        + rule.w_temperature * {_clip("temperature", 0, 60)}
        + rule.w_gas * {_clip("coalesce(gas_value, 0)", 0, 1023)}
        + rule.w_fan * fan::INT + rule.w_since * since > 0""",
)

FAN_BASELINE_REPLAY = f"""WITH {_STEPS}, {_BASELINE}
SELECT silo_id, entry_id, ts, {_clip("humidity", 0, 100)} AS obs_humidity,
    {_clip("temperature", 0, 60)} AS obs_temperature,
    if(gas_value IS NULL, NULL, {_clip("gas_value", 0, 1023)}) AS obs_gas, fan_on, toggled,
    least(500, step - max(if(toggled, step, 0)) OVER ({SILO_ORDER}))::INT AS since_toggle,
    count(*) FILTER (fan_on) OVER ({SILO_ORDER}) AS on_steps,
    count(*) FILTER (toggled) OVER ({SILO_ORDER}) AS toggles, reward
FROM baseline"""

FAN_RESPONSE_STEP = f"""WITH {_STEPS}
SELECT silo_id, entry_id, ts, humidity, next_humidity,
    {_after("true", "humidity", "next_humidity")} AS humidity_if_on,
    {_after("false", "humidity", "next_humidity")} AS humidity_if_off
FROM steps"""

HYSTERESIS_FAN_RUNS = f"""WITH {_STEPS}, {_POLICIES}, {_HYSTERESIS},
runs AS (
    SELECT *, count(*) FILTER (toggled) OVER (PARTITION BY silo_id, policy ORDER BY step) AS run,
        step = max(step) OVER (PARTITION BY silo_id) AS is_last
    FROM replayed)
SELECT policy, silo_id, arg_min(entry_id, step) AS start_entry_id, min(ts) AS start_ts,
    max(next_ts) AS end_ts, count(*) AS n_steps, {seconds("start_ts", "end_ts")} AS run_seconds,
    bool_or(is_last) AS still_on
FROM runs WHERE fan_on GROUP BY policy, silo_id, run"""

FAN_POLICY_COMPARISON = f"""WITH {_STEPS}, {_POLICIES}, {_HYSTERESIS}, {_BASELINE},
own AS (
    SELECT silo_id, policy, count(*) AS n_steps, count(*) FILTER (fan_on) AS on_steps,
        count(*) FILTER (toggled) AS toggles,
        sum({_reward("next_humidity", "fan_on", "toggled")}) AS reward, avg(fan_on::INT) AS duty
    FROM replayed GROUP BY ALL),
plain AS (
    SELECT silo_id, count(*) FILTER (toggled) AS baseline_toggles, sum(reward) AS baseline_reward,
        avg(fan_on::INT) AS baseline_duty
    FROM baseline GROUP BY ALL)
SELECT *, {_SAVING} FROM own JOIN plain USING (silo_id)"""

FAN_THRESHOLD_SWEEP = f"""WITH {_STEPS}, {_GRID_POLICIES}, {_HYSTERESIS},
sums AS (
    SELECT on_above, off_below, count(*) AS n_steps, count(*) FILTER (fan_on) AS on_steps,
        count(*) FILTER (toggled) AS toggles,
        count(*) FILTER (NOT fan_on AND humidity > 50) AS unvented_steps
    FROM replayed GROUP BY ALL)
SELECT *, on_steps / n_steps AS duty, (15 * on_steps + 50 * toggles) / 100 AS cost,
    rank() OVER (ORDER BY 15 * on_steps + 50 * toggles)::INT AS cost_rank
FROM sums"""

TIMED_FAN_REPLAY = f"""WITH RECURSIVE {_STEPS},
humid AS (
    SELECT *, epoch_us(ts) AS tick FROM kept WHERE humidity > 50
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY silo_id, ts)),
{timer_firings("runs", "humid", "silo_id", "tick", 780_000_000)},
starts AS (FROM humid JOIN runs USING (silo_id, tick)),
checks AS (FROM kept QUALIFY entry_id = min(entry_id) OVER (PARTITION BY silo_id, ts))
SELECT s.silo_id, s.entry_id, s.ts AS start_ts, s.ts + INTERVAL 8 MINUTES AS stop_ts, s.humidity,
    c.humidity AS recheck_humidity
FROM starts s ASOF LEFT JOIN checks c
    ON s.silo_id = c.silo_id AND s.ts + INTERVAL 13 MINUTES <= c.ts"""

CONTROLLER_THRESHOLD_GRID = f"""WITH {_CONTROLLERS}, {_grid("finite")}
SELECT * FROM grid WHERE coalesce(on_humidity, off_humidity) IS NOT NULL"""

RECOMMENDED_THRESHOLDS = f"""WITH {_CONTROLLERS}, {_grid("newest")}
SELECT silo_id, controller_id, avg(on_humidity) AS on_threshold, avg(off_humidity) AS off_threshold,
    on_threshold - off_threshold AS hysteresis
FROM grid GROUP BY silo_id, controller_id HAVING hysteresis IS NOT NULL"""

FAN_OPTIMIZATION_JOB = f"""WITH RECURSIVE {_STEPS}, {_POLICIES}, {_POLICY_LOOP}
SELECT * EXCLUDE (rule), unnest(rule), {_SAVING} FROM totals
QUALIFY 1 = row_number() OVER (PARTITION BY silo_id ORDER BY round(reward, 6) DESC, rule.policy)"""

FAN_CONTROLLER_EVALUATION_JOB = f"""WITH RECURSIVE {_STEPS}, {_CONTROLLERS}, {_CONTROLLER_LOOP}
SELECT * EXCLUDE (rule), rule.controller_id, {_SAVING} FROM totals"""

FAN_CONTROL_TRACE = f"""WITH RECURSIVE {_STEPS}, {_CONTROLLERS}, {_CONTROLLER_LOOP}
SELECT s.silo_id, entry_id, ts, if(plain, 'threshold', 'controller') AS control, fan AS fan_on,
    h AS humidity
FROM loop l JOIN steps s ON l.silo_id = s.silo_id AND done = step"""
