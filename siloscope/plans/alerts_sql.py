"""DuckDB SQL reference implementations of the alert queries."""

from siloscope.plans.shared_sql import (
    BOOT_ORDER,
    DEVICE_LOG,
    READING_STATES,
    RUN_BOUNDS,
    SILO_ORDER,
    UTC_DAY,
    timer_firings,
)


def _fixed_point(expr: str, scale: int) -> str:
    return f"{expr}::VARCHAR::DECIMAL(38, 20)::DECIMAL(38, {scale})::VARCHAR"


READING_ALERT_STATUS = f"""WITH {READING_STATES}
SELECT * EXCLUDE (received_at),
    CASE buzzer WHEN 'slow' THEN 300 WHEN 'fast' THEN 150 END AS pulse_ms
FROM states"""

ALARM_STATE_COUNTS = f"""WITH {READING_STATES}
SELECT silo_id, status, count(*) AS n_readings, count(*) FILTER (fan_on) AS n_fan_on,
    count(*) / sum(count(*)) OVER (PARTITION BY silo_id) AS share
FROM states GROUP BY silo_id, status"""

EXACT_ALERTING_SILOS = f"""WITH {READING_STATES}
SELECT {UTC_DAY} AS utc_day, status, count(*) AS n_readings, count(DISTINCT silo_id) AS n_silos
FROM states GROUP BY ALL"""

ALERT_EPISODES = f"""WITH {READING_STATES},
runs AS (
    SELECT *, lead(status) OVER ({SILO_ORDER}) AS later, row_number() OVER ({SILO_ORDER})
        - row_number() OVER (PARTITION BY silo_id, status ORDER BY ts, entry_id) AS run
    FROM states)
SELECT silo_id, status, {RUN_BOUNDS}, last(later ORDER BY ts, entry_id) AS next_status,
    max(gas_value) AS peak_gas, max(humidity) AS peak_humidity
FROM runs WHERE status <> 'SAFE' GROUP BY silo_id, status, run"""

NOTIFICATION_REPLAY = f"""WITH RECURSIVE {READING_STATES},
alarms AS (SELECT *, epoch_us(ts) AS tick FROM states WHERE status <> 'SAFE'),
{timer_firings("sent", "alarms", "silo_id", "tick", 60_000_001)}
SELECT silo_id, first(entry_id ORDER BY ts, entry_id) AS entry_id, min(ts) AS ts,
    first(status ORDER BY ts, entry_id) AS status, count(*) - 1 AS n_muted
FROM alarms ASOF JOIN sent USING (silo_id, tick) GROUP BY silo_id, sent.tick"""

FAN_RUNTIME_DAILY = f"""WITH {READING_STATES},
spans AS (
    SELECT silo_id, fan_on, epoch_us(ts) AS since,
        epoch_us(lead(ts, 1, ts) OVER ({SILO_ORDER})) AS until,
        fan_on AND NOT lag(fan_on, 1, false) OVER ({SILO_ORDER}) AS starts
    FROM states),
days AS (
    SELECT *, unnest(generate_series(since - since % 86400000000, until, 86400000000)) AS midnight
    FROM spans),
pieces AS (
    SELECT *, (least(until, midnight + 86400000000) - greatest(since, midnight)) / 1e6 AS covered
    FROM days)
SELECT silo_id, make_timestamp(midnight)::DATE AS utc_day, sum(covered) AS covered_seconds,
    sum(if(fan_on, covered, 0)) AS on_seconds,
    count(*) FILTER (starts AND since >= midnight) AS n_starts
FROM pieces GROUP BY ALL"""

DASHBOARD_LATEST_STATE = f"""WITH {READING_STATES}
SELECT silo_id, entry_id, ts, {_fixed_point("temperature", 1)} AS temperature_text,
    {_fixed_point("humidity", 1)} AS humidity_text, gas_value, status,
    if(status = 'SAFE', 'safe', 'danger') AS banner, if(fan_on, 'PURGING AIR', 'OFF') AS fan_text,
    if(motion = 1, 'MOVEMENT DETECTED!', 'No Motion') AS motion_text
FROM states QUALIFY lead(ts) OVER ({SILO_ORDER}) IS NULL"""

DEVICE_MONITOR_JOB = (
    f"WITH RECURSIVE {DEVICE_LOG} SELECT * EXCLUDE (tick) FROM device_log"
)

ALERT_NOTIFICATIONS = f"""WITH RECURSIVE {DEVICE_LOG},
texts(status, alert_level, sentence) AS (VALUES
    ('SPOILAGE ALERT!', 'CRITICAL ALERT', 'The gas level points to spoilage or smoke in the silo.'),
    ('HIGH HUMIDITY ALERT!', 'CLIMATE ALERT',
        'The humidity is too high, so the fan is airing the silo.'),
    ('INTRUDER DETECTED!', 'SECURITY ALERT', 'The hatch sensor has picked up motion.'))
SELECT silo_id, boot_id, uptime_ms, sampled_at, status, alert_level,
    alert_level || ': ' || sentence AS message, replace(message, ' ', '%20') AS message_escaped
FROM device_log JOIN texts USING (status) WHERE notified"""

UPLOAD_PAYLOAD_EXPORT = f"""WITH RECURSIVE {DEVICE_LOG}
SELECT silo_id, boot_id, uptime_ms, sampled_at, {_fixed_point("temperature", 2)} AS field1,
    {_fixed_point("humidity", 2)} AS field2, gas_value::VARCHAR AS field3,
    motion::VARCHAR AS field4,
    printf('&field1=%s&field2=%s&field3=%s&field4=%s', field1, field2, field3, field4) AS payload
FROM device_log WHERE uploaded"""

_DEVICE_RUNS = f"""{DEVICE_LOG},
runs AS (
    SELECT *, lag(if(notified, status, NULL) IGNORE NULLS) OVER ({BOOT_ORDER}) AS last_sent,
        row_number() OVER ({BOOT_ORDER})
        - row_number() OVER (PARTITION BY silo_id, boot_id, status ORDER BY uptime_ms) AS run
    FROM device_log)"""

MUTED_GAS_ALERTS = f"""WITH RECURSIVE {_DEVICE_RUNS}
SELECT silo_id, boot_id, min(uptime_ms) AS start_ms, max(uptime_ms) AS end_ms,
    max(gas_value) AS peak_gas, coalesce(first(last_sent ORDER BY uptime_ms), 'BOOT') AS muted_by,
    min(uptime_ms) FILTER (notified) - start_ms AS delay_ms
FROM runs WHERE gas_value > 90 GROUP BY silo_id, boot_id, run
HAVING NOT first(notified ORDER BY uptime_ms)"""

ALERTS_MISSED_BY_UPLOADS = f"""WITH RECURSIVE {_DEVICE_RUNS},
episodes AS (
    SELECT silo_id, status, NOT bool_or(uploaded) AS missed
    FROM runs WHERE status <> 'SAFE' GROUP BY silo_id, boot_id, status, run)
SELECT silo_id, status, count(*) AS n_episodes, count(*) FILTER (missed) AS n_missed,
    100 * n_missed / n_episodes AS missed_pct
FROM episodes GROUP BY silo_id, status"""
