"""DuckDB reference SQL for the data-quality queries."""

from siloscope.plans.shared_sql import (
    FILLED_READINGS,
    READINGS,
    RUN_BOUNDS,
    SAMPLES,
    SILO_ORDER,
    seconds,
)

READINGS_SUMMARY = f"""
SELECT silo_id, count(*) AS n_rows, count(DISTINCT entry_id) AS n_readings,
    n_rows - n_readings AS n_repeats, min(ts) AS first_ts, max(ts) AS last_ts,
    {seconds("first_ts", "last_ts")} / 3600 AS span_hours
FROM readings GROUP BY silo_id"""

SENSOR_DESCRIBE = f"""WITH {READINGS}
SELECT silo_id, sensor, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM clean UNPIVOT INCLUDE NULLS (value FOR sensor IN (temperature, humidity, gas_value, motion))
GROUP BY ALL"""

MISSING_VALUE_REPORT = f"""WITH {READINGS}
SELECT silo_id, sensor, count(*) AS n_readings, count(*) - count(value) AS n_missing,
    100 * n_missing / n_readings AS missing_pct
FROM clean UNPIVOT INCLUDE NULLS (value FOR sensor IN (temperature, humidity, gas_value))
GROUP BY silo_id, sensor HAVING n_missing > 0"""

GAP_INTERPOLATION = f"""WITH {FILLED_READINGS}
SELECT silo_id, entry_id, ts, seq, temperature, humidity, gas_value,
    temperature_filled, humidity_filled
FROM filled"""

REPORTING_GAPS = f"""WITH {READINGS},
intervals AS (
    SELECT silo_id, entry_id, ts AS gap_start, lead(ts) OVER ({SILO_ORDER}) AS gap_end,
        {seconds("gap_start", "gap_end")} AS gap_seconds
    FROM clean)
SELECT *, median(gap_seconds) OVER (PARTITION BY silo_id) AS median_seconds
FROM intervals QUALIFY gap_seconds > 60 AND gap_seconds > 5 * median_seconds"""

LATE_ARRIVAL_REPORT = f"""WITH {READINGS},
arrivals AS (
    SELECT *, max(ts) OVER (PARTITION BY silo_id ORDER BY received_at, entry_id) AS newest,
        {seconds("ts", "newest")} AS late
    FROM clean)
SELECT silo_id, count(*) AS n_readings, count(*) FILTER (late > 0) AS n_late,
    count(*) FILTER (late > 600) AS n_over_10min, max(late) AS max_late_seconds,
    max({seconds("ts", "received_at")}) AS max_delay_seconds
FROM arrivals GROUP BY silo_id"""

STUCK_SENSOR_RUNS = f"""WITH {READINGS},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY silo_id, sensor ORDER BY ts, entry_id)
        - row_number() OVER (PARTITION BY silo_id, sensor, value ORDER BY ts, entry_id) AS run
    FROM clean UNPIVOT (value FOR sensor IN (temperature, humidity, gas_value)))
SELECT silo_id, sensor, {RUN_BOUNDS}, value AS stuck_value
FROM runs GROUP BY silo_id, sensor, value, run HAVING count(*) >= 30"""

SENSOR_MISREAD_RUNS = f"""WITH {SAMPLES},
neighbours AS (
    SELECT *, count(value) OVER boot AS run,
        lag(value, 1, 0) OVER boot AS earlier, lead(value) OVER boot AS later
    FROM samples UNPIVOT INCLUDE NULLS (value FOR sensor IN (temperature, humidity))
    WINDOW boot AS (PARTITION BY silo_id, boot_id, sensor ORDER BY uptime_ms))
SELECT silo_id, boot_id, sensor, min(uptime_ms) AS start_ms, max(uptime_ms) AS end_ms,
    count(*) AS n_samples, max(earlier) AS held_value, max(later) AS next_value
FROM neighbours WHERE value IS NULL GROUP BY silo_id, boot_id, sensor, run"""
