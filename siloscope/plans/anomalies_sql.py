"""DuckDB SQL reference implementations of the anomaly queries that use no isolation forest."""

from siloscope.plans.shared_sql import (
    COMPLETE_READINGS,
    READINGS,
    RUN_BOUNDS,
    SILO_ORDER,
    UTC_DAY,
    features,
    seconds,
)

_ADAPTIVE_WIDTH = "greatest(3, least(30, count(*) OVER (PARTITION BY silo_id) // 4))"
_FEATURES = f"{COMPLETE_READINGS}, {features('complete', _ADAPTIVE_WIDTH)}"
_EACH_FEATURE = "COLUMNS(* EXCLUDE (silo_id, entry_id, ts))"


def _z_value(column: str) -> str:
    stddev = f"stddev_pop({column}) OVER (PARTITION BY silo_id)"
    centred = f"({column} - avg({column}) OVER (PARTITION BY silo_id))"
    return f"if({stddev} < 1e-9, 0, {centred} / {stddev})"


_FLAGGED = f"""{COMPLETE_READINGS},
scored AS (
    SELECT *, round(-greatest(abs({_z_value("temperature")}), abs({_z_value("humidity")}),
        abs({_z_value("gas_value")})), 6) AS score
    FROM complete),
cutoffs AS (SELECT silo_id, quantile_cont(score, 0.05) AS cutoff FROM scored GROUP BY silo_id),
flagged AS (
    SELECT *, (score < cutoff - 1e-10)::INT AS anomaly FROM scored JOIN cutoffs USING (silo_id))"""

_LOG = f"""{_FLAGGED}, {features("flagged", _ADAPTIVE_WIDTH)},
log AS (
    SELECT silo_id, entry_id, ts, temperature, humidity, gas_value, score,
        coalesce(nullif(concat_ws(' + ',
            if(gas_value > 54, 'ELEVATED_GAS', NULL),
            if(gas_value_rate > 5, 'GAS_SPIKE', NULL),
            if(humidity > 51, 'HIGH_HUMIDITY', NULL),
            if(humidity_rate > 2, 'HUMIDITY_SPIKE', NULL),
            if(temperature_rate > 2, 'TEMP_SPIKE', NULL),
            if(round(gas_value_rolling_std, 6) > 15, 'UNSTABLE_GAS', NULL)
        ), ''), 'MULTI_SENSOR_PATTERN') AS category
    FROM features WHERE anomaly = 1)"""

ANOMALY_FEATURES = f"WITH {_FEATURES} SELECT * FROM features"

STANDARD_SCALED_FEATURES = f"""WITH {_FEATURES}
SELECT silo_id, entry_id, ts, {_z_value(_EACH_FEATURE)} FROM features"""

CONTAMINATION_CUT = f"""WITH {_FLAGGED}
SELECT silo_id, entry_id, ts, score, cutoff, anomaly FROM flagged"""

ANOMALY_LOG = f"WITH {_LOG} SELECT * FROM log"

ANOMALY_CATEGORY_COUNTS = f"""WITH {_LOG}
SELECT category, count(*) AS n_anomalies, count(DISTINCT silo_id) AS n_silos
FROM log GROUP BY ALL"""

ANOMALY_RATE_DAILY = f"""WITH {_FLAGGED}
SELECT silo_id, {UTC_DAY} AS utc_day, count(*) AS n_readings, sum(anomaly)::BIGINT AS n_anomalies,
    100 * n_anomalies / n_readings AS anomaly_pct, min(score) AS min_score
FROM flagged GROUP BY silo_id, utc_day"""

ANOMALY_FEATURE_PAIRS = f"""WITH {_FLAGGED},
pairs(x_sensor, y_sensor, x, y, anomaly) AS (
    SELECT 'gas_value', 'humidity', gas_value, humidity, anomaly FROM flagged
    UNION ALL SELECT 'temperature', 'humidity', temperature, humidity, anomaly FROM flagged
    UNION ALL SELECT 'gas_value', 'temperature', gas_value, temperature, anomaly FROM flagged)
SELECT x_sensor, y_sensor, floor(x)::BIGINT AS x_cell, floor(y)::BIGINT AS y_cell,
    count(*) FILTER (anomaly = 0) AS n_normal, count(*) FILTER (anomaly = 1) AS n_anomalies
FROM pairs GROUP BY ALL"""

ANOMALOUS_REGIONS = f"""WITH {_FLAGGED}
SELECT silo_id, {RUN_BOUNDS}, min(score) AS min_score,
    first(entry_id ORDER BY score, ts, entry_id) AS worst_entry_id
FROM (SELECT *, sum(1 - anomaly) OVER ({SILO_ORDER}) AS run FROM flagged)
WHERE anomaly = 1 GROUP BY silo_id, run"""

GAS_CREEP_WARNING = f"""WITH {COMPLETE_READINGS},
bases AS (FROM complete QUALIFY entry_id = min(entry_id) OVER (PARTITION BY silo_id, ts))
SELECT r.silo_id, r.entry_id, r.ts, b.entry_id AS base_entry_id, r.gas_value,
    r.gas_value - b.gas_value AS gas_rise, r.temperature - b.temperature AS temperature_change,
    r.humidity - b.humidity AS humidity_change,
    temperature_change > 0 AND humidity_change < 0 AS fermentation
FROM complete r ASOF JOIN bases b ON r.silo_id = b.silo_id AND r.ts - INTERVAL 2 HOURS <= b.ts
WHERE gas_rise >= 40 AND r.gas_value <= 90"""

EARLY_WARNING_LEAD_TIME = f"""WITH {READINGS},
runs AS (
    SELECT *, count(*) FILTER (gas_value <= 54) OVER ({SILO_ORDER}) AS run
    FROM clean WHERE gas_value IS NOT NULL)
SELECT silo_id, {RUN_BOUNDS}, max(gas_value) AS peak_gas,
    min(ts) FILTER (gas_value > 90) AS alarm_ts, {seconds("start_ts", "alarm_ts")} AS lead_seconds
FROM runs WHERE gas_value > 54 GROUP BY silo_id, run"""
