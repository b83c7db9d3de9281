"""DuckDB reference SQL for the forecast queries that have a closed-form solution."""

from siloscope.plans.shared_sql import (
    BIN_ORDER,
    FILLED_READINGS,
    READINGS,
    REGULAR_SERIES,
    SILO_ORDER,
    UTC_DAY,
)

_DIFFERENCES = f"""{REGULAR_SERIES},
differences AS (
    SELECT *, value - lag(value) OVER ({BIN_ORDER}) AS difference,
        row_number() OVER ({BIN_ORDER}) AS n_bins,
        row_number() OVER ({BIN_ORDER} DESC)::INT AS recency
    FROM series)"""


def _first_order_forecasts(origin_filter: str) -> str:
    return f"""{_DIFFERENCES},
pairs AS (SELECT *, lag(difference) OVER ({BIN_ORDER}) AS earlier FROM differences),
models AS (
    SELECT *, sum(earlier * earlier) OVER ({BIN_ORDER}) AS denominator,
        if(n_bins >= 40 AND denominator >= 1e-12,
            greatest(-1, least(1, sum(difference * earlier) OVER ({BIN_ORDER}) / denominator)),
            0) AS phi,
        max(value) OVER ({BIN_ORDER} ROWS BETWEEN 1 FOLLOWING AND 144 FOLLOWING) AS coming_peak
    FROM pairs),
forecasts AS (
    SELECT *, to_timestamp((bin + step) * 1200) AS ts, value + coalesce(difference, 0)
        * sum(pow(phi, step)) OVER (PARTITION BY silo_id, target, bin ORDER BY step) AS predicted
    FROM (SELECT *, unnest(generate_series(1, 144))::INT AS step FROM models WHERE {origin_filter}))"""


def _scaled(column: str) -> str:
    return f"""min({column}) OVER (PARTITION BY silo_id) AS {column}_min,
        max({column}) OVER (PARTITION BY silo_id) AS {column}_max,
        coalesce(({column} - {column}_min) / nullif({column}_max - {column}_min, 0), 0) AS {column}_scaled"""


_SCALED = f"""{FILLED_READINGS},
scaled AS (
    SELECT silo_id, entry_id, ts, {_scaled("temperature")}, {_scaled("humidity")} FROM filled)"""

RESAMPLE_20MIN = f"WITH {REGULAR_SERIES} SELECT * EXCLUDE (bin) FROM series"

RECENT_HISTORY = f"""WITH {_DIFFERENCES}
SELECT silo_id, target, bucket_ts, recency, value, difference
FROM differences WHERE recency <= 216"""

ARIMA_110_FORECAST = f"""WITH {_first_order_forecasts("recency = 1")}
SELECT silo_id, target, step, ts, phi, predicted FROM forecasts"""

MOLD_RISK_WARNING = f"""WITH {_first_order_forecasts("recency = 1")}
SELECT silo_id, bool_or(breach) AS at_risk, min(ts) FILTER (breach) AS first_breach,
    (min(step) FILTER (breach) - 1) / 3 AS hours_until,
    count(*) FILTER (breach) / 3 AS duration_hours
FROM (SELECT *, round(predicted, 6) >= 65 AS breach FROM forecasts)
WHERE target = 'humidity' GROUP BY silo_id"""

MOLD_WARNING_BACKTEST = f"""WITH {_first_order_forecasts("n_bins % 72 = 0 AND recency > 144")}
SELECT silo_id, bucket_ts AS origin_ts, round(max(predicted), 6) >= 65 AS warned,
    round(max(coming_peak), 6) >= 65 AS occurred
FROM forecasts WHERE target = 'humidity' GROUP BY ALL"""

MOLD_ZONE_EXPOSURE = f"""WITH {READINGS},
days AS (
    SELECT silo_id, {UTC_DAY} AS utc_day, count(*) AS n_readings,
        count(*) FILTER (temperature BETWEEN 20 AND 40 AND humidity >= 65) AS n_zone
    FROM clean WHERE temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY ALL)
SELECT *, 100 * n_zone / n_readings AS zone_pct,
    rank() OVER (PARTITION BY utc_day ORDER BY zone_pct DESC) AS day_rank
FROM days"""

MINMAX_SCALED_CLIMATE = f"WITH {_SCALED} SELECT * FROM scaled"

LOOKBACK_SEQUENCES = f"""WITH {_SCALED}
SELECT silo_id, entry_id, ts, list([temperature_scaled, humidity_scaled])
        OVER ({SILO_ORDER} ROWS BETWEEN 72 PRECEDING AND 1 PRECEDING) AS history,
    temperature_scaled, humidity_scaled,
    if(row_number() OVER ({SILO_ORDER}) - 72
        <= (count(*) OVER (PARTITION BY silo_id) - 72) * 4 // 5, 'train', 'test') AS split
FROM scaled QUALIFY len(history) = 72"""
