"""DuckDB reference SQL for the streaming queries' final results, computed over the full input."""

from siloscope.plans.ingest_sql import FEED_ENTRIES
from siloscope.plans.shared_sql import (
    BOOT_ORDER,
    COMPLETE_READINGS,
    DEVICE_LOG,
    READING_STATES,
    READINGS,
    SAMPLE_STATES,
    SAMPLES,
    SILO_ORDER,
    TYPED_FIELDS,
    features,
    garbled,
)

_FIELDS = ("field1", "field2", "field3", "field4")
_LAST_VALUES = ", ".join(
    f"[piece[8:] FOR piece IN split(body, '&') IF piece ^@ '{field}='][-1] AS {field}"
    for field in _FIELDS
)

STREAM_UPLOAD_INGEST = f"""
WITH posts AS (
    SELECT DISTINCT post_id, silo_id, received_at AS ts, {_LAST_VALUES} FROM upload_posts)
SELECT post_id, silo_id, ts, {TYPED_FIELDS} FROM posts
WHERE silo_id IS NOT NULL AND coalesce({", ".join(_FIELDS)}) IS NOT NULL
    AND NOT ({" OR ".join(map(garbled, _FIELDS))})"""

STREAM_FEED_UPSERT = f"WITH {FEED_ENTRIES} SELECT * FROM winners"

STREAM_DEVICE_RULES = f"""WITH {SAMPLE_STATES}
SELECT * EXCLUDE (gas_value, motion) FROM states
QUALIFY (fan_on, status) IS DISTINCT FROM lag((fan_on, status)) OVER ({BOOT_ORDER})"""

STREAM_NOTIFICATIONS = f"""WITH RECURSIVE {DEVICE_LOG}
SELECT silo_id, boot_id, uptime_ms, sampled_at, status,
    muted - lag(muted, 1, 0) OVER ({BOOT_ORDER}) AS n_muted_before
FROM (SELECT *, count(*) FILTER (status <> 'SAFE' AND NOT notified) OVER ({BOOT_ORDER}) AS muted
    FROM device_log)
WHERE notified"""

STREAM_ALERT_SESSIONS = f"""WITH {SAMPLES},
triggers AS (
    SELECT silo_id, sampled_at, 'gas' AS cause FROM samples WHERE gas_value > 90
    UNION ALL SELECT silo_id, sampled_at, 'humidity' FROM samples WHERE humidity > 60
    UNION ALL SELECT silo_id, sampled_at, 'motion' FROM samples WHERE motion = 1),
pauses AS (
    SELECT *, sampled_at - lag(sampled_at) OVER (PARTITION BY silo_id, cause ORDER BY sampled_at)
        > INTERVAL 60 SECONDS AS opens
    FROM triggers),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY silo_id, cause ORDER BY sampled_at) AS run
    FROM pauses)
SELECT silo_id, cause, min(sampled_at) AS start_ts, max(sampled_at) AS end_ts, count(*) AS n_samples
FROM numbered GROUP BY silo_id, cause, run"""

STREAM_RESAMPLE = f"""WITH {READINGS}
SELECT silo_id, to_timestamp(floor(epoch_us(ts) / 1200e6) * 1200) AS bucket_ts,
    count(*) AS n_readings, avg(temperature) AS temperature, avg(humidity) AS humidity
FROM clean GROUP BY ALL"""

STREAM_LATEST_STATE = f"""WITH {READING_STATES}
SELECT * EXCLUDE (received_at, buzzer) FROM states QUALIFY lead(ts) OVER ({SILO_ORDER}) IS NULL"""

STREAM_ROLLING_FEATURES = f"""WITH {COMPLETE_READINGS}, {features("complete", "30")}
SELECT * FROM features"""
