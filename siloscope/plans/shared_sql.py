"""DuckDB fragments shared by the SQL statements of the queries' results.

The ``*_sql`` modules say what each query returns in the plainest way, without regard to scale and
without using the library's code or constants. The tests compare the queries with them.
"""

READINGS = """
clean AS (
    SELECT DISTINCT silo_id, entry_id, ts, received_at,
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(humidity), humidity, NULL) AS humidity,
        if(isfinite(gas_value), gas_value, NULL) AS gas_value,
        coalesce(motion, 0) AS motion
    FROM readings)"""

COMPLETE_READINGS = f"""{READINGS},
complete AS (
    FROM clean WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND gas_value IS NOT NULL)"""

SILO_ORDER = "PARTITION BY silo_id ORDER BY ts, entry_id"
BOOT_ORDER = "PARTITION BY silo_id, boot_id ORDER BY uptime_ms"
UTC_DAY = "make_timestamp(epoch_us(ts))::DATE"

FAN_ON = "coalesce(humidity > 50 OR gas_value > 90, false)"
STATUS = """CASE WHEN gas_value > 90 THEN 'SPOILAGE ALERT!'
    WHEN humidity > 60 THEN 'HIGH HUMIDITY ALERT!'
    WHEN motion = 1 THEN 'INTRUDER DETECTED!' ELSE 'SAFE' END"""
BUZZER = """CASE WHEN gas_value > 90 THEN 'solid' WHEN humidity > 60 THEN 'slow'
    WHEN motion = 1 THEN 'fast' ELSE 'off' END"""

RUN_BOUNDS = """first(entry_id ORDER BY ts, entry_id) AS start_entry_id,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings"""


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def states(source: str, order: str) -> str:
    """``states``: the rows of ``source`` with held climate values, fan, status and buzzer."""
    return f"""
held AS (
    SELECT * REPLACE (
        coalesce(last_value(temperature IGNORE NULLS) OVER ({order}), 0) AS temperature,
        coalesce(last_value(humidity IGNORE NULLS) OVER ({order}), 0) AS humidity)
    FROM {source}),
states AS (SELECT *, {FAN_ON} AS fan_on, {STATUS} AS status, {BUZZER} AS buzzer FROM held)"""


def timer_firings(
    name: str, source: str, keys: str, clock: str, wait: int, earliest: str = "true"
) -> str:
    """``name``: the keys and ``tick`` at which a timer fires. Needs ``WITH RECURSIVE``."""
    same_series = " AND ".join(f"a.{key} = b.{key}" for key in keys.split(", "))
    return f"""
{name}_ticks AS (SELECT DISTINCT {keys}, {clock} AS tick FROM {source}),
{name}_links AS MATERIALIZED (
    SELECT a.*, b.tick AS successor
    FROM {name}_ticks a ASOF JOIN {name}_ticks b ON {same_series} AND a.tick + {wait} <= b.tick),
{name} AS (
    SELECT {keys}, min(tick) AS tick FROM {name}_ticks WHERE {earliest} GROUP BY {keys}
    UNION ALL
    SELECT {keys}, successor FROM {name} JOIN {name}_links USING ({keys}, tick))"""


def trimmed(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def number(text: str) -> str:
    """The text as a plain decimal number below 1e9 in size, else null."""
    text = trimmed(text)
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND abs({value}) < 1e9, {value}, NULL)"


def garbled(text: str, missing: str = "'nan'") -> str:
    """Whether the text is neither a number nor a way of writing a missing one."""
    return f"coalesce({number(text)} IS NULL AND lower({trimmed(text)}) NOT IN ({missing}), false)"


SAMPLES = """
samples AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(temperature), temperature, NULL) AS temperature,
        if(isfinite(humidity), humidity, NULL) AS humidity)
    FROM loop_samples)"""

READING_STATES = f"{READINGS}, {states('clean', SILO_ORDER)}"
SAMPLE_STATES = f"{SAMPLES}, {states('samples', BOOT_ORDER)}"

DEVICE_LOG = f"""{SAMPLE_STATES},
alarms AS (FROM states WHERE status <> 'SAFE'),
{timer_firings("sent", "alarms", "silo_id, boot_id", "uptime_ms", 60001, "tick > 60000")},
{timer_firings("uploads", "states", "silo_id, boot_id", "uptime_ms", 20001, "tick > 20000")},
device_log AS (
    SELECT s.*, sent.tick IS NOT NULL AS notified, uploads.tick IS NOT NULL AS uploaded
    FROM (SELECT *, uptime_ms AS tick FROM states) s
    LEFT JOIN sent USING (silo_id, boot_id, tick)
    LEFT JOIN uploads USING (silo_id, boot_id, tick))"""

TYPED_FIELDS = f"""{number("field1")} AS temperature, {number("field2")} AS humidity,
    {number("field3")} AS gas_value, coalesce(trunc({number("field4")}), 0)::INT AS motion"""


def _interpolated(name: str, order: str, position: str, limit: str = "true") -> str:
    """A column's value, or else the point on the line between its known neighbours."""
    known = f"if({name} IS NOT NULL, [{position}, {name}], NULL) IGNORE NULLS"
    before = f"(last_value({known}) OVER ({order}))"
    after = f"(lead({known}) OVER ({order}))"
    rise = f"({after}[2] - {before}[2]) * ({position} - {before}[1]) / ({after}[1] - {before}[1])"
    near = limit.format(distance=f"{position} - {before}[1]")
    return f"coalesce({name}, if({near}, {before}[2] + coalesce({rise}, 0), NULL))"


FILLED_READINGS = f"""{READINGS},
repaired AS (
    SELECT * REPLACE (
        {_interpolated("temperature", SILO_ORDER, "place", "{distance} <= 5")} AS temperature,
        {_interpolated("humidity", SILO_ORDER, "place", "{distance} <= 5")} AS humidity),
        c.temperature IS NULL AS temperature_filled, c.humidity IS NULL AS humidity_filled
    FROM (SELECT *, row_number() OVER ({SILO_ORDER}) AS place FROM clean) c),
filled AS (
    SELECT *, row_number() OVER ({SILO_ORDER}) AS seq
    FROM repaired WHERE temperature IS NOT NULL AND humidity IS NOT NULL)"""

BIN_ORDER = "PARTITION BY silo_id, target ORDER BY bin"

REGULAR_SERIES = f"""{FILLED_READINGS},
occupied AS (
    SELECT silo_id, target, floor(epoch_us(ts) / 1200e6)::BIGINT AS bin,
        count(*) AS n, avg(value) AS mean
    FROM filled UNPIVOT (value FOR target IN (temperature, humidity)) GROUP BY ALL),
spine AS (
    SELECT silo_id, target, unnest(generate_series(min(bin), max(bin))) AS bin
    FROM occupied GROUP BY silo_id, target),
series AS (
    SELECT silo_id, target, bin, to_timestamp(bin * 1200) AS bucket_ts,
        coalesce(n, 0) AS n_readings, {_interpolated("mean", BIN_ORDER, "bin")} AS value
    FROM spine LEFT JOIN occupied USING (silo_id, target, bin))"""


def features(source: str, width: str) -> str:
    """``features``: the rows of ``source`` with all features, over frames of ``width`` rows."""
    rolling = ", ".join(
        f"""avg({name}) OVER frame AS {name}_rolling_mean,
        coalesce(stddev_samp({name}) OVER frame, 0) AS {name}_rolling_std,
        coalesce({name} - lag({name}) OVER ({SILO_ORDER}), 0) AS {name}_rate"""
        for name in ("temperature", "humidity", "gas_value")
    )
    return f"""
features AS (
    SELECT * EXCLUDE (received_at, motion, width), {rolling},
        coalesce(gas_value / nullif(temperature + 1e-6, 0), 0) AS gas_temp_ratio,
        temperature - humidity AS temp_hum_diff
    FROM (SELECT *, {width} AS width FROM {source})
    WINDOW frame AS ({SILO_ORDER} ROWS width - 1 PRECEDING))"""
