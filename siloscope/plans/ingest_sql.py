"""DuckDB reference SQL for the ingest queries."""

from siloscope.plans.shared_sql import READINGS, TYPED_FIELDS, garbled

_VALUES = "ts, temperature, humidity, gas_value, motion"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET = "[+-][0-9]{2}:[0-9]{2}"

_VERDICTS = """
verdicts AS (
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.feeds') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
        WHEN json_array_length(document, '$.feeds') > 0 THEN 'ok' ELSE 'empty' END AS verdict
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM feed_pulls))"""

FEED_ENTRIES = f"""{_VERDICTS},
elements AS (
    SELECT pull_id, silo_id, fetched_at, unnest(feeds) AS e,
        generate_subscripts(feeds, 1)::INT AS entry_pos
    FROM (SELECT *, json_extract(document, '$.feeds[*]') AS feeds FROM verdicts)
    WHERE verdict = 'ok'),
members AS (
    SELECT *, e ->> 'created_at' AS created_at, e ->> 'field1' AS field1,
        e ->> 'field2' AS field2, e ->> 'field3' AS field3, e ->> 'field4' AS field4
    FROM elements),
entries AS (
    SELECT *, {TYPED_FIELDS},
        if(json_type(e, '$.entry_id') LIKE '%BIGINT', try_cast(e ->> 'entry_id' AS BIGINT), NULL)
            AS entry_id,
        if(regexp_full_match(created_at, '{_DATE}T{_TIME}(Z|{_OFFSET})'),
            try_cast(created_at AS TIMESTAMPTZ), NULL) AS ts,
        CASE WHEN entry_id IS NULL THEN 'entry_id' WHEN ts IS NULL THEN 'created_at'
            WHEN {garbled("field1")} THEN 'field1' WHEN {garbled("field2")} THEN 'field2'
            WHEN {garbled("field3")} THEN 'field3' WHEN {garbled("field4")} THEN 'field4'
        END AS bad_field
    FROM members),
winners AS (
    SELECT silo_id, entry_id, {_VALUES}, pull_id,
        min(fetched_at) OVER (PARTITION BY silo_id, entry_id) AS first_fetched_at
    FROM entries WHERE bad_field IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY silo_id, entry_id ORDER BY fetched_at DESC, pull_id DESC, entry_pos DESC))"""

FEED_PULL_AUDIT = f"""WITH {_VERDICTS}
SELECT pull_id, silo_id, fetched_at, verdict,
    if(verdict = 'ok', json_array_length(document, '$.feeds'), 0)::INT AS n_entries,
    n_entries >= 8000 AS at_limit
FROM verdicts"""

FEED_QUARANTINE = f"""WITH {FEED_ENTRIES}
SELECT pull_id, entry_pos, silo_id, bad_field, e ->> bad_field AS raw_value
FROM entries WHERE bad_field IS NOT NULL"""

FEED_INGEST_JOB = (
    f"WITH {FEED_ENTRIES} SELECT silo_id, entry_id, {_VALUES} FROM winners"
)

FEED_MERGE_JOB = f"""WITH {FEED_ENTRIES}, {READINGS},
stored AS (SELECT silo_id, entry_id, struct_pack({_VALUES}) AS old FROM clean),
fetched AS (SELECT silo_id, entry_id, struct_pack({_VALUES}) AS new FROM winners)
SELECT silo_id, entry_id, unnest(coalesce(new, old)),
    CASE WHEN old IS NULL THEN 'inserted'
        WHEN coalesce(new, old) IS DISTINCT FROM old THEN 'updated' ELSE 'unchanged' END AS outcome
FROM stored FULL JOIN fetched USING (silo_id, entry_id)"""

_CSV_NAMES = "['timestamp', 'temperature', 'humidity', 'gas_value', 'motion']"

_CSV_FILES = r"""
texts AS (
    SELECT *, [
        line FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
        IF line <> ''] AS lines
    FROM csv_snapshots),
grids AS (
    SELECT *, [[
        if(cell ^@ '"', replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)]
        FOR line IN lines] AS grid
    FROM texts),
files AS (
    SELECT snapshot_id, silo_id, saved_at, coalesce(grid[1], []) AS header, grid[2:] AS lines,
        list_has_all(header, ['timestamp', 'temperature', 'humidity']) AS readable
    FROM grids)"""

_BLANK_OR_NAN = "'nan', ''"

_CSV_LINES = f"""{_CSV_FILES},
cells AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS cell, generate_subscripts(lines, 1)::INT AS line_no
    FROM files WHERE readable),
named AS (
    SELECT *, cell[list_position(header, 'timestamp')] AS time_text,
        cell[list_position(header, 'temperature')] AS field1,
        cell[list_position(header, 'humidity')] AS field2,
        coalesce(cell[list_position(header, 'gas_value')], '0') AS field3,
        cell[list_position(header, 'motion')] AS field4
    FROM cells WHERE len(cell) = len(header)),
valid AS (
    SELECT *, {TYPED_FIELDS},
        try_cast(time_text || if(len(time_text) = 19, '+00:00', '') AS TIMESTAMPTZ) AS ts
    FROM named
    WHERE regexp_full_match(time_text, '{_DATE} {_TIME}({_OFFSET})?') AND ts IS NOT NULL
        AND NOT {garbled("field1", _BLANK_OR_NAN)} AND NOT {garbled("field2", _BLANK_OR_NAN)}
        AND NOT {garbled("field3", _BLANK_OR_NAN)} AND NOT {garbled("field4", _BLANK_OR_NAN)})"""

CSV_SNAPSHOT_AUDIT = f"""WITH {_CSV_FILES}
SELECT snapshot_id, silo_id,
    coalesce(array_to_string([n FOR n IN {_CSV_NAMES} IF n NOT IN header], ','), '')
        AS missing_columns,
    coalesce(array_to_string([n FOR n IN header IF n NOT IN {_CSV_NAMES}], ','), '')
        AS extra_columns,
    len(lines)::INT AS n_lines,
    len([line FOR line IN lines IF len(line) <> len(header)])::INT AS n_ragged,
    readable AND n_lines > n_ragged AS usable
FROM files"""

CSV_LOAD_JOB = (
    f"WITH {_CSV_LINES} SELECT snapshot_id, line_no, silo_id, {_VALUES} FROM valid"
)

CSV_SNAPSHOT_MERGE = f"""WITH {_CSV_LINES}
SELECT silo_id, {_VALUES}, snapshot_id, count(*) OVER (PARTITION BY silo_id, ts) AS n_copies
FROM valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY silo_id, ts ORDER BY saved_at DESC, snapshot_id DESC, line_no DESC)"""

READINGS_SNAPSHOT_EXPORT = (
    f"WITH {READINGS} SELECT silo_id, entry_id, {_VALUES} FROM clean"
)

RECENT_READINGS = f"""WITH {READINGS}
SELECT silo_id, entry_id, {_VALUES},
    row_number() OVER (PARTITION BY silo_id ORDER BY ts DESC, entry_id DESC)::INT AS recency
FROM clean QUALIFY recency <= 1000"""

LAST_DAYS = f"""WITH {READINGS}
SELECT silo_id, entry_id, {_VALUES} FROM clean
WHERE ts >= (SELECT max(ts) FROM clean) - INTERVAL 168 HOURS"""
