"""Parse and validate the cloud channel's JSON responses.

A response is ``{"channel": {...}, "feeds": [entry, ...]}``. Each entry has an ``entry_id``, a
``created_at`` timestamp and up to four fields, which arrive as strings.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siloscope.functions import parsing
from siloscope.functions.values import is_true
from siloscope.settings import CHANNEL_FIELDS, SENSORS
from siloscope.sources.storage import require_path

# Maximum number of entries the channel returns per response.
RESPONSE_LIMIT = 8000

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
# A variant preserves the JSON type, distinguishing the ID 7 from "7" and 7.0.
_ENTRY = "entry_id variant, created_at string, " + ", ".join(
    f"{f} string" for f in CHANNEL_FIELDS
)

# Spark returns the same text for a JSON object and a string encoding it, and normalizes numbers.
# The few bodies where either can matter are re-parsed, with their escaped quotes replaced or their
# numbers quoted.
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:["\\]|u0022)'
_NON_CANONICAL_NUMBER = r'"\s*+:\s*+(?:-0|-?[0-9]++[.eE])'
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved response, or a directory of responses, into the ``feed_pulls`` schema.

    ``silo_id`` is the response's channel ID, or 0 if it has none.
    """
    files_df = spark.read.text(
        require_path(spark, path, "The feed input"), wholetext=True
    )
    channel_id = F.get_json_object("value", "$.channel.id").try_cast("bigint")
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("pull_id"),
        F.coalesce(channel_id, F.lit(0)).alias("silo_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def _parse_response_body(body: Column) -> Column:
    """Parse ``body`` into a struct with the ``feeds`` as JSON strings, or null if it is malformed.

    from_json ignores trailing content after the first value, so the body is wrapped in an envelope
    that makes such content a parse error. The envelope key is random, which prevents a body from
    closing and reopening the envelope.
    """
    key = f"k{uuid.uuid4().hex}"
    wrapped = F.concat(F.lit(f'{{"{key}":['), body, F.lit(f',{{"{key}":true}}]}}'))
    schema = (
        f"{key} array<struct<feeds: array<string>, {key}: boolean>>, unreadable string"
    )

    def unwrap(envelope: Column) -> Column:
        document, sentinel = (F.get(envelope[key], index) for index in (0, 1))
        return F.when(
            sentinel[key] & envelope["unreadable"].isNull(), document.dropFields(key)
        )

    return F.transform(F.array(F.from_json(wrapped, schema, _STRICT_JSON)), unwrap)[0]


def _parse_responses(pulls: DataFrame) -> DataFrame:
    """Return each pull with its ``verdict`` and, if that is 'ok', its entries as JSON strings."""
    is_http_ok = is_true(F.col("http_status") == 200)
    document = F.col("document")
    verdict = (
        F.when(~is_http_ok, "http_error")
        .when(document.isNull(), "malformed")
        .when(F.size(document["feeds"]) > 0, "ok")
        .otherwise("empty")
    )
    return pulls.withColumn(
        "document", F.when(is_http_ok, _parse_response_body(F.col("body")))
    ).select(
        "pull_id",
        "silo_id",
        "fetched_at",
        verdict.alias("verdict"),
        "document.feeds",
        "body",
    )


def _parse_feeds_after_replace(
    condition: Column, pattern: str, replacement: str
) -> Column:
    """Re-parse the entries after applying a regex replacement to the body.

    Returns an empty array unless ``condition`` holds and the verdict is 'ok'.
    """
    reparsed = _parse_response_body(F.regexp_replace("body", pattern, replacement))[
        "feeds"
    ]
    return F.coalesce(
        F.when(condition & (F.col("verdict") == "ok"), reparsed), F.array()
    )


def audit(pulls: DataFrame) -> DataFrame:
    """Report whether each pull failed, was malformed, was empty or hit the response limit."""
    n_entries = F.coalesce(F.array_size("feeds"), F.lit(0))
    return (
        _parse_responses(pulls)
        .withColumns({"n_entries": n_entries, "at_limit": n_entries >= RESPONSE_LIMIT})
        .drop("feeds", "body")
    )


def parse(pulls: DataFrame) -> DataFrame:
    """Parse pulls into one typed row per entry.

    A pull with no entries yields a single row with a null ``entry_pos``. ``bad_field`` names an
    entry's first field that fails to parse, and ``raw_value`` holds its original text.
    """

    def parse_entry(entry: Column) -> Column:
        may_be_object = F.coalesce(entry["unescaped"].contains('"'), F.lit(True))
        text = F.when(may_be_object, entry["text"])
        parsed = F.from_json(text, _ENTRY).alias("members")
        return F.struct(text.alias("text"), entry["verbatim"].alias("verbatim"), parsed)

    body = F.col("body")
    raw_entries = F.arrays_zip(
        F.col("feeds").alias("text"),
        _parse_feeds_after_replace(
            body.contains("\\"), _ESCAPED_QUOTE_OR_BACKSLASH, "_"
        ).alias("unescaped"),
        _parse_feeds_after_replace(
            body.rlike(_NON_CANONICAL_NUMBER), _STRING_OR_NUMBER, '"$1$2"'
        ).alias("verbatim"),
    )
    entries_df = _parse_responses(pulls).select(
        "pull_id",
        "silo_id",
        "fetched_at",
        "verdict",
        F.posexplode_outer(F.transform(raw_entries, parse_entry)).alias(
            "index", "entry"
        ),
    )
    flat_df = entries_df.select(
        "*", "entry.text", "entry.verbatim", "entry.members.*"
    ).drop("entry")
    is_integer = F.schema_of_variant("entry_id") == "BIGINT"
    typed_df = flat_df.withColumns(
        {
            "entry_pos": F.col("index") + 1,
            "entry_id": F.when(is_integer, F.col("entry_id").try_cast("bigint")),
            "ts": parsing.parse_feed_timestamp("created_at"),
            **{name: parsing.number(field) for field, name in CHANNEL_FIELDS.items()},
        }
    )

    def make_error(field: str, text: Column) -> Column:
        token = F.when(
            text.rlike(r"\A[^\[{]"), F.get_json_object("verbatim", f"$.{field}")
        )
        return F.struct(
            F.lit(field).alias("bad_field"), F.coalesce(token, text).alias("raw_value")
        )

    first_error = (
        F.when(F.isnull("entry_pos"), None)
        .when(
            F.isnull("entry_id"),
            make_error("entry_id", F.get_json_object("text", "$.entry_id")),
        )
        .when(F.isnull("ts"), make_error("created_at", F.col("created_at")))
    )
    for field, name in CHANNEL_FIELDS.items():
        first_error = first_error.when(
            parsing.is_malformed(field, name), make_error(field, F.col(field))
        )
    # The inline generator blocks predicate pushdown, which would re-parse the entry per filter.
    return typed_df.select(
        "pull_id",
        "silo_id",
        "fetched_at",
        "verdict",
        "entry_pos",
        "entry_id",
        "ts",
        *SENSORS,
        parsing.motion_flag("motion").alias("motion"),
        F.inline(F.array(first_error)),
    )


def get_valid_entries(parsed_df: DataFrame) -> DataFrame:
    is_valid = F.col("entry_pos").isNotNull() & F.col("bad_field").isNull()
    return parsed_df.where(is_valid).drop("verdict", "bad_field", "raw_value")


def get_invalid_entries(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("bad_field").isNotNull()).select(
        "pull_id", "entry_pos", "silo_id", "bad_field", "raw_value"
    )


def rejects(parsed_df: DataFrame) -> DataFrame:
    """Return invalid entries and pulls without entries, each with a rejection ``reason``."""
    reason = F.when(F.col("entry_pos").isNull(), F.col("verdict")).otherwise(
        F.concat(F.lit("bad_"), "bad_field")
    )
    return parsed_df.select(
        "pull_id",
        "entry_pos",
        "silo_id",
        "fetched_at",
        reason.alias("reason"),
        "raw_value",
    ).dropna(subset="reason")
