"""Parse and validate saved CSV files that may have schema drift or malformed lines.

Spark's CSV reader applies one column order to all files and does not provide line numbers. Each
file is instead read as a single row, so its columns are resolved from its own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siloscope.functions import parsing
from siloscope.settings import MEASURES, SENSORS
from siloscope.sources.storage import require_path

EXPECTED_COLUMNS = ("timestamp", *MEASURES)
REQUIRED_COLUMNS = ("timestamp", "temperature", "humidity")

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'


def read_files(spark: SparkSession, path: str, silo_id: int = 0) -> DataFrame:
    """Read one silo's CSV file or directory into the ``csv_snapshots`` schema."""
    files_df = spark.read.text(
        require_path(spark, path, "The CSV input"), wholetext=True
    )
    return files_df.select(
        F.xxhash64("_metadata.file_path").alias("snapshot_id"),
        F.lit(silo_id).cast("bigint").alias("silo_id"),
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("value").alias("content"),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields.

    A field is quoted only if it starts with a quote. An unclosed quote runs to the end of the line.
    """

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?', "$1")
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    pattern = F.lit(rf',((?:"{_QUOTED_TEXT}"?)?[^,]*)')
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), pattern), unquote
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def _split_header_and_lines(snapshots: DataFrame) -> DataFrame:
    """Split each file into its ``header`` fields and non-empty data ``lines``."""
    text = F.regexp_replace("content", _BYTE_ORDER_MARK, "")
    lines = F.col("lines")
    empty_header = F.array().cast("array<string>")
    return snapshots.withColumn(
        "lines", F.array_remove(F.split(text, r"\r?\n"), "")
    ).select(
        "snapshot_id",
        "silo_id",
        "saved_at",
        F.coalesce(_split_csv_line(F.get(lines, 0)), empty_header).alias("header"),
        F.slice(lines, 2, F.size(lines)).alias("lines"),
    )


def _missing_columns(names: tuple[str, ...]) -> Column:
    return F.array_except(F.lit(list(names)), "header")


def audit(snapshots: DataFrame) -> DataFrame:
    """Report each file's schema drift and its number of ragged lines (wrong field count)."""
    extra_cols = F.filter("header", lambda name: ~name.isin(*EXPECTED_COLUMNS))
    ragged_lines = F.filter(
        "lines", lambda line: F.size(_split_csv_line(line)) != F.size("header")
    )
    return (
        _split_header_and_lines(snapshots)
        .withColumns({"n_lines": F.size("lines"), "n_ragged": F.size(ragged_lines)})
        .select(
            "snapshot_id",
            "silo_id",
            F.array_join(_missing_columns(EXPECTED_COLUMNS), ",").alias(
                "missing_columns"
            ),
            F.array_join(extra_cols, ",").alias("extra_columns"),
            "n_lines",
            "n_ragged",
            (_has_required_columns() & (F.col("n_lines") > F.col("n_ragged"))).alias(
                "usable"
            ),
        )
    )


def _has_required_columns() -> Column:
    return F.size(_missing_columns(REQUIRED_COLUMNS)) == 0


def parse(snapshots: DataFrame) -> DataFrame:
    """Parse CSV snapshots into one typed row per data line.

    A file that lacks data lines or required columns yields a single row with a null ``line_no``.
    ``reason`` holds the rejection reason for a line or file, and is null for valid lines.
    """
    indices = {
        name: F.array_position("header", name).cast("int") - 1
        for name in EXPECTED_COLUMNS
    }
    files_df = _split_header_and_lines(snapshots).withColumns(
        {
            "readable": _has_required_columns(),
            "n_cells": F.size("header"),
            **{f"{name}_place": index for name, index in indices.items()},
        }
    )
    lines_df = files_df.select(
        *files_df.drop("header", "lines").columns,
        F.posexplode_outer(F.when(F.col("readable"), F.col("lines"))).alias(
            "index", "line"
        ),
    ).withColumn("cells", _split_csv_line(F.col("line")))

    raw_fields = {name: F.get("cells", f"{name}_place") for name in EXPECTED_COLUMNS}
    typed_df = lines_df.withColumns(
        {
            "ts": parsing.parse_csv_timestamp(raw_fields["timestamp"]),
            **{name: parsing.number(raw_fields[name]) for name in MEASURES},
        }
    )
    reason = (
        F.when(~F.col("readable"), "missing_columns")
        .when(F.col("line").isNull(), "no_lines")
        .when(F.size("cells") != F.col("n_cells"), "ragged")
        .when(F.col("ts").isNull(), "bad_timestamp")
    )
    for name in MEASURES:
        is_malformed = parsing.is_malformed(
            raw_fields[name], name, blank_is_missing=True
        )
        reason = reason.when(is_malformed, f"bad_{name}")
    record = F.struct(
        "ts",
        "temperature",
        "humidity",
        F.when(F.col("gas_value_place") < 0, 0.0)
        .otherwise(F.col("gas_value"))
        .alias("gas_value"),
        parsing.motion_flag("motion").alias("motion"),
        reason.alias("reason"),
    )
    # The inline generator blocks predicate pushdown, which would re-parse the line for each filter.
    numbered_df = typed_df.withColumn("line_no", F.col("index") + 1)
    return numbered_df.select(
        "snapshot_id",
        "line_no",
        "silo_id",
        "saved_at",
        "line",
        F.inline(F.array(record)),
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("reason").isNull()).select(
        "snapshot_id", "line_no", "silo_id", "saved_at", "ts", *SENSORS, "motion"
    )


def get_rejects(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.dropna(subset="reason").select(
        "snapshot_id", "line_no", "silo_id", "reason", "line"
    )
