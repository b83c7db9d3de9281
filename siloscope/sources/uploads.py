"""Encode and parse the upload wire format: ``&field1=22.30&field2=48.00&field3=32&field4=0``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siloscope.functions import parsing
from siloscope.functions.values import format_fixed_point
from siloscope.settings import CHANNEL_FIELDS, CLIMATE, SENSORS


def encode(samples_df: DataFrame) -> DataFrame:
    """Add the four formatted field columns and the encoded ``payload`` to each sample."""
    formatted_fields = {
        field: (
            format_fixed_point(name, 2)
            if name in CLIMATE
            else F.col(name).cast("string")
        )
        for field, name in CHANNEL_FIELDS.items()
    }
    payload = F.concat(
        *[F.concat(F.lit(f"&{field}="), field) for field in CHANNEL_FIELDS]
    )
    return samples_df.withColumns(formatted_fields).withColumn("payload", payload)


def _last_value(field: str) -> Column:
    values = F.regexp_extract_all("body", F.lit(rf"(?:\A|&){field}=([^&]*)"))
    return F.try_element_at(values, F.lit(-1))


def parse(posts_df: DataFrame) -> DataFrame:
    """Parse each post into a typed row. Rejected rows have a ``reason`` and retain ``body``."""
    parsed_df = posts_df.withColumns(
        {field: _last_value(field) for field in CHANNEL_FIELDS}
    ).withColumns(
        {name: parsing.number(field) for field, name in CHANNEL_FIELDS.items()}
    )
    reason = F.when(F.col("silo_id").isNull(), "unknown_silo").when(
        F.coalesce(*CHANNEL_FIELDS).isNull(), "no_fields"
    )
    for field, name in CHANNEL_FIELDS.items():
        reason = reason.when(parsing.is_malformed(field, name), f"bad_{field}")
    return parsed_df.withColumn("reason", reason).select(
        "post_id",
        "silo_id",
        F.col("received_at").alias("ts"),
        *SENSORS,
        parsing.motion_flag("motion").alias("motion"),
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
    )
