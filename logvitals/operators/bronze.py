"""Bronze layer: raw deliveries. Payloads are stored as text, byte for byte, and are not parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, isnotnull

from logvitals.functions import strict_json
from logvitals.functions.projection import pushdown_barrier

_LINE_KEYS = ("channel_id", "offset_token", "service_tag", "raw_payload", "landed_at")


def fill_missing_landed_at(deliveries: DataFrame) -> DataFrame:
    """Fill null ``landed_at`` values with the ingestion time."""
    return deliveries.withColumn(
        "landed_at", coalesce("landed_at", current_timestamp())
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` of a log file as a delivery: a JSON object with the Bronze columns, all optional.

    ``is_intact`` is false if the line is not a single complete object, or its ``landed_at`` or ``channel_id`` is
    malformed.
    """
    raw_fields = {key: col("_values")[index] for index, key in enumerate(_LINE_KEYS)}
    typed_fields = {
        "channel_id": raw_fields["channel_id"].try_cast("bigint"),
        "landed_at": strict_json.parse_timestamp(raw_fields["landed_at"]),
    }
    is_intact = isnotnull("_values")
    for key in typed_fields:
        is_intact &= raw_fields[key].isNull() | isnotnull(key)
    parsed = strict_json.with_values(lines, "_values", "line", _LINE_KEYS).withColumns(
        raw_fields | typed_fields
    )
    delivery = pushdown_barrier(*map(col, _LINE_KEYS), is_intact.alias("is_intact"))
    return parsed.select(*lines.columns, delivery)


def summarise_volume(bronze: DataFrame) -> DataFrame:
    """Return one row with the delivery count and the earliest and latest landing times."""
    return bronze.agg(
        count("*").alias("deliveries"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
