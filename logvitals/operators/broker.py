"""Log events that come through a message broker: decoding, schema validation and comparison with direct delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count_if,
    isnull,
    lit,
    struct,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from logvitals.functions import strict_json
from logvitals.operators import silver

RECORD_KEY = ["topic", "partition_id", "record_offset"]


def decode(records: DataFrame) -> DataFrame:
    """Decode record values into ``raw_payload`` and add an ``outcome``: ``landed``, ``no_value`` or ``bad_encoding``."""
    text = try_validate_utf8(col("record_value").cast("string"))
    outcome = (
        when(isnull("record_value"), "no_value")
        .when(text.isNull(), "bad_encoding")
        .otherwise("landed")
    )
    return records.withColumns({"outcome": outcome, "raw_payload": text})


def as_deliveries(decoded: DataFrame) -> DataFrame:
    """Convert decoded records to deliveries, with one channel per partition and the append time as ``landed_at``."""
    return decoded.select(
        xxhash64("topic", "partition_id").alias("channel_id"),
        (col("record_offset") + 1).cast("string").alias("offset_token"),
        col("topic").alias("service_tag"),
        "raw_payload",
        col("appended_at").alias("landed_at"),
    )


def validate_records(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Validate each distinct record against its declared schema and add ``violations``, empty for valid records."""

    def build_violation(field_name: Column, violation: Column) -> Column:
        return struct(field_name.alias("field_name"), violation.alias("violation"))

    def attach_value(rule: Column) -> Column:
        return struct(
            rule.alias("rule"),
            col("fields")[strict_json.tag(rule["field_name"])].alias("value"),
        )

    def check_rule(pair: Column) -> Column:
        rule, value = pair["rule"], pair["value"]
        is_allowed = (
            array_position(rule["allowed_values"], strict_json.untag(value)) > 0
        )
        # A number too large for a double is rendered as a quoted "Infinity".
        number = btrim(value, lit('"')).try_cast("double")
        is_out_of_range = (number < rule["min_value"]) | (number > rule["max_value"])
        violation = (
            when(value.isNull(), when(rule["is_required"], "missing"))
            .when(strict_json.json_type(value) != rule["json_type"], "wrong_type")
            .when((rule["json_type"] == "string") & ~is_allowed, "not_allowed")
            .when((rule["json_type"] == "number") & is_out_of_range, "out_of_range")
        )
        return build_violation(rule["field_name"], violation)

    record_error = (
        when(isnull("record_value"), "no_value")
        .when(isnull("fields"), "bad_json")
        .when(isnull("rules"), "unknown_schema")
    )
    violations = when(
        record_error.isNotNull(),
        array(build_violation(lit(None).cast("string"), record_error)),
    ).otherwise(
        F.filter(
            transform(transform("rules", attach_value), check_rule),
            lambda x: x["violation"].isNotNull(),
        )
    )
    registry = rules.groupBy("schema_id").agg(
        collect_set(struct(*rules.drop("schema_id").columns)).alias("rules")
    )
    records_with_rules = records.distinct().join(registry, "schema_id", "left")
    parsed = strict_json.with_tagged_object(
        decode(records_with_rules), "fields", "raw_payload"
    )
    return parsed.select(*records.columns, violations.alias("violations"))


def cutover_diff(broker_events: DataFrame, direct_events: DataFrame) -> DataFrame:
    """Compare two Silver tables event by event, for each service that already sends through the broker."""

    def nest_columns(events: DataFrame, alias: str) -> DataFrame:
        return events.select("event_id", struct(*silver.EVENT_COLUMNS[1:]).alias(alias))

    return (
        nest_columns(broker_events, "brokered")
        .join(nest_columns(direct_events, "direct"), "event_id", "full")
        .groupBy(coalesce("brokered.service", "direct.service").alias("service"))
        .agg(
            count_if(col("brokered") == col("direct")).alias("same_count"),
            count_if(col("brokered") != col("direct")).alias("different_count"),
            count_if(isnull("direct")).alias("broker_only_count"),
            count_if(isnull("brokered")).alias("direct_only_count"),
        )
        .where(
            col("same_count") + col("different_count") + col("broker_only_count") > 0
        )
    )
