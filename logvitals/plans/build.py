"""Full rebuilds of the layers. Each table is replaced atomically, so reruns are idempotent, even after a failure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from logvitals.operators import bronze, changes, gold, silver
from logvitals.sources.inputs import repartition_for_parsing
from logvitals.sources.schemas import GOLD_KEY
from logvitals.sources.scratch import materialize
from logvitals.sources.warehouse import Warehouse


class KeyViolationError(ValueError):
    """Raised when rows to be published violate the table's key constraint."""


def exclude_changed_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Add a null ``change_seq`` to match the Silver schema and exclude events superseded by a merged CDC record."""
    events = events.withColumn("change_seq", lit(None).cast("bigint"))
    if warehouse.merged_changes.exists():
        return events.join(warehouse.merged_changes.read(), "event_id", "left_anti")
    return events


def read_changed_events(warehouse: Warehouse) -> DataFrame:
    """Read the Silver rows produced by merged CDC records."""
    return changes.silver_rows(warehouse.merged_changes.read())


def read_released_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read the repaired requests that replays have released from Quarantine."""
    return silver.filter_valid_requests(
        warehouse.released.read().withColumn("reason", lit(None))
    )


def exclude_released(warehouse: Warehouse, invalid: DataFrame) -> DataFrame:
    """Return the invalid deliveries that no replay has released."""
    if warehouse.released.exists():
        return invalid.join(
            warehouse.released.read(), ["landed_at", "raw_payload"], "left_anti"
        )
    return invalid


def build_quarantine(warehouse: Warehouse, flattened: DataFrame) -> None:
    """Write invalid deliveries to Quarantine verbatim, each with its rejection reason."""
    invalid = silver.get_invalid_deliveries(
        flattened
        if "origin" in flattened.columns
        else flattened.withColumn("origin", lit("build"))
    )
    warehouse.quarantine.replace(exclude_released(warehouse, invalid))


def build_silver(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Rebuild Quarantine and Silver from one parsing pass, preserving merged CDC changes and released deliveries."""
    table = warehouse.silver.pinned()
    flattened = materialize(silver.drop_valid_payloads(silver.flatten(deliveries)))
    build_quarantine(warehouse, flattened)

    def union_released(df: DataFrame) -> DataFrame:
        if warehouse.released.exists():
            return df.union(read_released_deliveries(warehouse).select(df.columns))
        return df

    columns = [*silver.SILVER_COLUMNS, "payload_digest"]
    candidates = union_released(
        flattened.where(silver.is_valid() & silver.is_request()).select(columns)
    )
    deduplicated = silver.deduplicate_by_digest(
        candidates,
        columns,
        lambda ties: union_released(silver.copies_landed_at(deliveries, ties)),
    )
    events = exclude_changed_events(warehouse, deduplicated)
    table.replace(
        events.unionByName(read_changed_events(warehouse))
        if warehouse.merged_changes.exists()
        else events
    )


def build_gold(warehouse: Warehouse, events: DataFrame, label: str = "") -> None:
    """Rebuild Gold with health metrics per service and minute."""
    warehouse.gold.replace(gold.service_health(events), label)


def publish_serving(warehouse: Warehouse, label: str = "") -> None:
    """Copy Gold to the dashboards' Serving table, clustered by service. A key violation leaves Serving unchanged."""
    health = warehouse.gold.read()
    sample_violations = gold.key_violations(health, GOLD_KEY).take(5)
    if sample_violations:
        raise KeyViolationError(
            f"Gold was not published: {GOLD_KEY} is not a key. For example: {sample_violations}"
        )
    warehouse.serving.replace(health, label)


def build_from_bronze(warehouse: Warehouse) -> None:
    """Rebuild Quarantine, Silver, Gold and Serving, each from its stored upstream layer."""
    build_silver(
        warehouse, repartition_for_parsing(warehouse.bronze.read_with_origin())
    )
    build_gold(warehouse, warehouse.silver.read())
    publish_serving(warehouse)


def build_all(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Load ``deliveries`` into Bronze, replacing the previous build's load, and rebuild all downstream layers."""
    warehouse.bronze.loaded.replace(bronze.fill_missing_landed_at(deliveries))
    build_from_bronze(warehouse)


def summarize_layers(warehouse: Warehouse) -> DataFrame:
    """Return the row count, event count and latest timestamp of each stored layer."""
    layers = [
        ("Bronze", warehouse.bronze, lit(1), "landed_at"),
        ("Quarantine", warehouse.quarantine, lit(1), "landed_at"),
        ("Silver", warehouse.silver, lit(1), "landed_at"),
        ("Gold", warehouse.gold, col("request_count"), "minute_bucket"),
        ("Serving", warehouse.serving, col("request_count"), "minute_bucket"),
    ]
    summaries = [
        table.read().agg(
            lit(name).alias("layer"),
            lit(layer_order).alias("layer_order"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(events_per_row)).alias("event_count"),
            F.max(time_col).alias("latest_at"),
        )
        for layer_order, (name, table, events_per_row, time_col) in enumerate(
            layers, start=1
        )
    ]
    return reduce(DataFrame.unionByName, summaries).orderBy("layer_order")
