"""Queries for the medallion layers, from raw deliveries to the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvitals.operators import bronze, dashboard, silver
from logvitals.plans import build
from logvitals.queries import recording
from logvitals.queries.recording import Source
from logvitals.sources.warehouse import Warehouse


def bronze_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and time range of landed deliveries as a startup check."""
    return bronze.summarise_volume(recording.read_landed(spark, source))


def silver_flatten_typed(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten every delivery into typed columns, without filtering or deduplication."""
    return silver.flatten(recording.load_deliveries(spark, source)).select(
        *silver.SILVER_COLUMNS
    )


def silver_heartbeat_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid request deliveries before deduplication, excluding heartbeats and rows with no log level."""
    return silver.filter_valid_requests(
        silver.flatten(recording.load_deliveries(spark, source))
    ).select(*silver.SILVER_COLUMNS)


def quarantine_events(spark: SparkSession, source: Source) -> DataFrame:
    """Quarantine and return malformed deliveries with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    build.build_quarantine(
        warehouse, silver.flatten(recording.load_deliveries(spark, source))
    )
    return warehouse.quarantine.read().drop("origin")


def silver_service_events(spark: SparkSession, source: Source) -> DataFrame:
    """Write Quarantine and Silver, and return Silver, deduplicated to the latest typed row per event."""
    warehouse = Warehouse.scratch(spark)
    build.build_silver(warehouse, recording.load_deliveries(spark, source))
    return warehouse.silver.read().select(*silver.SILVER_COLUMNS)


def silver_sample(spark: SparkSession, source: Source, size: int = 10) -> DataFrame:
    """Sample Silver as a startup check, taking the lowest event IDs so the result is deterministic."""
    return (
        recording.load_events(spark, source, *silver.SILVER_COLUMNS)
        .orderBy("event_id")
        .limit(size)
    )


def gold_service_health(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return Gold: request count, error count, error rate and exact P95 latency per service and minute."""
    warehouse = Warehouse.scratch(spark)
    build.build_gold(warehouse, recording.load_events(spark, source))
    return warehouse.gold.read()


def recent_gold_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten latest Gold rows as a startup check."""
    return dashboard.latest_minutes(recording.gold(spark, source))


def serving_service_health(spark: SparkSession, source: Source) -> DataFrame:
    """Publish Gold as the serving table, validating its primary key, and return the stored rows."""
    return recording.get_serving_warehouse(spark, source).serving.read()


def medallion_full_build(
    spark: SparkSession, source: Source, root: str | None = None
) -> DataFrame:
    """Build all five tables under ``root`` (default: a scratch directory) and return a summary of each."""
    warehouse = Warehouse(spark, root) if root else Warehouse.scratch(spark)
    build.build_all(warehouse, recording.load_deliveries(spark, source))
    return build.summarize_layers(warehouse)
