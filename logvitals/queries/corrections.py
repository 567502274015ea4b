"""Queries that propagate change data capture (CDC) records and Quarantine repairs through the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvitals.operators import changes
from logvitals.operators.silver import EVENT_COLUMNS, LATENCY_WITH_UNIT
from logvitals.plans import build, repair, update
from logvitals.queries import recording
from logvitals.queries.recording import Source
from logvitals.sources.warehouse import Warehouse

_LABEL = "recorded-changes"


def cdc_merge_silver(spark: SparkSession, source: Source) -> DataFrame:
    """Build Silver, merge the CDC records into it, and return the merged table."""
    warehouse = Warehouse.scratch(spark)
    build.build_silver(warehouse, recording.load_deliveries(spark, source))
    update.merge_into_silver(
        warehouse, recording.table(spark, source, "event_changes"), _LABEL
    )
    return warehouse.silver.read().select(*EVENT_COLUMNS, "change_seq")


def cdc_gold_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Build Silver and Gold, apply the CDC records to both, and return the service minutes that changed."""
    warehouse = Warehouse.scratch(spark)
    build.build_silver(warehouse, recording.load_deliveries(spark, source))
    build.build_gold(warehouse, warehouse.silver.read())
    return update.apply_changes(
        warehouse, recording.table(spark, source, "event_changes"), _LABEL
    )


def cdc_event_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full version history of each changed event."""
    return changes.event_history(recording.table(spark, source, "event_changes"))


def quarantine_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Build all layers, replay deliveries whose latency has a unit suffix, and return Gold with recovered counts."""
    warehouse = Warehouse.scratch(spark)
    build.build_all(warehouse, recording.load_deliveries(spark, source))
    repair.replay_quarantine(warehouse, LATENCY_WITH_UNIT)
    return repair.with_recovered_counts(warehouse)
