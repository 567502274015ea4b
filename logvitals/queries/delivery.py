"""Data quality queries for the completeness, validity and timeliness of log ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logvitals.functions import clock
from logvitals.operators import broker, channels, quality, silver
from logvitals.plans import reports
from logvitals.queries import recording
from logvitals.queries.recording import Source
from logvitals.sources.warehouse import Warehouse


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile Bronze with Silver, accounting for every delivery."""
    return quality.layer_reconciliation(recording.load_deliveries(spark, source))


def quarantine_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count malformed deliveries per sender and five-minute window, and flag spikes."""
    return quality.quarantine_volume(recording.load_deliveries(spark, source))


def redelivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find events delivered more than once and flag conflicting duplicates."""
    return quality.redelivery_audit(recording.load_deliveries(spark, source))


def payload_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the keys and JSON types observed in payloads, with their first-seen times."""
    return quality.schema_drift(recording.load_deliveries(spark, source))


def late_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the service minutes corrected by late-arriving events."""
    return quality.late_rows(recording.load_events(spark, source, "landed_at"))


def ingest_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the lag between event time and landing time per minute."""
    return quality.ingest_lag(recording.load_deliveries(spark, source))


def service_liveness(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return each service's last-seen time and whether it has stopped sending logs."""
    now = clock.resolve(now)
    return quality.service_liveness(recording.load_deliveries(spark, source, now), now)


def ingest_monitor_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Write and return one alert per interval in which a sender's data was late, malformed or missing."""
    return reports.publish_ingest_alerts(recording.get_full_warehouse(spark, source))


def ingest_counters(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each channel's reported counters with the landed rows."""
    return channels.reconcile_ingest_counts(
        recording.read_landed(spark, source),
        recording.table(spark, source, "channel_reports"),
    )


def committed_offsets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the offset from which each channel can resume without data loss."""
    channel_reports = recording.table(spark, source, "channel_reports")
    return channels.committed_offsets(
        recording.read_landed(spark, source), channel_reports
    )


def offset_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the offset ranges that were sent but never landed."""
    return channels.offset_gaps(recording.read_landed(spark, source))


def broker_schema_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Write valid and invalid broker records separately, and return every violation of a registered schema."""
    records = recording.table(spark, source, "broker_records")
    rules = recording.table(spark, source, "payload_rules")
    return reports.route_broker_records(Warehouse.scratch(spark), records, rules)


def broker_cutover_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Compare broker events with directly delivered events for each service."""
    records = broker.decode(recording.table(spark, source, "broker_records"))
    broker_events = silver.service_events(broker.as_deliveries(records))
    return broker.cutover_diff(
        broker_events, recording.load_events(spark, source, *silver.SILVER_COLUMNS)
    )
