"""Queries for incident detection, impact and root-cause analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvitals.functions.measures import DEGRADED_ERROR_RATE
from logvitals.operators import dependencies, incidents, narrative, precedents
from logvitals.operators.silver import SILVER_COLUMNS
from logvitals.plans import reports
from logvitals.queries import recording
from logvitals.queries.recording import Source
from logvitals.sources.scratch import materialize
from logvitals.sources.warehouse import Warehouse


def incident_windows(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Group each service's consecutive degraded minutes into incident windows."""
    return incidents.get_incident_windows(recording.gold(spark, source), threshold)


def incident_events(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Return the log events for each incident."""
    events, gold = recording.load_events_and_gold(spark, source, *SILVER_COLUMNS)
    return incidents.get_incident_events(events, gold, threshold)


def incident_causes(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Rank the dependencies and messages in each incident's events, most frequent first."""
    events, gold = recording.load_events_and_gold(
        spark, source, "dependency", "message"
    )
    return incidents.rank_causes(events, gold, threshold)


def incident_impact(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Summarize the requests, errors, latency, endpoints, regions and traces of each incident."""
    events, gold = recording.load_events_and_gold(
        spark, source, "endpoint", "region", "trace_id"
    )
    return incidents.compute_impact(events, gold, threshold)


def incident_timeline(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Build a per-minute health timeline for each incident, starting one minute before it began."""
    return incidents.build_timeline(recording.gold(spark, source), threshold)


def incident_report(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Write the root-cause report and the timelines, and return the report."""
    events, gold = recording.load_events_and_gold(
        spark, source, "dependency", "message"
    )
    return reports.publish_incident_report(
        Warehouse.scratch(spark), events, materialize(gold), threshold
    )


def incident_narrative(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Generate a text summary of each incident's root-cause report, with next steps."""
    events, gold = recording.load_events_and_gold(
        spark, source, "endpoint", "region", "trace_id", "dependency", "message"
    )
    return narrative.build_narratives(events, gold, threshold)


def incident_breakdown(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Break down each incident by region and by endpoint, using the preceding 15 minutes as a baseline."""
    events, gold = recording.load_events_and_gold(spark, source, "endpoint", "region")
    return incidents.compute_breakdown(events, gold, threshold)


def incident_detection_delay(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Compute the delay from each incident's first error until it was detectable in landed data."""
    events, gold = recording.load_events_and_gold(spark, source, "landed_at")
    return incidents.compute_detection_delay(events, gold, threshold)


def incident_recovery_stats(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Compute incident frequency, time to recovery and time between incidents for each service."""
    return incidents.compute_recovery_stats(recording.gold(spark, source), threshold)


def incident_clusters(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Merge incidents from the same cascading failure into one outage."""
    events, gold = recording.load_events_and_gold(spark, source, "dependency")
    return dependencies.incident_clusters(events, gold, threshold)


def similar_incidents(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """For each incident, find the three earlier incidents with the most similar error messages."""
    events, gold = recording.load_events_and_gold(
        spark, source, "dependency", "message"
    )
    return precedents.find_similar_incidents(events, gold, threshold)
