"""Fleet-wide error analysis by message, trace and dependency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvitals.operators import dependencies, messages, traces
from logvitals.queries import recording
from logvitals.queries.recording import Source


def error_signatures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each service's distinct error signatures, with their first and last occurrence."""
    return messages.error_signatures(
        recording.load_events(spark, source, "event_id", "message")
    )


def frequent_error_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the message patterns that account for at least 1% of all errors."""
    return messages.frequent_messages(recording.load_events(spark, source, "message"))


def error_message_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster message templates that describe the same failure."""
    return messages.cluster_message_templates(
        recording.load_events(spark, source, "dependency", "message")
    )


def trace_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Report how far errors propagated in each failed trace and which service failed first."""
    return traces.trace_failures(
        recording.load_events(spark, source, "event_id", "trace_id", "dependency")
    )


def dependency_health(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the affected service count, failure frequency and latency per dependency and hour."""
    return dependencies.dependency_health(
        recording.load_events(spark, source, "dependency")
    )


def cascade_root_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Trace the dependency chain from each degraded service minute to its root cause."""
    return dependencies.cascade_root_causes(
        recording.load_events(spark, source, "dependency")
    )


def dependency_blast_radius(spark: SparkSession, source: Source) -> DataFrame:
    """Return the services reachable from each dependency, with hop counts."""
    return dependencies.blast_radius(recording.load_events(spark, source, "dependency"))


def dependency_blame_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score services and external systems by the share of fleet-wide errors that trace back to them."""
    return dependencies.blame_rank(recording.load_events(spark, source, "dependency"))
