"""Dashboard and drill-down queries. The dashboard uses deliveries landed as of ``now`` (default: the current time)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logvitals.functions import clock
from logvitals.operators import dashboard, drilldown, replay, traces
from logvitals.plans import panels
from logvitals.queries import recording
from logvitals.queries.recording import Source


def layer_freshness(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return each stored layer's lag behind ``now``, in seconds."""
    now = clock.resolve(now)
    return panels.freshness(recording.get_full_warehouse(spark, source, now), now)


def raw_event_feed(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return the 15 most recently landed deliveries."""
    now = clock.resolve(now)
    return dashboard.raw_feed(recording.read_landed(spark, source, now), now)


def service_health_last_5m(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return each service's health over the last five minutes from the serving table, worst first."""
    now = clock.resolve(now)
    return panels.health(recording.get_serving_warehouse(spark, source, now), now)


def p95_true_window(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return service health over the last five minutes, using the full-window P95 instead of the max per-minute P95."""
    now = clock.resolve(now)
    return dashboard.exact_window_health(
        recording.load_events(spark, source, by=now), now
    )


def worst_service(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return the service with the highest error rate in the last five minutes."""
    now = clock.resolve(now)
    return dashboard.worst_service(recording.gold(spark, source, now), now)


def worst_on_both(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Report whether one service is worse than all others on both error rate and latency."""
    now = clock.resolve(now)
    return dashboard.rank_by_errors_and_latency(recording.gold(spark, source, now), now)


def health_grid(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return a gap-filled service-by-minute health grid for the last hour."""
    now = clock.resolve(now)
    return dashboard.health_grid(recording.gold(spark, source, now), now)


def current_root_cause(
    spark: SparkSession, source: Source, now: datetime | None = None
) -> DataFrame:
    """Return the root-cause dependencies and messages for each currently degraded service."""
    now = clock.resolve(now)
    events = recording.load_events(
        spark, source, "event_id", "dependency", "message", by=now
    )
    return dashboard.current_root_cause(events, now)


def dashboard_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the five-minute health panel as of each past minute."""
    return replay.health_panel_history(recording.load_deliveries(spark, source))


def health_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up health by service, region and hour at six grains, computing P95 separately for each."""
    return drilldown.health_rollup(recording.load_events(spark, source, "region"))


def endpoint_health(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the status distribution, latency and share of errors per endpoint and hour."""
    return drilldown.endpoint_health(recording.load_events(spark, source, "endpoint"))


def latency_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Build each service's latency histogram with base-2 exponential buckets."""
    return drilldown.latency_histogram(recording.load_events(spark, source))


def slowest_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the three slowest requests per service and hour."""
    return drilldown.slowest_requests(
        recording.load_events(spark, source, "event_id", "endpoint", "trace_id")
    )


def affected_traces_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate hourly distinct counts of served and failed traces, per service and fleet-wide."""
    return traces.affected_traces(recording.load_events(spark, source, "trace_id"))
