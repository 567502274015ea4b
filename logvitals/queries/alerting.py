"""Queries for alerting, anomaly detection and the supporting models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logvitals.functions.measures import DEGRADED_ERROR_RATE
from logvitals.operators import alerts
from logvitals.plans import reports
from logvitals.queries import recording
from logvitals.queries.recording import Source
from logvitals.sources.warehouse import Warehouse


def health_alerts(
    spark: SparkSession, source: Source, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Publish and return the minutes at which services become degraded or recover."""
    return reports.publish_alerts(
        Warehouse.scratch(spark), recording.gold(spark, source), threshold
    )


def alert_rule_firings(spark: SparkSession, source: Source) -> DataFrame:
    """Return when each alert rule fired, for which service and for how long."""
    return alerts.rule_firings(
        recording.gold(spark, source), recording.table(spark, source, "alert_rules")
    )


def alert_threshold_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest candidate degradation thresholds against on-call verdicts."""
    return alerts.threshold_backtest(
        recording.gold(spark, source), recording.table(spark, source, "minute_reviews")
    )


def error_budget_burn(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each service's burn rate against a daily error budget of one percent."""
    return alerts.error_budget_burn(recording.gold(spark, source))


def latency_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each minute's P95 latency with the service's previous 30 minutes."""
    return alerts.latency_anomalies(recording.gold(spark, source))


def error_onset_detection(spark: SparkSession, source: Source) -> DataFrame:
    """Detect sustained increases in errors and when they began."""
    return alerts.error_onsets(recording.gold(spark, source))


def fault_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Train a model on on-call verdicts, save it, and classify every service minute."""
    warehouse = Warehouse.scratch(spark)
    reviews = recording.table(spark, source, "minute_reviews")
    events = recording.load_events(spark, source, "log_level", "dependency")
    return reports.train_fault_classifier(
        warehouse, events, reviews, warehouse.location("fault_model")
    )


def traffic_forecast(
    spark: SparkSession, source: Source, cutoff: datetime | None = None
) -> DataFrame:
    """Return each service's forecast and actual requests for the ten minutes from ``cutoff`` (default: now)."""
    forecasts = reports.publish_forecast(
        Warehouse.scratch(spark), recording.gold(spark, source), cutoff
    )
    return forecasts.drop("baseline_requests")
