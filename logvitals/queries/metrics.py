"""Semantic layer queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logvitals.operators import questions
from logvitals.operators.semantic import SERVICE_HEALTH
from logvitals.plans import reports
from logvitals.queries import recording
from logvitals.queries.recording import Source
from logvitals.sources.warehouse import Warehouse

_ALL_METRICS = [metric.name for metric in SERVICE_HEALTH.metrics]


def semantic_by_service(spark: SparkSession, source: Source) -> DataFrame:
    """All metrics by service from the serving table, worst average error rate first."""
    serving = recording.get_serving_warehouse(spark, source).serving.read()
    return SERVICE_HEALTH.query(
        serving, _ALL_METRICS, ["service"], highest_first="avg_error_rate"
    )


def semantic_by_minute(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all metrics by minute across all services."""
    return SERVICE_HEALTH.query(
        recording.gold(spark, source), _ALL_METRICS, ["minute_bucket"]
    )


def semantic_total(spark: SparkSession, source: Source) -> DataFrame:
    """Compute all metrics as a single row covering all services and the full history."""
    return SERVICE_HEALTH.query(recording.gold(spark, source), _ALL_METRICS)


def semantic_facts(spark: SparkSession, source: Source) -> DataFrame:
    """Query the key-validated serving table for service minutes with errors, using field synonyms."""
    return SERVICE_HEALTH.facts(
        recording.get_serving_warehouse(spark, source).serving.read(),
        facts=["request_count", "error_count", "failure rate", "response time"],
        dimensions=["component", "time"],
        where=[("error percentage", ">", 0)],
    )


def semantic_pk_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find null or duplicate primary keys in the semantic layer. An empty result means its metrics are reliable."""
    return SERVICE_HEALTH.key_violations(recording.gold(spark, source))


def semantic_term_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each term in the logged metric requests, or report why resolution failed."""
    return questions.resolve_terms(recording.table(spark, source, "metric_requests"))


def semantic_request_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Answer the logged metric requests and store rejected requests with their rejection reasons."""
    requests = recording.table(spark, source, "metric_requests")
    return reports.answer_requests(
        Warehouse.scratch(spark), requests, recording.gold(spark, source)
    )


def agent_answer_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the assistant's answers against the data landed as of request time, per hour and metric."""
    answers, requests = (
        recording.table(spark, source, name)
        for name in ("assistant_figures", "metric_requests")
    )
    return questions.evaluate_answers(
        answers, requests, recording.load_deliveries(spark, source)
    )
