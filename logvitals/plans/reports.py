"""Jobs that publish reports and their supporting tables for downstream consumers. Each returns its main result."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, size

from logvitals.functions.measures import DEGRADED_ERROR_RATE
from logvitals.operators import (
    alerts,
    broker,
    classifier,
    forecast,
    incidents,
    monitors,
    questions,
)
from logvitals.sources.inputs import repartition_for_parsing
from logvitals.sources.scratch import materialize
from logvitals.sources.warehouse import Warehouse


def publish_alerts(
    warehouse: Warehouse, gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Publish alert state transitions to ``health_alerts`` for a notifier to consume."""
    return warehouse.publish("health_alerts", alerts.transitions(gold, threshold))


def publish_ingest_alerts(
    warehouse: Warehouse,
    thresholds: monitors.AlertThresholds = monitors.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Publish each sender's ingestion alert periods, computed from Bronze, to ``ingest_alerts``."""
    return warehouse.publish(
        "ingest_alerts",
        monitors.sender_alerts(
            repartition_for_parsing(warehouse.bronze.read()), thresholds
        ),
    )


def publish_incident_report(
    warehouse: Warehouse,
    events: DataFrame,
    gold: DataFrame,
    threshold: float = DEGRADED_ERROR_RATE,
) -> DataFrame:
    """Publish ``incident_report`` and the per-minute ``incident_timeline``."""
    warehouse.publish("incident_timeline", incidents.build_timeline(gold, threshold))
    return warehouse.publish(
        "incident_report", incidents.report(events, gold, threshold)
    )


def answer_requests(
    warehouse: Warehouse, requests: DataFrame, gold: DataFrame
) -> DataFrame:
    """Evaluate a log of metric requests and publish the rejected ones, with reasons, to ``refused_requests``."""
    warehouse.publish("refused_requests", questions.get_refused_requests(requests))
    return questions.answer(requests, gold)


def route_broker_records(
    warehouse: Warehouse, records: DataFrame, rules: DataFrame
) -> DataFrame:
    """Route records to ``broker_passed`` or ``broker_errors`` by schema validation; return one row per violation."""
    validated = materialize(broker.validate_records(records, rules))
    is_valid = size("violations") == 0
    warehouse.publish("broker_passed", validated.where(is_valid).drop("violations"))
    return warehouse.publish("broker_errors", validated.where(~is_valid)).select(
        *broker.RECORD_KEY, inline("violations")
    )


def train_fault_classifier(
    warehouse: Warehouse, events: DataFrame, reviews: DataFrame, model_path: str
) -> DataFrame:
    """Train a model, save it to the new directory ``model_path``, and publish its predictions and quality metrics."""
    features = materialize(classifier.minute_features(events))
    model = classifier.train(features, reviews)
    model.save(model_path)
    predictions = warehouse.publish(
        "fault_predictions", classifier.classify(model, features)
    )
    warehouse.publish(
        "fault_classifier_quality", classifier.held_out_quality(predictions, reviews)
    )
    return predictions


def classify_minutes(events: DataFrame, model_path: str) -> DataFrame:
    """Classify new service minutes with a saved model."""
    return classifier.classify(
        PipelineModel.load(model_path), classifier.minute_features(events)
    )


def publish_forecast(
    warehouse: Warehouse, gold: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Publish ``traffic_forecast``, along with the forecast and baseline errors in ``traffic_forecast_errors``."""
    forecasts = warehouse.publish(
        "traffic_forecast", forecast.forecast_traffic(gold, cutoff)
    )
    warehouse.publish(
        "traffic_forecast_errors", forecast.summarize_forecast_errors(forecasts)
    )
    return forecasts
