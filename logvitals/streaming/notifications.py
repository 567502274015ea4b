"""Streams that trigger actions in downstream systems and therefore must never write duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, last, lead, lit, when
from pyspark.sql.streaming import StreamingQuery

from logvitals.functions import clock
from logvitals.functions.measures import DEGRADED_ERROR_RATE
from logvitals.sources.layout import pruning_filter
from logvitals.sources.scratch import reliable_checkpoint
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming import bounded
from logvitals.streaming.runtime import EVERY_MINUTE, Schedule, start_batches


def advance_alerts(
    alert_state: DataFrame, metrics: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Compute each service's alert state transitions from new per-minute metrics.

    To prevent flapping, an alert opens after two consecutive degraded minutes and closes after two consecutive healthy
    ones. ``alert_state`` holds each service's last minute, with ``opened_minute`` set if an alert is open. The result
    has the rows of both inputs, with ``notification`` set on transitions and ``is_last`` marking the current state.
    """
    window = Window.partitionBy("service").orderBy("minute_bucket")
    minute = col("minute_bucket")
    is_new = isnotnull("request_count")
    is_degraded = col("error_rate") >= threshold
    is_confirmed = (lag(minute).over(window) == clock.add_minutes(minute, -1)) & (
        lag(is_degraded).over(window) == is_degraded
    )
    should_be_open = when(~is_new, isnotnull("opened_minute")).when(
        is_confirmed, is_degraded
    )
    is_transition = is_new & (
        col("is_open") != lag("is_open", default=False).over(window)
    )
    opened_minute = when(col("notification") == "opened", minute).otherwise(
        col("opened_minute")
    )
    return (
        alert_state.unionByName(metrics, allowMissingColumns=True)
        .withColumn(
            "is_open",
            coalesce(last(should_be_open, ignorenulls=True).over(window), lit(False)),
        )
        .withColumn(
            "notification",
            when(is_transition, when(col("is_open"), "opened").otherwise("closed")),
        )
        .withColumn("opened_minute", F.max(opened_minute).over(window))
        .withColumn("is_last", lead(minute).over(window).isNull())
    )


def notify_alerts(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
    threshold: float = DEGRADED_ERROR_RATE,
) -> StreamingQuery:
    """Append a row to ``alert_outbox`` whenever an alert opens or closes, and persist state in ``alert_standing``."""

    def process_batch(metrics: DataFrame, label: str) -> None:
        # Spark commits streaming state only if the batch is fully consumed, even when a replay has nothing to write.
        metrics = reliable_checkpoint(metrics)
        if metrics.isEmpty() or warehouse.alert_standing.has(label):
            return
        states = advance_alerts(warehouse.alert_standing.read(), metrics, threshold)
        warehouse.alert_outbox.append(states.where(isnotnull("notification")), label)
        open_since = when(col("is_open"), col("opened_minute"))
        warehouse.alert_standing.replace(
            states.where("is_last").withColumn("opened_minute", open_since), label
        )

    return start_batches(
        bounded.final_minutes(deliveries).drop("p95_latency_ms"),
        process_batch,
        checkpoint,
        schedule,
    )


def record_failure_pairs(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Append each caller/callee failure pair to ``failure_pairs`` exactly once.

    Duplicates of an event can have timestamps hours apart, beyond the stream's state retention, so new pairs are
    deduplicated against the table. Its files are sorted by trace ID and have Bloom filters, so few of them are read.
    """

    def process_batch(pairs: DataFrame, label: str) -> None:
        pairs = reliable_checkpoint(pairs)
        if not pairs.isEmpty():
            trace_filter = pruning_filter(col("trace_id"), pairs.select("trace_id"))
            existing_pairs = warehouse.failure_pairs.read(trace_filter).join(
                pairs, pairs.columns, "left_semi"
            )
            warehouse.failure_pairs.append(pairs.subtract(existing_pairs), label)

    return start_batches(
        bounded.failure_pairs(deliveries), process_batch, checkpoint, schedule
    )
