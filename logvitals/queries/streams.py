"""Queries that run a streaming job over a recorded dataset until all input is processed, then return its output."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from logvitals.operators import changes
from logvitals.operators.silver import SILVER_COLUMNS
from logvitals.plans import landing
from logvitals.queries import recording
from logvitals.queries.recording import Source
from logvitals.session import overridden
from logvitals.sources.inputs import stream_input
from logvitals.sources.journal import Journal
from logvitals.sources.scratch import new_scratch_path
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming import bounded, feed, ingest, notifications, refresh
from logvitals.streaming.runtime import UNTIL_DRAINED, await_run_report


def _read_stream(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return stream_input(spark, recording.folder(source), name)


def _stream_in_batches(rows: DataFrame, batches: int) -> DataFrame:
    """Stream ``rows`` in ``batches`` micro-batches, regardless of source file count. For order-independent jobs."""
    spark = rows.sparkSession
    rows_per_split = math.ceil(
        rows.count() / max(spark.sparkContext.defaultParallelism, batches)
    )
    staging_table = Journal(
        spark, new_scratch_path(spark, "played"), rows.schema.toDDL()
    )
    with overridden(
        spark,
        {
            "spark.sql.files.maxRecordsPerFile": str(
                min(rows_per_split, feed.ROWS_PER_FILE)
            )
        },
    ):
        staging_table.append(rows, "recording")
    return staging_table.stream(
        math.ceil(len(staging_table.read().inputFiles()) / batches)
    ).drop("origin")


def _run_until_drained(job: feed.Job, stream: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(stream.sparkSession)
    await_run_report(
        job(stream, warehouse, warehouse.location("progress"), UNTIL_DRAINED)
    )
    return warehouse


def _replay_recording(
    spark: SparkSession, source: Source, job: feed.Job, needed: Column | None = None
) -> Warehouse:
    """Replay deliveries through ``job``. The recording is complete, so ``landed_at`` can serve as the arrival time."""
    warehouse = Warehouse.scratch(spark)
    deliveries = _read_stream(spark, source, "log_deliveries").withColumn(
        "arrived_at", col("landed_at")
    )
    feed.run_in_landing_order(
        job,
        deliveries,
        warehouse,
        warehouse.location("progress"),
        UNTIL_DRAINED,
        needed=needed,
    )
    return warehouse


def _replay_final_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    return bounded.read_final(
        _replay_recording(spark, source, partial(bounded.append_final, table)), table
    )


def bronze_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Append every delivery to Bronze unmodified and return the table."""
    return _run_until_drained(
        ingest.land_deliveries, _read_stream(spark, source, "log_deliveries")
    ).bronze.read()


def broker_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest each broker record exactly once, as decoded text or as a dead letter."""
    return landing.read_broker_records(
        _run_until_drained(
            ingest.land_broker_records, _read_stream(spark, source, "broker_records")
        )
    )


def silver_refresh(spark: SparkSession, source: Source, batches: int = 2) -> DataFrame:
    """Incrementally upsert into Silver, with no limit on lateness, and return the table."""
    deliveries = _stream_in_batches(recording.read_landed(spark, source), batches)
    return (
        _run_until_drained(refresh.refresh_silver, deliveries)
        .silver.read()
        .select(*SILVER_COLUMNS)
    )


def medallion_refresh(
    spark: SparkSession, source: Source, batches: int = 2
) -> DataFrame:
    """Stream deliveries through Bronze, Silver and Gold, and return the serving table."""
    deliveries = _stream_in_batches(recording.read_landed(spark, source), batches)
    return _run_until_drained(refresh.refresh_layers, deliveries).serving.read()


def shared_bronze_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Run direct and then broker ingestion into a shared Bronze table, and return Serving, refreshed after each."""
    warehouse = Warehouse.scratch(spark)
    for ingest_job, name in (
        (ingest.land_deliveries, "log_deliveries"),
        (ingest.land_broker_records, "broker_records"),
    ):
        await_run_report(
            ingest_job(
                _read_stream(spark, source, name),
                warehouse,
                warehouse.location(f"progress/{name}"),
                UNTIL_DRAINED,
            )
        )
        await_run_report(
            refresh.follow_bronze(
                warehouse, warehouse.location("progress/layers"), UNTIL_DRAINED
            )
        )
    return warehouse.serving.read()


def cdc_latest(spark: SparkSession, source: Source, batches: int = 2) -> DataFrame:
    """Apply CDC records and return the current state of every non-deleted event."""
    records = _stream_in_batches(
        recording.table(spark, source, "event_changes"), batches
    )
    return changes.current_state(
        _run_until_drained(refresh.track_changes, records).latest_changes.read()
    )


def silver_stream_bounded(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events that landed on time, each appended once when finalized."""
    return _replay_final_table(spark, source, "final_events")


def gold_stream_bounded(spark: SparkSession, source: Source) -> DataFrame:
    """Compute health per service and minute from on-time events, appending each minute once when finalized."""
    return _replay_final_table(spark, source, "final_minutes")


def stream_rolling_health(spark: SparkSession, source: Source) -> DataFrame:
    """Compute health and per-window P95 over five-minute windows that slide every minute."""
    return _replay_final_table(spark, source, "rolling_health")


def stream_error_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each service's error bursts, with start and end times at microsecond precision."""
    return _replay_final_table(spark, source, "error_bursts")


def stream_alert_notifications(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outbox of notifications for opened and closed alerts."""
    return _replay_recording(
        spark, source, notifications.notify_alerts
    ).alert_outbox.read()


def stream_failure_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Join each failed request to the corresponding failure in its dependency."""
    return _replay_recording(
        spark, source, notifications.record_failure_pairs, bounded.might_be_failure()
    ).failure_pairs.read()
