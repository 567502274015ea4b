"""Incrementally update stored tables from a stream, with exact results and no limit on lateness.

Each batch is merged with the stored rows, so results are independent of batch boundaries, order, replays and restarts.
Streaming state only tracks those rows' partitions (see :mod:`locator`), so a batch reads just the ones it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.streaming import StreamingQuery

from logvitals.operators import bronze, changes, silver
from logvitals.plans import merge, reports, update
from logvitals.sources.journal import ALL_FILES
from logvitals.sources.scratch import materialize
from logvitals.sources.table import Table
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming import feed, notifications
from logvitals.streaming.locator import PartitionLocator
from logvitals.streaming.runtime import (
    EVERY_MINUTE,
    UNTIL_DRAINED,
    Schedule,
    await_run_report,
    start_batches,
)


def follow_bronze(
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally update Quarantine, Silver, Gold and Serving from the rows that any ingest job appends to Bronze.

    An ``until_drained`` run processes its backlog as one batch unless ``files_per_batch`` is given, because smaller
    batches could each re-read the same hourly partitions.
    """

    def process_batch(batch: DataFrame, label: str, partition_filter: Column) -> None:
        warehouse.quarantine.append(
            _exclude_already_quarantined(
                warehouse, silver.get_invalid_deliveries(batch)
            ),
            label,
        )
        update.upsert_silver(warehouse, batch, label, partition_filter)
        update.update_gold(warehouse, label)
        update.update_serving(warehouse, label)

    deliveries = warehouse.bronze.stream(
        files_per_batch or (ALL_FILES if schedule.until_drained else None)
    )
    flattened = silver.drop_valid_payloads(silver.flatten(deliveries))
    return _start_with_partition_pruning(
        flattened,
        silver.extract_event_keys(deliveries),
        warehouse.silver,
        process_batch,
        checkpoint,
        schedule,
    )


def refresh_silver(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Ingest deliveries into Bronze and incrementally update Quarantine and Silver."""
    return refresh_layers(
        deliveries, warehouse, checkpoint, schedule, through_serving=False
    )


def refresh_layers(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
    through_serving: bool = True,
) -> StreamingQuery:
    """Apply each batch to Bronze, Quarantine, Silver, Gold and Serving. Late events update their minute buckets."""

    def process_batch(batch: DataFrame, label: str, partition_filter: Column) -> None:
        warehouse.bronze.append(batch, label)
        warehouse.quarantine.append(
            silver.get_invalid_deliveries(batch).withColumn(
                "origin", lit(f"batch{label}")
            ),
            label,
        )
        update.upsert_silver(warehouse, batch, label, partition_filter)
        if through_serving:
            update.update_gold(warehouse, label)
            update.update_serving(warehouse, label)

    flattened = silver.flatten(bronze.fill_missing_landed_at(deliveries))
    return _start_with_partition_pruning(
        flattened,
        silver.extract_event_keys(deliveries),
        warehouse.silver,
        process_batch,
        checkpoint,
        schedule,
    )


def track_changes(
    records: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Upsert the latest change per event into ``latest_changes``.

    Deletes are retained as tombstones so that they take precedence over older changes that arrive late.
    """

    def upsert_batch(batch: DataFrame, label: str, partition_filter: Column) -> None:
        merge.upsert(
            warehouse.latest_changes,
            materialize(changes.get_latest_changes(batch)),
            changes.newest_first(),
            label,
            partition_filter,
        )

    return _start_with_partition_pruning(
        records, records, warehouse.latest_changes, upsert_batch, checkpoint, schedule
    )


def catch_up(warehouse: Warehouse, checkpoint_root: str) -> None:
    """Process the Bronze backlog to update the downstream layers, the alert outbox and the incident reports."""
    await_run_report(
        follow_bronze(warehouse, f"{checkpoint_root}/layers", UNTIL_DRAINED)
    )
    deliveries = warehouse.bronze.stream(ALL_FILES).select("raw_payload", "landed_at")
    feed.run_in_landing_order(
        notifications.notify_alerts,
        deliveries,
        warehouse,
        f"{checkpoint_root}/alerts",
        UNTIL_DRAINED,
    )
    reports.publish_incident_report(
        warehouse, warehouse.silver.read(), warehouse.gold.read()
    )


def _start_with_partition_pruning(
    df: DataFrame,
    keys: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, str, Column], None],
    checkpoint: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, label, partition_filter)`` for each micro-batch.

    ``partition_filter`` covers all rows of ``table`` that share a key with the batch.
    """
    locator = PartitionLocator(table)

    def process_with_pruning(batch: DataFrame, label: str) -> None:
        source_df, partition_filter = locator.detach(batch, label)
        process_batch(source_df, label, partition_filter)

    return start_batches(
        locator.attach(df, keys),
        process_with_pruning,
        checkpoint,
        schedule,
        keeps_all_keys=True,
    )


def _exclude_already_quarantined(
    warehouse: Warehouse, invalid_df: DataFrame
) -> DataFrame:
    """Exclude rows from Bronze files or batches that a rebuild or another refresh has already quarantined."""
    quarantined_df = warehouse.quarantine.read(warehouse.quarantine.at(invalid_df))
    processed_origins = quarantined_df.select(col("origin").alias("done")).distinct()
    for join_key in (col("origin"), substring_index("origin", ".", 1)):
        invalid_df = invalid_df.join(
            processed_origins, join_key == col("done"), "left_anti"
        )
    return invalid_df
