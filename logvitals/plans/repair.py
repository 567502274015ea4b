"""Backfills and replays of stored layers. Repairs also update Silver, so later Gold refreshes do not revert them."""

from __future__ import annotations

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, zeroifnull

from logvitals.functions import clock
from logvitals.functions.joins import might_match
from logvitals.operators import gold, silver
from logvitals.plans import build, merge, update
from logvitals.sources.schemas import GOLD_KEY
from logvitals.sources.scratch import materialize
from logvitals.sources.warehouse import Warehouse


def backfill_gold(
    warehouse: Warehouse, deliveries: DataFrame, start: datetime, end: datetime
) -> None:
    """Recompute the Gold minutes in ``[start, end)``, leaving all others unchanged.

    Only events with a record in the range are deduplicated, but across all their records, since the latest may fall
    outside it. Silver, if it exists, is updated with the result, and the next refresh corrects other affected minutes.
    """
    start_ts = clock.timestamp_literal(start)
    end_ts = clock.timestamp_literal(end)
    in_range = (gold.minute_bucket() >= start_ts) & (gold.minute_bucket() < end_ts)
    silver_table = warehouse.silver.pinned()
    candidates = silver.filter_valid_requests(silver.flatten(deliveries)).unionByName(
        build.read_released_deliveries(warehouse)
    )
    cdc_events = build.read_changed_events(warehouse)
    stored = silver_table.read(
        silver_table.during(start_ts, clock.add_minutes(end_ts, 1))
    )
    ids_by_source = [
        df.where(in_range).select("event_id") for df in (candidates, cdc_events, stored)
    ]
    event_ids = materialize(
        ids_by_source[0].union(ids_by_source[1]).union(ids_by_source[2]).distinct()
    )

    latest = build.exclude_changed_events(
        warehouse,
        silver.deduplicate_batch(might_match(candidates, event_ids, ["event_id"])),
    )
    latest = materialize(
        latest.drop("raw_payload")
        .unionByName(cdc_events)
        .join(event_ids, "event_id", "left_semi")
    )
    if silver_table.exists():
        silver_table.swap(merge.read_matching_rows(silver_table, event_ids), latest)
    for table in (
        [warehouse.gold, warehouse.serving]
        if warehouse.serving.exists()
        else [warehouse.gold]
    ):
        table = table.pinned()
        table.swap(
            table.read(table.during(start_ts, end_ts)),
            gold.service_health(latest.where(in_range)),
        )


def replay_quarantine(warehouse: Warehouse, repairs: silver.Repairs) -> None:
    """Revalidate quarantined deliveries with ``repairs`` and propagate the valid ones through to Serving.

    Valid rows are recorded in ``released``, which rebuilds and backfills also read; the rest keep their reason.
    Quarantine is written last, so a failed replay can be resumed by rerunning it. Bronze is never modified.
    """
    quarantine = warehouse.quarantine.pinned()
    label = next(
        label
        for replay_id in count()
        if not quarantine.has(label := f"replay-{replay_id}")
    )
    revalidated = silver.flatten(
        quarantine.read().withColumnRenamed("reason", "former_reason"), repairs
    )
    warehouse.released.append(revalidated.where(silver.is_valid()), label)
    update.upsert_silver(
        warehouse,
        warehouse.released.batch(label).withColumn("reason", lit(None)),
        label,
    )
    update.update_gold(warehouse, label)
    update.update_serving(warehouse, label)
    quarantine.replace(build.exclude_released(warehouse, quarantine.read()), label)


def with_recovered_counts(warehouse: Warehouse) -> DataFrame:
    """Return Gold with ``recovered_count``, the number of events per row whose Silver record came from a replay."""
    released = warehouse.released.read().select("landed_at", silver.payload_digest())
    events = warehouse.silver.read(warehouse.silver.around(warehouse.released.read()))
    recovered = (
        events.join(released, released.columns, "left_semi")
        .groupBy("service", gold.minute_bucket())
        .count()
    )
    joined = warehouse.gold.read().join(recovered, list(GOLD_KEY), "left")
    return joined.select(
        *warehouse.gold.columns, zeroifnull("count").alias("recovered_count")
    )
