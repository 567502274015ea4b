"""Bring stored layers up to date without rebuilding them: only rows that change are written.

Every step takes the ``label`` of the batch it applies and is skipped once a table holds that label. A job that died
between two layers is therefore finished by running it again. Gold and Serving take up every write to the layer before
that they have not followed yet, with its values as they now stand, so other jobs may have run in between.
"""

from __future__ import annotations

from functools import partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull

from logvitals.functions.joins import might_match, split_by_match
from logvitals.operators import changes, gold, silver
from logvitals.plans import build, merge
from logvitals.sources.schemas import GOLD_KEY
from logvitals.sources.scratch import materialize
from logvitals.sources.table import REMOVED, Table
from logvitals.sources.warehouse import Warehouse


def upsert_silver(
    warehouse: Warehouse, flat: DataFrame, label: str, within: Column | None = None
) -> None:
    """Let flattened deliveries compete with the stored copies, which lie ``within`` some hours, if those are known."""
    events = build.exclude_changed_events(warehouse, silver.filter_valid_requests(flat))
    with_payloads = partial(_with_tied_payloads, warehouse)
    merge.upsert(
        warehouse.silver, events, silver.latest_first(), label, within, with_payloads
    )


def update_gold(warehouse: Warehouse, label: str) -> None:
    """Recompute the service minutes that writes to Silver added events to or took events from."""
    health = warehouse.gold.pinned()
    events = warehouse.silver.pinned()
    if not health.exists():
        health.replace(gold.service_health(events.read()), label)
    elif not health.has(label):
        touched = materialize(
            _read_pending_changes(events, health)
            .select("service", gold.minute_bucket())
            .distinct()
        )
        hours = events.around(touched.withColumnRenamed("minute_bucket", "event_ts"))
        # A minute passes the filter with all its events or none, so the exact join can wait until they are summed up.
        near, _ = split_by_match(
            events.read(hours).select("*", gold.minute_bucket()), touched, GOLD_KEY
        )
        new = _filter_to_minutes(gold.service_health(near), touched)
        health.swap(
            _filter_to_minutes(health.read(health.at(touched)), touched), new, label
        )


def update_serving(warehouse: Warehouse, label: str) -> None:
    """Copy the service minutes that writes to Gold touched, as they now stand, to the serving table."""
    serving = warehouse.serving.pinned()
    health = warehouse.gold.pinned()
    if not serving.exists():
        build.publish_serving(warehouse, label)
    elif not serving.has(label):
        touched = _read_pending_changes(health, serving)
        minutes = health.at(touched)
        serving.swap(
            _filter_to_minutes(serving.read(minutes), touched),
            _filter_to_minutes(health.read(minutes), touched),
            label,
        )


def compact(warehouse: Warehouse) -> None:
    """Rewrite each table whose rows change as one commit, once Gold and Serving have nothing left to follow."""
    if warehouse.silver.exists() and warehouse.gold.exists():
        update_gold(warehouse, "")
    if warehouse.serving.exists():
        update_serving(warehouse, "")
    for table in warehouse.tables().values():
        if isinstance(table, Table):
            table.compact()


def merge_into_silver(warehouse: Warehouse, records: DataFrame, label: str) -> None:
    """Insert, replace and delete Silver rows as change records say, and set the unusable records aside.

    The deciding change of every event is remembered, so an older one that turns up later has no effect.
    """
    merged = warehouse.merged_changes
    events = warehouse.silver.pinned()
    warehouse.rejected_changes.append(records.where(~changes.is_valid_change()), label)
    merge.upsert(
        merged,
        materialize(changes.get_latest_changes(records)),
        changes.newest_first(),
        label,
    )
    if not events.has(label):
        decisions = materialize(merge.read_matching_rows(merged, merged.changes(label)))
        events.swap(
            merge.read_matching_rows(events, decisions),
            changes.silver_rows(decisions),
            label,
        )


def apply_changes(warehouse: Warehouse, records: DataFrame, label: str) -> DataFrame:
    """Take change records through Silver, Gold and Serving, and return the service minutes they corrected."""
    merge_into_silver(warehouse, records, label)
    update_gold(warehouse, label)
    if warehouse.serving.exists():
        update_serving(warehouse, label)
    written = warehouse.gold.changes(label)
    return changes.gold_corrections(
        written.where(REMOVED), written.where(f"NOT {REMOVED}")
    )


def _with_tied_payloads(warehouse: Warehouse, contest: DataFrame) -> DataFrame:
    """Silver keeps only a digest of each payload. Where a different one landed at the same instant, ask Bronze."""
    contest = materialize(contest)
    instant = ["event_id", "landed_at"]
    copy = ["landed_at", "payload_digest"]
    rivals = contest.groupBy(instant).agg(
        (F.min("payload_digest") != F.max("payload_digest")).alias("differ")
    )
    ties = materialize(
        contest.where(isnull("raw_payload"))
        .join(rivals.where("differ"), instant)
        .select(copy)
    )
    if ties.isEmpty():
        return contest
    landed = might_match(
        warehouse.bronze.read(warehouse.bronze.at(ties)), ties, ["landed_at"]
    )
    found = landed.select("landed_at", silver.payload_digest(), "raw_payload")
    payloads = (
        found.join(ties, copy, "left_semi")
        .distinct()
        .withColumnRenamed("raw_payload", "stored_payload")
    )
    return contest.join(payloads, copy, "left").withColumn(
        "raw_payload", coalesce("raw_payload", "stored_payload")
    )


def _read_pending_changes(leader: Table, follower: Table) -> DataFrame:
    """The rows that ``leader`` has added and removed since the last of its writes whose label ``follower`` holds."""
    followed = {commit.label for commit in follower.commits() if commit.label}
    recent = takewhile(
        lambda commit: commit.kind != "replace" and commit.label not in followed,
        leader.commits()[::-1],
    )
    return leader.scan([commit for commit in recent if commit.kind != "fold"])


def _filter_to_minutes(rows: DataFrame, minutes: DataFrame) -> DataFrame:
    # Minutes compress so well that millions of them would pass for a table small enough to broadcast.
    return rows.join(minutes.select(*GOLD_KEY).distinct().hint("merge"), list(GOLD_KEY))
