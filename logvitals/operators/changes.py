"""Change data capture (CDC): event inserts, updates and deletes, applied in change log sequence order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
)

from logvitals.functions import ordered
from logvitals.operators import silver
from logvitals.sources.schemas import GOLD_KEY

# Operation codes: create, update and snapshot read include the full new row; delete does not.
_UPSERT_OPS = ("c", "u", "r")
_DELETE_OP = "d"


def is_valid_change() -> Column:
    """Return whether a change is a delete, or an upsert with a non-null ``event_ts`` and ``service``."""
    is_complete = isnotnull("new_row.event_ts") & isnotnull("new_row.service")
    return coalesce(
        (col("op") == _DELETE_OP) | (col("op").isin(*_UPSERT_OPS) & is_complete),
        lit(False),
    )


def newest_first() -> list[Column]:
    """Return the sort order for an event's changes: highest sequence first, ignoring timestamps and arrival order."""
    return [desc("change_seq")]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each event, including deletes."""
    return ordered.first_per_key(
        changes.where(is_valid_change()), ["event_id"], newest_first()
    )


def current_state(latest_changes: DataFrame) -> DataFrame:
    """Return the current state of each event from its latest change, excluding deleted events."""
    return latest_changes.where(col("op") != _DELETE_OP).select(
        "event_id", "new_row.*", "change_seq", "changed_at"
    )


def silver_rows(latest_changes: DataFrame) -> DataFrame:
    """Convert the latest changes to stored Silver rows. Events that became heartbeats are excluded."""
    return (
        current_state(latest_changes)
        .where(silver.is_request())
        .withColumnRenamed("changed_at", "landed_at")
        .withColumn("payload_digest", lit(None).cast("bigint"))
    )


def event_history(changes: DataFrame) -> DataFrame:
    """Return every version of every event with its validity interval (SCD Type 2)."""
    is_deleted = col("op") == _DELETE_OP
    fields = ("service", "status_code", "latency_ms", "message")
    versions = changes.where(is_valid_change()).select(
        "event_id",
        "change_seq",
        col("changed_at").alias("valid_from"),
        is_deleted.alias("is_deleted"),
        *[when(~is_deleted, col("new_row")[name]).alias(name) for name in fields],
    )
    versions = ordered.with_row_number(
        versions.distinct(), ["event_id"], ["change_seq"], "version_number"
    )
    end_times = versions.select(
        "event_id",
        (col("version_number") - 1).alias("version_number"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["event_id", "version_number"], "left").select(
        "event_id",
        "version_number",
        "change_seq",
        "valid_from",
        "valid_to",
        "is_deleted",
        isnull("valid_to").alias("is_current"),
        *fields,
    )


def gold_corrections(old_gold: DataFrame, new_gold: DataFrame) -> DataFrame:
    """Return the service minutes whose metrics differ between two Gold snapshots, as inserts, updates and deletes."""
    metrics = ("request_count", "error_count", "p95_latency_ms")

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *GOLD_KEY, *[col(metric).alias(f"{prefix}_{metric}") for metric in metrics]
        )

    def build_comparison_key(prefix: str) -> Column:
        return array(
            f"{prefix}_request_count",
            f"{prefix}_error_count",
            F.round(f"{prefix}_p95_latency_ms", 2),
        )

    action = (
        when(isnull("old_request_count"), "insert")
        .when(isnull("new_request_count"), "delete")
        .when(build_comparison_key("old") != build_comparison_key("new"), "update")
    )
    metric_columns = [
        f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")
    ]
    return (
        prefix_metrics(old_gold, "old")
        .join(prefix_metrics(new_gold, "new"), list(GOLD_KEY), "full")
        .select(*GOLD_KEY, action.alias("action"), *metric_columns)
        .where(isnotnull("action"))
    )
