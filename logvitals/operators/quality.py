"""Data quality and freshness metrics: delivery outcomes and ingestion lag."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from logvitals.functions import clock, ordered, strict_json
from logvitals.functions.joins import with_totals
from logvitals.functions.measures import FRESHNESS_TARGET_MS, weighted_mode, is_error
from logvitals.operators import silver
from logvitals.operators.dashboard import window_start
from logvitals.operators.gold import minute_bucket
from logvitals.sources.scratch import materialize


def layer_reconciliation(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per landing hour and service by outcome: quarantined, filtered, superseded or kept."""
    outcome = (
        when(~silver.is_valid(), "quarantined")
        .when(isnull("log_level"), "no_level")
        .when(col("log_level") == silver.HEARTBEAT, "heartbeats")
        .otherwise("competing")
    )
    keys = ["landing_hour", "service"]
    candidates = (
        silver.flatten(deliveries)
        .withColumns(
            {"landing_hour": clock.truncate_to_hour("landed_at"), "fate": outcome}
        )
        .groupBy(
            *keys,
            "fate",
            when(col("fate") == "competing", col("event_id")).alias("event_id"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.max(struct("landed_at", "raw_payload")).alias("best"),
        )
    )
    # Deduplicate across groups using each group's latest copy of an event. Rows excluded from deduplication have a
    # null event_id, so partition them by group to avoid a single skewed partition.
    dedup_window = Window.partitionBy(
        "event_id", when(isnull("event_id"), struct(*keys))
    ).orderBy(desc("best"))

    def count_outcome(name: str) -> Column:
        return F.sum(when(col("fate") == name, col("copies")).otherwise(0))

    return (
        candidates.withColumn(
            "wins", isnotnull("event_id") & (row_number().over(dedup_window) == 1)
        )
        .groupBy(keys)
        .agg(
            F.sum("copies").alias("deliveries"),
            *[
                count_outcome(name).alias(name)
                for name in ("quarantined", "no_level", "heartbeats")
            ],
            (count_outcome("competing") - count_if("wins")).alias("superseded"),
            count_if("wins").alias("kept"),
        )
    )


def quarantine_volume(
    deliveries: DataFrame, spike_count: int = 5, spike_share: float = 0.1
) -> DataFrame:
    """Count invalid deliveries per service tag and five-minute interval, flagging a spike if both thresholds are met."""
    interval = clock.period_start("landed_at", 5 * clock.MINUTE).alias("interval_start")
    invalid_count = F.sum(when(~silver.is_valid(), col("count")))
    return (
        silver.flatten(deliveries)
        .groupBy("service_tag", interval, "reason")
        .count()
        .groupBy("service_tag", "interval_start")
        .agg(
            F.sum("count").alias("deliveries"),
            invalid_count.alias("invalid_count"),
            (invalid_count / F.sum("count")).alias("invalid_share"),
            weighted_mode(col("reason"), col("count")).alias("top_reason"),
        )
        .where(col("invalid_count") > 0)
        .withColumn(
            "is_spike",
            (col("invalid_count") >= spike_count)
            & (col("invalid_share") >= spike_share),
        )
    )


def redelivery_audit(deliveries: DataFrame) -> DataFrame:
    """Return events that were delivered more than once and whether their duplicates conflict."""
    row_id = monotonically_increasing_id().alias("serial")
    valid = materialize(
        silver.get_valid_deliveries(deliveries).select(
            *silver.SILVER_COLUMNS, "channel_id", row_id
        )
    )
    # Count by event_id first so the distinct counts skip events delivered only once, which are the vast majority.
    with_counts = with_totals(valid, ["event_id"], ["serial"], total=(F.sum, lit(1)))
    bucket = struct("service", minute_bucket())
    return (
        with_counts.where(col("total") > 1)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            count_distinct("channel_id").alias("channel_count"),
            count_distinct(struct(*silver.EVENT_COLUMNS[1:])).alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            (F.min(bucket) != F.max(bucket)).alias("moves_bucket"),
        )
    )


def schema_drift(deliveries: DataFrame) -> DataFrame:
    """Profile top-level payload keys by JSON type, with delivery and sender counts and first and last landing times."""
    return (
        strict_json.with_tagged_object(deliveries, "fields", "raw_payload")
        .select("service_tag", "landed_at", explode("fields"))
        .groupBy("key", strict_json.json_type(col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("deliveries"),
            count_distinct("service_tag").alias("tag_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select(strict_json.untag(col("key")).alias("field_name"), "*")
        .drop("key")
        .withColumn("is_known", col("field_name").isin(*silver.PAYLOAD_KEYS))
    )


def late_rows(events: DataFrame, target_ms: int = FRESHNESS_TARGET_MS) -> DataFrame:
    """Return service minutes that have late-arriving events, with the error rate including and excluding them."""
    is_late = (
        unix_micros("landed_at") - unix_micros("event_ts")
        > target_ms * clock.MILLISECOND
    )
    return (
        events.groupBy("service", minute_bucket())
        .agg(
            F.count("*").alias("request_count"),
            count_if(is_late).alias("late_count"),
            count_if(is_late & is_error()).alias("late_errors"),
            (count_if(is_error()) / F.count("*")).alias("error_rate"),
            try_divide(count_if(~is_late & is_error()), count_if(~is_late)).alias(
                "on_time_error_rate"
            ),
            F.max("landed_at").alias("complete_at"),
        )
        .where(col("late_count") > 0)
    )


def ingest_lag(
    deliveries: DataFrame, target_ms: int = FRESHNESS_TARGET_MS
) -> DataFrame:
    """Summarize the lag from event time to landing time for valid deliveries, per landing minute.

    After a stall or with clock skew, nearly every lag value in a minute is distinct, so percentiles are computed
    from a distributed histogram rather than an in-memory one.
    """
    lag, count = col("lag_ms"), col("count")
    histogram = materialize(
        silver.get_valid_deliveries(deliveries)
        .groupBy(
            clock.truncate_to_minute("landed_at").alias("landing_minute"),
            clock.elapsed("event_ts", "landed_at", clock.MILLISECOND).alias("lag_ms"),
        )
        .count()
    )
    histogram_with_totals = with_totals(
        histogram, ["landing_minute"], ["lag_ms"], total=(F.sum, count)
    )
    return (
        ordered.with_running_aggregates(
            histogram_with_totals, ["landing_minute"], [lag], sums={"before": count}
        )
        .groupBy("landing_minute")
        .agg(
            F.sum(count).alias("deliveries"),
            ordered.histogram_percentile(lag, col("before"), col("total"), 0.5).alias(
                "p50_lag_ms"
            ),
            ordered.histogram_percentile(lag, col("before"), col("total"), 0.95).alias(
                "p95_lag_ms"
            ),
            F.max(lag).alias("max_lag_ms"),
            F.sum(when(lag > target_ms, count).otherwise(0)).alias("late_count"),
            F.sum(when(lag < 0, count).otherwise(0)).alias("early_count"),
        )
    )


def service_liveness(deliveries: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return when each service was last seen, including heartbeats. Silent services are absent from the health panel."""
    heartbeat_id = when(col("log_level") == silver.HEARTBEAT, col("event_id")).alias(
        "heartbeat_id"
    )
    activity = materialize(
        silver.get_valid_deliveries(deliveries).select(
            "service", "landed_at", heartbeat_id
        )
    )
    heartbeats = (
        activity.where(isnotnull("heartbeat_id"))
        .groupBy("service")
        .agg(
            F.max("landed_at").alias("last_heartbeat_at"),
            count_distinct("heartbeat_id").alias("heartbeat_count"),
        )
    )
    arrivals = activity.select("service", "landed_at").distinct()
    gaps = (
        ordered.with_running_aggregates(
            arrivals, ["service"], ["landed_at"], maxima={"previous": col("landed_at")}
        )
        .groupBy("service")
        .agg(
            F.max("landed_at").alias("last_landed_at"),
            F.max(clock.elapsed("previous", "landed_at", clock.MILLISECOND)).alias(
                "longest_gap_ms"
            ),
        )
    )
    return gaps.join(heartbeats, "service", "left").select(
        "service",
        "last_landed_at",
        "last_heartbeat_at",
        zeroifnull("heartbeat_count").alias("heartbeat_count"),
        "longest_gap_ms",
        (col("last_landed_at") < window_start(now)).alias("is_silent"),
    )
