"""Incident detection and root cause analysis.

An incident is a maximal run of consecutive clock minutes in which one service's error rate is at or above a
threshold. It is keyed by ``service`` and ``start_minute``. Functions that take both ``events`` (Silver) and
``gold`` expect materialized tables, since they may scan them more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    format_string,
    inline,
    isnotnull,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from logvitals.functions import clock, ordered
from logvitals.functions.joins import null_safe_join
from logvitals.functions.measures import (
    DEGRADED_ERROR_RATE,
    FRESHNESS_TARGET_MS,
    error_rate,
    is_error,
    is_traced,
    most_frequent,
    ratio,
    request_counts,
    summed_counts,
)
from logvitals.functions.text import format_percent
from logvitals.operators.gold import FACTS, minute_bucket, fill_missing_minutes
from logvitals.sources.schemas import GOLD_KEY
from logvitals.sources.scratch import materialize

INCIDENT_KEY = ["service", "start_minute"]


def get_incident_minutes(
    gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Return the degraded Gold rows, each with the ``start_minute`` of its incident."""
    return ordered.with_run_start(
        gold.where(col("error_rate") >= threshold), ["service"]
    )


def build_minute_index(
    gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Map each degraded minute to its incident. Materialized so the planner knows its size when joining to Silver."""
    return materialize(
        get_incident_minutes(gold, threshold).select(*GOLD_KEY, "start_minute")
    )


def aggregate_incidents(incident_minutes: DataFrame) -> DataFrame:
    """Aggregate incident minutes into one row per incident."""
    return incident_minutes.groupBy(INCIDENT_KEY).agg(
        F.max("minute_bucket").alias("end_minute"),
        count("*").cast("int").alias("minute_count"),
        *summed_counts(),
        F.max("error_rate").alias("peak_error_rate"),
        F.max("p95_latency_ms").alias("worst_p95_latency_ms"),
    )


def join_incident_events(events: DataFrame, incident_minutes: DataFrame) -> DataFrame:
    """Join events to incident minutes. Including the minute in the join key reduces skew from high-traffic services."""
    return events.select("*", minute_bucket()).join(
        incident_minutes.select(*GOLD_KEY, "start_minute"), list(GOLD_KEY)
    )


def find_suspected_dependencies(errors: DataFrame) -> DataFrame:
    """The ``suspected_dependency`` of each incident whose errors name any: the one they name most."""
    return most_frequent(errors, INCIDENT_KEY, "dependency", "suspected_dependency")


def get_incident_windows(
    gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Return the time range and error metrics of each incident."""
    return aggregate_incidents(get_incident_minutes(gold, threshold)).drop(
        "worst_p95_latency_ms"
    )


def get_incident_events(
    events: DataFrame, gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Return all events in each incident, including successful requests."""
    return join_incident_events(events, build_minute_index(gold, threshold)).select(
        *events.columns, "start_minute"
    )


def rank_causes(
    events: DataFrame, gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Rank each incident's (dependency, message) pairs by frequency among errors and events with a dependency."""
    relevant_events = events.where(is_error() | isnotnull("dependency"))
    metric_cols = ["event_count", "error_count", "first_seen"]
    causes = (
        get_incident_events(relevant_events, gold, threshold)
        .groupBy(*INCIDENT_KEY, "dependency", "message")
        .agg(
            count("*").alias("event_count"),
            count_if(is_error()).alias("error_count"),
            F.min("event_ts").alias("first_seen"),
        )
    )
    sort_order = [
        desc("error_count"),
        desc("event_count"),
        asc_nulls_last("dependency"),
        asc_nulls_last("message"),
    ]
    ranked = ordered.with_row_number(causes, INCIDENT_KEY, sort_order, "cause_rank")
    return ranked.select(
        *INCIDENT_KEY, "cause_rank", "dependency", "message", *metric_cols
    )


def with_affected_scope(incidents: DataFrame, errors: DataFrame) -> DataFrame:
    """Add the ``endpoints`` and ``regions`` affected by each incident's errors, and its ``failed_traces`` count."""
    scope = errors.groupBy(INCIDENT_KEY).agg(
        collect_set("endpoint").alias("endpoints"),
        collect_set("region").alias("regions"),
    )
    traces = (
        errors.where(is_traced())
        .groupBy(INCIDENT_KEY)
        .agg(count_distinct("trace_id").alias("failed_traces"))
    )
    return (
        incidents.join(scope, INCIDENT_KEY, "left")
        .join(traces, INCIDENT_KEY, "left")
        .withColumns(
            {
                name: sort_array(coalesce(name, array()))
                for name in ("endpoints", "regions")
            }
        )
        .fillna({"failed_traces": 0})
    )


def compute_impact(
    events: DataFrame, gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Compute each incident's impact: requests, errors, latency, and affected endpoints, regions and traces."""
    incident_minutes = materialize(get_incident_minutes(gold, threshold))
    metrics = aggregate_incidents(incident_minutes).select(
        *INCIDENT_KEY, "request_count", "error_count", "worst_p95_latency_ms"
    )
    return with_affected_scope(
        metrics, join_incident_events(events.where(is_error()), incident_minutes)
    )


def build_timeline(
    gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Build a per-minute health timeline for each incident, starting one minute before it began."""

    def build_entry(
        timestamp: Column, metrics: Column, cumulative_errors: Column
    ) -> Column:
        return struct(
            timestamp.alias("minute_bucket"),
            metrics.alias("facts"),
            cumulative_errors.alias("cumulative_errors"),
        )

    minute = col("minute_bucket")
    metrics = struct(*FACTS)
    prev_minute = clock.add_minutes(minute, -1)
    window = Window.partitionBy("service").orderBy(minute)
    prev_metrics = when(
        lag(minute).over(window) == prev_minute, lag(metrics).over(window)
    )
    current_entry = build_entry(minute, metrics, col("errors_so_far"))
    pre_incident_entry = build_entry(prev_minute, col("facts_before"), lit(0))
    entries = when(
        minute == col("start_minute"), array(pre_incident_entry, current_entry)
    ).otherwise(array(current_entry))
    offset = clock.elapsed("start_minute", minute, clock.MINUTE).cast("int")
    return fill_missing_minutes(
        get_incident_minutes(gold.withColumn("facts_before", prev_metrics), threshold)
        .withColumn(
            "errors_so_far",
            F.sum("error_count").over(Window.partitionBy(INCIDENT_KEY).orderBy(minute)),
        )
        .select(*INCIDENT_KEY, inline(entries))
        .select(
            *INCIDENT_KEY,
            minute,
            offset.alias("minute_offset"),
            "facts.*",
            "cumulative_errors",
        )
    )


def with_suspected_cause(incidents: DataFrame, errors: DataFrame) -> DataFrame:
    """Add each incident's ``suspected_dependency`` and the ``top_message`` among the errors that blame it."""
    join_keys = [*INCIDENT_KEY, "suspected_dependency"]
    top_messages = most_frequent(
        errors.withColumnRenamed("dependency", join_keys[-1]),
        join_keys,
        "message",
        "top_message",
    )
    return null_safe_join(
        incidents.join(find_suspected_dependencies(errors), INCIDENT_KEY, "left"),
        top_messages,
        join_keys,
        "left",
    )


def summary_text() -> Column:
    """Return ``summary``: one sentence describing an incident's start, impact and suspected dependency."""
    return format_string(
        "%s was degraded for %d min from %s, failing %d of %d requests (%s)%s.",
        "service",
        "minute_count",
        clock.format_utc("start_minute"),
        "error_count",
        "request_count",
        format_percent(error_rate()),
        coalesce(
            concat(lit("; the suspected dependency is "), "suspected_dependency"),
            lit(""),
        ),
    ).alias("summary")


def report(
    events: DataFrame, gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Build the root cause report: one row per incident with its start, end, impact and suspected cause."""
    incident_minutes = materialize(get_incident_minutes(gold, threshold))
    return with_suspected_cause(
        aggregate_incidents(incident_minutes),
        join_incident_events(events.where(is_error()), incident_minutes),
    ).select(
        *INCIDENT_KEY,
        "end_minute",
        "request_count",
        "error_count",
        error_rate(),
        "worst_p95_latency_ms",
        "suspected_dependency",
        "top_message",
        summary_text(),
    )


def compute_breakdown(
    events: DataFrame,
    gold: DataFrame,
    threshold: float = DEGRADED_ERROR_RATE,
    baseline_minutes: int = 15,
) -> DataFrame:
    """Break down each incident by region and by endpoint, alongside the same metrics for a pre-incident baseline."""
    minute = col("minute_bucket")
    start_minute = col("start_minute")
    lookback_offsets = sequence(
        lit(0), when(minute == start_minute, baseline_minutes).otherwise(0)
    )
    analysis_minutes = materialize(
        get_incident_minutes(gold, threshold)
        .select(*INCIDENT_KEY, minute, explode(lookback_offsets).alias("back"))
        .select(
            *INCIDENT_KEY,
            clock.add_minutes(minute, -col("back")).alias("minute_bucket"),
        )
    )
    in_incident = minute >= start_minute
    return (
        join_incident_events(events, analysis_minutes)
        .unpivot(
            [*INCIDENT_KEY, minute, "status_code"],
            ["region", "endpoint"],
            "attribute",
            "attribute_value",
        )
        .groupBy(*INCIDENT_KEY, "attribute", "attribute_value")
        .agg(
            count_if(in_incident).alias("request_count"),
            count_if(in_incident & is_error()).alias("error_count"),
            ratio(count_if(in_incident & is_error()), count_if(in_incident)).alias(
                "error_rate"
            ),
            count_if(~in_incident).alias("baseline_requests"),
            count_if(~in_incident & is_error()).alias("baseline_errors"),
        )
        .where(col("request_count") > 0)
        .withColumn(
            "baseline_error_rate", try_divide("baseline_errors", "baseline_requests")
        )
    )


def compute_detection_delay(
    events: DataFrame, gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Compute the delay from each incident's first error until the ingested data first showed a degraded minute."""
    ingestion_counts = (
        join_incident_events(events, build_minute_index(gold, threshold))
        .groupBy(*GOLD_KEY, "start_minute", "landed_at")
        .agg(
            *request_counts(),
            F.min(when(is_error(), col("event_ts"))).alias("first_error_at"),
        )
    )
    requests = col("request_count")
    errors = col("error_count")
    running_sums = {"earlier_requests": requests, "earlier_errors": errors}
    running_error_rate = (col("earlier_errors") + errors) / (
        col("earlier_requests") + requests
    )
    return (
        ordered.with_running_aggregates(
            ingestion_counts, GOLD_KEY, ["landed_at"], sums=running_sums
        )
        .groupBy(INCIDENT_KEY)
        .agg(
            F.min("first_error_at").alias("first_error_at"),
            F.min(when(running_error_rate >= threshold, col("landed_at"))).alias(
                "visible_at"
            ),
        )
        .withColumn(
            "delay_ms", clock.elapsed("first_error_at", "visible_at", clock.MILLISECOND)
        )
        .withColumn("within_target", col("delay_ms") <= FRESHNESS_TARGET_MS)
    )


def compute_recovery_stats(
    gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Compute reliability stats per service, including incident count and mean time to recovery and between incidents."""
    window = Window.partitionBy("service").orderBy("minute_bucket")
    is_degraded = col("error_rate") >= threshold
    degraded_minute = col("degraded_minute")
    prev_degraded_minute = col("previous_degraded")
    is_incident_start = degraded_minute.isNotNull() & ~prev_degraded_minute.eqNullSafe(
        degraded_minute - 1
    )
    return (
        gold.withColumn(
            "degraded_minute", when(is_degraded, clock.to_epoch_minute("minute_bucket"))
        )
        .withColumn(
            "previous_degraded",
            F.max(degraded_minute).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "length_so_far",
            degraded_minute
            - F.max(when(is_incident_start, degraded_minute)).over(window)
            + 1,
        )
        .groupBy("service")
        .agg(
            count("*").alias("active_minutes"),
            count_if(is_incident_start).alias("incident_count"),
            count(degraded_minute).alias("degraded_minutes"),
            F.max("length_so_far").cast("int").alias("longest_minutes"),
            try_divide(count(degraded_minute), count_if(is_incident_start)).alias(
                "mean_recovery_minutes"
            ),
            avg(
                when(is_incident_start, degraded_minute - prev_degraded_minute - 1)
            ).alias("mean_minutes_between"),
            (count_if(degraded_minute.isNull()) / count("*")).alias("healthy_share"),
        )
    )
