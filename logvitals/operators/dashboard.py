"""Dashboard panel queries. ``now`` defaults to the current time in every function."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    create_map,
    desc,
    every,
    explode,
    format_string,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from logvitals.functions import clock, ordered
from logvitals.functions.joins import salted_join, with_totals
from logvitals.functions.measures import (
    DEGRADED_ERROR_RATE,
    is_error,
    ratio,
    request_counts,
)
from logvitals.functions.text import format_percent
from logvitals.operators import silver
from logvitals.operators.gold import (
    FACTS,
    aggregate_health,
    minute_bucket,
    fill_missing_minutes,
)
from logvitals.sources.schemas import GOLD_KEY
from logvitals.sources.scratch import reliable_checkpoint

WINDOW_MINUTES = 5
FEED_SIZE = 15


def window_start(now: datetime | None, minutes: int = WINDOW_MINUTES) -> Column:
    """Return the start of a panel's lookback window. It is not minute-aligned, and the window has no upper bound."""
    return clock.add_minutes(clock.timestamp_literal(now), -minutes)


def freshness(
    timestamps_by_layer: Mapping[str, DataFrame], now: datetime | None = None
) -> DataFrame:
    """Compute each layer's lag behind ``now`` from its single timestamp column. An empty layer yields nulls."""
    latest_dfs = [
        df.agg(F.max(df.columns[0]).alias("latest_at")).select(
            lit(layer).alias("layer"),
            lit(layer_order).alias("layer_order"),
            "latest_at",
        )
        for layer_order, (layer, df) in enumerate(timestamps_by_layer.items(), start=1)
    ]
    lag_seconds = clock.count_second_boundaries(
        "latest_at", clock.timestamp_literal(now)
    )
    return (
        reduce(DataFrame.unionByName, latest_dfs)
        .withColumn("seconds_behind", lag_seconds)
        .orderBy("layer_order")
    )


def raw_feed(
    bronze: DataFrame, now: datetime | None = None, size: int = FEED_SIZE
) -> DataFrame:
    """Return the most recently landed deliveries, including heartbeats, duplicates and invalid records.

    Only the returned rows are parsed.
    """
    latest = ordered.top_k(
        bronze.select("raw_payload", "landed_at"),
        silver.latest_first(),
        size,
        "feed_rank",
    )
    return silver.flatten(latest).select(
        "feed_rank",
        "service",
        col("log_level").alias("level"),
        "status_code",
        "endpoint",
        clock.count_second_boundaries("landed_at", clock.timestamp_literal(now)).alias(
            "seconds_ago"
        ),
    )


def latest_minutes(gold: DataFrame, size: int = 10) -> DataFrame:
    """Return the latest Gold rows, to confirm that health data is arriving."""
    return ordered.top_k(gold, [desc("minute_bucket"), "service"], size, "row_rank")


def worst_first() -> list[Column]:
    """Return the health panel's sort order: error rate descending, then service name."""
    return [desc("error_rate"), asc("service")]


def recent_totals(
    gold: DataFrame, now: datetime | None = None, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate recent health per service. The error rate is traffic-weighted; latency is the max per-minute P95."""
    return (
        gold.where(col("minute_bucket") >= window_start(now, minutes))
        .groupBy("service")
        .agg(
            F.sum("request_count").alias("requests"),
            F.sum("error_count").alias("errors"),
            ratio(F.sum("error_count"), F.sum("request_count")).alias("error_rate"),
            F.max("p95_latency_ms").alias("p95_latency_ms"),
        )
    )


def health_panel(
    gold: DataFrame, now: datetime | None = None, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return recent health per service, ranked by descending error rate."""
    ranked = ordered.with_row_number(
        recent_totals(gold, now, minutes), [], worst_first(), "service_rank"
    )
    return ranked.orderBy("service_rank")


def exact_window_health(
    events: DataFrame, now: datetime | None = None, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate the health panel's window with an exact P95, which cannot be derived from per-minute percentiles."""
    return aggregate_health(
        events.where(minute_bucket() >= window_start(now, minutes)), "service"
    )


def worst_service(gold: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return the service with the highest recent error rate and a summary sentence. Empty without recent data."""
    p95 = col("p95_latency_ms")
    callout = format_string(
        "%s is doing worst: %s of its requests fail%s.",
        "service",
        format_percent(col("error_rate")),
        when(
            p95.isNotNull(),
            format_string(" and its P95 latency is %.0f ms", F.round(p95, 2)),
        ).otherwise(""),
    )
    return (
        recent_totals(gold, now)
        .orderBy(*worst_first())
        .limit(1)
        .withColumn("callout", callout)
    )


def rank_by_errors_and_latency(
    gold: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Rank services by recent error rate and by latency, and flag the one, if any, that is strictly worst on both.

    Ties share a rank. Latencies are compared to two decimals, and nulls rank last.
    """
    metric_map = create_map(
        lit("errors"), "error_rate", lit("latency"), F.round("p95_latency_ms", 2)
    )
    scores = reliable_checkpoint(
        recent_totals(gold, now).select(
            "*", explode(metric_map).alias("measure", "figure")
        )
    )
    score_counts = ordered.with_running_aggregates(
        scores.groupBy("measure", "figure").agg(count("*").alias("tied")),
        ["measure"],
        [desc("figure")],
        sums={"worse": col("tied")},
    )

    def rank_by(measure: str) -> Column:
        return F.max(when(col("measure") == measure, col("worse") + 1)).cast("int")

    return (
        salted_join(scores, score_counts, ["measure", "figure"], ["service"])
        .groupBy("service", "error_rate", "p95_latency_ms")
        .agg(
            rank_by("errors").alias("error_rank"),
            rank_by("latency").alias("latency_rank"),
            every((col("worse") == 0) & (col("tied") == 1)).alias("is_worst_on_both"),
        )
    )


def health_grid(
    gold: DataFrame, now: datetime | None = None, minutes: int = 60
) -> DataFrame:
    """Build a dense grid of all known services by recent minute, zero-filling gaps and tracking their length."""
    last_minute = clock.truncate_to_minute(clock.timestamp_literal(now))
    first_minute = clock.add_minutes(last_minute, 1 - minutes)
    # Collect each service's in-window rows (at most one per minute) into a map so that Gold is scanned only once.
    entry = when(
        col("minute_bucket").between(first_minute, last_minute),
        struct("minute_bucket", struct(*FACTS)),
    )
    grid = (
        gold.groupBy("service")
        .agg(map_from_entries(collect_list(entry)).alias("charted"))
        .withColumn("position", explode(sequence(lit(0), lit(minutes - 1))))
        .withColumn("minute_bucket", clock.add_minutes(first_minute, col("position")))
        .select(
            *GOLD_KEY, "position", col("charted")[col("minute_bucket")].alias("facts")
        )
    )
    last_active_position = F.max(
        when(isnotnull("facts"), col("position")).otherwise(-1)
    )
    gap_minutes = col("position") - last_active_position.over(
        Window.partitionBy("service").orderBy("position")
    )
    return fill_missing_minutes(
        grid.select(*GOLD_KEY, "facts.*", gap_minutes.alias("silent_minutes"))
    )


def current_root_cause(
    events: DataFrame,
    now: datetime | None = None,
    threshold: float = DEGRADED_ERROR_RATE,
    max_causes: int = 3,
) -> DataFrame:
    """Return each currently degraded service's top dependencies by error count, with the latest error message."""
    latest_error = F.max(when(is_error(), struct("event_ts", "event_id", "message")))
    dependency_stats = reliable_checkpoint(
        events.where(minute_bucket() >= window_start(now))
        .groupBy("service", "dependency")
        .agg(*request_counts(), latest_error.alias("newest"))
    )
    total_aggs = {
        "requests": (F.sum, "request_count"),
        "errors": (F.sum, "error_count"),
    }
    is_candidate = (col("error_count") > 0) & (ratio("errors", "requests") >= threshold)
    candidates = with_totals(
        dependency_stats, ["service"], ["dependency"], **total_aggs
    ).where(is_candidate)
    sort_order = [desc("error_count"), asc_nulls_last("dependency")]
    return ordered.top_per_key(
        candidates, ["service"], sort_order, max_causes, "cause_rank"
    ).select(
        "service",
        "cause_rank",
        "dependency",
        "error_count",
        ratio("error_count", "errors").alias("error_share"),
        col("newest.event_ts").alias("last_seen"),
        col("newest.message").alias("latest_message"),
    )
