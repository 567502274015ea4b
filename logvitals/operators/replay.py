"""Point-in-time reconstruction of the layers, using only the data that had landed by a given time.

Instead of rebuilding the layers for each timestamp, each event version gets a validity interval from ``visible_from``
to ``visible_through``; the latter is null for the current version. The dashboard is replayed at every minute boundary
(a *tick*), expressed in minutes since the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from logvitals.functions import clock, ordered
from logvitals.functions.measures import ratio, request_counts
from logvitals.operators import dashboard, silver
from logvitals.operators.gold import aggregate_health, minute_bucket
from logvitals.sources.schemas import GOLD_KEY
from logvitals.sources.scratch import materialize


def silver_history(deliveries: DataFrame) -> DataFrame:
    """Return every event version that was current at some tick, with at most one version per event and tick."""
    requests = silver.filter_valid_requests(silver.flatten(deliveries))
    arrivals = requests.withColumn(
        "visible_from", clock.to_epoch_minute_ceil("landed_at")
    )
    deduplicated = ordered.first_per_key(
        arrivals, ["event_id", "visible_from"], silver.latest_first()
    )
    replaced_at = lead("visible_from").over(
        Window.partitionBy("event_id").orderBy("visible_from")
    )
    return deduplicated.drop("raw_payload").withColumn(
        "visible_through", replaced_at - 1
    )


def exact_history(deliveries: DataFrame) -> DataFrame:
    """Return Gold's input columns and a microsecond validity interval for each event version that was ever current."""
    requests = silver.filter_valid_requests(silver.flatten(deliveries))
    deduplicated = ordered.first_per_key(
        requests, ["event_id", "landed_at"], silver.latest_first()
    )
    visible_from = unix_micros("landed_at").alias("visible_from")
    versions = materialize(
        deduplicated.select(
            "event_id",
            "service",
            minute_bucket(),
            "status_code",
            "latency_ms",
            visible_from,
        )
    )
    # In descending order, the minimum preceding landing time is the next version's. Negate it to use a running max.
    next_landing = {"next": -col("visible_from")}
    with_next = ordered.with_running_aggregates(
        versions, ["event_id"], [desc("visible_from")], maxima=next_landing
    )
    return with_next.withColumn("visible_through", -col("next") - 1).drop(
        "event_id", "next"
    )


def gold_as_of(history: DataFrame, lookups: DataFrame, as_of_column: str) -> DataFrame:
    """Join each lookup to the Gold metrics for its service minute as of ``as_of_column``, if any existed.

    ``lookups`` should already be materialized. Lookups that fall between the same two updates to a service minute
    share one version, which is computed once.
    """
    lookups = lookups.withColumn("at", unix_micros(as_of_column))
    change_times = explode(
        array_compact(array("visible_from", col("visible_through") + 1))
    ).alias("at")
    changes = history.select(*GOLD_KEY, change_times, lit(False).alias("is_ask"))
    timeline = changes.union(lookups.select(*GOLD_KEY, "at", lit(True))).distinct()
    last_change = {"version": when(~col("is_ask"), col("at"))}
    versions = materialize(
        ordered.with_running_aggregates(
            timeline, GOLD_KEY, ["at", "is_ask"], maxima=last_change
        ).where("is_ask")
    )
    version = col("version")
    is_visible = version.between(
        col("visible_from"), coalesce("visible_through", version)
    )
    events = history.join(
        materialize(versions.select(*GOLD_KEY, version).distinct()), list(GOLD_KEY)
    ).where(is_visible)
    metrics = versions.join(
        aggregate_health(events, *GOLD_KEY, version), [*GOLD_KEY, "version"]
    )
    return lookups.join(metrics, [*GOLD_KEY, "at"]).drop("at", "is_ask", "version")


def health_panel_history(
    deliveries: DataFrame, window_minutes: int = dashboard.WINDOW_MINUTES
) -> DataFrame:
    """Return the ranked health panel at every tick, using only the deliveries that had landed by then."""
    event_minute = clock.to_epoch_minute("event_ts")
    intervals = (
        silver_history(deliveries)
        .groupBy(
            "service",
            greatest("visible_from", event_minute + 1).alias("first_tick"),
            least("visible_through", event_minute + window_minutes).alias("last_tick"),
        )
        .agg(*request_counts())
        .where(col("first_tick") <= col("last_tick"))
    )
    panels = (
        intervals.withColumn("tick", explode(sequence("first_tick", "last_tick")))
        .groupBy(clock.from_epoch_minute(col("tick")).alias("tick"), "service")
        .agg(
            F.sum("request_count").alias("requests"),
            F.sum("error_count").alias("errors"),
        )
        .withColumn("error_rate", ratio("errors", "requests"))
    )
    return ordered.with_row_number(
        panels, ["tick"], dashboard.worst_first(), "service_rank"
    )
