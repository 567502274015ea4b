"""Log sender monitors: one alert per continuous period of malformed, late or missing data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)

from logvitals.functions import clock
from logvitals.operators import silver
from logvitals.sources.scratch import materialize


@dataclass(frozen=True)
class AlertThresholds:
    """Sender alert thresholds. An interval is in breach if its affected rows reach ``min_rows`` and ``min_share``."""

    interval_minutes: int = 5
    max_lag_seconds: int = 60
    min_rows: int = 5
    min_share: float = 0.1


DEFAULT_THRESHOLDS = AlertThresholds()


def sender_alerts(
    deliveries: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one alert per monitor, ``service_tag`` and run of consecutive ingestion-time intervals in breach.

    ``malformed`` counts invalid deliveries and ``lag`` counts valid late arrivals, including duplicates and
    heartbeats. A tagged sender is ``silent`` in every interval after its first that has no deliveries from it.
    ``is_open`` is true if the run extends to the latest interval across all senders. Window partitions hold one row
    per interval, so their size is bounded by the time range.
    """
    interval_micros = thresholds.interval_minutes * clock.MINUTE
    interval = col("interval")
    affected_rows = col("affected_rows")
    is_late = (
        unix_micros("landed_at") - unix_micros("event_ts")
        > thresholds.max_lag_seconds * clock.SECOND
    )
    counts = materialize(
        silver.flatten(deliveries)
        .groupBy(
            "service_tag",
            clock.period_number("landed_at", interval_micros).alias("interval"),
        )
        .agg(
            count("*").alias("rows"),
            count_if(~silver.is_valid()).alias("malformed"),
            count_if(silver.is_valid() & is_late).alias("lag"),
        )
    )
    latest_interval = lit(counts.agg(F.max(interval)).first()[0]).cast("bigint")

    breach_window = Window.partitionBy("monitor", "service_tag").orderBy(interval)
    breach_runs = (
        counts.unpivot(
            ["service_tag", "interval", "rows"],
            ["malformed", "lag"],
            "monitor",
            "affected_rows",
        )
        .where(
            (affected_rows >= thresholds.min_rows)
            & (affected_rows / col("rows") >= thresholds.min_share)
        )
        .withColumn("run", interval - row_number().over(breach_window))
        .groupBy("monitor", "service_tag", "run")
        .agg(
            F.min(interval).alias("first"),
            F.max(interval).alias("last"),
            F.sum(affected_rows).alias("affected_rows"),
        )
        .drop("run")
    )
    gap_end = coalesce(
        lead(interval).over(Window.partitionBy("service_tag").orderBy(interval)) - 1,
        latest_interval,
    )
    gaps = counts.where(isnotnull("service_tag")).select(
        lit("silent"),
        "service_tag",
        (interval + 1).alias("first"),
        gap_end.alias("last"),
        lit(0),
    )
    return breach_runs.union(gaps.where(col("first") <= col("last"))).select(
        "monitor",
        "service_tag",
        *[
            timestamp_micros(col(bound) * interval_micros).alias(f"{bound}_interval")
            for bound in ("first", "last")
        ],
        affected_rows,
        (col("last") == latest_interval).alias("is_open"),
    )
