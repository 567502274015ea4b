"""Health metrics at finer and coarser grains than Gold.

They are computed from Silver because percentiles and distinct counts are not additive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    least,
    length,
    lit,
    when,
)

from logvitals.functions import ordered
from logvitals.functions.joins import with_totals
from logvitals.functions.measures import (
    error_rate,
    is_error,
    latency_percentile,
    ratio,
    request_counts,
    summed_counts,
)
from logvitals.operators.gold import hour_bucket
from logvitals.sources.scratch import materialize

_GRAINS = (
    ["service", "region", "hour_bucket"],
    ["service", "hour_bucket"],
    ["region", "hour_bucket"],
    ["service"],
    ["hour_bucket"],
    [],
)


def health_rollup(events: DataFrame) -> DataFrame:
    """Roll up health by service, region and hour at six grains, each with an exact P95.

    Events are pre-aggregated by latency value, so only those counts are expanded for each grouping set.
    """
    dimensions = _GRAINS[0]
    grain = concat_ws(
        "_",
        *[
            when(grouping(name) == 0, name.removesuffix("_bucket"))
            for name in dimensions
        ],
    )
    return (
        events.groupBy("service", "region", hour_bucket(), "latency_ms")
        .agg(*request_counts())
        .groupingSets(_GRAINS, *dimensions)
        .agg(
            grain.alias("grain"),
            *summed_counts(),
            latency_percentile(95, col("request_count")),
        )
        .replace("", "total", "grain")
        .select(
            "grain",
            *dimensions,
            "request_count",
            "error_count",
            error_rate(),
            "p95_latency_ms",
        )
    )


def endpoint_health(events: DataFrame) -> DataFrame:
    """Compute status counts, latency percentiles and share of the service's errors per endpoint and hour."""
    status = col("status_code")
    endpoints = materialize(
        events.groupBy("service", "endpoint", hour_bucket()).agg(
            count("*").alias("request_count"),
            count_if(status.between(200, 399)).alias("success_count"),
            count_if(status.between(400, 499)).alias("client_error_count"),
            count_if(is_error()).alias("error_count"),
            count_if(status.isNull() | (status < 200)).alias("other_count"),
            latency_percentile(50),
            latency_percentile(95),
        )
    )
    # Paths can contain IDs, so endpoint cardinality per service is unbounded.
    totals = with_totals(
        endpoints,
        ["service", "hour_bucket"],
        ["endpoint"],
        service_errors=(F.sum, "error_count"),
    )
    return totals.select(
        *endpoints.columns, ratio("error_count", "service_errors").alias("error_share")
    )


def latency_histogram(events: DataFrame) -> DataFrame:
    """Build a latency histogram per service, with power-of-two buckets and the cumulative share of requests."""
    latency = col("latency_ms")
    highest_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(latency)) - 1
    )
    window = Window.partitionBy("service")
    request_sum = F.sum("request_count")
    return (
        events.where(latency >= 0)
        .groupBy("service", least(latency, highest_bit).alias("bucket_floor_ms"))
        .agg(*request_counts())
        .withColumn(
            "cumulative_share",
            request_sum.over(window.orderBy("bucket_floor_ms"))
            / request_sum.over(window),
        )
    )


def slowest_requests(events: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` slowest requests per service and hour, with their trace IDs."""
    detail_cols = [
        "event_id",
        "event_ts",
        "latency_ms",
        "status_code",
        "endpoint",
        "trace_id",
    ]
    timed_events = events.where(isnotnull("latency_ms")).select(
        "service", hour_bucket(), *detail_cols
    )
    sort_order = [desc("latency_ms"), "event_ts", "event_id"]
    ranked = ordered.top_per_key(
        timed_events, ["service", "hour_bucket"], sort_order, k, "slow_rank"
    )
    return ranked.select("service", "hour_bucket", "slow_rank", *detail_cols)
