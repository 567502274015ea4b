"""Failure analysis for distributed traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logvitals.functions.measures import is_error, is_traced
from logvitals.operators.gold import hour_bucket

# Sketches of 2^14 registers: about 0.8 percent standard error in at most 16 KB.
_SKETCH_BITS = 14


def trace_failures(events: DataFrame) -> DataFrame:
    """Summarize each trace that has an error, including the failed services and the origin of the first error.

    Uses a single aggregation whose state grows with the number of services in a trace, not the number of events.
    """
    first_error = F.min(
        when(is_error(), struct("event_ts", "event_id", "service", "dependency"))
    )
    return (
        events.where(is_traced())
        .groupBy("trace_id")
        .agg(
            count("*").alias("event_count"),
            count_if(is_error()).alias("error_count"),
            size(collect_set("service")).cast("bigint").alias("service_count"),
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            first_error["service"].alias("origin_service"),
            first_error["dependency"].alias("origin_dependency"),
            sort_array(collect_set(when(is_error(), col("service")))).alias(
                "failed_services"
            ),
        )
        .where(col("error_count") > 0)
    )


def affected_traces(events: DataFrame) -> DataFrame:
    """Estimate distinct total and failed traces per service and hour, plus hourly rollups with a null service.

    Rollups union the per-service HyperLogLog sketches, so a trace that spans services is counted once.
    """
    # Hash the trace ID because sketches ignore empty strings.
    trace_hash = xxhash64("trace_id")
    return (
        events.where(is_traced())
        .groupBy("service", hour_bucket())
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg(trace_hash, _SKETCH_BITS).alias("served"),
            hll_sketch_agg(when(is_error(), trace_hash), _SKETCH_BITS).alias("failed"),
        )
        .groupingSets(
            [["service", "hour_bucket"], ["hour_bucket"]], "service", "hour_bucket"
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("served")).alias("trace_count"),
            hll_sketch_estimate(hll_union_agg("failed")).alias("failed_trace_count"),
        )
    )
