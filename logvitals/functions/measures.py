"""Shared definitions for health metrics: errors, rates and percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    percentile,
    struct,
    try_divide,
    when,
)

# The trace id that services send when tracing is off.
UNSET_TRACE_ID = "00000000-0000-0000-0000-000000000000"

# Default error rate at or above which a service minute counts as degraded.
DEGRADED_ERROR_RATE = 0.2

# Target delay between an event occurring and appearing in the health metrics.
FRESHNESS_TARGET_MS = 60_000


def is_error() -> Column:
    """Match server errors only. A 4xx or missing status counts as a request but not an error, at any log level."""
    return col("status_code") >= 500


def is_traced() -> Column:
    """Match events that have a trace id set."""
    return col("trace_id") != UNSET_TRACE_ID


def request_counts() -> list[Column]:
    """Return the ``request_count`` and ``error_count`` aggregates over events."""
    return [
        count("*").alias("request_count"),
        count_if(is_error()).alias("error_count"),
    ]


def summed_counts() -> list[Column]:
    """Return the ``request_count`` and ``error_count`` aggregates over pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in ("request_count", "error_count")]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 when the denominator is 0. Nulls propagate."""
    divisor = col(denominator) if isinstance(denominator, str) else denominator
    return when(isnotnull(numerator) & (divisor == 0), 0.0).otherwise(
        try_divide(numerator, divisor)
    )


def error_rate() -> Column:
    """Compute ``error_rate`` from ``error_count`` and ``request_count``."""
    return ratio("error_count", "request_count").alias("error_rate")


def latency_percentile(percent: int, weight: Column | int = 1) -> Column:
    """Compute an exact, linearly interpolated percentile of the non-null latencies, such as ``p95_latency_ms``.

    Tasks shuffle one count per distinct millisecond value, so the aggregation state grows with the number of distinct
    latencies rather than the number of requests.
    """
    return percentile("latency_ms", percent / 100, weight).alias(
        f"p{percent}_latency_ms"
    )


def weighted_mode(value: Column, weight: Column) -> Column:
    """Aggregate to the non-null value with the largest positive weight, breaking ties by the smallest value."""
    sort_key = struct((-weight).alias("lightness"), value.alias("value"))
    return F.min(when(value.isNotNull() & (weight > 0), sort_key))["value"]


def most_frequent(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the most frequent non-null value of ``value_col`` for each key.

    Counting by key and value first spreads a hot key across tasks.
    """
    value_counts = df.where(isnotnull(value_col)).groupBy(*keys, value_col).count()
    return value_counts.groupBy(*keys).agg(
        weighted_mode(col(value_col), col("count")).alias(output_col)
    )
