"""Gold layer: health metrics per service and minute."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from logvitals.functions import clock
from logvitals.functions.measures import error_rate, latency_percentile, request_counts

FACTS = ("request_count", "error_count", "error_rate", "p95_latency_ms")


def minute_bucket() -> Column:
    """Return ``minute_bucket``: the event time truncated to the UTC minute, regardless of ingestion time."""
    return clock.truncate_to_minute("event_ts").alias("minute_bucket")


def hour_bucket() -> Column:
    """Return ``hour_bucket``: the event time truncated to the UTC hour."""
    return clock.truncate_to_hour("event_ts").alias("hour_bucket")


def aggregate_health(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute request count, error count, error rate and exact P95 latency, grouped by ``group_cols``."""
    totals = events.groupBy(*group_cols).agg(*request_counts(), latency_percentile(95))
    return totals.select(*totals.columns[:-1], error_rate(), "p95_latency_ms")


def service_health(events: DataFrame) -> DataFrame:
    """Aggregate Silver events into Gold. Minutes without events produce no row."""
    return aggregate_health(events, "service", minute_bucket())


def fill_missing_minutes(df: DataFrame) -> DataFrame:
    """Zero-fill the counts and error rate of minutes with no Gold row. Latency stays null."""
    return df.fillna({"request_count": 0, "error_count": 0, "error_rate": 0.0})


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return key values that contain nulls or are duplicated, with their ``row_count``."""
    has_null = reduce(or_, map(isnull, key_cols))
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("row_count"))
    violation = when(has_null, "null_key").when(col("row_count") > 1, "repeated_key")
    return key_counts.withColumn("problem", violation).where(isnotnull("problem"))
