"""Event-time streams with bounded lateness. Rows are emitted once, when final, and state covers only a few minutes.

Deliveries are filtered on their own timestamps rather than the watermark, so results do not depend on micro-batch
boundaries. The log shipper sets both ``event_ts`` and ``landed_at``, so deliveries whose landing time is ahead of their
actual arrival are excluded. Otherwise one skewed clock would advance the watermark past other shippers' events.

Deliveries must be read in landing order, which :mod:`feed` ensures. An accepted delivery is then at most three minutes
(the early and late limits combined) behind the maximum event time seen, or four allowing for clock skew. Every
watermark delay in this module is at least that long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    expr,
    least,
    lit,
    sequence,
    session_window,
    struct,
    timestamp_millis,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from logvitals.functions import clock
from logvitals.functions.measures import is_error, is_traced
from logvitals.operators import silver
from logvitals.operators.gold import FACTS, aggregate_health
from logvitals.sources import schemas
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming.runtime import EVERY_MINUTE, Schedule, start_file_sink

MAX_EARLY_SECONDS = 60
MAX_LATE_SECONDS = 120
MAX_AHEAD_SECONDS = 55
FINAL_AFTER_SECONDS = 300

# Upper bound (in the year 2255) that keeps the scaled timestamps used for exact watermarks from overflowing.
_MAX_SCALED_MICROS = 9 * 10**15


def is_on_time() -> Column:
    """Check whether a delivery landed within the allowed range around its event time."""
    lag_micros = unix_micros("landed_at") - unix_micros("event_ts")
    return lag_micros.between(
        -MAX_EARLY_SECONDS * clock.SECOND, MAX_LATE_SECONDS * clock.SECOND
    )


def might_be_failure() -> Column:
    """Check whether a delivery could contain a server error, without parsing the payload.

    False if every ``status_code`` is a plain integer from 100 to 499 and no Unicode escape could encode that key.
    """
    has_unusual_status = col("raw_payload").rlike(
        r'"status_code"\s*+:\s*+(?![1-4][0-9][0-9]\s*+[,}])'
    )
    return has_unusual_status | col("raw_payload").rlike(r"\\u00[5-7]")


def filter_on_time_requests(deliveries: DataFrame, reported: bool = True) -> DataFrame:
    """Return the valid requests that landed on time.

    If ``reported`` is set, requests dropped for their timing are counted in the ``outside_limit`` and
    ``ahead_of_clock`` metrics. Without an ``arrived_at`` column, the batch timestamp is used as the arrival time.
    """
    arrived_at = (
        col("arrived_at") if "arrived_at" in deliveries.columns else current_timestamp()
    )
    max_landed_micros = least(
        unix_micros(arrived_at) + MAX_AHEAD_SECONDS * clock.SECOND,
        lit(_MAX_SCALED_MICROS),
    )
    is_ahead = unix_micros("landed_at") > max_landed_micros
    requests = silver.flatten(deliveries).where(silver.is_valid() & silver.is_request())
    if reported:
        drop_reasons = {
            "outside_limit": ~is_on_time(),
            "ahead_of_clock": is_on_time() & is_ahead,
        }
        requests = requests.observe(
            "lateness",
            *[count_if(cond).alias(name) for name, cond in drop_reasons.items()],
        )
    return requests.where(is_on_time() & ~is_ahead).select(
        *silver.SILVER_COLUMNS, "raw_payload"
    )


def final_events(deliveries: DataFrame) -> DataFrame:
    """Emit Silver rows, deduplicated by event ID and event time, after a five-minute watermark delay."""
    watermarked = _with_exact_watermark(
        filter_on_time_requests(deliveries), FINAL_AFTER_SECONDS
    )
    value_columns = [
        name for name in silver.EVENT_COLUMNS if name not in ("event_id", "event_ts")
    ]
    return _deduplicate_latest(
        watermarked, ["event_id", "event_ts", "stretched_ts"], value_columns
    ).select(*silver.SILVER_COLUMNS)


def final_minutes(deliveries: DataFrame) -> DataFrame:
    """Emit each Gold row once the maximum event time is five minutes past the start of its minute."""
    health = aggregate_health(
        _events_by_minute(deliveries, FINAL_AFTER_SECONDS - 60), "service", "minute"
    )
    return health.select("service", col("minute.start").alias("minute_bucket"), *FACTS)


def rolling_health(deliveries: DataFrame, minutes: int = 5) -> DataFrame:
    """Emit health metrics, including per-window P95, five minutes after each window ends. Windows slide by a minute."""
    events = _events_by_minute(deliveries, FINAL_AFTER_SECONDS)
    health = aggregate_health(
        events, "service", window("minute", f"{minutes} minutes", "1 minute")
    )
    return health.select("service", col("window.start").alias("window_start"), *FACTS)


def error_bursts(deliveries: DataFrame, min_errors: int = 3) -> DataFrame:
    """Sessionize each service's errors with a one-minute gap, keeping bursts of at least ``min_errors``.

    A burst is emitted five minutes after its last error, in event time. Only errors advance the watermark.
    """
    gap_seconds = 60
    errors = (
        filter_on_time_requests(deliveries)
        .where(is_error())
        .select("event_id", "event_ts", "service")
    )
    return (
        _with_exact_watermark(errors, FINAL_AFTER_SECONDS - gap_seconds)
        .dropDuplicates()
        .groupBy(
            "service", session_window("stretched_ts", _scaled_interval(gap_seconds))
        )
        .agg(
            F.min("event_ts").alias("first_error_at"),
            F.max("event_ts").alias("last_error_at"),
            count("*").alias("error_count"),
        )
        .where(col("error_count") >= min_errors)
        .drop("session_window")
    )


def failure_pairs(deliveries: DataFrame) -> DataFrame:
    """Join each failed request to its dependency's failures in the same trace, at most one minute apart.

    Both sides are deduplicated first. The join key includes the minute, which limits fan-out for a constant trace ID.
    A pair is emitted more than once only if duplicates of an event have different event times.
    """

    def build_join_side(role: str, join_column: str) -> DataFrame:
        failures = filter_on_time_requests(deliveries, reported=role == "caller").where(
            is_error() & is_traced()
        )
        prefixed_columns = [
            col(column).alias(f"{role}_{column}")
            for column in ("event_id", "service", "event_ts")
        ]
        # Deduplicate each side under its own column names. If both sides share the step, one never evicts its state.
        return (
            failures.select(
                "trace_id", col(join_column).alias("called"), *prefixed_columns
            )
            .withWatermark(f"{role}_event_ts", f"{FINAL_AFTER_SECONDS} seconds")
            .dropDuplicates()
            .withColumn("minute", clock.to_epoch_minute(f"{role}_event_ts"))
        )

    candidate_minutes = sequence(col("minute") - 1, col("minute") + 1)
    callers = build_join_side("caller", "dependency").withColumn(
        "minute", explode(candidate_minutes)
    )
    max_gap = expr("INTERVAL 60 SECONDS")
    return (
        callers.join(
            build_join_side("callee", "service"), ["trace_id", "called", "minute"]
        )
        .where(
            col("callee_event_ts").between(
                col("caller_event_ts") - max_gap, col("caller_event_ts") + max_gap
            )
        )
        .where(col("caller_event_id") != col("callee_event_id"))
        .select(
            "trace_id",
            "caller_event_id",
            "caller_service",
            "callee_event_id",
            "callee_service",
        )
    )


# Maps each append-only table to the streaming transformation that populates it.
FINAL_TABLES = {
    "final_events": final_events,
    "final_minutes": final_minutes,
    "rolling_health": rolling_health,
    "error_bursts": error_bursts,
}


def append_final(
    table: str,
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Start streaming to one of :data:`FINAL_TABLES`. Spark's file sink guarantees exactly-once writes."""
    return start_file_sink(
        FINAL_TABLES[table](deliveries), warehouse.location(table), checkpoint, schedule
    )


def read_final(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the rows that :func:`append_final` has written so far, if any."""
    empty_df = FINAL_TABLES[table](
        warehouse.spark.createDataFrame([], schemas.DELIVERIES)
    )
    return warehouse.spark.read.schema(empty_df.schema.toDDL()).parquet(
        warehouse.location(table)
    )


def _deduplicate_latest(
    df: DataFrame, keys: list[Column | str], columns: list[str]
) -> DataFrame:
    """Keep the last-landed row per key. Uses an aggregation because streaming ``dropDuplicates`` keeps the first."""
    latest = F.max(struct("landed_at", "raw_payload", *columns)).alias("latest")
    return df.groupBy(*keys).agg(latest).select("*", "latest.*")


def _events_by_minute(deliveries: DataFrame, delay_seconds: int) -> DataFrame:
    """Deduplicate events, emitting each ``minute`` window's rows together once the watermark passes its end."""
    requests = filter_on_time_requests(deliveries).withWatermark(
        "event_ts", f"{delay_seconds} seconds"
    )
    keys = ["event_id", unix_micros("event_ts"), window("event_ts", "1 minute")]
    return _deduplicate_latest(
        requests, keys, ["service", "status_code", "latency_ms"]
    ).withColumnRenamed("window", "minute")


def _with_exact_watermark(events: DataFrame, delay_seconds: int) -> DataFrame:
    """Add a microsecond-precision watermark by scaling event time by 1000, since Spark watermarks use milliseconds."""
    scaled_ts = timestamp_millis(unix_micros("event_ts"))
    return events.withColumn("stretched_ts", scaled_ts).withWatermark(
        "stretched_ts", _scaled_interval(delay_seconds)
    )


def _scaled_interval(seconds: int) -> str:
    return f"{seconds * 1000} seconds"
