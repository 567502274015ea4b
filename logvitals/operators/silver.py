"""Transform raw deliveries into Silver: parse, validate, filter out heartbeats and deduplicate events."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    isnotnull,
    isnull,
    regexp_replace,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from logvitals.functions import strict_json
from logvitals.functions.joins import might_match
from logvitals.functions.ordered import first_per_key
from logvitals.functions.projection import pushdown_barrier

# The top-level keys of a log payload. Each becomes a column of the same name, except level.
PAYLOAD_KEYS = (
    "event_id",
    "event_ts",
    "service",
    "level",
    "status_code",
    "latency_ms",
    "endpoint",
    "region",
    "trace_id",
    "dependency",
    "message",
)
EVENT_COLUMNS = tuple("log_level" if key == "level" else key for key in PAYLOAD_KEYS)
SILVER_COLUMNS = (*EVENT_COLUMNS, "landed_at")
HEARTBEAT = "HEARTBEAT"

Repairs = Mapping[str, tuple[str, str]]
"""Maps a payload key to a (regex, replacement) pair. The regex must match the entire malformed value."""
LATENCY_WITH_UNIT: Repairs = {"latency_ms": ("([0-9]+)ms", "$1")}

_REQUIRED_KEYS = ("event_id", "event_ts", "service")


@cache
def _typing_rules() -> tuple[dict[str, Column], Column]:
    """Return the conversions for non-string fields and a projection of all typed fields plus the rejection reason."""
    payload = col("raw_payload")
    values = col("_values")
    raw = {key: values[index] for index, key in enumerate(PAYLOAD_KEYS)}
    conversions = {
        "event_ts": strict_json.parse_timestamp(raw["event_ts"]),
        "status_code": strict_json.to_int(raw["status_code"], payload, "status_code"),
        "latency_ms": strict_json.to_int(raw["latency_ms"], payload, "latency_ms").cast(
            "bigint"
        ),
    }
    reason = when(values.isNull(), "bad_json")
    for key in _REQUIRED_KEYS:
        reason = reason.when(raw[key].isNull(), f"missing_{key}")
    for key in conversions:
        reason = reason.when(raw[key].isNotNull() & isnull(key), f"bad_{key}")
    typed_cols = [
        col(key) if key in conversions else raw[key].alias(name)
        for key, name in zip(raw, EVENT_COLUMNS)
    ]
    return conversions, pushdown_barrier(*typed_cols, reason.alias("reason"))


def flatten(deliveries: DataFrame, repairs: Repairs | None = None) -> DataFrame:
    """Add the typed payload fields and a rejection ``reason`` (null for valid rows) to every delivery.

    Missing, null or unparseable fields become null. Malformed payloads never raise an error.
    """
    conversions, projection = _typing_rules()
    parsed = strict_json.with_values(deliveries, "_values", "raw_payload", PAYLOAD_KEYS)
    if repairs:
        values = {key: col("_values")[index] for index, key in enumerate(PAYLOAD_KEYS)}
        for key, (pattern, replacement) in repairs.items():
            values[key] = regexp_replace(
                values[key], rf"\A(?:{pattern})\z", replacement
            )
        parsed = parsed.withColumn(
            "_values", when(isnotnull("_values"), array(*values.values()))
        )
    return parsed.withColumns(conversions).select(*deliveries.columns, projection)


def extract_event_keys(deliveries: DataFrame) -> DataFrame:
    """Parse ``event_id`` and ``event_ts`` as :func:`flatten` does, without the cost of validating whole payloads."""
    parsed = strict_json.with_unchecked_values(
        deliveries, "_values", "raw_payload", ("event_id", "event_ts")
    )
    event_id = col("_values")[0]
    event_ts = strict_json.parse_timestamp(col("_values")[1])
    return parsed.select(
        pushdown_barrier(event_id.alias("event_id"), event_ts.alias("event_ts"))
    )


def is_valid() -> Column:
    """Return a predicate for flattened deliveries that passed validation."""
    return isnull("reason")


def is_request() -> Column:
    """Return a predicate for served requests, excluding heartbeats and rows without a log level."""
    return isnotnull("log_level") & (col("log_level") != HEARTBEAT)


def latest_first() -> list[Column]:
    """Return the sort order for deduplication. The payload breaks ties, so input order does not matter."""
    return [desc("landed_at"), desc("raw_payload")]


def payload_digest() -> Column:
    """Return ``payload_digest``, a hash used to compare the payloads of duplicate events."""
    return xxhash64("raw_payload").alias("payload_digest")


def drop_valid_payloads(df: DataFrame) -> DataFrame:
    """Add ``payload_digest`` to flattened deliveries and set ``raw_payload`` to null for valid rows."""
    return df.withColumns(
        {
            "payload_digest": payload_digest(),
            "raw_payload": when(~is_valid(), df.raw_payload),
        }
    )


def get_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the flattened deliveries that passed validation, including heartbeats and duplicates."""
    return flatten(deliveries).where(is_valid())


def filter_valid_requests(flattened: DataFrame) -> DataFrame:
    """Return the rows eligible for Silver, so that heartbeats and invalid rows never supersede a valid event."""
    digest = (
        "payload_digest" if "payload_digest" in flattened.columns else payload_digest()
    )
    return flattened.where(is_valid() & is_request()).select(
        *SILVER_COLUMNS, "raw_payload", digest
    )


def deduplicate_batch(df: DataFrame) -> DataFrame:
    """Return the latest record per event in a batch, with its payload. Each task deduplicates before the shuffle."""
    return first_per_key(df, ["event_id"], latest_first())


def deduplicate_by_digest(
    df: DataFrame,
    columns: Sequence[str],
    read_payloads: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``columns`` of the latest record per event, for inputs with too much payload data to shuffle.

    Records are ranked by landing time, and digests identify the few ties with different payloads. ``read_payloads``
    receives the ``landed_at`` of those ties and must return at least the records that landed then, with payloads.
    """
    value_cols = [
        name
        for name in columns
        if name not in ("event_id", "landed_at", "payload_digest")
    ]
    latest = df.groupBy("event_id").agg(
        F.max(struct("landed_at", "payload_digest", *value_cols)).alias("copy"),
        F.min(struct(-unix_micros("landed_at"), "payload_digest")).alias("rival"),
    )
    is_tied = col("copy.payload_digest") != col("rival.payload_digest")
    resolved = deduplicate_batch(
        read_payloads(latest.where(is_tied).select("copy.landed_at"))
    )
    tie_breaks = resolved.select(
        "event_id", struct("landed_at", "payload_digest", *value_cols).alias("decided")
    )
    return (
        latest.join(tie_breaks, "event_id", "left")
        .select(
            "event_id",
            when(is_tied, col("decided")).otherwise(col("copy")).alias("copy"),
        )
        .select("event_id", "copy.*")
        .select(*columns)
    )


def copies_landed_at(deliveries: DataFrame, instants: DataFrame) -> DataFrame:
    """Return the valid requests with a ``landed_at`` in ``instants``, possibly with a few false positives."""
    return filter_valid_requests(
        flatten(might_match(deliveries, instants, ["landed_at"]))
    )


def get_invalid_deliveries(flattened: DataFrame) -> DataFrame:
    """Return the invalid deliveries with their original columns and rejection reason."""
    return flattened.where(~is_valid()).drop(*EVENT_COLUMNS)


def service_events(
    deliveries: DataFrame, columns: Sequence[str] = SILVER_COLUMNS
) -> DataFrame:
    """Compute Silver over the full history: one typed row per event. Only the requested ``columns`` are shuffled."""
    return deduplicate_by_digest(
        filter_valid_requests(flatten(deliveries)),
        columns,
        partial(copies_landed_at, deliveries),
    )
