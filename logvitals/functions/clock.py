"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def resolve(dt: datetime | None) -> datetime:
    """Return a timezone-aware datetime, treating a naive ``dt`` as UTC and ``None`` as the current time."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a timestamp literal for ``dt``, or for the current time if it is ``None``."""
    return timestamp_micros(lit((resolve(dt) - _EPOCH) // timedelta(microseconds=1)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def period_number(timestamp: Column | str, period: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), period)


def period_start(timestamp: Column | str, period: int) -> Column:
    """Return the start of the UTC period containing ``timestamp``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, period))


def truncate_to_minute(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the UTC minute."""
    return period_start(timestamp, MINUTE)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return period_start(timestamp, HOUR)


def to_epoch_minute(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to minutes since the epoch, rounded down."""
    return period_number(timestamp, MINUTE)


def to_epoch_minute_ceil(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to minutes since the epoch, rounded up."""
    return floor_div(unix_micros(timestamp) + (MINUTE - 1), MINUTE)


def from_epoch_minute(epoch_minute: Column) -> Column:
    """Convert minutes since the epoch to a timestamp."""
    return timestamp_micros(epoch_minute * MINUTE)


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    """Shift ``timestamp`` by the given number of minutes."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(minutes).cast("bigint") * MINUTE
    )


def elapsed(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return ``end - start`` in whole units, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), unit)


def count_second_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries crossed between two timestamps; for example, 00.9 to 01.1 crosses one."""
    return unix_seconds(end) - unix_seconds(start)


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` for display, for example ``2026-03-02 23:05 UTC``."""
    minute = to_epoch_minute(timestamp)
    day = date_from_unix_date(period_number(timestamp, DAY).cast("int")).cast("string")
    return format_string(
        "%s %02d:%02d UTC", day, pmod(floor_div(minute, 60), 24), pmod(minute, 60)
    )
