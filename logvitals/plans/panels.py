"""Dashboard panels over stored tables. They read only recent partitions and row groups, regardless of table size."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logvitals.functions import clock
from logvitals.operators import dashboard
from logvitals.sources.table import Table
from logvitals.sources.warehouse import Warehouse


def freshness(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return each layer's lag in seconds. Gold and Serving use minute buckets, so they appear up to a minute staler."""
    now = clock.resolve(now)
    layers = {
        "Bronze": (warehouse.bronze, "landed_at"),
        "Silver": (warehouse.silver, "landed_at"),
        "Gold": (warehouse.gold, "minute_bucket"),
        "Serving": (warehouse.serving, "minute_bucket"),
    }
    timestamps = {
        name: _read_latest(table, time_col, now, 1).select(time_col)
        for name, (table, time_col) in layers.items()
    }
    return dashboard.freshness(timestamps, now)


def raw_feed(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return the latest deliveries in Bronze."""
    now = clock.resolve(now)
    return dashboard.raw_feed(
        _read_latest(warehouse.bronze, "landed_at", now, dashboard.FEED_SIZE), now
    )


def health(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return each service's health over the last five minutes, worst first."""
    now = clock.resolve(now)
    return dashboard.health_panel(_read_window(warehouse.serving, now), now)


def worst_service(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return the least healthy service."""
    now = clock.resolve(now)
    return dashboard.worst_service(_read_window(warehouse.serving, now), now)


def root_cause(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Return the likely root causes for degraded services."""
    now = clock.resolve(now)
    return dashboard.current_root_cause(_read_window(warehouse.silver, now), now)


def _read_window(table: Table, now: datetime) -> DataFrame:
    return table.read(table.during(dashboard.window_start(now)))


def _read_latest(
    table: Table, time_col: str, now: datetime, min_rows: int
) -> DataFrame:
    """Read the dashboard window, falling back to the full table if the window has fewer than ``min_rows`` rows."""
    start = dashboard.window_start(now)
    recent = table.read(
        table.during(start) if time_col == table.time_column else col(time_col) >= start
    )
    return (
        recent
        if len(recent.select(time_col).take(min_rows)) == min_rows
        else table.read()
    )
