"""Ingest streams into Bronze. Progress is tracked in ``checkpoint``, so restarts neither lose nor duplicate rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from logvitals.plans import landing
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming.runtime import EVERY_MINUTE, Schedule, start_batches


def land_deliveries(
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Append all deliveries to Bronze, reporting ``rows_written`` and ``rows_stamped`` (landing time filled in)."""
    metrics = [
        count("*").alias("rows_written"),
        count_if(isnull("landed_at")).alias("rows_stamped"),
    ]
    observed_df = deliveries.observe("bronze", *metrics)
    return start_batches(
        observed_df, partial(landing.append_deliveries, warehouse), checkpoint, schedule
    )


def land_payloads(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Append plain log files to Bronze, treating each line as one event payload."""
    return start_batches(
        lines, partial(landing.append_payloads, warehouse), checkpoint, schedule
    )


def land_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Ingest each new JSON file once, appending well-formed lines to Bronze and storing malformed ones separately."""
    return start_batches(
        lines, partial(landing.append_lines, warehouse), checkpoint, schedule
    )


def land_broker_records(
    records: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Append broker records to Bronze idempotently, routing undecodable ones to the dead-letter table."""
    return start_batches(
        records, partial(landing.append_broker_records, warehouse), checkpoint, schedule
    )
