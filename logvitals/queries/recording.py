"""Input layers for queries, either computed on demand from a recorded dataset or read from a warehouse."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logvitals.functions import clock
from logvitals.operators import silver
from logvitals.operators.gold import service_health
from logvitals.plans import build
from logvitals.sources.inputs import read_input, repartition_for_parsing
from logvitals.sources.scratch import materialize
from logvitals.sources.warehouse import Warehouse

_GOLD_INPUT_COLUMNS = ("service", "event_ts", "status_code", "latency_ms")


class WarehouseSource(NamedTuple):
    """A warehouse whose layers are read as is, plus an optional data directory for other query inputs."""

    warehouse: Warehouse
    data_dir: str | None = None


class MissingInputError(ValueError):
    """Raised when a query requires an input that is not in the warehouse."""


Source = str | WarehouseSource


def folder(source: Source) -> str:
    """Return the directory containing the recorded inputs."""
    if not isinstance(source, WarehouseSource):
        return source
    if source.data_dir is None:
        raise MissingInputError(
            "This query reads recorded inputs, so it needs a data folder too."
        )
    return source.data_dir


def table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a recorded input table by name."""
    return read_input(spark, folder(source), name)


def read_landed(
    spark: SparkSession, source: Source, by: datetime | None = None
) -> DataFrame:
    """Read deliveries, optionally limited to those that landed at or before ``by``."""
    deliveries = (
        source.warehouse.bronze.read()
        if isinstance(source, WarehouseSource)
        else table(spark, source, "log_deliveries")
    )
    return _filter_as_of(deliveries, "landed_at", by)


def load_deliveries(
    spark: SparkSession, source: Source, by: datetime | None = None
) -> DataFrame:
    """Load deliveries, repartitioning if needed to parallelize parsing."""
    return repartition_for_parsing(read_landed(spark, source, by))


def load_events(
    spark: SparkSession, source: Source, *columns: str, by: datetime | None = None
) -> DataFrame:
    """Load Silver events, selecting the Gold input columns plus ``columns``."""
    selected_columns = [
        name
        for name in silver.SILVER_COLUMNS
        if name in (*_GOLD_INPUT_COLUMNS, *columns)
    ]
    if isinstance(source, WarehouseSource):
        return _filter_as_of(source.warehouse.silver.read(), "landed_at", by).select(
            selected_columns
        )
    return silver.service_events(load_deliveries(spark, source, by), selected_columns)


def gold(spark: SparkSession, source: Source, by: datetime | None = None) -> DataFrame:
    """Read Gold from the warehouse, or compute it from the recorded inputs."""
    if isinstance(source, WarehouseSource):
        return _filter_as_of(source.warehouse.gold.read(), "minute_bucket", by)
    return service_health(load_events(spark, source, by=by))


def load_events_and_gold(
    spark: SparkSession, source: Source, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Load Silver (see :func:`load_events`) and Gold, parsing the payloads at most once."""
    if isinstance(source, WarehouseSource):
        return load_events(spark, source, *columns), gold(spark, source)
    events = materialize(load_events(spark, source, *columns))
    return events, service_health(events)


def get_serving_warehouse(
    spark: SparkSession, source: Source, by: datetime | None = None
) -> Warehouse:
    """Return the source's warehouse, or build a scratch warehouse with Gold and Serving."""
    if isinstance(source, WarehouseSource):
        return source.warehouse
    warehouse = Warehouse.scratch(spark)
    build.build_gold(warehouse, load_events(spark, source, by=by))
    build.publish_serving(warehouse)
    return warehouse


def get_full_warehouse(
    spark: SparkSession, source: Source, by: datetime | None = None
) -> Warehouse:
    """Return the source's warehouse, or build a scratch warehouse with all five layers."""
    if isinstance(source, WarehouseSource):
        return source.warehouse
    warehouse = Warehouse.scratch(spark)
    build.build_all(warehouse, load_deliveries(spark, source, by))
    return warehouse


def _filter_as_of(df: DataFrame, time_column: str, by: datetime | None) -> DataFrame:
    return (
        df if by is None else df.where(col(time_column) <= clock.timestamp_literal(by))
    )
