"""Query a stored warehouse by table or metric name. Readers only need the warehouse location."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from logvitals.functions.measures import DEGRADED_ERROR_RATE
from logvitals.operators import dashboard
from logvitals.operators.semantic import SERVICE_HEALTH, Condition
from logvitals.sources.warehouse import Warehouse

_ROWS_PER_SERVICE = """
    SELECT service, count_if(place = 1) AS event_count, count_if(place = 2) AS minute_count,
           count_if(place = 3) AS incident_count, count_if(place = 4) AS notification_count
    FROM (
        SELECT service, 1 AS place FROM silver
        UNION ALL SELECT service, 2 FROM serving
        UNION ALL SELECT service, 3 FROM incident_report
        UNION ALL SELECT service, 4 FROM alert_outbox
    )
    GROUP BY service
"""


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Register the current layers, auxiliary tables and reports as views, then run a Spark SQL statement."""
    warehouse.create_views()
    return warehouse.spark.sql(statement)


def query_serving(
    warehouse: Warehouse,
    terms: Sequence[str],
    dimensions: Sequence[str] = (),
    where: Sequence[Condition] = (),
    service: str | None = None,
    minutes: int | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Query Serving for metrics (sorted descending) or row-level facts, referenced by name or synonym."""
    serving = warehouse.serving
    conditions = [] if service is None else [serving.of(service)]
    if minutes is not None:
        conditions.append(serving.during(dashboard.window_start(now, minutes)))
    df = serving.read(*conditions)
    if terms and SERVICE_HEALTH.resolve(terms[0], "metric", "fact").kind == "fact":
        return SERVICE_HEALTH.facts(df, terms, dimensions, where)
    return SERVICE_HEALTH.query(
        df, terms, dimensions, where, highest_first=next(iter(terms), None)
    )


def service_overview(
    warehouse: Warehouse, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Count each service's events, minutes, incidents, notifications and requests served while degraded."""
    degraded = query_serving(
        warehouse, ["traffic"], ["service"], [("failure rate", ">=", threshold)]
    )
    counts = sql(warehouse, _ROWS_PER_SERVICE).join(
        degraded.toDF("service", "degraded_requests"), "service", "left"
    )
    return counts.fillna({"degraded_requests": 0})
