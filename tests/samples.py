"""Builders for small test inputs. All services, messages and IDs in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logvitals.sources import schemas

MIDNIGHT = datetime(2026, 3, 3, tzinfo=timezone.utc)
# As-of timestamp used by the dashboard SQL statements.
SNAPSHOT_AT = MIDNIGHT + timedelta(minutes=12, seconds=30)


def at(minutes: float = 0, seconds: float = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from MIDNIGHT."""
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def payload(
    event_id: object = "e", event_ts: object = MIDNIGHT, **fields: object
) -> str:
    """Build a JSON payload from valid defaults, overridden by the given fields."""
    defaults = {
        "event_id": event_id,
        "event_ts": (
            event_ts.isoformat() if isinstance(event_ts, datetime) else event_ts
        ),
        "service": "api",
        "level": "INFO",
        "status_code": 200,
        "latency_ms": 10,
        "endpoint": "/list",
        "region": "north",
        "trace_id": "t",
        "dependency": None,
        "message": "served",
    }
    return json.dumps(defaults | fields, ensure_ascii=False)


def delivery(
    raw_payload: str | None, landed_at: datetime | None = MIDNIGHT, **columns: object
) -> dict:
    return {
        "channel_id": 1,
        "offset_token": "1",
        "raw_payload": raw_payload,
        "landed_at": landed_at,
    } | columns


def event(
    event_id: object = "e", event_ts: datetime = MIDNIGHT, **columns: object
) -> dict:
    """Build a Silver event row."""
    defaults = {
        "service": "api",
        "log_level": "INFO",
        "status_code": 200,
        "latency_ms": 10,
        "landed_at": event_ts,
    }
    return {"event_id": str(event_id), "event_ts": event_ts} | defaults | columns


def minute(
    service: str | None,
    minute_offset: int,
    requests: int,
    errors: int = 0,
    p95: float | None = 10.0,
) -> dict:
    """Build a Gold row of metrics for one service and minute."""
    metrics = {
        "request_count": requests,
        "error_count": errors,
        "error_rate": errors / requests,
        "p95_latency_ms": p95,
    }
    return {"service": service, "minute_bucket": at(minute_offset)} | metrics


def change(change_seq: int, event_id: str, op: str, **fields: object) -> dict:
    new_row = None if op == "d" else event(**fields)
    return {
        "change_seq": change_seq,
        "event_id": event_id,
        "op": op,
        "changed_at": MIDNIGHT,
        "new_row": new_row,
    }


def table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def frame(
    spark: SparkSession, rows: list[dict], schema: str = schemas.DELIVERIES
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def write_file(path: Path, rows: list[dict], schema: str = schemas.DELIVERIES) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path)


def write_inputs(data_dir: Path, **inputs: list[dict]) -> str:
    """Write each input table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in schemas.INPUTS.items():
        write_file(data_dir / f"{name}.parquet", inputs.get(name, []), schema)
    return str(data_dir)
