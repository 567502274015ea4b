"""Ingest batches from each source type into Bronze. Re-ingesting a batch under the same label is a no-op."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when

from logvitals.operators import broker, bronze
from logvitals.sources.scratch import cached
from logvitals.sources.warehouse import Warehouse


def append_deliveries(warehouse: Warehouse, deliveries: DataFrame, label: str) -> None:
    """Append deliveries to Bronze as is, except for filling in a missing ``landed_at``."""
    warehouse.bronze.append(bronze.fill_missing_landed_at(deliveries), label)


def append_payloads(warehouse: Warehouse, lines: DataFrame, label: str) -> None:
    """Append a plain log with one payload per line, using null channel metadata and the current landing time."""
    metadata_types = {
        "channel_id": "bigint",
        "offset_token": "string",
        "service_tag": "string",
        "landed_at": "timestamp",
    }
    deliveries = lines.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
    )
    append_deliveries(
        warehouse, deliveries.withColumnRenamed("line", "raw_payload"), label
    )


def append_lines(warehouse: Warehouse, lines: DataFrame, label: str) -> None:
    """Append a log shipper's file with one delivery per line. Malformed lines go verbatim to ``rejected_lines``."""
    is_malformed = ~col("is_intact")
    with cached(
        bronze.parse_lines(lines).withColumn("line", when(is_malformed, col("line")))
    ) as parsed:
        if not parsed.where(is_malformed).isEmpty():
            warehouse.rejected_lines.append(parsed.where(is_malformed), label)
        append_deliveries(warehouse, parsed.where(~is_malformed), label)


def store_broker_records(warehouse: Warehouse, records: DataFrame, label: str) -> None:
    """Store each broker record once: as text in ``broker_bronze``, or with its bytes in ``broker_dead_letters``.

    A redelivered record keeps its broker timestamp, so only the hours covered by the batch are scanned for duplicates.
    """
    is_text = col("outcome") == "landed"
    with cached(broker.decode(records.distinct())) as decoded:
        partition_filter = warehouse.broker_bronze.around(decoded)
        for table, condition in (
            (warehouse.broker_bronze, is_text),
            (warehouse.broker_dead_letters, ~is_text),
        ):
            new_records = decoded.where(condition).join(
                table.read(partition_filter), broker.RECORD_KEY, "left_anti"
            )
            table.append(
                new_records.withColumn("landed_at", current_timestamp()), label
            )


def append_broker_records(warehouse: Warehouse, records: DataFrame, label: str) -> None:
    """Store broker records and append the new ones to Bronze, for services that have migrated to the broker."""
    store_broker_records(warehouse, records, label)
    append_deliveries(
        warehouse, broker.as_deliveries(warehouse.broker_bronze.batch(label)), label
    )


def read_broker_records(warehouse: Warehouse) -> DataFrame:
    """Read all stored broker records, including dead letters, with their outcomes."""
    landed = warehouse.broker_bronze.read().withColumn("outcome", lit("landed"))
    all_records = landed.unionByName(
        warehouse.broker_dead_letters.read(), allowMissingColumns=True
    )
    return all_records.select(
        *broker.RECORD_KEY, "outcome", "raw_payload", "appended_at", "landed_at"
    )
