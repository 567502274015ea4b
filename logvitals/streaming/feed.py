"""Feed deliveries to an event-time stream in landing order, live or from a backlog of any size.

Source files are unordered, so reading a few per batch would leave events behind the watermark, while reading them all
at once would load the entire history into the state store. A stateless upstream query therefore range-partitions new
deliveries into files by landing time, which the job can then read in batches of any size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_micros, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from logvitals.functions import clock
from logvitals.sources import inputs, schemas
from logvitals.sources.journal import Journal
from logvitals.sources.scratch import materialize
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming.runtime import (
    EVERY_MINUTE,
    RunReport,
    Schedule,
    run_chain,
    start_batches,
)

Job = Callable[[DataFrame, Warehouse, str, Schedule], StreamingQuery]

ROWS_PER_FILE = 250_000
_MIN_ROWS_PER_CORE = 5_000


def stream_with_arrival_time(spark: SparkSession, path: str) -> DataFrame:
    """Stream deliveries with ``arrived_at`` set to the file modification time, or the processing time if missing."""
    modified_at = col("_metadata.file_modification_time")
    arrived_at = when(unix_micros(modified_at) > clock.DAY, modified_at).otherwise(
        current_timestamp()
    )
    return inputs.stream_parquet(spark, path, schemas.DELIVERIES).withColumn(
        "arrived_at", arrived_at
    )


def run_in_landing_order(
    job: Job,
    deliveries: DataFrame,
    warehouse: Warehouse,
    checkpoint_root: str,
    schedule: Schedule = EVERY_MINUTE,
    files_per_batch: int | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    needed: Column | None = None,
) -> RunReport:
    """Run ``job`` on deliveries in landing order, staging the sorted copy under ``checkpoint_root``.

    The ``deliveries`` stream must read all new files in each batch. If the job uses only some deliveries, pass a
    ``needed`` filter so that only those are sorted, parsed and counted in metrics.
    """
    staging = Journal(
        warehouse.spark,
        f"{checkpoint_root}/ordered",
        deliveries.drop("origin").schema.toNullable().toDDL(),
    )
    num_cores = warehouse.spark.sparkContext.defaultParallelism

    def stage_batch(batch: DataFrame, label: str) -> None:
        if needed is not None:
            batch = materialize(batch.where(needed))
        num_rows = batch.count()
        num_files = max(
            math.ceil(num_rows / rows_per_file),
            min(num_cores, num_rows // _MIN_ROWS_PER_CORE),
            1,
        )
        # The hash key prevents partition skew when many rows share one landing time after a stall.
        staging.append(
            batch.repartitionByRange(
                num_files, "landed_at", xxhash64(*staging.columns)
            ),
            label,
        )

    return run_chain(
        schedule,
        lambda: start_batches(
            deliveries, stage_batch, f"{checkpoint_root}/sorting", schedule
        ),
        lambda: job(
            staging.stream(files_per_batch),
            warehouse,
            f"{checkpoint_root}/job",
            schedule,
        ),
    )[-1]
