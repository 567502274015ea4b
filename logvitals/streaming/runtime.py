"""Start streaming queries and collect their run metrics."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from logvitals.session import overridden
from logvitals.sources import scratch

STREAM_LABEL_MARKER = "_"
"""Prefix of every micro-batch label."""

_log = logging.getLogger(__name__)

_STREAM_SETTINGS = {
    **scratch.PARQUET_SETTINGS,
    # Merge session windows before the shuffle to avoid skew from sending all of a service's errors to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Keep unbounded state on disk instead of on the heap. Explicit session settings take precedence.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ADAPTIVE = "spark.sql.adaptive.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 2


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: run a micro-batch every ``interval``, or process all available input and stop."""

    interval: str = "1 minute"
    until_drained: bool = False


EVERY_MINUTE = Schedule()
UNTIL_DRAINED = Schedule(until_drained=True)


@dataclass
class RunReport:
    """Metrics for one run of a streaming query. ``counters`` sums the observed metrics by name.

    A self-join counts each input row twice. ``lost_by_batch`` maps batch IDs to the number of late rows that
    stateful operators dropped because of the watermark; it is empty if none were dropped.
    """

    batches: int = 0
    rows_received: int = 0
    elapsed_seconds: float = 0.0
    counters: Counter = field(default_factory=Counter)
    lost_by_batch: dict[int, int] = field(default_factory=dict)


def start_file_sink(
    rows: DataFrame, path: str, checkpoint: str, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    return _start(
        rows,
        rows.writeStream.format("parquet").option("path", path),
        checkpoint,
        schedule,
    )


def start_batches(
    rows: DataFrame,
    apply: Callable[[DataFrame, str], None],
    checkpoint: str,
    schedule: Schedule = EVERY_MINUTE,
    keeps_all_keys: bool = False,
) -> StreamingQuery:
    """Call ``apply(batch_df, label)`` for each micro-batch.

    The label is stable when a batch is replayed after a failure, and differs between checkpoints. Set
    ``keeps_all_keys`` for queries that never evict state; these run in update mode.
    """
    # Stateful queries disable adaptive query execution, but the batch jobs inside foreachBatch still need it.
    aqe_settings = {_ADAPTIVE: rows.sparkSession.conf.get(_ADAPTIVE)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if stream_id is None:
            raise RuntimeError(
                "The stream's id is not visible to foreachBatch; leave PYSPARK_PIN_THREAD on."
            )
        with overridden(batch_df.sparkSession, aqe_settings), scratch.scope(
            batch_df.sparkSession
        ):
            apply(batch_df, f"{STREAM_LABEL_MARKER}{stream_id}_{batch_id:010d}")

    writer = rows.writeStream.outputMode(
        "update" if keeps_all_keys else "append"
    ).foreachBatch(process_batch)
    return _start(
        rows,
        writer,
        checkpoint,
        schedule,
        _LARGE_STATE_SETTINGS if keeps_all_keys else None,
    )


def get_stream_id(label: str) -> str | None:
    """Return the stream ID from a label, or None if the label belongs to a batch job."""
    return (
        label.rpartition("_")[0] or label
        if label.startswith(STREAM_LABEL_MARKER)
        else None
    )


def await_run_report(query: StreamingQuery) -> RunReport:
    """Wait for a query to terminate and return its run report. Raises the query's exception if it fails."""
    return _monitor_queries([query])[0]


def run_chain(
    schedule: Schedule, *query_factories: Callable[[], StreamingQuery]
) -> list[RunReport]:
    """Run a chain of streaming queries, each reading the previous query's output.

    With ``until_drained`` they run sequentially; otherwise they run concurrently until one terminates.
    """
    if schedule.until_drained:
        return [await_run_report(start_query()) for start_query in query_factories]
    queries = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
        return _monitor_queries(queries)
    finally:
        for query in queries:
            query.stop()


def _monitor_queries(queries: list[StreamingQuery]) -> list[RunReport]:
    reports = [RunReport() for _ in queries]
    last_batch_ids = {}
    start_time = time.monotonic()
    any_terminated = False
    while not any_terminated:
        any_terminated = any(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        )
        for query, report in zip(queries, reports):
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_batch_ids.get(query.id, -1)
                    and "addBatch" in progress.durationMs
                ):
                    last_batch_ids[query.id] = progress.batchId
                    _record_progress(report, progress)
    for query, report in zip(queries, reports):
        report.elapsed_seconds = time.monotonic() - start_time
        _log.info("Stream %s ended: %s", query.id, report)
    return reports


def _record_progress(report: RunReport, progress: StreamingQueryProgress) -> None:
    counters = Counter()
    for metrics in progress.observedMetrics.values():
        counters.update(metrics.asDict())
    for operator in progress.stateOperators:
        counters["behind_watermark"] += operator.numRowsDroppedByWatermark
    report.batches += 1
    report.rows_received += progress.numInputRows
    report.counters.update(counters)
    if counters["behind_watermark"]:
        report.lost_by_batch[progress.batchId] = counters["behind_watermark"]
    if counters["behind_watermark"] or counters["ahead_of_clock"]:
        _log.warning(
            "Batch %d of stream %s left rows out: %s",
            progress.batchId,
            progress.id,
            dict(counters),
        )


def _start(
    rows: DataFrame,
    writer: DataStreamWriter,
    checkpoint: str,
    schedule: Schedule,
    defaults: Mapping[str, str] | None = None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if schedule.until_drained
        else {"processingTime": schedule.interval}
    )
    spark = rows.sparkSession
    settings = dict(_STREAM_SETTINGS)
    settings |= {
        name: value
        for name, value in (defaults or {}).items()
        if spark.conf.get(name, None) is None
    }
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(_PARTITIONS, None) is None
    ):
        # State partitions are never coalesced, and the default of 200 is far too many for local mode.
        settings[_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    # A streaming query copies the session configuration when it starts.
    with overridden(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
