"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts or failures."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logvitals.operators import changes
from logvitals.operators.silver import SILVER_COLUMNS
from logvitals.plans import build, landing
from logvitals.queries.sql import statement
from logvitals.sources import inputs, schemas
from logvitals.sources.table import Table
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming import bounded, ingest, notifications, refresh
from logvitals.streaming.feed import stream_with_arrival_time, run_in_landing_order
from logvitals.streaming.runtime import (
    UNTIL_DRAINED,
    Schedule,
    await_run_report,
    run_chain,
    start_batches,
)
from tests.comparison import to_records, to_sorted_tuples
from tests.helpers import failing_writes, get_case_result, rows_read, session_with
from tests.samples import at, change, delivery, frame, payload, write_file


class FileStreamHarness:
    """Add files to a source directory one at a time, restarting the streaming job for each."""

    def __init__(self, spark, base_dir: Path, job, schema: str = schemas.DELIVERIES):
        self.spark = session_with(spark, {"spark.sql.shuffle.partitions": "2"})
        self.folder = base_dir
        self.job = job
        self.schema = schema
        self.files = 0
        self.warehouse = Warehouse(self.spark, str(base_dir / "warehouse"))

    def deliver(self, rows: list[dict]):
        self.files += 1
        write_file(self.folder / "source" / f"{self.files}.parquet", rows, self.schema)
        return self.run()

    def run(self):
        source_df = inputs.stream_parquet(
            self.spark, str(self.folder / "source"), self.schema
        )
        self.query = self.job(
            source_df, self.warehouse, str(self.folder / "progress"), UNTIL_DRAINED
        )
        return await_run_report(self.query)

    def replay_last_batch(self):
        """Simulate a crash between writing a batch and committing it to the checkpoint, then restart."""
        commits_dir = self.folder / "progress" / "commits"
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        return self.run()


def make_append_writer(table):
    return partial(bounded.append_final, table)


def make_append_reader(table):
    return partial(bounded.read_final, table=table)


def make_table_reader(name):
    return lambda warehouse: getattr(warehouse, name).read()


def stored_silver(warehouse):
    return warehouse.silver.read().select(*SILVER_COLUMNS)


def stored_quarantine(warehouse):
    return warehouse.quarantine.read().drop("origin")


def ingest_then_follow(deliveries, warehouse, progress, schedule):
    await_run_report(
        ingest.land_deliveries(deliveries, warehouse, f"{progress}-ingest", schedule)
    )
    return refresh.follow_bronze(warehouse, progress, schedule)


SILVER_TABLES = [
    (stored_silver, "silver_service_events"),
    (stored_quarantine, "quarantine_events"),
]
HEALTH_TABLES = [
    (make_table_reader("gold"), "gold_service_health"),
    (make_table_reader("serving"), "gold_service_health"),
]

# Each entry is (job, input name, [(table reader, SQL statement the table must match)]).
ORDER_INDEPENDENT_JOBS = {
    "layers": (
        refresh.refresh_layers,
        "log_deliveries",
        [
            (make_table_reader("bronze"), "bronze_ingest"),
            *SILVER_TABLES,
            *HEALTH_TABLES,
        ],
    ),
    "follower": (
        ingest_then_follow,
        "log_deliveries",
        [*SILVER_TABLES, *HEALTH_TABLES],
    ),
    "silver": (refresh.refresh_silver, "log_deliveries", SILVER_TABLES),
    "bronze": (
        ingest.land_deliveries,
        "log_deliveries",
        [(make_table_reader("bronze"), "bronze_ingest")],
    ),
    "broker": (
        ingest.land_broker_records,
        "broker_records",
        [
            (
                lambda warehouse: landing.read_broker_records(warehouse).drop(
                    "landed_at"
                ),
                "broker_outcomes",
            )
        ],
    ),
    "changes": (
        refresh.track_changes,
        "event_changes",
        [
            (
                lambda warehouse: changes.current_state(
                    warehouse.latest_changes.read()
                ),
                "cdc_latest",
            )
        ],
    ),
}
ORDER_DEPENDENT_JOBS = {
    "events": (
        make_append_writer("final_events"),
        "log_deliveries",
        [(make_append_reader("final_events"), "silver_stream_bounded")],
    ),
    "minutes": (
        make_append_writer("final_minutes"),
        "log_deliveries",
        [(make_append_reader("final_minutes"), "gold_stream_bounded")],
    ),
    "rolling": (
        make_append_writer("rolling_health"),
        "log_deliveries",
        [(make_append_reader("rolling_health"), "stream_rolling_health")],
    ),
    "bursts": (
        make_append_writer("error_bursts"),
        "log_deliveries",
        [(make_append_reader("error_bursts"), "stream_error_bursts")],
    ),
    "alerts": (
        notifications.notify_alerts,
        "log_deliveries",
        [(make_table_reader("alert_outbox"), "stream_alert_notifications")],
    ),
    "pairs": (
        notifications.record_failure_pairs,
        "log_deliveries",
        [(make_table_reader("failure_pairs"), "stream_failure_pairs")],
    ),
}
JOBS = ORDER_INDEPENDENT_JOBS | ORDER_DEPENDENT_JOBS


def test_rows_dropped_by_watermark_are_reported_per_batch(spark, tmp_path, caplog):
    harness = FileStreamHarness(spark, tmp_path, make_append_writer("final_minutes"))
    harness.deliver([delivery(payload(1, at(60)), at(60))])
    assert harness.deliver([delivery(payload(2), at(0))]).lost_by_batch == {2: 1}
    assert "Batch 2 of stream" in caplog.text and "'behind_watermark': 1" in caplog.text


def old_delivery(number, step=0):
    return delivery(payload(number, at(-number)), at(step))


def old_change(number, step=0):
    return change(10**6 * step + number, str(number), "u") | {"changed_at": at(-number)}


def old_failure(number, step=0):
    event_time = at(10**4 * step + number // 2)
    return delivery(
        payload(
            number,
            event_time,
            status_code=500,
            dependency="api",
            trace_id=f"t{number // 2}",
        ),
        event_time,
    )


HISTORY_ROW_FACTORIES = {
    "layers": old_delivery,
    "silver": old_delivery,
    "changes": old_change,
    "pairs": old_failure,
}


@pytest.fixture(scope="module")
def batch_costs(spark, run_ahead, tmp_path_factory):
    root = tmp_path_factory.mktemp("costs")

    def run(name):
        job, source, _ = JOBS[name]
        harness = FileStreamHarness(spark, root / name, job, schemas.INPUTS[source])
        make_row = HISTORY_ROW_FACTORIES[name]
        read_counts = []
        for step, history in ((0, range(200)), (2, range(200, 800))):
            harness.deliver([make_row(number, step) for number in history])
            harness.deliver([make_row(number, step + 1) for number in range(10, 20)])
            read_counts.append(rows_read(spark, harness.query))
        return read_counts

    return run_ahead(
        test_a_batch_reads_no_more_when_untouched_history_grows_fourfold, run
    )


@pytest.mark.parametrize("name", HISTORY_ROW_FACTORIES)
def test_a_batch_reads_no_more_when_untouched_history_grows_fourfold(batch_costs, name):
    small_history_reads, large_history_reads = get_case_result(batch_costs, name=name)
    # One scan of the added history would read 600 rows or pairs; the second batch only rereads the first batch's changes.
    assert 0 < small_history_reads and large_history_reads < small_history_reads + 200


def test_follow_bronze_locates_batch_built_events_and_breaks_ties_using_bronze(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, ingest_then_follow)
    event_times = [at(-1440 * (number % 10)) for number in range(3000)]
    build.build_all(
        harness.warehouse,
        frame(
            harness.spark,
            [delivery(payload(n, ts), ts) for n, ts in enumerate(event_times)],
        ),
    )
    harness.deliver([delivery(payload("first"))])
    harness.deliver(
        [
            delivery(payload(1, at(5000)), event_times[1]),
            delivery(payload(11, at(-5000)), event_times[11]),
        ]
    )
    assert rows_read(spark, harness.query) < len(event_times)
    events_df = harness.warehouse.silver.read().where("event_id IN ('1', '11')")
    assert to_sorted_tuples(events_df.select("event_id", "event_ts")) == [
        ("1", at(5000)),
        ("11", event_times[11]),
    ]


def run_with_write_failure(
    monkeypatch,
    table: Table,
    harness: FileStreamHarness,
    rows: list[dict] | None = None,
):
    """Inject write failures into one table and assert that the streaming job fails."""
    with failing_writes(monkeypatch, table), pytest.raises(
        StreamingQueryException, match="out of order"
    ):
        harness.deliver(rows) if rows else harness.run()


def test_refresh_recovers_between_layers_without_stale_rows_for_moved_events(
    spark, tmp_path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, refresh.refresh_layers)
    warehouse = harness.warehouse
    harness.deliver(
        [
            delivery(payload("moving", at(-600)), at(1)),
            delivery(payload("staying"), at(1)),
        ]
    )
    batch = [
        delivery(payload("moving", service="db"), at(2)),
        delivery(payload("staying", at(7)), at(0)),
        delivery(""),
    ]
    run_with_write_failure(monkeypatch, warehouse.silver, harness, batch)
    run_with_write_failure(monkeypatch, warehouse.gold, harness)
    run_with_write_failure(monkeypatch, warehouse.serving, harness)
    harness.run()
    assert to_sorted_tuples(
        warehouse.serving.read().select("service", "minute_bucket")
    ) == [("api", at()), ("db", at())]
    assert (warehouse.bronze.read().count(), warehouse.quarantine.read().count()) == (
        5,
        1,
    )


def test_open_alert_survives_restart_without_duplicate_notifications(
    spark, tmp_path, monkeypatch
):
    statuses = [500, 200, 500, 500, 200, 500, 200, None, 200, 200] + [200] * 6
    rows = [
        delivery(payload(n, at(n), status_code=code), at(n))
        for n, code in enumerate(statuses)
        if code
    ]
    harness = FileStreamHarness(spark, tmp_path, notifications.notify_alerts)
    run_with_write_failure(
        monkeypatch, harness.warehouse.alert_standing, harness, rows[:8]
    )
    harness.deliver(rows[8:])
    assert to_sorted_tuples(harness.warehouse.alert_outbox.read()) == [
        ("api", at(3), "opened", at(3), 1.0),
        ("api", at(9), "closed", at(3), 0.0),
    ]


def test_finalization_has_microsecond_precision_and_reports_clock_skew(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, make_append_writer("final_events"))
    on_time = [("a", at(micros=500)), ("b", at(micros=501)), ("c", at(5, micros=500))]
    out_of_bounds = [
        delivery(payload("ahead", at(9000))),
        delivery(payload("a", at(micros=500), message="late"), at(3)),
    ]
    report = harness.deliver(
        [delivery(payload(event_id, ts), ts) for event_id, ts in on_time]
        + out_of_bounds
    )
    assert to_sorted_tuples(
        bounded.read_final(harness.warehouse, "final_events").select(
            "event_id", "message"
        )
    ) == [("a", "served")]
    assert (
        report.rows_received,
        report.counters["outside_limit"],
        report.counters["behind_watermark"],
    ) == (5, 2, 0)


@pytest.fixture(scope="module")
def state_sizes(spark, run_ahead, tmp_path_factory):
    root = tmp_path_factory.mktemp("state")

    def run(name):
        harness = FileStreamHarness(spark, root / name, JOBS[name][0])
        failures = [
            payload(n, at(2 * n), status_code=500, dependency="api") for n in range(300)
        ]
        harness.deliver([delivery(text, at(2 * n)) for n, text in enumerate(failures)])
        return sum(
            operator.numRowsTotal
            for operator in harness.query.lastProgress.stateOperators
        )

    return run_ahead(test_state_holds_only_the_last_minutes_of_ten_hours, run)


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS)
def test_state_holds_only_the_last_minutes_of_ten_hours(state_sizes, name):
    assert 0 < get_case_result(state_sizes, name=name) < 25


def test_failure_pair_repeated_hours_later_is_deduplicated(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, notifications.record_failure_pairs)
    for ts in (at(0), at(120), at(240)):
        event_pair = [
            {"event_id": "up", "dependency": "db"},
            {"event_id": "down", "service": "db"},
        ]
        harness.deliver(
            [
                delivery(payload(event_ts=ts, status_code=500, **fields), ts)
                for fields in event_pair
            ]
        )
    assert to_sorted_tuples(harness.warehouse.failure_pairs.read()) == [
        ("t", "up", "api", "down", "db")
    ]


def test_ingest_fills_only_missing_landed_at_and_reports_metrics(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, ingest.land_deliveries)
    started_at = datetime.now(timezone.utc)
    report = harness.deliver([delivery("a", at(1)), delivery("b", None)])
    landing_times = dict(
        to_sorted_tuples(
            harness.warehouse.bronze.read().select("raw_payload", "landed_at")
        )
    )
    assert landing_times["a"] == at(1) and started_at <= landing_times[
        "b"
    ] <= datetime.now(timezone.utc)
    assert (report.batches, report.rows_received) == (
        1,
        2,
    ) and report.elapsed_seconds > 0
    assert report.counters == {"rows_written": 2, "rows_stamped": 1}


def test_running_stream_ingests_files_as_they_arrive(spark, warehouse, tmp_path):
    write_file(tmp_path / "source" / "1.parquet", [delivery("first")])
    source_df = inputs.stream_parquet(
        spark, str(tmp_path / "source"), schemas.DELIVERIES
    )
    query = ingest.land_deliveries(
        source_df, warehouse, str(tmp_path / "progress"), Schedule("200 milliseconds")
    )
    try:
        query.processAllAvailable()
        frame(spark, [delivery("second")]).write.mode("append").parquet(
            str(tmp_path / "source")
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_tuples(warehouse.bronze.read().select("raw_payload")) == [
        ("first",),
        ("second",),
    ]


def test_run_chain_stops_all_streams_and_raises_when_one_fails(
    spark, warehouse, tmp_path
):
    write_file(tmp_path / "source" / "1.parquet", [delivery("first")])
    source_df = inputs.stream_parquet(
        spark, str(tmp_path / "source"), schemas.DELIVERIES
    )
    schedule = Schedule("1 second")

    def fail_batch(batch_df, label):
        raise ValueError(f"gave up on {batch_df.first().raw_payload}")

    landing_job = partial(
        ingest.land_deliveries, source_df, warehouse, str(tmp_path / "one"), schedule
    )
    with pytest.raises(StreamingQueryException, match="gave up on first"):
        run_chain(
            schedule,
            landing_job,
            partial(
                start_batches,
                warehouse.bronze.stream(),
                fail_batch,
                f"{tmp_path}/2",
                schedule,
            ),
        )
    assert not spark.streams.active


def test_log_files_are_read_once_without_losing_lines(spark, warehouse, tmp_path):
    payloads = [None, "", "{", "two\nlines\r é", "two\nlines\r é"]
    valid_lines = [
        json.dumps({"raw_payload": text, "landed_at": "2026-03-03T00:00:00.000001Z"})
        for text in payloads
    ]
    # Deliberately truncated and malformed lines.
    malformed_lines = [
        valid_lines[0][:-1],
        valid_lines[1] + valid_lines[1],
        "",
        '{"landed_at": "soon"}',
        '{"channel_id": "first"}',
    ]
    (tmp_path / "logs").mkdir()
    for number, lines in enumerate(
        [
            valid_lines[:4] + malformed_lines[:1],
            malformed_lines[1:] + valid_lines[4:],
            [],
        ]
    ):
        (tmp_path / "logs" / f"{number}.json").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
        source_df = inputs.stream_lines(spark, str(tmp_path / "logs"))
        report = await_run_report(
            ingest.land_lines(
                source_df, warehouse, str(tmp_path / "progress"), UNTIL_DRAINED
            )
        )
        assert report.rows_received == len(lines)
    bronze_rows = to_records(warehouse.bronze.read())
    assert sorted((row["raw_payload"] for row in bronze_rows), key=repr) == sorted(
        payloads, key=repr
    )
    assert {row["landed_at"] for row in bronze_rows} == {at(micros=1)}
    assert sorted(
        row["line"] for row in to_records(warehouse.rejected_lines.read())
    ) == sorted(malformed_lines)


def test_converts_kafka_rows_to_broker_records(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>"
    )
    row = {
        "key": b"k",
        "value": b"\xff",
        "topic": "logs",
        "partition": 2,
        "offset": 7,
        "timestamp": at(),
    }
    headers = [{"key": "other", "value": b"1"}, {"key": "schema_id", "value": b"101"}]
    records_df = inputs.to_broker_records(
        frame(spark, [row, row | {"headers": headers}], schema)
    )
    assert records_df.dtypes == frame(spark, [], schemas.BROKER_RECORDS).dtypes
    assert to_sorted_tuples(records_df) == [
        (2, 7, "logs", b"k", b"\xff", schema_id, at()) for schema_id in (None, 101)
    ]
