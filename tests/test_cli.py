"""End-to-end CLI tests, from synthetic log files to query results."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException

from logvitals.cli import main
from logvitals.sources import schemas
from tests.comparison import to_sorted_tuples
from tests.samples import at, change, delivery, payload, write_file, write_inputs


@pytest.fixture
def command(spark, warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root], spark)


@pytest.fixture
def result(spark, command, tmp_path):
    output_paths = (tmp_path / f"output{i}" for i in itertools.count())

    def run_and_read_output(*args):
        command(*args, "--output", output_path := next(output_paths))
        return to_sorted_tuples(spark.read.parquet(str(output_path)))

    return run_and_read_output


def test_build_update_and_query_warehouse(command, result, tmp_path, capsys):
    payloads = [
        payload(1, status_code=500, dependency="db"),
        payload(2),
        payload(3, service="web"),
        payload(4, at(-30)),
    ]
    write_file(tmp_path / "logs.parquet", list(map(delivery, payloads)))
    write_file(
        tmp_path / "changes.parquet", [change(1, "2", "d")], schemas.EVENT_CHANGES
    )
    now_args = ["--now", "2026-03-03T00:01:00"]

    assert len(result("build", "--source", tmp_path / "logs.parquet")) == 5
    assert result("ask", "traffic", "--by", "component") == [("api", 3), ("web", 1)]
    assert result("merge", "--source", tmp_path / "changes.parquet", "--label", "fix")[
        0
    ][:3] == ("api", at(), "update")
    command("backfill", "--start", "2026-03-02T23:00", "--end", "2026-03-03T01:00")
    command("compact")
    assert "/gold/commit=" in capsys.readouterr().out
    assert result("ask", "traffic", "--service", "api", "--minutes", 5, *now_args) == [
        (1,)
    ]
    assert result("panel", "worst", *now_args)[0][:4] == ("api", 1, 1, 1.0)
    assert result(
        "sql", "SELECT count(*) FROM silver JOIN serving USING (service)"
    ) == [(5,)]
    assert result("sql", "SELECT max(payload:status_code::int) FROM bronze") == [(500,)]
    command("incidents")
    assert "the suspected dependency is db" in capsys.readouterr().out
    assert result(
        "sql", "SELECT service, suspected_dependency FROM incident_report"
    ) == [("api", "db")]
    assert result("ask", "traffic", "--where", "failure rate", ">=", 0.2) == [(1,)]
    filter_args = [
        "--where",
        "time",
        ">=",
        "2026-03-03T00:00",
        "--where",
        "service",
        "in",
        "api,web",
    ]
    assert result("ask", "error_count", "p95", "--by", "component", *filter_args) == [
        ("api", 1, 10.0),
        ("web", 0, 10.0),
    ]
    assert result("query", "semantic_total")[0][:2] == (3, 1)
    with pytest.raises(SystemExit, match="data folder"):
        result("query", "alert_rule_firings")


def test_ingested_rows_propagate_to_serving_outbox_and_monitors(
    command, result, tmp_path
):
    payloads = [payload(n, at(n), status_code=500) for n in range(9)] + [
        payload(9, at(9), latency_ms="5ms")
    ]
    write_file(
        tmp_path / "logs" / "1.parquet",
        [delivery(raw_payload, at(n)) for n, raw_payload in enumerate(payloads)],
    )
    command(
        "ingest",
        "--source",
        tmp_path / "logs",
        "--progress",
        tmp_path / "ingest",
        "--drain",
    )
    command("refresh", "--progress", tmp_path / "upkeep", "--drain")
    assert result("ask", "traffic") == [(9,)]
    command("catch-up", "--progress", tmp_path / "upkeep")
    assert result("sql", "SELECT notification, minute_bucket FROM alert_outbox") == [
        ("opened", at(1))
    ]
    assert result("monitor", "--min-rows", 1) == [
        ("malformed", None, at(5), at(5), 1, True)
    ]
    assert result("replay", "--repair", "latency_ms", "([0-9]+)ms", "$1") == [
        ("api", at(9), 1, 0, 0.0, 5.0, 1)
    ]


@pytest.mark.parametrize(
    "name", ["worst_service", "raw_event_feed", "service_liveness"]
)
def test_queries_use_current_time_unless_now_is_set(spark, tmp_path, capsys, name):
    recent_ts = datetime.now(timezone.utc) - timedelta(seconds=30)
    data_dir = write_inputs(
        tmp_path,
        log_deliveries=[delivery(payload(1, recent_ts, service="fresh"), recent_ts)],
    )
    main(["query", name, "--data", data_dir], spark)
    assert "fresh" in capsys.readouterr().out
    main(["query", name, "--data", data_dir, "--now", "2020-01-01"], spark)
    assert "fresh" not in capsys.readouterr().out


def test_plain_logs_and_broker_records_feed_same_streaming_pipeline(
    command, result, tmp_path
):
    (tmp_path / "payloads").mkdir()
    (tmp_path / "payloads" / "app.log").write_text(
        f"{payload(1)}\n{payload(2)}\nnot json\n", encoding="utf-8"
    )
    base_record = {"topic": "logs", "partition_id": 0, "appended_at": at()}
    records = [
        base_record | {"record_offset": n, "record_value": payload(n).encode()}
        for n in (2, 3, 3)
    ]
    write_file(tmp_path / "broker" / "1.parquet", records, schemas.BROKER_RECORDS)
    for source_format in ("payloads", "broker"):
        path_args = [
            "--source",
            tmp_path / source_format,
            "--progress",
            tmp_path / f"{source_format}-progress",
        ]
        command("refresh", "--format", source_format, *path_args, "--drain")
    count_subqueries = "(SELECT count(*) FROM bronze) AS landed, (SELECT count(*) FROM quarantine) AS invalid"
    assert result("sql", f"SELECT request_count, {count_subqueries} FROM serving") == [
        (3, 5, 1)
    ]


def test_ingest_and_watch_print_run_reports(command, result, tmp_path, capsys):
    write_file(
        tmp_path / "logs" / "1.parquet",
        [delivery(payload(n, at(n)), at(n)) for n in (0, 9)],
    )
    command(
        "ingest",
        "--source",
        tmp_path / "logs",
        "--progress",
        tmp_path / "one",
        "--drain",
    )
    assert "'rows_written': 2" in capsys.readouterr().out
    assert [row[2] for row in result("rebuild")] == [2, 2, 0, 2, 2]
    command(
        "watch",
        "final_minutes",
        "--source",
        tmp_path / "logs",
        "--progress",
        tmp_path / "two",
        "--drain",
    )
    assert "'outside_limit': 0" in capsys.readouterr().out
    assert result("sql", "SELECT * FROM final_minutes") == [
        ("api", at(), 1, 0, 0.0, 10.0)
    ]


def test_missing_warehouse_raises_instead_of_reporting_healthy(command):
    with pytest.raises(SystemExit, match="no warehouse"):
        command("panel", "worst")


def test_missing_source_raises_instead_of_reading_empty_stream(command, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        command(
            "refresh",
            "--source",
            tmp_path / "mistyped",
            "--progress",
            tmp_path / "progress",
            "--drain",
        )


def test_queries_can_be_listed_and_run(spark, awkward_dir, capsys):
    main(["list"])
    assert "incident_report" in capsys.readouterr().out
    main(["query", "semantic_total", "--data", awkward_dir], spark)
    assert "total_requests" in capsys.readouterr().out
