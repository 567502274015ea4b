"""Tests for batch jobs against a persisted warehouse: reruns, repairs and auxiliary tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from logvitals.operators import gold, silver
from logvitals.plans import build, landing, panels, repair, reports, update
from logvitals.sources import schemas
from logvitals.sources.inputs import read_input
from logvitals.streaming.refresh import follow_bronze
from logvitals.streaming.runtime import UNTIL_DRAINED, await_run_report
from tests.comparison import assert_results_equal, to_records, to_sorted_tuples
from tests.helpers import failing_writes
from tests.samples import at, change, delivery, event, frame, minute, payload


def collect_requests_by_minute(table):
    return to_sorted_tuples(
        table.read().select("service", "minute_bucket", "request_count")
    )


def refresh(warehouse):
    await_run_report(
        follow_bronze(warehouse, warehouse.location("progress"), UNTIL_DRAINED)
    )


def test_rerun_completes_partially_failed_build(spark, warehouse, monkeypatch):
    deliveries_df = frame(
        spark,
        [
            delivery(payload(1)),
            delivery(payload(1)),
            delivery(payload(2)),
            delivery("{"),
        ],
    )
    with failing_writes(monkeypatch, warehouse.gold), pytest.raises(
        OSError, match="out of order"
    ):
        build.build_all(warehouse, deliveries_df)
    build.build_all(warehouse, deliveries_df)
    assert [
        tuple(row.values())[:4] for row in to_records(build.summarize_layers(warehouse))
    ] == [
        ("Bronze", 1, 4, 4),
        ("Quarantine", 2, 1, 1),
        ("Silver", 3, 2, 2),
        ("Gold", 4, 1, 2),
        ("Serving", 5, 1, 2),
    ]


@pytest.mark.parametrize("services", [["a", "a"], [None]])
def test_publish_rejects_duplicate_or_null_keys(spark, warehouse, services):
    warehouse.gold.replace(frame(spark, [minute("good", 0, 1)], schemas.GOLD))
    build.publish_serving(warehouse)
    warehouse.gold.replace(
        frame(spark, [minute(name, 0, 1) for name in services], schemas.GOLD)
    )
    with pytest.raises(build.KeyViolationError):
        build.publish_serving(warehouse)
    assert collect_requests_by_minute(warehouse.serving) == [("good", at(0), 1)]


def test_backfill_updates_only_requested_range(spark, warehouse):
    on_time = [delivery(payload(n, at(n)), at(n)) for n in (-2, -1, 0, 1)]
    late = [delivery(payload(f"late{n}", at(n)), at(9)) for n in (-3, -2, -1, 1)]
    moved_out_of_range = delivery(payload(0, at(5)), at(9))
    build.build_all(warehouse, frame(spark, on_time))
    for start, end in [(at(-2, 30), at(0)), (at(0), at(1)), (at(-1), at(1))]:
        repair.backfill_gold(
            warehouse, frame(spark, [*on_time, *late, moved_out_of_range]), start, end
        )
    assert collect_requests_by_minute(warehouse.gold) == [
        ("api", at(-2), 1),
        ("api", at(-1), 2),
        ("api", at(1), 1),
    ]
    assert_results_equal(warehouse.serving.read(), warehouse.gold.read())


def test_backfill_persists_and_subsequent_refresh_matches_full_build(spark, warehouse):
    initial_payloads = [payload(0), payload(100, at(100)), payload("out")]
    build.build_all(warehouse, frame(spark, list(map(delivery, initial_payloads))))
    missed_payloads = [payload(1), payload(2), payload(100), payload("out", at(-100))]
    landing.append_deliveries(
        warehouse,
        frame(spark, [delivery(text, at(1)) for text in missed_payloads]),
        "missed",
    )
    repair.backfill_gold(warehouse, warehouse.bronze.read(), at(0), at(1))
    assert collect_requests_by_minute(warehouse.serving) == [
        ("api", at(0), 4),
        ("api", at(100), 1),
    ]

    landing.append_deliveries(warehouse, frame(spark, [delivery(payload(3))]), "next")
    update.upsert_silver(
        warehouse, silver.flatten(warehouse.bronze.batch("next")), "next"
    )
    update.update_gold(warehouse, "next")
    assert collect_requests_by_minute(warehouse.gold) == [
        ("api", at(-100), 1),
        ("api", at(0), 5),
    ]
    refresh(warehouse)
    assert_results_equal(
        warehouse.serving.read(),
        gold.service_health(silver.service_events(warehouse.bronze.read())),
    )


def test_quarantine_replay_survives_failures_reruns_ties_and_rebuilds(
    spark, warehouse, monkeypatch
):
    # Deliberately invalid latencies: three recoverable payloads (including a heartbeat) and three unrecoverable ones.
    recoverable = [
        payload("new", latency_ms="120ms"),
        payload("moved", at(5), latency_ms="7ms"),
    ]
    recoverable += [payload("beat", level="HEARTBEAT", latency_ms="1ms")]
    unrecoverable = [
        payload(1, latency_ms="1.5ms"),
        payload(2, latency_ms="9" * 11 + "ms"),
        payload(None, latency_ms="1ms"),
    ]
    deliveries = [delivery(text, at(1)) for text in recoverable * 2 + unrecoverable] + [
        delivery(payload("moved", at(9)))
    ]
    build.build_all(warehouse, frame(spark, deliveries))
    with failing_writes(monkeypatch, warehouse.gold), pytest.raises(
        OSError, match="out of order"
    ):
        repair.replay_quarantine(warehouse, silver.LATENCY_WITH_UNIT)
    for _ in range(2):
        repair.replay_quarantine(warehouse, silver.LATENCY_WITH_UNIT)
    tied_delivery = delivery(payload("moved", at(4)), at(1))
    landing.append_deliveries(warehouse, frame(spark, [tied_delivery]), "tie")

    for job in (refresh, build.build_from_bronze):
        job(warehouse)
        assert to_sorted_tuples(repair.with_recovered_counts(warehouse)) == [
            ("api", at(0), 1, 0, 0.0, 120.0, 1),
            ("api", at(5), 1, 0, 0.0, 7.0, 1),
        ]
        assert_results_equal(warehouse.serving.read(), warehouse.gold.read())
        reasons = to_sorted_tuples(warehouse.quarantine.read().select("reason"))
        assert reasons == [("bad_latency_ms",)] * 2 + [("missing_event_id",)]
    assert (warehouse.released.read().count(), warehouse.bronze.read().count()) == (
        6,
        11,
    )


def test_delivery_is_quarantined_once_across_build_and_refresh(spark, warehouse):
    for batch_id, job in (("first", build.build_from_bronze), ("second", refresh)):
        landing.append_deliveries(
            warehouse, frame(spark, [delivery("{"), delivery("{")]), batch_id
        )
        job(warehouse)
    assert warehouse.quarantine.read().count() == 4


def test_merged_changes_survive_reruns_late_changes_redeliveries_and_rebuilds(
    spark, warehouse, monkeypatch
):
    deliveries = [
        delivery(payload(event_id)) for event_id in ("kept", "erased", "moved")
    ]
    build.build_all(warehouse, frame(spark, deliveries))
    first_batch = [
        change(5, "erased", "d"),
        change(6, "moved", "u", event_ts=at(-90), service="db"),
        change(7, "kept", "?"),
    ]
    first_batch = frame(spark, first_batch, schemas.EVENT_CHANGES)
    expected = [("api", at(0), 1), ("db", at(-90), 1)]

    with failing_writes(monkeypatch, warehouse.gold), pytest.raises(
        OSError, match="out of order"
    ):
        update.apply_changes(warehouse, first_batch, "first")
    corrections_df = update.apply_changes(warehouse, first_batch, "first")
    assert to_sorted_tuples(corrections_df.select("service", "action")) == [
        ("api", "update"),
        ("db", "insert"),
    ]
    assert to_sorted_tuples(warehouse.rejected_changes.read().select("change_seq")) == [
        (7,)
    ]
    assert collect_requests_by_minute(warehouse.serving) == expected

    late_change_df = frame(spark, [change(4, "erased", "u")], schemas.EVENT_CHANGES)
    assert (
        update.apply_changes(
            warehouse, first_batch.union(late_change_df), "second"
        ).collect()
        == []
    )
    landing.append_deliveries(
        warehouse,
        frame(spark, [row | {"landed_at": at(60)} for row in deliveries]),
        "again",
    )
    refresh(warehouse)
    assert collect_requests_by_minute(warehouse.serving) == expected

    build.build_all(warehouse, frame(spark, deliveries))
    assert collect_requests_by_minute(warehouse.serving) == expected

    update.apply_changes(
        warehouse,
        frame(spark, [change(8, "erased", "c")], schemas.EVENT_CHANGES),
        "third",
    )
    assert collect_requests_by_minute(warehouse.serving) == [
        ("api", at(0), 2),
        ("db", at(-90), 1),
    ]


@pytest.mark.parametrize("layer", ["silver", "serving"])
def test_retrying_failed_merge_does_not_overwrite_newer_changes(
    spark, warehouse, monkeypatch, layer
):
    build.build_all(warehouse, frame(spark, [delivery(payload("e"))]))
    earlier_df, later_df = (
        frame(spark, [change(n, "e", "u", latency_ms=n)], schemas.EVENT_CHANGES)
        for n in (1, 2)
    )
    with failing_writes(monkeypatch, getattr(warehouse, layer)), pytest.raises(
        OSError, match="out of order"
    ):
        update.apply_changes(warehouse, earlier_df, "earlier")
    update.apply_changes(warehouse, later_df, "later")
    update.apply_changes(warehouse, earlier_df, "earlier")
    assert to_sorted_tuples(warehouse.serving.read().select("p95_latency_ms")) == [
        (2.0,)
    ]


def test_panels_use_current_time_and_report_freshness_per_layer(spark, warehouse):
    now = datetime.now(timezone.utc)
    recent_ts = now - timedelta(seconds=90)
    old_ts = now - timedelta(days=2)
    error_delivery = delivery(
        payload(1, recent_ts, status_code=500, dependency="db"), recent_ts
    )
    build.build_all(
        warehouse,
        frame(
            spark, [error_delivery, delivery(payload(2, old_ts, service="old"), old_ts)]
        ),
    )
    landing.append_deliveries(
        warehouse, frame(spark, [delivery("text", landed_at=None)]), "unprocessed"
    )

    lag = {
        row["layer"]: row["seconds_behind"]
        for row in to_records(panels.freshness(warehouse))
    }
    assert (
        0 <= lag["Bronze"] <= lag["Silver"] - 90
        and lag["Silver"] <= lag["Gold"] == lag["Serving"]
    )
    assert to_sorted_tuples(
        panels.raw_feed(warehouse).select("feed_rank", "service")
    ) == [(1, None), (2, "api"), (3, "old")]
    assert to_sorted_tuples(panels.health(warehouse).select("service", "errors")) == [
        ("api", 1)
    ]
    assert "100.0%" in panels.worst_service(warehouse).first()["callout"]
    assert panels.root_cause(warehouse).first()["dependency"] == "db"

    next_week = now + timedelta(days=7)
    assert all(
        row["seconds_behind"] > 6 * 86_400
        for row in to_records(panels.freshness(warehouse, next_week))
    )
    assert panels.worst_service(warehouse, next_week).collect() == []


def test_reports_apply_threshold_and_persist_timeline(spark, warehouse):
    events_df = frame(
        spark,
        [event(n, status_code=500 if n == 0 else 200) for n in range(10)],
        schemas.SILVER,
    )
    health_df = gold.service_health(events_df)
    assert reports.publish_alerts(warehouse, health_df).count() == 0
    assert reports.publish_alerts(warehouse, health_df, threshold=0.1).count() == 1
    assert (
        reports.publish_incident_report(
            warehouse, events_df, health_df, threshold=0.1
        ).count()
        == 1
    )
    assert to_sorted_tuples(
        warehouse.report("incident_timeline").select("minute_offset", "error_count")
    ) == [(-1, 0), (0, 1)]


def test_rejected_requests_are_stored_with_reason(spark, warehouse):
    terms = [
        (["traffic"], None),
        (None, ["service"]),
        (["traffic", "p95"], ["moon"]),
        (["traffic"], ["moon"]),
    ]
    requests = [
        {
            "request_id": request_id,
            "asked_at": at(),
            "metric_terms": metrics,
            "dimension_terms": dimensions,
        }
        for request_id, (metrics, dimensions) in enumerate(terms)
    ]
    answers_df = reports.answer_requests(
        warehouse,
        frame(spark, requests, schemas.INPUTS["metric_requests"]),
        frame(spark, [minute("api", 0, 7)], schemas.GOLD),
    )
    assert to_sorted_tuples(answers_df) == [(0, None, None, "total_requests", 7.0)]
    assert to_sorted_tuples(warehouse.report("refused_requests").drop("asked_at")) == [
        (1, "no_metric", None),
        (2, "wrong_kind", "p95"),
        (3, "unknown", "moon"),
    ]


def test_each_broker_record_is_routed_unchanged_to_exactly_one_table(
    spark, warehouse, awkward_dir
):
    records_df = read_input(spark, awkward_dir, "broker_records")
    reports.route_broker_records(
        warehouse, records_df, read_input(spark, awkward_dir, "payload_rules")
    )
    valid_df = warehouse.report("broker_passed")
    invalid_df = warehouse.report("broker_errors")
    assert valid_df.count() > 0 and invalid_df.count() > 0
    assert_results_equal(
        valid_df.union(invalid_df.drop("violations")), records_df.distinct()
    )
