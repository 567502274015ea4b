"""Tests against hand-computed results, covering both sides of each boundary."""

from __future__ import annotations

import math

from logvitals.operators import alerts, channels, incidents, monitors
from logvitals.operators.gold import service_health
from logvitals.sources import schemas
from tests.comparison import to_sorted_tuples
from tests.samples import at, delivery, event, frame, minute, payload


def test_offset_gaps(spark):
    token_arrivals = [("3", 5), ("03", 4), ("4", 6), ("4", 9), ("6", 7), ("10", 8)]
    token_arrivals += [
        (invalid_token, 1) for invalid_token in ("0", "5 ", "9" * 19, None)
    ]
    rows = [
        delivery(None, at(landed_minute), offset_token=token)
        for token, landed_minute in token_arrivals
    ]
    rows += [delivery(None, channel_id=2, offset_token=token) for token in "12"]
    rows += [delivery(None, channel_id=3, offset_token="9" * 18)]
    assert to_sorted_tuples(channels.offset_gaps(frame(spark, rows))) == [
        (1, 1, 2, 2, None, at(4)),
        (1, 5, 5, 1, at(6), at(7)),
        (1, 7, 9, 3, at(7), at(8)),
        (3, 1, 10**18 - 2, 10**18 - 2, None, at(0)),
    ]


def test_alert_rule_firings(spark):
    health_rows = [
        minute("a", 0, 10, 2, 99.996),
        minute("a", 1, 10, 5, 99.994),
        minute("a", 2, 10, 2, None),
    ]
    health_rows += [
        minute("a", 3, 10, 1),
        minute("a", 4, 10, 9),
        minute("a", 6, 10, 9),
        minute("A", 0, 10, 9, 100.0),
    ]
    rules = [
        (1, None, "error_rate", 0.2, 2),
        (2, None, "error_rate", 0.2, 3),
        (3, None, "error_rate", 0.2, 4),
        (4, "a", "p95_latency_ms", 100.0, 0),
        (5, "A", "error_count", 9.0, None),
        (6, None, "Error_Rate", 0.0, 1),
        (7, None, "request_count", math.nan, 1),
        (8, None, "request_count", None, 1),
    ]
    rules = spark.createDataFrame(rules, schemas.INPUTS["alert_rules"])
    assert to_sorted_tuples(
        alerts.rule_firings(frame(spark, health_rows, schemas.GOLD), rules)
    ) == [
        (1, "a", at(0), at(2), at(1), 0.5),
        (2, "a", at(0), at(2), at(2), 0.5),
        (4, "a", at(0), at(0), at(0), 100.0),
        (5, "A", at(0), at(0), at(0), 9.0),
    ]


def test_latency_anomalies(spark):
    def make_latency_series(service, baseline, last_minute, last_p95):
        return [
            minute(service, n, 1, p95=float(p95))
            for n, p95 in [*enumerate(baseline), (last_minute, last_p95)]
        ]

    rising_p95 = range(10, 110, 10)
    health_rows = (
        make_latency_series("edge", rising_p95, 30, 165)
        + make_latency_series("over", rising_p95, 30, 165.01)
        + make_latency_series("faded", rising_p95, 31, 999)
    )
    health_rows += (
        make_latency_series("zero", [0] * 10, 10, 5)
        + make_latency_series("short", rising_p95[:9], 10, 999)
        + [minute("short", 9, 1, p95=None)]
    )
    assert to_sorted_tuples(
        alerts.latency_anomalies(frame(spark, health_rows, schemas.GOLD))
    ) == [
        ("edge", at(30), 165.0, 10, 55.0, 3.0, False),
        ("over", at(30), 165.01, 10, 55.0, 165.01 / 55, True),
        ("zero", at(10), 5.0, 10, 0.0, None, False),
    ]


def test_incident_detection_delay(spark):
    def make_events(service, landed_at, error_count=0, success_count=0, event_ts=at(0)):
        status_codes = [500] * error_count + [200] * success_count
        return [
            event(0, event_ts, service=service, status_code=code, landed_at=landed_at)
            for code in status_codes
        ]

    # An error rate of 1/6 is below the threshold even though the error arrived first; 2/10 is exactly at the threshold.
    rows = (
        make_events("edge", at(0, 10), 1, 5)
        + make_events("edge", at(0, 20), 0, 3)
        + make_events("edge", at(1, micros=999), 1)
    )
    rows += make_events("late", at(1, micros=1000), 1) + make_events(
        "fast", at(micros=-1), 1
    )
    rows += make_events("second", at(9), 1) + make_events(
        "second", at(1, 30), 1, event_ts=at(1)
    )
    events_df = frame(spark, rows, schemas.SILVER)
    assert to_sorted_tuples(
        incidents.compute_detection_delay(events_df, service_health(events_df))
    ) == [
        ("edge", at(0), at(0), at(1, micros=999), 60_000, True),
        ("fast", at(0), at(0), at(micros=-1), -1, True),
        ("late", at(0), at(0), at(1, micros=1000), 60_001, False),
        ("second", at(0), at(0), at(1, 30), 90_000, False),
    ]


def test_sender_alerts(spark):
    def make_deliveries(service_tag, landed_minute, count, lag_micros=0, is_valid=True):
        raw_payload = (
            payload(1, at(landed_minute, micros=-lag_micros)) if is_valid else "{"
        )
        return [
            delivery(raw_payload, at(landed_minute), service_tag=service_tag)
        ] * count

    rows = (
        make_deliveries("a", 0, 5, is_valid=False)
        + make_deliveries("a", 4, 45)
        + make_deliveries("a", 5, 6, is_valid=False)
    )
    rows += (
        make_deliveries("a", 10, 5, is_valid=False)
        + make_deliveries("a", 10, 46)
        + make_deliveries("a", 25, 4, is_valid=False)
    )
    rows += (
        make_deliveries(None, 0, 5, 60_000_000)
        + make_deliveries(None, 29, 5, 60_000_001)
        + make_deliveries("b", 20, 1)
    )
    assert to_sorted_tuples(monitors.sender_alerts(frame(spark, rows))) == [
        ("lag", None, at(25), at(25), 5, True),
        ("malformed", "a", at(0), at(5), 11, False),
        ("silent", "a", at(15), at(20), 0, False),
        ("silent", "b", at(25), at(25), 0, True),
    ]
