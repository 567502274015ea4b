"""Tests for payload type casting, validation and deduplication. Malformed payloads are synthetic."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logvitals.operators import gold, silver
from tests.comparison import to_records, to_sorted_tuples
from tests.helpers import session_with
from tests.samples import at, delivery, frame, payload


def make_payload_with_raw_value(key: str, raw_value: str) -> str:
    """Build a payload with one field's value inserted verbatim, without JSON encoding."""
    return payload(**{key: "?"}).replace('"?"', raw_value)


VALID_PAYLOAD_CASES = [
    (payload(status_code="503"), "status_code", 503),
    (payload(status_code="0503"), "status_code", 503),
    (payload(latency_ms=20.5), "latency_ms", 21),
    (payload(latency_ms="-20.5"), "latency_ms", -21),
    (payload(latency_ms="0.4" + "9" * 50), "latency_ms", 0),
    (payload(latency_ms="0" * 50 + "7"), "latency_ms", 7),
    (payload(latency_ms=12345678.5), "latency_ms", 12345679),
    (payload(latency_ms=2**31 - 0.6), "latency_ms", 2**31 - 1),
    (payload(latency_ms=-(2**31)), "latency_ms", -(2**31)),
    (make_payload_with_raw_value("latency_ms", "1e9"), "latency_ms", 10**9),
    (make_payload_with_raw_value("latency_ms", "1E-300"), "latency_ms", 0),
    (payload(latency_ms=None), "latency_ms", None),
    (payload(event_ts="2026-03-03T00:00:10"), "event_ts", at(seconds=10)),
    (payload(event_ts="2026-03-03T00:00:10.5Z"), "event_ts", at(seconds=10.5)),
    (payload(event_ts="2026-03-03T12:45:00.000001+12:45"), "event_ts", at(micros=1)),
    (payload(event_ts="2026-03-02T16:00:00-08:00"), "event_ts", at()),
    (payload(event_ts="2026-03-03T23:59:00+23:59"), "event_ts", at()),
    (payload(event_ts="2026-03-02T04:30:00.25-19:30"), "event_ts", at(seconds=0.25)),
    (payload(42), "event_id", "42"),
    (payload(""), "event_id", ""),
    (payload(service=" API "), "service", " API "),
    (payload(message=True), "message", "true"),
    (payload(message={"z": [1, None], "a": "é"}), "message", '{"z":[1,null],"a":"é"}'),
    (payload(message='a\n"b"\\\u0000'), "message", 'a\n"b"\\\u0000'),
    (f" \n{payload()}\t\r\n", "event_id", "e"),
    (payload(Level="HEARTBEAT", context={"level": "HEARTBEAT"}), "log_level", "INFO"),
    (make_payload_with_raw_value("context", '{"a": 1, "a": 2}'), "event_id", "e"),
    (
        '{"service": "s", "event_ts": "2026-03-03T00:00:00", "event\\u005fid": "x"}',
        "event_id",
        "x",
    ),
]

INVALID_PAYLOADS_BY_REASON = {
    "bad_json": [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{payload()}]",
        payload()[:-1],
        payload() + "}",
        payload() + "]",
        payload() + " trailing",
        payload() + payload(),
        payload() + "," + payload(),
        payload() + ',{"seal":"0"}]',
        payload()[:-1] + ",}",
        payload()[:-1] + ', "message": "again"}',
        payload()[:-1] + ', "extra": 1, "extr\\u0061": 2}',
        payload().replace('"', "'"),
        "﻿" + payload(),
        make_payload_with_raw_value("latency_ms", "NaN"),
        make_payload_with_raw_value("latency_ms", "007"),
        make_payload_with_raw_value("message", '"a\tb"'),
    ],
    "missing_event_id": ["{}", payload(None, "soon", service=None)],
    "missing_event_ts": [payload(event_ts=None, service=None)],
    "missing_service": [payload(event_ts="soon", service=None)],
    "bad_event_ts": [
        payload(event_ts=text, status_code="x")
        for text in (
            "",
            1772478938,
            "2026-03-03",
            "2026-03-03 00:00:00",
            "2026-02-29T00:00:00",
            "2026-03-03T24:00:00",
            "2026-03-03T00:00:60",
            "2026-03-03T00:00:00.",
            "2026-03-03T00:00:00.1234567",
            "2026-03-03T00:00:00z",
            "2026-03-03T00:00:00+0100",
            "2026-03-03T00:00:00+01:60",
            "2026-03-03T00:00:00+24:00",
            "2026-03-03T00:00:00Z\n",
        )
    ],
    "bad_status_code": [
        payload(status_code=value, latency_ms="x") for value in ("", "5xx", True, [500])
    ],
    "bad_latency_ms": [
        payload(latency_ms=value)
        for value in (
            " 1",
            "1\n",
            "+1",
            "1.",
            ".5",
            "1e2",
            "1.0E7",
            "٣",
            {"ms": 1},
            2**31,
            2**31 - 0.5,
            10**40,
            1e300,
        )
    ],
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def flattened(spark, request):
    spark = session_with(spark, {"spark.sql.ansi.enabled": request.param})
    payloads = [text for text, _, _ in VALID_PAYLOAD_CASES] + [
        text for payloads in INVALID_PAYLOADS_BY_REASON.values() for text in payloads
    ]
    return {
        row["raw_payload"]: row
        for row in to_records(
            silver.flatten(frame(spark, list(map(delivery, payloads))))
        )
    }


@pytest.mark.parametrize(
    ("text", "column", "value"),
    VALID_PAYLOAD_CASES,
    ids=range(len(VALID_PAYLOAD_CASES)),
)
def test_parses_valid_edge_case_fields(flattened, text, column, value):
    assert (flattened[text][column], flattened[text]["reason"]) == (value, None)


@pytest.mark.parametrize("reason", INVALID_PAYLOADS_BY_REASON)
def test_reports_first_matching_rejection_reason(flattened, reason):
    assert {
        text: flattened[text]["reason"] for text in INVALID_PAYLOADS_BY_REASON[reason]
    } == dict.fromkeys(INVALID_PAYLOADS_BY_REASON[reason], reason)


def test_malformed_json_yields_all_null_fields(flattened):
    assert {
        flattened[text][column]
        for text in INVALID_PAYLOADS_BY_REASON["bad_json"]
        for column in silver.EVENT_COLUMNS
    } == {None}


def test_invalid_field_does_not_affect_other_fields(flattened):
    row = flattened[payload(latency_ms="1e2")]
    assert (row["service"], row["status_code"], row["latency_ms"]) == ("api", 200, None)


def parse_json_strictly(text: str) -> tuple[bool, int | None]:
    """Return (is_valid, latency) using Python's JSON parser. Only a single object with unique keys is valid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        pairs = json.loads(
            text,
            object_pairs_hook=tuple,
            parse_constant=reject_constant,
            parse_float=Decimal,
            parse_int=Decimal,
        )
    except ValueError:
        return False, None
    if not isinstance(pairs, tuple) or len(dict(pairs)) < len(pairs):
        return False, None
    latency = dict(pairs).get("latency_ms")
    if isinstance(latency, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", latency):
        latency = Decimal(latency)
    rounded = (
        latency.to_integral_value(ROUND_HALF_UP)
        if isinstance(latency, Decimal)
        else None
    )
    return True, (
        int(rounded) if rounded is not None and -(2**31) <= rounded < 2**31 else None
    )


TEXT_EDIT_STRATEGY = st.tuples(
    st.integers(0, 52), st.integers(0, 3), st.text('{}[]",:\\ -.e059ab\n', max_size=3)
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(TEXT_EDIT_STRATEGY, min_size=200, max_size=200, unique=True))
def test_fuzzed_json_validation_matches_strict_parser(spark, edits):
    valid_json = '{"a": [1, {"b": "\\""}], "ab": 0, "latency_ms": 125.5}'
    payloads = {
        valid_json[:start] + inserted + valid_json[start + length :]
        for start, length, inserted in edits
    }
    for row in to_records(silver.flatten(frame(spark, list(map(delivery, payloads))))):
        assert (row["reason"] != "bad_json", row["latency_ms"]) == parse_json_strictly(
            row["raw_payload"]
        ), row["raw_payload"]


def test_deduplication_keeps_latest_valid_record(spark):
    deliveries = [
        delivery(payload("latest", message="second"), at(2)),
        delivery(payload("latest", message="third"), at(3)),
        delivery(payload("latest", message="first"), at(1)),
        delivery(payload("tied", message="\U0001f600"), at(1)),
        delivery(payload("tied", message="～"), at(1)),
        delivery(payload("outlasting", message="good"), at(1)),
        delivery(payload("outlasting", level="HEARTBEAT"), at(2)),
        delivery(payload("outlasting", level=None), at(3)),
        delivery(payload("outlasting", latency_ms="slow"), at(4)),
        delivery(payload("lower", level="heartbeat")),
    ]
    assert to_sorted_tuples(
        silver.service_events(frame(spark, deliveries * 2)).select(
            "event_id", "message"
        )
    ) == [
        ("latest", "third"),
        ("lower", "served"),
        ("outlasting", "good"),
        ("tied", "\U0001f600"),
    ]


def test_gold_counts_server_errors_and_interpolates_percentile(spark):
    payloads = [
        payload(1, at(), latency_ms=1, status_code=499, level="ERROR"),
        payload(2, at(), latency_ms=2, status_code=None),
        payload(3, at(), latency_ms=3),
        payload(4, at(), latency_ms=None),
        payload(5, at(1, micros=-1), latency_ms=10, status_code=500),
        payload(6, at(), status_code=503, level="HEARTBEAT"),
        payload(7, at(2), latency_ms=None),
    ]
    events_df = silver.service_events(
        frame(spark, [delivery(text, at(600)) for text in payloads])
    )
    assert to_sorted_tuples(gold.service_health(events_df)) == [
        ("api", at(0), 5, 1, 0.2, pytest.approx(8.95)),
        ("api", at(2), 1, 0, 0.0, None),
    ]


def test_numeric_parsing_preserves_digits_beyond_double_precision(spark):
    cases = {
        '{"status_code": 499.49999999999999999, "latency_ms": 4.9949999999999999999e2}': (
            None,
            499,
            499,
            None,
        ),
        '{"status_code": -0.50000000000000000001, "latency_ms": 1e-99999}': (
            None,
            -1,
            0,
            None,
        ),
        '{"event_id": 12345678901234567.1, "latency_ms": "1e-999"}': (
            "12345678901234567.1",
            None,
            None,
            None,
        ),
        '{"event_id":12345678901234567.2 , "message": "\\": 1e400}"}': (
            "12345678901234567.2",
            None,
            None,
            '": 1e400}',
        ),
        '{"message": 1e400, "status_code": 1e400}': (None, None, None, "1e400"),
        '{"message": [1, 0.10000000000000000001, "a"]}': (
            None,
            None,
            None,
            '[1,0.10000000000000000001,"a"]',
        ),
        '{"message": 0123456789012345678.5}': (None, None, None, None),
        '{"message": "a", 12345678901234567.5: 1}': (None, None, None, None),
    }
    flattened_df = silver.flatten(frame(spark, list(map(delivery, cases))))
    actual = to_sorted_tuples(
        flattened_df.select(
            "raw_payload", "event_id", "status_code", "latency_ms", "message"
        )
    )
    assert {row[0]: row[1:] for row in actual} == cases
