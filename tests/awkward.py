"""Synthetic edge-case dataset with ties, boundary values, hot keys, cycles and malformed records.

Timestamps fall on a coarse grid with one microsecond of jitter, and values have low cardinality, so that
tie-breaking and boundary conditions are exercised frequently.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cache
from random import Random

from logvitals.functions.measures import UNSET_TRACE_ID
from tests.samples import at, change, delivery, payload

# Includes names that differ only in case, whitespace or Unicode normalization, names that are unsafe as directory
# names, and two that sort differently in UTF-8 and UTF-16.
SERVICES = [
    "api",
    "API",
    "api ",
    "",
    "007",
    "a/b=c",
    "café",
    "café",
    "～",
    "\U0001f600",
]

# Intentionally malformed payloads.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "plain text",
    payload()[:-1],
    payload() + " x",
    payload() + payload(),
    f"[{payload()}]",
    payload()[:-1] + ', "level": "WARN"}',
    payload()[:-1] + ",}",
    payload(latency_ms=float("nan")),
    payload(None),
    payload(event_ts=None),
    payload(service=None),
    payload(event_ts="2026-02-30T00:00:00Z"),
    payload(status_code="5xx"),
    payload(latency_ms=2**31),
]

_MESSAGES = [
    None,
    "",
    "404",
    "Timed out after 30ms",
    "timed  out after 7MS ",
    "pool is full",
    "pool is empty\n\tat step(3)",
    "Échec, lot 5",
    "queue is full",
]
_LAG_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    10,
    30,
    60,
    60.000001,
    120,
    120.000001,
    -0.0005,
    -60,
    -60.000001,
    600,
    -7200,
]
_TERMS = ["traffic", " VOLUME ", "total_errors", "Average Error Rate", "peak latency"]
_DIMENSIONS = ["service", "Component", " time", "minute"]
_BAD_TERMS = [None, "", "p95", "time", "traffic\t", "pea\N{KELVIN SIGN} latency"]


@cache
def inputs(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    deliveries = _deliveries(rng)
    return {
        "log_deliveries": deliveries,
        "channel_reports": _channel_reports(rng),
        "event_changes": _event_changes(rng),
        "broker_records": _broker_records(rng, deliveries),
        "payload_rules": _payload_rules(),
        "metric_requests": _metric_requests(rng),
        "minute_reviews": _minute_reviews(rng),
        "alert_rules": _alert_rules(),
    }


def _random_timestamp(rng: Random):
    return at(seconds=30 * rng.randrange(-80, 28), micros=rng.choice([0, 0, 0, 1, -1]))


def _random_service(rng: Random) -> str:
    return rng.choice(SERVICES + ["api"] * 4)


def _random_fields(rng: Random) -> dict:
    return {
        "service": _random_service(rng),
        "level": rng.choice(["INFO"] * 12 + ["WARN", "heartbeat", "HEARTBEAT", None]),
        "status_code": rng.choice(
            [200] * 12 + [0, 399, 400, 499, None, 499.5, 500, 500, "503", 504]
        ),
        "latency_ms": rng.choice(
            [None, -1, 0, 1, 2, 3, 4, "7.5", 10, 10, 1023, 1024, 5000, 2**31 - 1]
        ),
        "endpoint": rng.choice([None, "", "/a", "/A"]),
        "region": rng.choice([None, "north", "south"]),
        "trace_id": rng.choice(
            [None, "", UNSET_TRACE_ID, "stuck", "stuck", f"t{rng.randrange(200)}"]
        ),
        "dependency": rng.choice(
            [None, None, None, "outside", _random_service(rng), _random_service(rng)]
        ),
        "message": rng.choice(_MESSAGES),
    }


def _deliveries(rng: Random) -> list[dict]:
    arrivals = [
        (raw_payload, _random_timestamp(rng)) for raw_payload in MALFORMED_PAYLOADS * 3
    ]
    for event_id in range(1300):
        event_ts = _random_timestamp(rng)
        fields = _random_fields(rng)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            lag = timedelta(seconds=rng.choice(_LAG_SECONDS))
            arrivals.append((payload(event_id, event_ts, **fields), event_ts + lag))
            event_ts = rng.choice([event_ts, event_ts, _random_timestamp(rng)])
            fields = rng.choice([fields, _random_fields(rng)])
    for node in range(12):
        error_fields = {
            "service": f"link{node}",
            "status_code": 500,
            "message": "upstream failed",
        }
        next_in_cycle = f"link{(node + 1) % 12 or 4}"
        next_in_chain = f"link{node + 1}"
        arrivals.append(
            (
                payload(
                    f"ring{node}", at(-45), dependency=next_in_cycle, **error_fields
                ),
                at(-45),
            )
        )
        for minute in (node - 20, node - 19):
            arrivals.append(
                (
                    payload(
                        f"chain{node}/{minute}",
                        at(minute),
                        dependency=next_in_chain,
                        **error_fields,
                    ),
                    at(minute),
                )
            )
    arrivals.append(
        (payload("ancient", "1969-12-31T23:59:59.5Z", status_code=500), at(0))
    )
    arrivals.append(
        (
            payload(
                "nested", at(1), context={"level": "HEARTBEAT"}, tags=["a"], retry=True
            ),
            at(1),
        )
    )
    arrivals += [
        (payload("hot", at(2), **_random_fields(rng)), at(2, rng.randrange(200)))
        for _ in range(len(arrivals) // 2)
    ]

    rows = []
    for raw_payload, landed_at in arrivals:
        token = rng.choice(
            [None, "", "0", "007", "-1", "1 ", "9" * 19]
            + [str(rng.randrange(1, 250))] * 40
        )
        sender = {
            "channel_id": rng.choice([1, 1, 1, 2, 3]),
            "service_tag": rng.choice([None, "api", "API"]),
        }
        rows.append(delivery(raw_payload, landed_at, offset_token=token, **sender))
    rows.append(delivery(None, channel_id=4, offset_token=None))
    rows.append(delivery(None, channel_id=5, offset_token="9" * 18))
    return rows + rng.sample(rows, 100)


def _channel_reports(rng: Random) -> list[dict]:
    return [
        {
            "channel_id": rng.choice([1, 2, 4, 6]),
            "reported_at": _random_timestamp(rng),
            "sent": rng.randrange(200),
            "append_errors": rng.randrange(3),
            "committed_offset_token": rng.choice([None, "0", "9", "10", "x"]),
            "rows_error_count": rng.choice([None, None, None, 2]),
        }
        for _ in range(12)
    ] * 2


def _event_changes(rng: Random) -> list[dict]:
    rows = []
    for sequence in rng.sample(range(5000), 400):
        fields = {
            "event_ts": rng.choice([None] + [_random_timestamp(rng)] * 15),
            "service": rng.choice([None, *SERVICES]),
            "log_level": rng.choice(
                [None, "HEARTBEAT", "INFO", "INFO", "INFO", "ERROR"]
            ),
            "status_code": rng.choice([None, 200, 500]),
            "latency_ms": rng.choice([None, 3, 4000]),
        }
        event_id = rng.choice(
            ["hot", str(rng.randrange(80)), str(rng.randrange(1250, 1350))]
        )
        row = change(sequence, event_id, rng.choice("cruuuddtD"), **fields) | {
            "changed_at": _random_timestamp(rng)
        }
        rows.append(row | rng.choice([{"new_row": None}, {"op": "d"}] + [{}] * 12))
    return rows + rng.sample(rows, 40)


def _broker_records(rng: Random, deliveries: list[dict]) -> list[dict]:
    # Intentionally invalid UTF-8: an illegal byte, an overlong encoding and an encoded surrogate.
    values = [
        b"\xff",
        b"\xc0\xaf",
        payload(message="?").encode().replace(b"?", b"\xed\xa0\x80"),
    ]
    raw_payloads = MALFORMED_PAYLOADS + [
        row["raw_payload"] for row in rng.sample(deliveries, 400)
    ]
    values += [
        None if raw_payload is None else raw_payload.encode()
        for raw_payload in raw_payloads
    ]
    rows = [
        {
            "topic": "ab"[index % 2],
            "partition_id": index % 3,
            "record_offset": index // 6,
            "record_value": value,
            "schema_id": rng.choice([1, 1, 1, 2, 2, 9, None]),
            "appended_at": _random_timestamp(rng),
        }
        for index, value in enumerate(values)
    ]
    return rows + rng.sample(rows, 60)


def _payload_rules() -> list[dict]:
    columns = (
        "schema_id",
        "field_name",
        "json_type",
        "is_required",
        "allowed_values",
        "min_value",
        "max_value",
    )
    rules = [
        (1, "event_id", "string", True),
        (1, "level", "string", True, ["INFO", None]),
        (1, "status_code", "number", False, None, 200, 499.5),
        (1, "latency_ms", "number", True, None, 0),
        (2, "region", "string", False, []),
        (2, "retry", "boolean", False),
    ]
    return [dict(zip(columns, rule)) for rule in rules]


def _metric_requests(rng: Random) -> list[dict]:
    def sample_or_none(choices: list) -> list | None:
        return rng.choice(
            [None] + [rng.choices(choices, k=size) for size in (0, 1, 1, 2, 2, 3)]
        )

    return [
        {
            "request_id": request_id,
            "asked_at": _random_timestamp(rng),
            "metric_terms": sample_or_none(_TERMS * 10 + _BAD_TERMS),
            "dimension_terms": sample_or_none(_DIMENSIONS * 15 + _BAD_TERMS),
            "services": sample_or_none([None, "each", "fleet", *SERVICES]),
            "window_minutes": rng.choice([None, -3, 0, 1, 15, 16, 17, 300, 2**31 - 1]),
        }
        for request_id in range(120)
    ]


def _minute_reviews(rng: Random) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "service": _random_service(rng),
            "minute_bucket": at(rng.randrange(-20, 20)),
            "verdict": rng.choice([None, "healthy", "healthy", "Healthy", "timeout"]),
            "reviewed_at": at(rng.choice([60, 61])),
        }
        for review_id in range(300)
    ]


def _alert_rules() -> list[dict]:
    rules = [
        (None, "error_rate", 0.2, 2),
        (None, "error_rate", 0.2, 2),
        (None, "p95_latency_ms", 10.0, None),
        ("api", "request_count", 5.0, 3),
        ("", "error_count", 1.0, -4),
        ("api", "error_count", float("nan"), 1),
        ("api", "error_count", None, 1),
        (None, "Error_Rate", 0.0, 1),
        ("gone", "error_rate", 0.0, 1),
        (None, "request_count", float("-inf"), 2**31 - 1),
    ]
    columns = ("rule_id", "service", "fact_name", "threshold", "for_minutes")
    return [dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(rules)]
