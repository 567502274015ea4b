"""Tests for the semantic layer and answer evaluation."""

from __future__ import annotations

import pytest

from logvitals.operators import dashboard, gold, questions, replay, silver
from logvitals.operators.semantic import (
    SERVICE_HEALTH,
    SemanticModel,
    Term,
    InvalidTermError,
)
from logvitals.sources import schemas
from tests import awkward
from tests.comparison import assert_results_equal, to_records, to_sorted_tuples
from tests.samples import at, delivery, frame, minute, payload

METRIC_REQUESTS_SCHEMA = schemas.INPUTS["metric_requests"]


@pytest.fixture
def health(spark):
    return frame(
        spark,
        [minute("a", 0, 1, 1, 50.0), minute("a", 1, 99, 0, None), minute("b", 0, 4, 3)],
        schemas.GOLD,
    )


def test_avg_error_rate_is_unweighted_and_dashboard_rate_is_request_weighted(health):
    assert to_sorted_tuples(
        SERVICE_HEALTH.query(health, ["avg_error_rate"], ["service"])
    ) == [("a", 0.5), ("b", 0.75)]
    assert to_sorted_tuples(
        dashboard.recent_totals(health, at(2)).select("service", "error_rate")
    ) == [("a", 0.01), ("b", 0.75)]


def test_synonyms_resolve_case_insensitively_to_canonical_columns_in_requested_order(
    health,
):
    result_df = SERVICE_HEALTH.query(
        health,
        [" Traffic", "VOLUME", "Average Error Rate"],
        ["MicroService"],
        highest_first="average error rate",
    )
    assert to_records(result_df) == [
        {"service": "b", "total_requests": 4, "avg_error_rate": 0.75},
        {"service": "a", "total_requests": 100, "avg_error_rate": 0.5},
    ]


def test_filters_accept_facts_and_dimensions(health):
    filters = [
        ("component", "in", ["a", "c"]),
        ("Failure Rate", ">", 0),
        ("time", "<=", at(0)),
    ]
    assert to_sorted_tuples(
        SERVICE_HEALTH.facts(health, ["p95"], ["service name"], filters)
    ) == [("a", 50.0)]
    with pytest.raises(ValueError, match="comparison"):
        SERVICE_HEALTH.facts(health, ["p95"], where=[("p95", "~", 1)])


@pytest.mark.parametrize(
    ("metrics", "dimensions", "complaint"),
    [
        (["speed"], [], "Unknown metric"),
        (["p95"], [], "is a fact"),
        (["volume"], ["volume"], "is a metric"),
        ([], [], "at least one metric"),
    ],
)
def test_invalid_terms_are_rejected(health, metrics, dimensions, complaint):
    with pytest.raises(InvalidTermError, match=complaint):
        SERVICE_HEALTH.query(health, metrics, dimensions)


def test_ambiguous_synonym_is_rejected():
    with pytest.raises(InvalidTermError, match="ambiguous"):
        SemanticModel(
            ["a"], [Term("dimension", "a", ("Name",)), Term("fact", "b", ("name",))]
        )


def test_key_violations_are_reported(spark, health):
    invalid_df = health.union(
        frame(spark, [minute("b", 0, 1), minute(None, 0, 1)], schemas.GOLD)
    )
    violations_df = SERVICE_HEALTH.key_violations(invalid_df)
    assert to_sorted_tuples(violations_df) == [
        (None, at(), 1, "null_key"),
        ("b", at(), 2, "repeated_key"),
    ]


@pytest.mark.parametrize(
    ("tick", "dimensions"), [(-20, ["service"]), (3, []), (9, ["service", "time"])]
)
def test_point_in_time_answer_matches_snapshot_at_request_time(spark, tick, dimensions):
    deliveries = awkward.inputs()["log_deliveries"]
    request_fields = {
        "metric_terms": [metric.name for metric in SERVICE_HEALTH.metrics],
        "dimension_terms": dimensions,
    }
    requests_df = frame(
        spark,
        [
            {"request_id": 1, "asked_at": at(tick, 40), "window_minutes": 30}
            | request_fields
        ],
        METRIC_REQUESTS_SCHEMA,
    )
    snapshot_df = frame(
        spark, [row for row in deliveries if row["landed_at"] <= at(tick, 40)]
    )
    assert_results_equal(
        questions.answer_point_in_time(
            requests_df, replay.exact_history(frame(spark, deliveries))
        ),
        questions.answer(
            requests_df, gold.service_health(silver.service_events(snapshot_df))
        ),
    )


def test_answers_are_evaluated_as_of_request_time_and_reported_per_period(spark):
    arrivals = [
        ("a", at(1)),
        ("a", at(2)),
        ("a", at(2, micros=1)),
        ("b", at(1)),
        ("c", at(1)),
        ("d", at(500)),
    ]
    deliveries_df = frame(
        spark,
        [
            delivery(payload(n, service=name), landed_at)
            for n, (name, landed_at) in enumerate(arrivals)
        ],
    )
    request_fields = {
        "metric_terms": ["traffic"],
        "dimension_terms": ["service"],
        "window_minutes": 90,
    }
    requests_df = frame(
        spark,
        [{"request_id": n, "asked_at": at(n)} | request_fields for n in (2, 60)],
        METRIC_REQUESTS_SCHEMA,
    )
    # Synthetic assistant answers. The first is correct. The second has a stale value for a and conflicting values
    # for b, omits c, and reports d before its data landed.
    answer_rows = [(2, "a", 2.0), (2, "b", 1.0), (2, "c", 1.0), (2, "c", 1.0)]
    answer_rows += [(60, "a", 2.0), (60, "b", 1.0), (60, "b", None), (60, "d", 1.0)]
    answers_df = spark.createDataFrame(
        [
            (request_id, service, None, "total_requests", value)
            for request_id, service, value in answer_rows
        ],
        schemas.INPUTS["assistant_figures"],
    )
    assert to_sorted_tuples(
        questions.evaluate_answers(answers_df, requests_df, deliveries_df)
    ) == [
        (at(0), "total_requests", 1, 3, 3, 0, 0, 0, 1, 1.0),
        (at(60), "total_requests", 1, 4, 0, 2, 1, 1, 0, 0.0),
    ]
