"""Tests for models and estimates, evaluated on held-out rows. All traffic is synthetic."""

from __future__ import annotations

import math
from random import Random

import pytest

from logvitals.operators import classifier, forecast, messages, traces
from logvitals.plans import reports
from logvitals.queries import alerting, health, recording
from logvitals.queries.sql import statement
from logvitals.sources import schemas
from tests.comparison import assert_results_equal, to_records, run_sql, to_sorted_tuples
from tests.samples import at, event, frame, minute

REVIEWS_SCHEMA = schemas.INPUTS["minute_reviews"]
SYMPTOMS_BY_LABEL = {
    "healthy": {},
    "timeout": {"status_code": 504, "latency_ms": 4000, "dependency": "db"},
    "overload": {"status_code": 503, "latency_ms": 900},
    "slowdown": {"latency_ms": 1500, "log_level": "WARN"},
    "bad_release": {"status_code": 500},
}


def compute_roc_auc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [score for score, is_faulty in scores_and_labels if is_faulty == label]
        for label in (True, False)
    )
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )


@pytest.fixture(scope="module")
def judged_traffic() -> tuple[list[dict], list[dict]]:
    """Generate events and per-minute labels, with most requests showing their label's symptoms.

    Some requests have no latency, and a few minutes are mislabelled.
    """
    rng, events, reviews = Random(5), [], []
    for review_id in range(1400):
        service = f"s{review_id % 7}"
        minute_bucket = at(review_id // 7)
        true_label = rng.choice(list(SYMPTOMS_BY_LABEL) + ["healthy"] * 5)
        for request_index in range(8):
            defaults = {
                "service": service,
                "latency_ms": rng.choice([None, -1, 20, 50, 90]),
            }
            symptoms = SYMPTOMS_BY_LABEL[true_label] if rng.random() < 0.6 else {}
            events.append(
                event((review_id, request_index), minute_bucket, **defaults | symptoms)
            )
        noisy_label = (
            rng.choice([None, *SYMPTOMS_BY_LABEL])
            if rng.random() < 0.03
            else true_label
        )
        reviews.append(
            {
                "review_id": review_id,
                "service": service,
                "minute_bucket": minute_bucket,
                "verdict": noisy_label,
                "reviewed_at": at(999),
            }
        )
    return events, reviews


def test_classifier_generalises_reports_metrics_and_can_be_reloaded(
    spark, warehouse, judged_traffic
):
    events_df = frame(spark, judged_traffic[0], schemas.SILVER)
    reviews = judged_traffic[1]
    model_path = warehouse.location("model")
    predictions_df = reports.train_fault_classifier(
        warehouse, events_df, frame(spark, reviews, REVIEWS_SCHEMA), model_path
    )
    labels = {(row["service"], row["minute_bucket"]): row["verdict"] for row in reviews}
    rows = [
        row | {"verdict": labels[row["service"], row["minute_bucket"]]}
        for row in to_records(predictions_df)
    ]
    assert len(rows) == 1400 and all(
        row["is_held_out"] == (row["minute_bucket"].minute % 4 == 0) for row in rows
    )

    held_out = [row for row in rows if row["is_held_out"] and row["verdict"]]
    faults = [row for row in held_out if row["verdict"] != "healthy"]
    accuracy, fault_accuracy = (
        sum(row["verdict"] == row["predicted_verdict"] for row in subset) / len(subset)
        for subset in (held_out, faults)
    )
    auc = compute_roc_auc(
        [(row["fault_probability"], row["verdict"] != "healthy") for row in held_out]
    )
    assert accuracy >= 0.95 and fault_accuracy >= 0.9 and auc >= 0.95
    assert to_sorted_tuples(warehouse.report("fault_classifier_quality")) == [
        pytest.approx((len(held_out), accuracy, fault_accuracy, auc))
    ]
    assert_results_equal(
        reports.classify_minutes(events_df, model_path), predictions_df
    )


def test_held_out_labels_do_not_leak_into_training(spark, judged_traffic):
    features_df = classifier.minute_features(
        frame(spark, judged_traffic[0], schemas.SILVER)
    )
    reviews = judged_traffic[1]
    altered_reviews = [
        row | {"verdict": "nonsense"} if row["minute_bucket"].minute % 4 == 0 else row
        for row in reviews[::-1]
    ]
    models = [
        classifier.train(features_df, frame(spark, rows, REVIEWS_SCHEMA))
        for rows in (reviews, altered_reviews)
    ]
    assert_results_equal(*[classifier.classify(model, features_df) for model in models])


@pytest.mark.parametrize(
    ("verdict", "expected"), [(None, ("healthy", 0.0)), ("timeout", ("timeout", 1.0))]
)
def test_classifier_handles_no_labels_or_single_class(spark, verdict, expected):
    events_df = frame(
        spark, [event(n, at(n), latency_ms=None) for n in (0, 1)], schemas.SILVER
    )
    features_df = classifier.minute_features(events_df)
    review = {
        "review_id": 1,
        "service": "api",
        "minute_bucket": at(1),
        "verdict": verdict,
        "reviewed_at": at(9),
    }
    predictions_df = classifier.classify(
        classifier.train(features_df, frame(spark, [review], REVIEWS_SCHEMA)),
        features_df,
    )
    assert [row[-2:] for row in to_sorted_tuples(predictions_df)] == [
        expected,
        expected,
    ]


def test_classifier_accuracy_on_recorded_labels(spark, recordings):
    data_dir = str(recordings / "sf0.1")
    predictions = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(alerting.fault_classifier(spark, data_dir))
    }
    labelled_minutes = to_records(run_sql(data_dir, statement("judged_minutes")))
    held_out = [
        (*predictions[row["service"], row["minute_bucket"]], row["verdict"])
        for row in labelled_minutes
    ]
    held_out = [row[1:] for row in held_out if row[0]]
    faults = [row for row in held_out if row[2] != "healthy"]
    assert len(held_out) >= 300
    assert (
        compute_roc_auc(
            [(probability, label != "healthy") for _, probability, label in held_out]
        )
        >= 0.85
    )
    assert sum(prediction == label for prediction, _, label in held_out) >= 0.9 * len(
        held_out
    )
    assert sum(prediction == label for prediction, _, label in faults) >= 0.6 * len(
        faults
    )


def generate_seasonal_traffic(end_minute: int) -> list[dict]:
    rng = Random(6)
    return [
        minute(
            f"s{base_rate}",
            n,
            round(
                base_rate * (1 + 0.4 * math.sin(n / 8 + base_rate))
                + rng.gauss(0, base_rate**0.5)
            ),
        )
        for n in range(-400, end_minute)
        for base_rate in (60, 200, 900)
    ]


def test_forecast_learns_seasonality_and_ignores_data_after_cutoff(spark, warehouse):
    full_input_forecast_df = reports.publish_forecast(
        warehouse, frame(spark, generate_seasonal_traffic(30), schemas.GOLD), at()
    )
    ((row_count, error, baseline_error),) = to_sorted_tuples(
        warehouse.report("traffic_forecast_errors")
    )
    assert row_count == 30 and error < baseline_error / 2
    history_only_forecast_df = forecast.forecast_traffic(
        frame(spark, generate_seasonal_traffic(0), schemas.GOLD), at()
    )
    assert_results_equal(
        history_only_forecast_df.drop("actual_requests"),
        full_input_forecast_df.drop("actual_requests"),
    )


def test_forecast_falls_back_to_baseline_and_covers_only_recent_services(spark):
    counts = [
        ("new", -1, 30),
        ("new", 2, 7),
        ("old", -60, 5),
        ("gone", -61, 5),
        ("due", 0, 5),
    ]
    sparse_rows = [minute(*row) for row in counts]
    assert to_sorted_tuples(
        forecast.forecast_traffic(frame(spark, sparse_rows, schemas.GOLD), at())
    ) == [
        *[("new", at(n), 7 if n == 2 else 0, 2.0, 2.0) for n in range(10)],
        *[("old", at(n), 0, 0.0, 0.0) for n in range(10)],
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_on_recorded_traffic(spark, recordings, scale):
    forecast_df = forecast.forecast_traffic(
        recording.gold(spark, str(recordings / scale)), at()
    )
    ((_, error, baseline_error),) = to_sorted_tuples(
        forecast.summarize_forecast_errors(forecast_df)
    )
    assert error <= 1.15 * baseline_error


def assert_close_estimates(estimates: list[tuple], exact: list[tuple]) -> None:
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimates, exact):
        for estimate, count in zip(estimated_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_trace_estimates_on_recorded_and_edge_case_inputs(
    spark, recordings, awkward_dir
):
    for data_dir in (str(recordings / "sf0.1"), awkward_dir):
        exact = run_sql(data_dir, statement("exact_trace_counts"))
        assert_close_estimates(
            to_sorted_tuples(health.affected_traces_approx(spark, data_dir)),
            to_sorted_tuples(exact),
        )


def test_cross_service_traces_are_counted_once_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "string(id % 2) AS service",
        "string(id div 2) AS trace_id",
        f"TIMESTAMP '{at()}' AS event_ts",
        "if(id % 20 = 0, 500, 200) AS status_code",
    )
    exact = [
        (None, at(), 600_000, 300_000, 30_000),
        ("0", at(), 300_000, 300_000, 30_000),
        ("1", at(), 300_000, 300_000, 0),
    ]
    assert_close_estimates(to_sorted_tuples(traces.affected_traces(events_df)), exact)


def test_message_clusters_span_templates_languages_and_services(cluster_like):
    template_groups = [
        [
            "{name} timed out after {n}ms",
            "応答なし: {name}",
            "Zeitüberschreitung bei {name}\n\tat call({n})\n\tat main",
        ],
        ["queue depth {n} over limit", "file d'attente pleine", "NO  free worker"],
        ["disk {n} is full"],
    ]
    rng, events = Random(7), []
    for minute_offset in range(300):
        group_index, dependency = minute_offset % 3, rng.choice(["db", "cache", "mail"])
        # Occasionally add an unrelated failure to the same service and minute.
        templates = rng.choices(template_groups[group_index], k=4) + (
            template_groups[2] if minute_offset % 50 == 1 else []
        )
        fields = {
            "service": f"s{minute_offset % 7}",
            "status_code": 500,
            "dependency": None if group_index else dependency,
        }
        events += [
            event(
                0,
                at(minute_offset),
                message=text.format(name=dependency, n=minute_offset),
                **fields,
            )
            for text in templates
        ]
    events += [
        event(0, at(-9), status_code=500, message=text)
        for text in ("mail timed out after 1ms", None, " ")
    ]
    events.append(event(0, at(0), message="served"))

    clusters = {}
    for row in to_records(
        messages.cluster_message_templates(frame(cluster_like, events, schemas.SILVER))
    ):
        clusters.setdefault(row["family"], set()).add(row["template"])
    assert sorted(clusters.values(), key=len) == [
        {"disk # is full"},
        {"queue depth # over limit", "file d'attente pleine", "no free worker"},
        {
            "<dependency> timed out after #ms",
            "mail timed out after #ms",
            "応答なし: <dependency>",
            "zeitüberschreitung bei <dependency>",
        },
    ]
