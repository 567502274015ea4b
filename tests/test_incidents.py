"""Tests for incident detection, precedent search and narrative generation on synthetic events."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from logvitals.operators import alerts, gold, incidents, narrative, precedents
from logvitals.queries import outages
from logvitals.queries.sql import statement
from logvitals.sources import schemas
from tests.comparison import to_records, run_sql, to_sorted_tuples
from tests.helpers import session_with
from tests.samples import at, event, frame, minute

CASES_SCHEMA = "service string, start_minute timestamp, end_minute timestamp, suspected_dependency string, words array<string>"


def test_incident_spans_midnight_but_ends_at_traffic_gap(spark):
    rows = [
        minute("a", -1, 5, 1),
        minute("a", 0, 2, 1),
        minute("a", 2, 1, 1),
        minute("a", 3, 6, 1),
    ]
    health_df = frame(spark, rows, schemas.GOLD)
    assert to_sorted_tuples(incidents.get_incident_windows(health_df)) == [
        ("a", at(-1), at(0), 2, 7, 2, 0.5),
        ("a", at(2), at(2), 1, 1, 1, 1.0),
    ]
    assert to_sorted_tuples(
        alerts.transitions(health_df).select(
            "minute_bucket", "transition", "open_minutes"
        )
    ) == [
        (at(-1), "firing", None),
        (at(3), "resolved", 4),
    ]


def test_onset_score_persists_across_arrow_batches_and_resets_per_service(spark):
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        "spark.sql.shuffle.partitions": "1",
    }
    session = session_with(spark, small_batch_conf)
    rows = [minute("a", 10 * n, 1, 1) for n in range(11)] + [
        minute("b", 0, 1, 1),
        minute("c", 0, 20, 6),
    ]
    assert to_sorted_tuples(
        alerts.error_onsets(frame(session, rows, schemas.GOLD))
    ) == [
        ("a", at(50), at(0), 114, 6),
        ("c", at(0), at(0), 100, 6),
    ]


def search(cases_df, k):
    words_df = cases_df.select(
        "service", "start_minute", explode("words").alias("word")
    )
    return precedents.find_top_precedents(cases_df, words_df, k)


@pytest.mark.parametrize(("vocabulary", "k"), [(4, 3), (25, 3), (9, 1)])
def test_precedent_search_matches_brute_force(cluster_like, vocabulary, k):
    rng, cases = Random(vocabulary), []
    for service in ["db", *"abcdefghijk"]:
        start = 0
        for _ in range(30):
            start += rng.randrange(2, 5)
            end = start + rng.choice([0, 0, 1, 20])
            words = {
                f"w{int(vocabulary * rng.random() ** 2)}"
                for _ in range(rng.randrange(8))
            }
            cases.append(
                (
                    service,
                    at(start),
                    at(end),
                    rng.choice([None, "db", "db", "mail"]),
                    sorted(words),
                )
            )
            start = end

    expected = []
    for service, start, _, dependency, words in cases:
        scored = [
            (
                other_service,
                other_start,
                len(set(words) & set(other_words)) / len({*words, *other_words}),
            )
            for other_service, other_start, other_end, other_dependency, other_words in cases
            if other_end < start
            and (
                other_service == service
                or (dependency and other_dependency == dependency)
            )
            and set(words) & set(other_words)
        ]
        scored.sort(key=lambda match: (-match[2], -match[1].timestamp(), match[0]))
        expected += [
            (service, start, rank, *match)
            for rank, match in enumerate(scored[:k], start=1)
        ]
    assert to_sorted_tuples(
        search(cluster_like.createDataFrame(cases, CASES_SCHEMA), k)
    ) == sorted(expected)


def test_precedent_search_handles_skewed_dependency_key(spark):
    cases_df = spark.range(60_000).selectExpr(
        "string(id % 3000) AS service",
        "timestamp_seconds(id div 3000 * 600) AS start_minute",
        "start_minute AS end_minute",
        "'db' AS suspected_dependency",
        "array('timeout', string(id % 7)) AS words",
    )
    assert tuple(search(cases_df, 3).agg(count("*"), F.min("similarity")).first()) == (
        3 * 57_000,
        1.0,
    )


def test_precedent_search_prunes_dissimilar_candidate_pairs(spark, monkeypatch):
    rng = Random(1)
    candidate_counts = []
    original_near_wordings = precedents.near_wordings

    def spy_near_wordings(*args):
        candidate_counts.append(
            (candidates_df := original_near_wordings(*args)).count()
        )
        return candidates_df

    families = [[f"w{word}" for word in rng.sample(range(400), 10)] for _ in range(200)]
    word_lists = [
        [*families[n % 200], "failed", "request", f"own{n}"] for n in range(2000)
    ]
    monkeypatch.setattr(precedents, "near_wordings", spy_near_wordings)
    cases = [
        ("api", at(2 * n), at(2 * n), None, words) for n, words in enumerate(word_lists)
    ]
    matches_df = search(spark.createDataFrame(cases, CASES_SCHEMA), 1)
    assert matches_df.where(col("similarity") == 12 / 14).count() == 1800
    assert sum(candidate_counts) < 0.02 * 2000 * 1999 / 2


def test_narrative_recommendations_match_incident_evidence(spark):
    def make_error_events(service, minute_offset, **fields):
        return [
            event(
                n, at(minute_offset), service=service, **{"status_code": 500} | fields
            )
            for n in range(2)
        ]

    rows = [
        *make_error_events(
            "web",
            0,
            dependency="db",
            latency_ms=3000,
            message="no reply",
            endpoint="/pay",
            trace_id="t",
        ),
        event(0, at(0), service="web"),
        *make_error_events("web", 1, dependency="db", latency_ms=3000),
        event(0, at(2), service="web"),
        *make_error_events("db", 1, status_code=503, region="north", latency_ms=None)
        * 2,
        *make_error_events("cache", 7),
        *make_error_events("mailer", 5, dependency="relay"),
    ]
    events_df = frame(spark, rows, schemas.SILVER)
    narratives = {
        row["service"]: row
        for row in to_records(
            narrative.build_narratives(events_df, gold.service_health(events_df))
        )
    }
    assert narratives["web"]["report"].splitlines() == [
        "Summary: web was degraded for 2 min from 2026-03-03 00:00 UTC, failing 4 of 5 requests (80.0%); "
        "the suspected dependency is db.",
        "Start time: 2026-03-03 00:00 UTC",
        "Impact: 4 of 5 requests failed. Known traces hit: 1. P95 latency reached 3000 ms. Endpoints hit: /pay.",
        "Timeline: At 2026-03-03 00:00 UTC the error rate stood at 66.7%. It peaked at 100.0% at 2026-03-03 00:01 UTC. "
        "At 2026-03-03 00:02 UTC it was back to 0.0%.",
        "Suspected root cause: 4 of 4 errors blame 'db'. It was itself degraded in 1 of these minutes, which points "
        'to a cascade. The commonest message is "no reply".',
        "Next steps: Page the owners of 'db' and work its incident first. Most failures were slow: look for exhausted "
        "connection pools, and shorten timeouts or trip a breaker.",
    ]
    assert all(
        hint in narratives["db"]["next_steps"]
        for hint in ("release", "capacity", "Only north", "logs are arriving")
    )
    assert (
        "evidence is thin" in narratives["cache"]["report"]
        and "release" not in narratives["cache"]["next_steps"]
    )
    assert (
        "not confirmed" in narratives["db"]["timeline"]
        and "P95" not in narratives["db"]["impact"]
    )
    assert narratives["mailer"]["next_steps"].startswith(
        "Check the health and recent changes of 'relay'."
    )


def test_every_incident_has_complete_narrative(spark, awkward_dir):
    narratives = to_sorted_tuples(outages.incident_narrative(spark, awkward_dir))
    expected = to_sorted_tuples(
        run_sql(awkward_dir, statement("incident_report")).select(
            ["service", "start_minute", "summary"]
        )
    )
    assert [row[:3] for row in narratives] == expected
    assert all(
        section and "null" not in section for row in narratives for section in row[2:]
    )
