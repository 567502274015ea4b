"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest

from logvitals.operators import (
    broker,
    channels,
    dashboard,
    drilldown,
    gold,
    incidents,
    quality,
    questions,
    silver,
    traces,
)
from logvitals.queries import recording
from logvitals.sources import inputs, schemas
from tests.samples import SNAPSHOT_AT, at, delivery, frame, minute, payload, write_file


@pytest.fixture
def plan(capsys):
    def get_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def deliveries(spark, awkward_dir):
    return recording.read_landed(spark, awkward_dir)


@pytest.fixture
def executed(plan):
    def get_final_plan(df) -> str:
        df.collect()
        return plan(df).split("== Initial Plan ==")[0]

    return get_final_plan


def test_gold_reads_two_columns_and_partially_aggregates_latencies_before_shuffle(
    plan, deliveries
):
    plan_text = plan(gold.service_health(silver.service_events(deliveries)))
    assert set(re.findall(r"ReadSchema: (.*)", plan_text)) == {
        "struct<raw_payload:string,landed_at:timestamp>"
    }
    assert "partial_percentile" in plan_text and "Python" not in plan_text


def test_duplicates_raw_payloads_and_unused_columns_are_dropped_before_shuffle(
    executed, deliveries
):
    (partial_agg,) = re.findall(
        r"partial_max.*", executed(silver.service_events(deliveries, ["service"]))
    )
    assert (
        "service" in partial_agg
        and "message" not in partial_agg
        and "raw_payload" not in partial_agg
    )


def test_only_deliveries_with_tied_timestamps_are_reparsed(spark):
    deliveries_df = frame(
        spark, [delivery(payload(n // 2), at(n)) for n in range(1000)]
    )
    assert (
        silver.copies_landed_at(
            deliveries_df, frame(spark, [delivery(None, at(7))])
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    "operator", [gold.service_health, drilldown.health_rollup, traces.trace_failures]
)
def test_filters_do_not_duplicate_json_parsing(executed, deliveries, operator):
    events_df = silver.service_events(deliveries).where(
        "service <> '' AND status_code > 0"
    )
    assert executed(operator(events_df)).count("from_json(") == len(
        ["all deliveries", "those of tied instants"]
    )


def test_schema_drift_parses_json_once(plan, deliveries):
    assert plan(quality.schema_drift(deliveries)).count("from_json(") == 1


def test_raw_feed_pushes_down_snapshot_filter_and_parses_after_limit(
    plan, spark, awkward_dir
):
    plan_text = plan(
        dashboard.raw_feed(recording.read_landed(spark, awkward_dir, SNAPSHOT_AT))
    )
    assert "LessThanOrEqual(landed_at" in plan_text
    assert plan_text.index("from_json(") < plan_text.index("TakeOrderedAndProject")


def test_ingest_reconciliation_does_not_read_payloads(
    plan, spark, awkward_dir, deliveries
):
    reports_df = inputs.read_input(spark, awkward_dir, "channel_reports")
    assert "raw_payload" not in plan(
        channels.reconcile_ingest_counts(deliveries, reports_df)
    )


def test_broker_records_are_scanned_once_for_validation(plan, spark, awkward_dir):
    tables = [
        inputs.read_input(spark, awkward_dir, name)
        for name in ("broker_records", "payload_rules")
    ]
    assert plan(broker.validate_records(*tables)).count("FileScan") == len(tables)


@pytest.mark.parametrize("dimensions", [["service"], []])
def test_all_service_requests_are_deduplicated_and_distributed_across_partitions(
    cluster_like, dimensions
):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "8")
    health_df = frame(
        cluster_like, [minute(f"s{n}", 0, 1) for n in range(200)], schemas.GOLD
    )
    request_fields = {
        "asked_at": at(),
        "metric_terms": ["traffic"],
        "dimension_terms": dimensions,
    }
    requests = [
        {"request_id": n, "window_minutes": 10_000 + n % 200} | request_fields
        for n in range(600)
    ]
    _, subtotals_df = questions.subtotals_in_range(
        frame(cluster_like, requests, schemas.INPUTS["metric_requests"]), health_df
    )
    partition_sizes = [
        row[1]
        for row in subtotals_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 200 * (200 if dimensions else 1)
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_skewed_incident_minute_uses_skew_join(plan, cluster_like):
    cluster_like.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    events_df = cluster_like.range(0, 20_000, numPartitions=4).selectExpr(
        "string(least(id, 30)) AS service",
        "timestamp_micros(id) AS event_ts",
        "500 AS status_code",
        "id AS latency_ms",
    )
    incident_events_df = incidents.get_incident_events(
        events_df, gold.service_health(events_df)
    )
    assert len(incident_events_df.collect()) == 20_000
    assert "skew=true" in plan(incident_events_df)


def test_input_with_enough_splits_is_not_repartitioned_for_parsing(
    plan, spark, tmp_path
):
    for file_index in range(spark.sparkContext.defaultParallelism):
        write_file(tmp_path / f"{file_index}.parquet", [delivery("{}")])
    assert "Exchange" not in plan(
        inputs.repartition_for_parsing(
            spark.read.schema(schemas.DELIVERIES).parquet(str(tmp_path))
        )
    )
