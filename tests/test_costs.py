"""Tests that bound the shuffle and write volume of streaming jobs. All payloads are synthetic, some deliberately malformed."""

from __future__ import annotations

from functools import partial
from random import Random

import pyarrow.parquet as pq

from logvitals.operators import silver
from logvitals.plans import landing, update
from logvitals.queries import streams
from logvitals.sources.warehouse import Warehouse
from logvitals.streaming import bounded, feed, notifications, refresh
from logvitals.streaming.runtime import UNTIL_DRAINED, await_run_report
from tests import awkward
from tests.comparison import to_sorted_tuples
from tests.helpers import run_in_job_group, sum_stage_metric
from tests.samples import at, delivery, event, frame, payload, write_inputs

PADDING_LENGTH = 8000


def make_padded_deliveries(event_ids, landed_at=None):
    """Build deliveries whose payloads are mostly a padding field that no layer extracts and that compresses at most 2:1."""
    return [
        delivery(
            payload(n, padding=Random(n).randbytes(PADDING_LENGTH // 2).hex()),
            landed_at or at(),
        )
        for n in event_ids
    ]


def test_upsert_shuffles_payloads_only_for_duplicate_keys(cluster_like, tmp_path):
    warehouse = Warehouse(cluster_like, str(tmp_path))
    update.upsert_silver(
        warehouse,
        silver.flatten(frame(cluster_like, make_padded_deliveries(range(300)))),
        "first",
    )
    flattened_df = silver.flatten(
        frame(
            cluster_like,
            make_padded_deliveries(range(298, 600), at(1))
            + make_padded_deliveries([599], at(2)),
        )
    )
    job_group = run_in_job_group(
        cluster_like, lambda: update.upsert_silver(warehouse, flattened_df, "second")
    )
    assert (
        sum_stage_metric(cluster_like, job_group, "shuffleWriteBytes")
        < 30 * PADDING_LENGTH
    )
    assert to_sorted_tuples(warehouse.silver.read().groupBy("landed_at").count()) == [
        (at(), 298),
        (at(1), 301),
        (at(2), 1),
    ]


def test_large_bronze_file_has_multiple_row_groups(spark, warehouse, tmp_path):
    landing.append_deliveries(
        warehouse, frame(spark, make_padded_deliveries(range(3000))).coalesce(1), "all"
    )
    (file,) = (tmp_path / "warehouse" / "bronze").glob("period=*/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1


def test_extract_event_keys_includes_all_keys_from_full_parse(spark):
    event_ids = [1, 1.5, 10**30, True, "", 'é\n"', {"event_id": [10**25, None]}]
    deliveries_df = frame(
        spark,
        [
            *awkward.inputs()["log_deliveries"],
            *(delivery(payload(event_id)) for event_id in event_ids),
        ],
    )
    parsed_df = (
        silver.flatten(deliveries_df)
        .select("event_id", "event_ts")
        .where("event_ts IS NOT NULL")
    )
    assert (
        parsed_df.count() > len(event_ids)
        and parsed_df.exceptAll(silver.extract_event_keys(deliveries_df)).isEmpty()
    )


def test_follow_bronze_breaks_ties_within_batch_without_copying_valid_payloads(
    spark, warehouse
):
    tied_deliveries = [delivery(payload("tied", message=message)) for message in "adcb"]
    landing.append_deliveries(
        warehouse,
        frame(spark, make_padded_deliveries(range(600)) + tied_deliveries),
        "all",
    )
    await_run_report(
        query := refresh.follow_bronze(
            warehouse, warehouse.location("progress"), UNTIL_DRAINED
        )
    )
    assert sum_stage_metric(spark, query.runId, "outputBytes") < 60 * PADDING_LENGTH
    assert to_sorted_tuples(warehouse.silver.read().groupBy("message").count()) == [
        ("d", 1),
        ("served", 600),
    ]


def test_replaying_recording_and_reading_updated_silver_avoid_full_shuffle(
    cluster_like, tmp_path
):
    rows = [delivery(payload(n % 995), at(seconds=n)) for n in range(1000)]
    data_dir = write_inputs(tmp_path, log_deliveries=rows)
    actual = []

    def run_refresh():
        actual.extend(
            to_sorted_tuples(
                streams.silver_refresh(cluster_like, data_dir).select("landed_at")
            )
        )

    # The streaming query's own jobs run in a separate job group.
    assert (
        0
        < sum_stage_metric(
            cluster_like,
            run_in_job_group(cluster_like, run_refresh),
            "shuffleWriteRecords",
        )
        < 100
    )
    assert actual == [(at(seconds=n),) for n in range(5, 1000)]


def test_gold_update_pre_aggregates_affected_minutes_before_shuffle(
    cluster_like, tmp_path
):
    warehouse = Warehouse(cluster_like, str(tmp_path))
    for label, event_ids in (("first", range(2000)), ("second", [2000])):
        events = [event(event_id, at(event_id % 2)) for event_id in event_ids]
        warehouse.silver.append(
            frame(cluster_like, events, warehouse.silver.schema), label
        )
        job_group = run_in_job_group(
            cluster_like, partial(update.update_gold, warehouse, label)
        )
    assert sum_stage_metric(cluster_like, job_group, "shuffleWriteRecords") < 100
    assert to_sorted_tuples(
        warehouse.gold.read().select("minute_bucket", "request_count")
    ) == [(at(), 1001), (at(1), 1000)]


def test_pairing_prefilter_keeps_only_possible_failures_in_any_status_format(
    spark, warehouse, tmp_path
):
    status_variants = [
        f'"status_code"{suffix}'
        for suffix in (":500", '\n: "503"', ": 499.5", ": 5e2", ": 100E1", ": 2000")
    ]
    status_variants += [
        '"status\\u005Fcode": 500',
        '"inner": {"status_code": 200}, "status_code": 500',
    ]
    payloads = [
        payload(f"c{n}", dependency="db").replace('"status_code": 200', variant)
        for n, variant in enumerate(status_variants)
    ]
    payloads += [
        payload("down", service="db", status_code=500),
        *map(payload, range(1000)),
    ]
    data_dir = write_inputs(
        tmp_path / "inputs", log_deliveries=list(map(delivery, payloads))
    )
    stream_df = feed.stream_with_arrival_time(
        spark, f"{data_dir}/{{log_deliveries.parquet}}"
    )
    checkpoint_dir = warehouse.location("progress")
    job = notifications.record_failure_pairs
    prefilter = bounded.might_be_failure()
    assert (
        feed.run_in_landing_order(
            job, stream_df, warehouse, checkpoint_dir, UNTIL_DRAINED, needed=prefilter
        ).rows_received
        < 20
    )
    assert to_sorted_tuples(warehouse.failure_pairs.read()) == [
        ("t", f"c{n}", "api", "down", "db") for n in range(8)
    ]
