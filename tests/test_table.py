"""Tests for table storage and the shared scratch directory."""

from __future__ import annotations

import dataclasses
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, input_file_name, raise_error

from logvitals.functions import clock
from logvitals.plans import merge
from logvitals.sources import schemas, scratch
from logvitals.sources.layout import pruning_filter
from logvitals.sources.table import ConcurrentWriteError, Table
from tests.comparison import to_sorted_tuples
from tests.samples import at, delivery, frame, minute


@pytest.fixture
def health(spark):
    return lambda *rows: frame(spark, [minute(*row) for row in rows], schemas.GOLD)


def collect_request_counts(df):
    return to_sorted_tuples(df.select("service", "request_count"))


def test_unwritten_table_reads_as_empty(warehouse):
    assert not warehouse.gold.exists()
    assert (
        warehouse.gold.read(
            warehouse.gold.during(clock.timestamp_literal(at()))
        ).collect()
        == []
    )


def test_replace_overwrites_all_rows_and_preserves_reader_snapshots(warehouse, health):
    warehouse.gold.replace(health(("a", 0, 1), ("b", -1, 2)))
    snapshot_df = warehouse.gold.read()
    warehouse.gold.replace(health(("c", 0, 3)))
    assert collect_request_counts(warehouse.gold.read()) == [("c", 3)]
    assert collect_request_counts(snapshot_df) == [("a", 1), ("b", 2)]
    warehouse.gold.replace(health())
    assert collect_request_counts(warehouse.gold.read()) == []


def test_failed_write_leaves_table_unchanged_and_can_be_retried(warehouse, health):
    warehouse.gold.replace(health(("a", 0, 1)))
    failing_df = warehouse.gold.read().withColumn(
        "service", raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException):
        warehouse.gold.replace(failing_df, "again")
    assert collect_request_counts(warehouse.gold.read()) == [("a", 1)]
    warehouse.gold.replace(health(("b", 0, 2)), "again")
    assert collect_request_counts(warehouse.gold.read()) == [("b", 2)]


def test_read_ignores_uncommitted_files(warehouse, health):
    warehouse.gold.replace(health(("a", 0, 1)))
    warehouse.gold.append(health(("b", 0, 2)), "torn")
    next(Path(warehouse.gold.path).glob("_commits/[0-9]*torn*")).unlink()
    assert collect_request_counts(warehouse.gold.read()) == [("a", 1)]
    assert not warehouse.gold.has("torn")


def test_append_is_idempotent_per_label_and_rejects_invalid_labels(warehouse, health):
    for label in ("one", "one", "two"):
        warehouse.gold.append(health((label, 0, 1)), label)
    assert collect_request_counts(warehouse.gold.read()) == [("one", 1), ("two", 1)]
    with pytest.raises(ValueError, match="label"):
        warehouse.gold.append(health(), "../elsewhere")


def test_swap_writes_only_changes_and_can_reinsert_deleted_keys(warehouse, health):
    table = warehouse.gold
    table.replace(health(("same", 0, 1), ("changed", 0, 2), ("gone", 0, 3)))
    table.swap(table.read(), health(("same", 0, 1), ("changed", 0, 4)), "first")
    assert to_sorted_tuples(
        table.changes("first").select("request_count", "is_removed")
    ) == [(2, True), (3, True), (4, False)]
    table.swap(table.read(), health(("changed", 0, 2), ("gone", 0, 3)))
    assert collect_request_counts(table.read()) == [("changed", 2), ("gone", 3)]


def test_upsert_keeps_top_ranked_row_and_compaction_preserves_data(warehouse, health):
    table = warehouse.gold
    order_by = [desc("request_count")]
    merge.upsert(table, health(("a", 0, 5), ("b", -1, 5), ("c", 0, 5)), order_by)
    merge.upsert(
        table,
        health(("a", 0, 4), ("b", -1, 6), ("c", 0, 5), ("d", 0, 1)),
        order_by,
        "second",
    )
    assert collect_request_counts(table.changes("second")) == [
        ("b", 5),
        ("b", 6),
        ("d", 1),
    ]
    assert table.superseded_folders() == []
    table.compact()
    assert collect_request_counts(table.read()) == [
        ("a", 5),
        ("b", 6),
        ("c", 5),
        ("d", 1),
    ]
    assert len(table.superseded_folders()) == 2


def test_auto_compacts_deltas_without_rewriting_base_files(warehouse, health):
    table = dataclasses.replace(warehouse.gold, fold_after=2)
    table.replace(health(("untouched", 0, 1), ("restored", 0, 1), ("drifting", 0, 1)))
    states = [
        [("drifting", 2), ("fleeting", 1), ("untouched", 1)],
        [("drifting", 3), ("restored", 1), ("untouched", 1)],
        [("drifting", 1), ("untouched", 1)],
        [("drifting", 4), ("fleeting", 1), ("untouched", 1)],
    ]
    for step, state in enumerate(states):
        table.swap(
            table.read(),
            health(*[(service, 0, request_count) for service, request_count in state]),
            f"step{step}",
        )
        assert collect_request_counts(table.read()) == state
    assert [".amend." in folder for folder in table.superseded_folders()] == [True] * 4
    assert table.has("step0")


def test_auto_compacts_appends_and_preserves_duplicates(spark, warehouse):
    table = warehouse.table("numbers", "id bigint", fold_after=2)
    for _ in range(3):
        table.append(spark.range(1))
    assert table.read().count() == 3 and len(table.superseded_folders()) == 2


def test_compaction_fails_on_concurrent_append_without_losing_data(
    warehouse, health, monkeypatch
):
    table = warehouse.gold
    original_write = Table._write
    for service in "ab":
        table.append(health((service, 0, 1)))

    def write_after_concurrent_append(self, df, location):
        monkeypatch.undo()
        table.append(health(("between", 0, 1)), "batch")
        original_write(self, df, location)

    monkeypatch.setattr(Table, "_write", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    table.compact()
    assert collect_request_counts(table.read()) == [("a", 1), ("b", 1), ("between", 1)]


def test_bronze_is_plain_parquet_partitioned_by_day_and_retry_completes_partial_batch(
    spark, warehouse
):
    bronze = warehouse.bronze
    df = frame(spark, [delivery("a", at(0)), delivery("b", at(1440))])
    for label in ("one", "two", "one"):
        bronze.append(df, label)
    assert len(list(Path(bronze.path).glob("[!_]*"))) == 2
    # Simulate a crash before this file was moved from staging to its partition.
    file = next(Path(bronze.path).glob("period=*/batchtwo.*"))
    file.rename(
        next(Path(bronze.path).glob("_batches/batchtwo/*"))
        / file.parent.name
        / file.name.partition(".")[2]
    )
    assert bronze.read().count() == 3
    bronze.append(df, "two")
    assert to_sorted_tuples(spark.read.parquet(bronze.path).select("raw_payload")) == [
        ("a",),
        ("a",),
        ("b",),
        ("b",),
    ]
    assert bronze.batch("two").count() == 2


def test_pruning_filter_falls_back_to_range_above_value_limit(spark):
    df = spark.range(100)
    values_df = spark.range(20, 50, 10)
    assert to_sorted_tuples(
        df.where(pruning_filter(col("id"), values_df, most_listed=3))
    ) == [(20,), (30,), (40,)]
    assert to_sorted_tuples(
        df.where(pruning_filter(col("id"), values_df, most_listed=2))
    ) == [(n,) for n in range(20, 41)]


def test_read_prunes_files_by_service_and_day(warehouse, health):
    serving = warehouse.serving
    serving.replace(
        health(*[(f"s/{n}", day * 1440, n + 1) for n in range(20) for day in (0, 1)])
    )
    predicates = [serving.of("s/7"), serving.during(clock.timestamp_literal(at(1440)))]
    (matching_file_row,) = to_sorted_tuples(
        serving.read(*predicates).select(input_file_name())
    )
    # Corrupt all other files so that the read fails if any of them is opened.
    for file in Path(serving.path).rglob("*.parquet"):
        if not matching_file_row[0].endswith(str(file)):
            file.write_bytes(b"not parquet")
    assert collect_request_counts(serving.read(*predicates)) == [("s/7", 8)]


def test_materialize_writes_to_checkpoint_dir_without_changing_session_config(spark):
    original_conf = spark.conf.getAll
    df = scratch.materialize(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert df.count() == 3 and all(checkpoint_dir in file for file in df.inputFiles())
    assert spark.conf.getAll == original_conf


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scope(spark):
        scoped_files = [
            Path(urlparse(file).path)
            for file in scratch.materialize(outer_df).inputFiles()
        ]
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert scratch.materialize(outer_df).count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_spark)
    cluster_spark.conf.get.return_value = "hdfs:///shared"
    scratch.shared_folder(cluster_spark)
    cluster_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
