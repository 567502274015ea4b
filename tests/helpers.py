"""Test helpers for session overrides, concurrent test cases, stage metrics and fault injection."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from logvitals.sources.table import Table

# Disable partition coalescing and automatic broadcast joins so small inputs use the same code paths as large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


def get_case_result(futures: dict[tuple, Future], **case: object):
    """Wait for and return the result of a test case submitted by ``run_ahead``."""
    return futures[tuple(sorted(case.items()))].result()


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def rows_read(spark: SparkSession, query: StreamingQuery) -> int:
    """Return the number of rows read from files during one run of a streaming query."""
    return sum_stage_metric(spark, query.runId, "inputRecords")


def run_in_job_group(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` in a new job group and return the group ID."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return group_id


def sum_stage_metric(spark: SparkSession, group_id: str, metric: str) -> int:
    """Sum a metric across all stages of a job group."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    store, stage_ids = scala_sc.statusStore(), set()
    for job_id in tracker.getJobIdsForGroup(group_id):
        # Long-running sessions evict skipped stages, which read no data. All executed stages must still be retained.
        retained_stages = list(
            filter(None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds))
        )
        assert (
            sum(stage.numCompletedTasks for stage in retained_stages)
            >= store.job(job_id).numCompletedTasks()
        )
        stage_ids.update(stage.stageId for stage in retained_stages)
    return sum(
        getattr(store.lastStageAttempt(stage_id), metric)() for stage_id in stage_ids
    )


@contextmanager
def failing_writes(monkeypatch: pytest.MonkeyPatch, table: Table) -> Iterator[None]:
    """Fail every commit to ``table`` to simulate a job crashing during the write."""
    original_commit = Table._commit

    def commit_or_fail(self, *args):
        if self.path == table.path:
            raise OSError("the storage is out of order")
        original_commit(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_commit", commit_or_fail)
        yield
