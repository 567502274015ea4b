"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from tempfile import TemporaryDirectory

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from logvitals.session import overridden

PARQUET_SETTINGS = {
    # Unlike Spark's default encoding, these timestamps carry statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Logs contain many hexadecimal IDs, which the default codec cannot compress.
    "spark.sql.parquet.compression.codec": "zstd",
}
# Shuffle files are unused once a table is written, so clean them up without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_exit_stack = ExitStack()
atexit.register(_exit_stack.close)


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, glob = hadoop_path(spark, pattern)
    matched_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(glob)
    )
    # Convert the array to a string in one call, since fetching thousands of paths from the JVM one by one is slow.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        matched_paths
    )[1:-1]
    return sorted(re.split(r",(?=[\w+.-]+:/)", listing)) if listing else []


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder of its own, removed when the process ends. On a
    cluster no such folder would be visible to all executors, so the setting is required.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            folder = _exit_stack.enter_context(
                TemporaryDirectory(prefix="logvitals-", ignore_cleanup_errors=True)
            )
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, deleted when the current :func:`scope` or the process ends."""
    parent = shared_folder(spark)
    if parent not in _run_folders:
        _run_folders[parent] = _exit_stack.enter_context(_temp_folder(spark, parent))
    return f"{_scope_folder.get() or _run_folders[parent]}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Drop the tables staged within this context on exit, so that they do not accumulate across micro-batches."""
    with _temp_folder(spark, shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read them back, so that they are computed only once.

    This enables column pruning and gives the planner an actual size for choosing broadcast joins.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "staged"))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and drop any intermediate tables it staged."""
    path = new_scratch_path(spark, "staged")
    with scope(spark):
        return _write_and_read_back(build(), path)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Save ``rows`` to a reliable checkpoint, which is cheaper than a Parquet table when all columns are read back."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to several tables. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    with overridden(rows.sparkSession, PARQUET_SETTINGS | _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _temp_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    folder = f"{parent}/logvitals-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        # The JVM may already have shut down at exit, and a failed cleanup should not fail the job.
        with suppress(Py4JError, OSError):
            file_system.delete(path, True)
