"""Append-only tables stored as plain partitioned Parquet, readable by any engine or as a file stream.

Each batch is written to a hidden staging directory, then moved into place. Appends are idempotent: a retry of a staged
batch only completes the remaining moves. Unlike Spark's file sink, these tables accept appends from multiple jobs.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from logvitals.sources.layout import PartitionLayout, validate_label
from logvitals.sources.scratch import hadoop_path, glob_paths

ALL_FILES = 2**31 - 1

_BATCH_BYTES_PER_CORE = 16 << 20


@dataclass(frozen=True)
class Journal(PartitionLayout):
    """An append-only table. Each file name is prefixed with ``batch<label>.`` to identify its batch."""

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        file_system, table_dir = hadoop_path(self.spark, self.path)
        return file_system.exists(table_dir)

    def read(self, *conditions: Column) -> DataFrame:
        """Read the table. Predicates from :meth:`during`, :meth:`around` and :meth:`of` enable partition pruning."""
        return self.read_with_origin(*conditions).select(self.columns)

    def read_with_origin(self, *conditions: Column) -> DataFrame:
        """Read the table with each row's source file name as ``origin``."""
        return self._read(
            [self.path] if Journal.exists(self) else [], conditions
        ).select(*self.columns, _source_file_name())

    def batch(self, label: str) -> DataFrame:
        """Read the rows appended under ``label``."""
        return (
            self.read_with_origin()
            .where(col("origin").startswith(f"batch{label}."))
            .drop("origin")
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream rows with their ``origin`` in append order. By default, micro-batch size scales with the cluster."""
        file_system, table_dir = hadoop_path(self.spark, self.path)
        file_system.mkdirs(table_dir)
        max_bytes = self.spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": max_bytes}
        )
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **rate_limit
        )
        return reader.parquet(self.path).select("*", _source_file_name())

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` unless a batch with this label was already written. Files preserve its partition order."""
        validate_label(label)
        label = label or uuid.uuid4().hex
        staging_dir = f"{self.path}/_batches/batch{label}"
        staged_attempts = [
            marker.removesuffix("/_WRITTEN")
            for marker in glob_paths(self.spark, f"{staging_dir}/*/_WRITTEN")
        ]
        attempt_dir = (
            staged_attempts[0]
            if staged_attempts
            else f"{staging_dir}/{uuid.uuid4().hex}"
        )
        file_system, marker = hadoop_path(self.spark, f"{attempt_dir}/_WRITTEN")
        if not staged_attempts:
            self._write(df.select(self.columns), attempt_dir)
            file_system.create(marker, False).close()

        path_cls = self.spark._jvm.org.apache.hadoop.fs.Path
        depth = len(self._folders())
        now_ms = time.time_ns() // 10**6
        for index, source in enumerate(
            glob_paths(self.spark, f"{attempt_dir}/{'*/' * depth}*.parquet")
        ):
            *partition_dirs, file_name = source.split("/")[-depth - 1 :]
            target = path_cls(
                "/".join([self.path, *partition_dirs, f"batch{label}.{file_name}"])
            )
            # The file stream source processes files in modification time order.
            file_system.setTimes(path_cls(source), now_ms + index, -1)
            if not (
                file_system.mkdirs(target.getParent())
                and file_system.rename(path_cls(source), target)
            ):
                raise OSError(f"Could not move {source} into {self.path}.")


def _source_file_name() -> Column:
    return col("_metadata.file_name").alias("origin")
