"""Track which time partitions of a table contain each key, using Spark's state store.

A duplicate of any event can arrive at any time, and its ID does not identify the stored row's partition. This index
lets a batch read only the partitions that contain its keys, regardless of how much history the table has.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from logvitals.functions.joins import might_match
from logvitals.sources.layout import pruning_filter
from logvitals.sources.scratch import materialize
from logvitals.sources.table import Commit, Table
from logvitals.streaming.runtime import STREAM_LABEL_MARKER, get_stream_id


class PartitionLocator:
    """A key-to-partition index for a single run of one stream, built from the stream's rows and batch job commits."""

    def __init__(self, table: Table):
        self._table = table
        self._before_start = set(table.commits())
        self._key = xxhash64(*table.key).alias("_key")

    def attach(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Union the stream with one index row per repeated key, listing the partitions it has appeared in.

        The resulting stream must run in update mode. ``keys`` must come from the same source as ``df`` and contain at
        least the key and time columns for each of its rows.
        """
        table = self._table
        reader = df.sparkSession.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        batch_writes = reader.parquet(
            f"{table.path}/commit=*.{{replace,append,amend}}.[^{STREAM_LABEL_MARKER}]*"
        )
        stream_keys, stored_keys = (
            self._timed(source).select(self._key, table.own_period().alias("_at"))
            for source in (keys, batch_writes)
        )
        aggregations = [collect_set("_at").alias("_periods"), count("*").alias("_seen")]
        state = (
            stream_keys.union(stored_keys)
            .groupBy("_key")
            .agg(*aggregations)
            .where(col("_seen") > 1)
        )
        return df.unionByName(state, allowMissingColumns=True)

    def detach(self, batch: DataFrame, label: str) -> tuple[DataFrame, Column]:
        """Return the batch without its index rows, and a partition filter covering all stored rows with its keys."""
        batch = materialize(batch)
        df = batch.where(isnull("_key")).drop("_key", "_periods", "_seen")
        table = self._table.pinned()
        if not table.exists():
            return df, lit(True)
        key_counts = self._timed(df).groupBy(self._key).count()
        previously_seen = batch.join(key_counts, "_key").where(
            col("_seen") > col("count")
        )
        partitions = previously_seen.select(explode("_periods"))
        if unindexed := self._unknown_to_state(table, label):
            partitions = partitions.union(
                might_match(table.scan(unindexed), df, table.key).select(
                    table.own_period()
                )
            )
        return df, pruning_filter(col("period"), partitions)

    def _unknown_to_state(self, table: Table, label: str) -> list[Commit]:
        """Return other streams' commits, and batch job commits that may postdate this micro-batch's planning."""
        newest_first = [
            commit for commit in reversed(table.commits()) if commit.kind != "fold"
        ]
        since_last_write = set(
            takewhile(
                lambda commit: get_stream_id(commit.label) != get_stream_id(label),
                newest_first,
            )
        )
        unindexed = []
        for commit in newest_first:
            stream_id = get_stream_id(commit.label)
            was_listed = commit in self._before_start and commit not in since_last_write
            is_indexed = stream_id == get_stream_id(label) if stream_id else was_listed
            if not is_indexed:
                unindexed.append(commit)
            if commit.kind == "replace":
                break
        return unindexed

    def _timed(self, df: DataFrame) -> DataFrame:
        return df.where(isnotnull(self._table.time_column))
