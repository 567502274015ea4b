"""Key-based lookups and upserts on stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, every, lit, xxhash64

from logvitals.functions.joins import might_match, split_by_match
from logvitals.sources.scratch import materialize
from logvitals.sources.table import REMOVED, Table


def read_matching_rows(table: Table, keys: DataFrame) -> DataFrame:
    """Read the stored rows whose key appears in ``keys``."""
    return table.read(_partition_filter_for_keys(table, keys)).join(
        keys, list(table.key), "left_semi"
    )


def upsert(
    table: Table,
    incoming: DataFrame,
    order_by: Sequence[Column],
    label: str = "",
    partition_filter: Column | None = None,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Upsert the first ``incoming`` row per key by ``order_by``, unless the stored row ranks higher or ties.

    Duplicate keys are detected by hash, and only their rows are shuffled for ranking. ``incoming`` is read several
    times, so it should be materialized. A stream can derive ``partition_filter`` from its state to locate the matching
    stored rows. ``enrich`` receives the conflicting incoming and stored rows and fills in values ``order_by`` needs.
    """
    table = table.pinned()
    if table.has(label):
        return
    if partition_filter is None:
        partition_filter = (
            _partition_filter_for_keys(table, incoming) if table.exists() else lit(True)
        )

    def add_merge_columns(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.withColumns({"_hash": xxhash64(*table.key), REMOVED: lit(is_stored)})

    def filter_conflicts(stored: DataFrame) -> DataFrame:
        return split_by_match(
            add_merge_columns(stored.dropna(subset=list(table.key)), True),
            duplicate_hashes,
            ["_hash"],
        )[0]

    incoming = add_merge_columns(incoming, False)
    combined = incoming.unionByName(
        add_merge_columns(table.added(partition_filter), True), allowMissingColumns=True
    )
    hash_flags = combined.groupBy("_hash").agg(
        ((count("*") > 1) & ~every(REMOVED)).alias("is_repeated")
    )
    duplicate_hashes = materialize(hash_flags.where("is_repeated").select("_hash"))
    conflicts, inserts = split_by_match(incoming, duplicate_hashes, ["_hash"])
    conflicts = conflicts.unionByName(
        add_merge_columns(table.read(partition_filter, narrow=filter_conflicts), True),
        allowMissingColumns=True,
    )
    row_number = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(*order_by, desc(REMOVED))
    )
    ranked = (enrich(conflicts) if enrich else conflicts).withColumn(
        "_lost", row_number > 1
    )
    # Write only the changes: incoming rows that rank first and stored rows that are superseded.
    changes = ranked.where(col("_lost") == col(REMOVED)).unionByName(
        inserts, allowMissingColumns=True
    )
    (table.amend if table.exists() else table.append)(changes, label)


def _partition_filter_for_keys(table: Table, keys: DataFrame) -> Column:
    """Return a filter for the partitions that contain ``keys``, scanning only the key and time columns."""
    return table.around(might_match(table.added(), keys, table.key))
