"""Shard rows along a Hilbert curve, so that a filter on any clustering column can skip most shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
)

from logvitals.functions.ordered import with_running_aggregates
from logvitals.llm import arrays, tasks
from logvitals.llm.rows import nest_columns, unnest_columns
from logvitals.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tiebreakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` by sorting rows in Hilbert order and splitting them into ranges.

    Shard sizes differ by at most one row. Each dimension is mapped to ``2 ** bits`` quantile buckets, which supports
    any orderable type and is robust to skew. ``slot`` is the zero-based row number within a shard.

    Nulls sort first. Rows in the same cell are ordered by ``tiebreakers`` and may be split across shards regardless of
    cell size; duplicate rows get distinct slots. With fewer rows than shards, some shards are empty. Other columns pass
    through unless an output column has the same name.
    """
    if num_shards < 1 or bits < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "there must be a shard, and the dimensions must take 1 to 63 bits in all"
        )
    tasks.prepare_session(df.sparkSession)
    nested = materialize(nest_columns(df))
    num_rows = max(nested.count(), 1)

    @arrow_udf("bigint")
    def curve_index(coords: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                arrays.lists_to_ragged(coords)[0].reshape(len(coords), -1), bits
            )
        )

    coords = array(
        *[
            _quantile_bucket(nested, col("row")[name], num_rows, bits)
            for name in dimensions
        ]
    )
    indexed = nested.select("row", curve_index(coords).alias("curve_index"))
    sort_keys = ["curve_index", *[col("row")[name] for name in tiebreakers]]
    ranked = with_running_aggregates(indexed, [], sort_keys, sums={"position": lit(1)})
    return unnest_columns(
        ranked.withColumn("shard", expr(f"position * {num_shards} div {num_rows}")),
        curve_index=col("curve_index"),
        shard=col("shard").cast("int"),
        slot=expr(
            f"position - (shard * {num_rows} + {num_shards - 1}) div {num_shards}"
        ),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet table partitioned by shard. Each file covers one curve range, for tight min/max statistics."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: ``n_rows`` and the min and max of each dimension."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = coords.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(coords), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form the Gray-coded index; decode it one bit at a time.
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _quantile_bucket(df: DataFrame, value: Column, num_rows: int, bits: int) -> Column:
    """Map a value to its quantile bucket by midrank. Collects one boundary per bucket to the driver."""
    counts = df.groupBy(value.alias("value")).count()
    ranked = with_running_aggregates(
        counts, [], ["value"], sums={"before": col("count")}
    )
    bucket = expr(f"(2 * before + count) * {1 << bits} div {2 * num_rows}").alias(
        "cell"
    )
    bounds = (
        ranked.where(isnotnull("value")).groupBy(bucket).agg(F.min("value")).collect()
    )

    def bisect(candidates: list) -> Column:
        if len(candidates) < 2:
            return lit(candidates[0][0] if candidates else 0)
        mid = len(candidates) // 2
        return when(value < candidates[mid][1], bisect(candidates[:mid])).otherwise(
            bisect(candidates[mid:])
        )

    return when(value.isNull(), 0).otherwise(bisect(sorted(bounds)))
