"""Order-dependent calculations that stay distributed under heavy key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from logvitals.functions import clock
from logvitals.functions.joins import null_safe_join
from logvitals.sources.scratch import reliable_checkpoint


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked in ``rank_col``. Spark applies the limit per task before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows overall, ranked in ``rank_col``. Only those rows reach the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (initially 0) and maxima (initially null) per key, excluding the current row.

    A plain window would sort all rows of a key in one task. Instead, rows are evenly range-partitioned by sort order
    and each partition runs its own window. Keys that span partitions then merge in the totals of preceding partitions.
    """
    sums, maxima = sums or {}, maxima or {}
    aggregates = [(name, F.sum, value) for name, value in sums.items()]
    aggregates += [(name, F.max, value) for name, value in maxima.items()]
    partitioned = reliable_checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", spark_partition_id()
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_totals = partitioned.withColumns(
        {name: agg_fn(value).over(preceding_rows) for name, agg_fn, value in aggregates}
    )
    if partitioned.rdd.getNumPartitions() <= 1:
        return local_totals.select(
            *df.columns, *[zeroifnull(name).alias(name) for name in sums], *maxima
        )

    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        partitioned.groupBy(*keys, "_block")
        .agg(*[agg_fn(value).alias(name) for name, agg_fn, value in aggregates])
        .select(
            *keys,
            "_block",
            count("*").over(preceding_partitions).alias("_earlier_blocks"),
            struct(
                *[
                    agg_fn(name).over(preceding_partitions).alias(name)
                    for name, agg_fn, _ in aggregates
                ]
            ).alias("_in"),
        )
        .where(col("_earlier_blocks") > 0)
    )
    # Only a partition's first key can start in an earlier partition, so the broadcast has fewer rows than partitions.
    return null_safe_join(
        local_totals, broadcast(prefix_totals), [*keys, "_block"], "left"
    ).select(
        *df.columns,
        *[(zeroifnull(name) + zeroifnull(f"_in.{name}")).alias(name) for name in sums],
        *[greatest(name, f"_in.{name}").alias(name) for name in maxima],
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each key. Scales to heavily skewed keys."""
    numbered = with_running_aggregates(df, keys, order_by, sums={rank_col: lit(1)})
    return numbered.withColumn(rank_col, (col(rank_col) + 1).cast("int"))


def with_run_start(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``start_minute``, the start of each row's run of consecutive ``minute_bucket`` values (gaps and islands).

    The input has one row per key and minute, so window size is bounded by the time span rather than traffic volume.
    """
    minute = col("minute_bucket")
    window = Window.partitionBy(*keys).orderBy(minute)
    is_consecutive = lag(minute).over(window).eqNullSafe(clock.add_minutes(minute, -1))
    return df.withColumn(
        "start_minute", F.max(when(~is_consecutive, minute)).over(window)
    )


def histogram_percentile(
    value: Column, preceding_count: Column, total_count: Column, quantile: float
) -> Column:
    """Aggregate distinct values to an interpolated percentile, given the number of observations preceding each."""
    position = (total_count - 1) * quantile
    low = F.max(when(preceding_count <= floor(position), value))
    high = F.max(when(preceding_count <= ceil(position), value))
    return low + (high - low) * F.max(position - floor(position))
