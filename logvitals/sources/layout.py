"""Table partition layout and predicates for partition pruning."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, unix_micros, xxhash64
from pyspark.sql.types import StructType

from logvitals.functions import clock
from logvitals.session import overridden
from logvitals.sources.scratch import PARQUET_SETTINGS

_CLUSTER_BUCKETS = 8
_MAX_IN_LIST_VALUES = 10_000
_MAX_IN_LIST_TIMESTAMPS = 500
# A row group cannot be split across tasks, and at the default size it holds a million payloads to parse.
_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class PartitionLayout:
    """Partition layout of the Parquet files under ``path``.

    Rows are partitioned by ``period`` of ``time_column``, then by a hash bucket of ``cluster_by``, so that raw data
    values never become directory names.
    """

    spark: SparkSession
    path: str
    schema: str
    time_column: str | None = None
    period: int = clock.DAY
    cluster_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def own_period(self) -> Column:
        """Return the expression for a row's ``period`` partition value."""
        return clock.period_number(self.time_column, self.period)

    def during(self, start: Column, end: Column | None = None) -> Column:
        """Build a predicate for rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        timestamp = col(self.time_column)
        period = col("period")
        condition = (timestamp >= start) & (
            period >= clock.period_number(start, self.period)
        )
        if end is not None:
            condition &= (timestamp < end) & (
                period <= clock.period_number(end, self.period)
            )
        return condition

    def around(self, df: DataFrame) -> Column:
        """Build a predicate that prunes time partitions with no rows in ``df``."""
        return pruning_filter(col("period"), df.select(self.own_period()))

    def at(self, df: DataFrame) -> Column:
        """Build a predicate like :meth:`around` that also skips row groups when ``df`` has few distinct timestamps."""
        timestamps = [
            row[0]
            for row in df.select(unix_micros(self.time_column))
            .distinct()
            .take(_MAX_IN_LIST_TIMESTAMPS + 1)
        ]
        if len(timestamps) > _MAX_IN_LIST_TIMESTAMPS:
            return self.around(df)
        in_list = (
            ", ".join(f"timestamp_micros({micros})" for micros in timestamps) or "NULL"
        )
        periods = sorted({micros // self.period for micros in timestamps})
        return col("period").isin(periods) & expr(f"{self.time_column} IN ({in_list})")

    def of(self, value: str) -> Column:
        """Build a predicate for rows whose ``cluster_by`` column equals ``value``."""
        return (col(self.cluster_by) == value) & (
            col("cluster") == _cluster_bucket(lit(value))
        )

    def _folders(self) -> list[str]:
        return [
            name
            for name, column in (
                ("period", self.time_column),
                ("cluster", self.cluster_by),
            )
            if column
        ]

    def _read(
        self, locations: list[str], conditions: Iterable[Column], *extra_fields: str
    ) -> DataFrame:
        partition_fields = [f"{name} bigint" for name in self._folders()]
        reader = self.spark.read.schema(
            ", ".join([self.schema, *extra_fields, *partition_fields])
        )
        df = (
            reader.option("basePath", self.path).parquet(*locations)
            if locations
            else reader.parquet().limit(0)
        )
        return reduce(lambda acc, condition: acc.where(condition), conditions, df)

    def _write(self, df: DataFrame, location: str) -> None:
        partition_columns = self._folders()
        options = {"parquet.block.size": _ROW_GROUP_BYTES}
        if self.time_column:
            df = df.withColumn("period", self.own_period())
        if self.cluster_by:
            df = df.withColumn("cluster", _cluster_bucket(col(self.cluster_by)))
            options |= {
                f"parquet.bloom.filter.{suffix}": True
                for suffix in (f"enabled#{self.cluster_by}", "adaptive.enabled")
            }
        if self.sort_by:
            # Rebalancing produces well-sized files in each partition and splits skewed partitions across tasks.
            df = df.hint("rebalance", *partition_columns).sortWithinPartitions(
                *partition_columns, *self.sort_by
            )
        with overridden(df.sparkSession, PARQUET_SETTINGS):
            df.write.options(**options).partitionBy(*partition_columns).parquet(
                location
            )


def pruning_filter(
    column: Column, values: DataFrame, most_listed: int = _MAX_IN_LIST_VALUES
) -> Column:
    """Build a pruning predicate: an IN list of distinct ``values``, or their min/max range if over ``most_listed``."""
    distinct_values = [row[0] for row in values.distinct().take(most_listed + 1)]
    if len(distinct_values) <= most_listed:
        return column.isin(distinct_values)
    return column.between(*values.agg(F.min(values[0]), F.max(values[0])).first())


def validate_label(label: str) -> None:
    """Validate that ``label`` is safe to use in file names."""
    if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
        raise ValueError(
            f"A label may hold only letters, digits, '_' and '-': {label!r}"
        )


def _cluster_bucket(value: Column) -> Column:
    return pmod(xxhash64(value), _CLUSTER_BUCKETS)
