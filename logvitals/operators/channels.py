"""Delivery reconciliation per shipper channel: offsets, gaps and shipper-reported counters. Payloads are not read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from logvitals.functions import clock, ordered
from logvitals.functions.joins import salted_join
from logvitals.sources.scratch import materialize


def offset_number(token_col: str) -> Column:
    """Parse an offset token as a positive integer of 1 to 18 digits. Return null for any other token."""
    offset = when(
        col(token_col).rlike(r"\A[0-9]{1,18}\z"), col(token_col).try_cast("bigint")
    )
    return when(offset >= 1, offset)


def _distinct_offsets(deliveries: DataFrame) -> DataFrame:
    """Aggregate to one row per channel and offset. Rows without a valid offset are grouped under a null offset."""
    return deliveries.groupBy(
        "channel_id", offset_number("offset_token").alias("offset")
    ).agg(count("*").alias("copies"), F.min("landed_at").alias("landed_at"))


def _with_expected_offset(offsets: DataFrame) -> DataFrame:
    """Add the ``previous`` landed offset and the ``expected`` next offset."""
    previous = {"previous": when(isnotnull("offset"), struct("offset", "landed_at"))}
    with_previous = ordered.with_running_aggregates(
        offsets, ["channel_id"], ["offset"], maxima=previous
    )
    return with_previous.withColumn("expected", zeroifnull("previous.offset") + 1)


def offset_gaps(deliveries: DataFrame) -> DataFrame:
    """Return the missing offset ranges, with the landing times before and after each gap."""
    return (
        _with_expected_offset(_distinct_offsets(deliveries))
        .where(col("offset") > col("expected"))
        .select(
            "channel_id",
            col("expected").alias("first_missing"),
            (col("offset") - 1).alias("last_missing"),
            (col("offset") - col("expected")).alias("missing_count"),
            col("previous.landed_at").alias("landed_before"),
            col("landed_at").alias("landed_after"),
        )
    )


def committed_offsets(deliveries: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each channel's highest offset and its highest contiguous offset, from which a sender can resume."""
    offset = col("offset")
    before_first_gap = F.min(when(offset > col("expected"), col("expected") - 1))
    offset_stats = (
        _with_expected_offset(_distinct_offsets(deliveries))
        .groupBy("channel_id")
        .agg(
            zeroifnull(F.max(offset)).alias("highest_offset"),
            coalesce(before_first_gap, F.max(offset), lit(0)).alias("complete_through"),
            F.sum(when(offset.isNotNull(), col("copies") - 1).otherwise(0)).alias(
                "replayed_rows"
            ),
            F.sum(when(offset.isNull(), col("copies")).otherwise(0)).alias(
                "untracked_rows"
            ),
        )
    )
    reported_offset = F.max(offset_number("committed_offset_token")).alias(
        "reported_offset"
    )
    return offset_stats.join(
        reports.groupBy("channel_id").agg(reported_offset), "channel_id", "left"
    )


def reconcile_ingest_counts(deliveries: DataFrame, reports: DataFrame) -> DataFrame:
    """Reconcile each channel's sent and error counts with landed rows. ``unaccounted`` counts unreported losses."""
    counters = reports.groupBy("channel_id").agg(
        *[
            F.max(name).alias(name)
            for name in ("sent", "append_errors", "rows_error_count")
        ],
        clock.elapsed(F.min("reported_at"), F.max("reported_at"), clock.SECOND).alias(
            "elapsed_seconds"
        ),
    )
    landed_counts = (
        salted_join(
            materialize(_distinct_offsets(deliveries)),
            counters,
            ["channel_id"],
            ["offset"],
            "left",
        )
        .groupBy("channel_id")
        .agg(
            F.sum("copies").alias("rows"),
            count_if(col("offset") <= col("sent")).alias("offsets"),
        )
    )
    accounted_count = (
        col("append_errors") + zeroifnull("rows_error_count") + zeroifnull("offsets")
    )
    return counters.join(landed_counts, "channel_id", "full").select(
        *counters.columns,
        zeroifnull("rows").alias("landed_rows"),
        when(isnotnull("sent"), zeroifnull("offsets")).alias("landed_offsets"),
        (col("sent") - accounted_count).alias("unaccounted"),
    )
