"""Forecast each service's requests per minute, as a reference for detecting traffic drops and spikes.

The baseline is the mean of the last 15 minutes. A single linear regression, pooled over all services and all history,
predicts the deviation from that baseline using the last hour of traffic. It is regularized towards zero deviation,
so with little history the forecast falls back to the baseline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    stddev_pop,
    when,
)

from logvitals.functions import clock
from logvitals.sources.scratch import materialize

HORIZON_MINUTES = 10

_BLOCK_MINUTES = 5
_HISTORY_BLOCKS = 12
_BASELINE_BLOCKS = 3
# Strength of the regularization towards the baseline, as an equivalent number of training minutes.
_PRIOR_MINUTES = 500


def forecast_traffic(gold: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Return forecast, baseline and actual requests for ten minutes from the minute of ``cutoff`` (default: now).

    Only minutes before the cutoff are used for training. Services without traffic in the preceding hour are excluded.
    """
    first_minute = clock.truncate_to_minute(clock.timestamp_literal(cutoff))
    windows = materialize(
        _build_training_windows(
            gold, clock.elapsed(first_minute, "minute_bucket", clock.MINUTE)
        )
    )
    blocks = [col(f"block_{index}") for index in range(_HISTORY_BLOCKS)]
    baseline = col("baseline_requests")
    noise = col("noise")
    step = col("step")
    lag_features = [(block - baseline) / noise for block in blocks]
    centered_step = step / (HORIZON_MINUTES - 1) - 0.5
    samples = (
        windows.withColumn(
            "baseline_requests", sum(blocks[:_BASELINE_BLOCKS]) / _BASELINE_BLOCKS
        )
        # Count noise is about sqrt(mean); scaling by it lets high- and low-traffic services share a model.
        .withColumn("noise", sqrt(1 + sum(blocks) / _HISTORY_BLOCKS))
        .select("*", posexplode("outcome").alias("step", "actual_requests"))
        .withColumn(
            "features",
            array_to_vector(
                array(*lag_features, *[x * centered_step for x in lag_features])
            ),
        )
        .withColumn("label", (col("actual_requests") - baseline) / noise)
    )
    # A service that was starting up or inactive during the hour is not representative of normal traffic variation.
    is_steady = least(*blocks) > 0
    training_df = samples.where(is_steady & (col("origin") + HORIZON_MINUTES <= 0))
    forecast_df = samples.where(col("origin") == 0)
    training_count, label_stddev = training_df.agg(
        count("*"), stddev_pop("label")
    ).first()
    if label_stddev:
        regression = LinearRegression(
            regParam=label_stddev * _PRIOR_MINUTES / training_count,
            fitIntercept=False,
            standardization=False,
            solver="normal",
        )
        forecast_df = regression.fit(training_df).transform(forecast_df)
    else:
        forecast_df = forecast_df.withColumn("prediction", lit(0.0))
    adjustment = when(is_steady, col("prediction") * noise).otherwise(0.0)
    return forecast_df.select(
        "service",
        clock.add_minutes(first_minute, step).alias("minute_bucket"),
        "actual_requests",
        greatest(baseline + adjustment, lit(0.0)).alias("forecast_requests"),
        baseline,
    )


def summarize_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return a single row with the total absolute error of the forecast and of the baseline."""
    error_aggs = [
        F.sum(F.abs(col(f"{name}_requests") - col("actual_requests"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(count("*").alias("service_minutes"), *error_aggs)


def _build_training_windows(gold: DataFrame, minute_offset: Column) -> DataFrame:
    """Build sliding windows per service, with an ``origin`` every five minutes back from the cutoff.

    Each row holds the block means for the preceding hour and the actual requests over the horizon (``outcome``).
    """
    block = clock.floor_div(col("minute"), _BLOCK_MINUTES)
    origins = sequence(
        block - (HORIZON_MINUTES - 1) // _BLOCK_MINUTES, block + _HISTORY_BLOCKS
    )
    offset_from_origin = col("minute") - col("origin")

    def sum_requests(start: int, end: int) -> Column:
        return F.sum(
            when(
                offset_from_origin.between(start, end), col("request_count")
            ).otherwise(0)
        )

    block_means = [
        (
            sum_requests(-(index + 1) * _BLOCK_MINUTES, -index * _BLOCK_MINUTES - 1)
            / _BLOCK_MINUTES
        ).alias(f"block_{index}")
        for index in range(_HISTORY_BLOCKS)
    ]
    return (
        gold.select("service", "request_count", minute_offset.alias("minute"))
        .withColumn("origin", explode(origins))
        .withColumn("origin", col("origin") * _BLOCK_MINUTES)
        .where(col("origin") <= 0)
        .groupBy("service", "origin")
        .agg(
            *block_means,
            array(*[sum_requests(step, step) for step in range(HORIZON_MINUTES)]).alias(
                "outcome"
            ),
            bool_or(offset_from_origin < 0).alias("has_history"),
        )
        .where("has_history")
    )
