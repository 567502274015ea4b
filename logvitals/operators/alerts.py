"""Alerts and anomaly detection on Gold.

Gold has one row per service and minute, so window sizes are bounded by the time range, regardless of traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnan,
    isnull,
    lag,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
)

from logvitals.functions import clock, ordered
from logvitals.functions.measures import DEGRADED_ERROR_RATE, summed_counts
from logvitals.operators.gold import FACTS
from logvitals.operators.verdicts import HEALTHY, get_latest_verdicts
from logvitals.sources.schemas import GOLD_KEY

# Services are hashed into this many salt buckets, so that fleet-wide rules can be matched in an equi-join without skew.
_RULE_SALTS = 256


def transitions(gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE) -> DataFrame:
    """Return the minutes at which each service starts (``firing``) and stops (``resolved``) being degraded.

    Minutes without a row leave the state unchanged, so missing data never resolves an alert.
    """
    service_window = Window.partitionBy("service").orderBy("minute_bucket")
    is_degraded = col("error_rate") >= threshold
    minutes_since_previous = clock.elapsed(
        lag("minute_bucket").over(service_window), "minute_bucket", clock.MINUTE
    )
    return (
        gold.withColumn(
            "was_degraded", lag(is_degraded, default=False).over(service_window)
        )
        .where(is_degraded != col("was_degraded"))
        .select(
            *GOLD_KEY,
            when(is_degraded, "firing").otherwise("resolved").alias("transition"),
            "request_count",
            "error_rate",
            "p95_latency_ms",
            when(~is_degraded, minutes_since_previous).alias("open_minutes"),
        )
    )


def rule_firings(gold: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each run of consecutive minutes in which a service breached a rule for at least ``for_minutes``.

    A rule with a null service applies to all services. A rule with an unknown fact or no threshold never fires.
    """
    salt = pmod(F.hash("service"), _RULE_SALTS)
    salts = when(isnull("service"), sequence(lit(0), lit(_RULE_SALTS - 1))).otherwise(
        array(salt)
    )
    salted_rules = rules.where(
        col("fact_name").isin(*FACTS) & ~isnan("threshold")
    ).select(
        "rule_id",
        col("service").alias("only_service"),
        "fact_name",
        "threshold",
        greatest("for_minutes", lit(1)).alias("for_minutes"),
        explode(salts).alias("lane"),
    )
    metrics = gold.withColumn(
        "p95_latency_ms", F.round("p95_latency_ms", 2)
    ).withColumn("lane", salt)
    value = coalesce(
        *[when(col("fact_name") == fact, col(fact).cast("double")) for fact in FACTS]
    )
    breaches = (
        metrics.join(salted_rules, "lane")
        .where(isnull("only_service") | (col("only_service") == col("service")))
        .where(value >= col("threshold"))
        .select("rule_id", "for_minutes", *GOLD_KEY, value.alias("value"))
    )
    return (
        ordered.with_run_start(breaches, ["rule_id", "service"])
        .groupBy("rule_id", "service", "start_minute")
        .agg(
            F.max("minute_bucket").alias("end_minute"),
            clock.add_minutes("start_minute", F.max("for_minutes") - 1).alias(
                "fired_minute"
            ),
            F.max("value").alias("peak_value"),
        )
        .where(col("fired_minute") <= col("end_minute"))
    )


def threshold_backtest(
    gold: DataFrame,
    reviews: DataFrame,
    threshold_pcts: Sequence[int] = (1, 2, 5, 10, 20, 30, 50),
    min_requests: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Evaluate each combination of error rate threshold and minimum request count against the on-call verdicts."""
    labelled = gold.join(get_latest_verdicts(reviews), list(GOLD_KEY)).select(
        "request_count", "error_count", (col("verdict") != HEALTHY).alias("is_faulty")
    )
    # An all-null row affects no counts, but ensures every combination has an output row even when there are no labels.
    null_row = gold.sparkSession.range(1, numPartitions=1).select()
    is_faulty = col("is_faulty")
    is_flagged = (col("request_count") >= col("min_requests")) & (
        100 * col("error_count") >= col("threshold_pct") * col("request_count")
    )
    true_positives = count_if(is_flagged & is_faulty)
    return (
        labelled.unionByName(null_row, allowMissingColumns=True)
        .withColumn("threshold_pct", explode(lit(list(threshold_pcts))))
        .withColumn("min_requests", explode(lit(list(min_requests))))
        .groupBy("threshold_pct", "min_requests")
        .agg(
            true_positives.alias("true_positives"),
            count_if(is_flagged & ~is_faulty).alias("false_positives"),
            count_if(~is_flagged & is_faulty).alias("false_negatives"),
            count_if(~is_flagged & ~is_faulty).alias("true_negatives"),
            try_divide(true_positives, count_if(is_flagged)).alias("precision_score"),
            try_divide(true_positives, count_if(is_faulty)).alias("recall_score"),
        )
    )


def error_budget_burn(
    gold: DataFrame, requests_per_allowed_error: int = 100
) -> DataFrame:
    """Compute the hourly burn rate of each service's daily error budget. A burn rate of 1 is on budget."""
    day_window = Window.partitionBy(
        "service", clock.period_number("hour_bucket", clock.DAY)
    )
    budget_spent = requests_per_allowed_error * F.sum("error_count").over(
        day_window.orderBy("hour_bucket")
    )
    daily_budget = F.sum("request_count").over(day_window)
    return (
        gold.groupBy(
            "service", clock.truncate_to_hour("minute_bucket").alias("hour_bucket")
        )
        .agg(*summed_counts())
        .select(
            "*",
            (
                requests_per_allowed_error * col("error_count") / col("request_count")
            ).alias("burn_rate"),
            (budget_spent / daily_budget).alias("budget_used"),
            (budget_spent > daily_budget).alias("is_exhausted"),
        )
    )


def latency_anomalies(
    gold: DataFrame,
    history_minutes: int = 30,
    min_history: int = 10,
    ratio_threshold: float = 3.0,
) -> DataFrame:
    """Compare each minute's P95 latency with the service's trailing median, to detect slowdowns without errors."""
    service_window = Window.partitionBy("service").orderBy(
        clock.to_epoch_minute("minute_bucket")
    )
    trailing_window = service_window.rangeBetween(-history_minutes, -1)
    p95 = col("p95_latency_ms")
    return (
        gold.where(p95.isNotNull())
        .select(*GOLD_KEY, F.round(p95, 2).alias("p95_latency_ms"))
        .select(
            "*",
            count("*").over(trailing_window).cast("int").alias("history_count"),
            percentile(p95, 0.5).over(trailing_window).alias("baseline_ms"),
        )
        .where(col("history_count") >= min_history)
        .withColumn(
            "latency_ratio",
            when(col("baseline_ms") > 0, try_divide(p95, "baseline_ms")),
        )
        .withColumn(
            "is_anomaly",
            coalesce(F.round("latency_ratio", 6) > ratio_threshold, lit(False)),
        )
    )


def error_onsets(
    gold: DataFrame, requests_per_allowed_error: int = 20, alarm_threshold: int = 100
) -> DataFrame:
    """Detect sustained error increases and their onset, using a cumulative sum (CUSUM) of errors over the allowed rate.

    The score resets after each alarm, which no window function can express. Each task therefore reads its
    services in time order, one Arrow batch at a time, and keeps the score, onset and error count as running state.
    """

    def detect_alarms(batches):
        current_service = None
        score = 0
        onset = 0
        error_count = 0
        for batch in batches:
            alarms = []
            for service, minute, excess, errors in zip(
                *(batch[name].tolist() for name in batch.columns)
            ):
                if service != current_service:
                    current_service, score = service, 0
                if score == 0:
                    onset, error_count = minute, 0
                score = max(0, score + excess)
                error_count = error_count + errors
                if score >= alarm_threshold:
                    alarms.append((service, minute, onset, score, error_count))
                    score = 0
            if alarms:
                yield pd.DataFrame(alarms)

    metrics = gold.select(
        "service",
        clock.to_epoch_minute("minute_bucket").alias("minute"),
        (requests_per_allowed_error * col("error_count") - col("request_count")).alias(
            "excess"
        ),
        "error_count",
    )
    return (
        metrics.repartition("service")
        .sortWithinPartitions("service", "minute")
        .mapInPandas(
            detect_alarms,
            "service string, alarm_minute long, onset_minute long, alarm_score long, error_count long",
        )
        .withColumns(
            {
                name: clock.from_epoch_minute(col(name))
                for name in ("alarm_minute", "onset_minute")
            }
        )
    )
