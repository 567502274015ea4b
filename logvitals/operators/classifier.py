"""Classify service minutes as healthy or by fault type, using on-call verdicts as training labels."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    log,
    log1p,
    percentile,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from logvitals.functions import clock, ordered
from logvitals.functions.measures import is_error
from logvitals.operators.gold import minute_bucket
from logvitals.operators.verdicts import HEALTHY, get_latest_verdicts
from logvitals.sources.schemas import GOLD_KEY
from logvitals.sources.scratch import materialize

# Status codes that distinguish fault types: rate limited, internal error, bad gateway, unavailable, gateway timeout.
_FEATURE_STATUS_CODES = (429, 500, 502, 503, 504)


def is_held_out() -> Column:
    """Return whether a minute is in the holdout set. Every fourth minute is reserved for evaluation."""
    return pmod(clock.to_epoch_minute("minute_bucket"), 4) == 0


def minute_features(events: DataFrame) -> DataFrame:
    """Build features for each service minute from status codes, log levels, dependency attribution and latency.

    ``latency_lift`` is relative to the service's median minute, so pass enough history for a meaningful baseline.
    """
    conditions = {
        "error": is_error(),
        "warning": col("log_level") == "WARN",
        "blaming": isnotnull("dependency"),
        **{
            f"status_{status}": col("status_code") == status
            for status in _FEATURE_STATUS_CODES
        },
    }
    log_latency = log1p(when(col("latency_ms") >= 0, col("latency_ms")))
    baseline = percentile("mean_log_latency", 0.5).over(Window.partitionBy("service"))
    return (
        events.groupBy("service", minute_bucket())
        .agg(
            log(count("*")).alias("log_requests"),
            *[
                (count_if(condition) / count("*")).alias(f"{name}_share")
                for name, condition in conditions.items()
            ],
            avg(log_latency).alias("mean_log_latency"),
            F.max(log_latency).alias("max_log_latency"),
        )
        .withColumn("latency_lift", col("mean_log_latency") - baseline)
        .fillna(0.0)
    )


def train(
    features: DataFrame, reviews: DataFrame, num_trees: int = 40, max_depth: int = 7
) -> PipelineModel:
    """Fit a random forest on labelled, non-holdout minutes. If there are none, the model always predicts healthy."""
    feature_columns = [name for name in features.columns if name not in GOLD_KEY]
    labelled = features.where(~is_held_out()).join(
        get_latest_verdicts(reviews), list(GOLD_KEY)
    )
    # The forest samples rows by position, so a deterministic order makes training reproducible.
    training_data = materialize(
        labelled.repartition(*GOLD_KEY).sortWithinPartitions(*GOLD_KEY)
    )
    if training_data.isEmpty():
        training_data = features.sparkSession.range(1).withColumns(
            {"verdict": lit(HEALTHY), **dict.fromkeys(feature_columns, lit(0.0))}
        )
    stages = [
        StringIndexer(inputCol="verdict", outputCol="label", handleInvalid="keep"),
        VectorAssembler(inputCols=feature_columns, outputCol="features"),
        RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=1
        ),
    ]
    return Pipeline(stages=stages).fit(training_data)


def classify(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the most likely verdict for each service minute, and the probability of any fault."""
    labels = model.stages[0].labels
    healthy_probability = (
        vector_to_array("probability")[labels.index(HEALTHY)]
        if HEALTHY in labels
        else lit(0.0)
    )
    return (
        PipelineModel(model.stages[1:])
        .transform(features)
        .select(
            *GOLD_KEY,
            is_held_out().alias("is_held_out"),
            get(lit(labels), col("prediction").cast("int")).alias("predicted_verdict"),
            (1 - healthy_probability).alias("fault_probability"),
        )
    )


def held_out_quality(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled holdout set: accuracy, accuracy on faulty minutes and ROC AUC."""
    is_faulty = col("verdict") != HEALTHY
    is_correct = col("verdict") == col("predicted_verdict")
    score_counts = (
        predictions.where("is_held_out")
        .join(get_latest_verdicts(reviews), list(GOLD_KEY))
        .groupBy("fault_probability")
        .agg(
            count_if(is_faulty).alias("faulty"),
            count_if(~is_faulty).alias("healthy"),
            count_if(is_correct).alias("right"),
            count_if(is_correct & is_faulty).alias("right_faults"),
        )
    )
    faulty_count = F.sum("faulty")
    healthy_count = F.sum("healthy")
    mann_whitney_u = F.sum(col("faulty") * (col("healthy_below") + col("healthy") / 2))
    return ordered.with_running_aggregates(
        score_counts, [], ["fault_probability"], sums={"healthy_below": col("healthy")}
    ).agg(
        zeroifnull(faulty_count + healthy_count).alias("judged_minutes"),
        try_divide(F.sum("right"), faulty_count + healthy_count).alias("accuracy"),
        try_divide(F.sum("right_faults"), faulty_count).alias("fault_accuracy"),
        try_divide(try_divide(mann_whitney_u, faulty_count), healthy_count).alias(
            "roc_area"
        ),
    )
