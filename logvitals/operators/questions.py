"""Resolve, answer and audit a batch of logged metric requests through the semantic layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping,
    isnotnull,
    isnull,
    lit,
    md5,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)

from logvitals.functions import clock
from logvitals.functions.joins import range_join
from logvitals.functions.projection import pushdown_barrier
from logvitals.operators import replay
from logvitals.operators.dashboard import WINDOW_MINUTES
from logvitals.operators.gold import aggregate_health
from logvitals.operators.semantic import SERVICE_HEALTH, Term
from logvitals.sources.schemas import GOLD_KEY
from logvitals.sources.scratch import materialize

_ANSWER_KEY = ("request_id", "service", "minute_bucket", "metric_name")
# Questions without a service filter would all share one join key, so the key is salted to avoid skew.
_SALT_BUCKETS = 32
# Metric values are reported to six decimal places.
_ROUNDING_TOLERANCE = 1e-6


@cache
def _resolved_terms() -> Column:
    """Build the ``terms`` array: a request's terms, metrics first, each with its semantic model ``match``, if any."""

    def lookup_terms(kind: str) -> Column:
        return transform(
            coalesce(f"{kind}_terms", array()),
            lambda term, index: struct(
                lit(kind).alias("asked_as"),
                (index + 1).alias("term_index"),
                term.alias("term"),
                SERVICE_HEALTH.lookup(term).alias("match"),
            ),
        )

    return pushdown_barrier(
        concat(lookup_terms("metric"), lookup_terms("dimension")).alias("terms")
    )


def _term_status(entry: Column) -> Column:
    kind_matches = entry["match"]["kind"] == entry["asked_as"]
    return (
        when(kind_matches, "ok").when(~kind_matches, "wrong_kind").otherwise("unknown")
    )


def resolve_terms(requests: DataFrame) -> DataFrame:
    """Return one row per input term with its canonical name and status: ``ok``, ``wrong_kind`` or ``unknown``."""
    entries = requests.select("request_id", _resolved_terms()).withColumn(
        "entry", explode("terms")
    )
    return entries.select(
        "request_id",
        "entry.asked_as",
        "entry.term_index",
        "entry.term",
        col("entry.match.name").alias("resolved_name"),
        _term_status(col("entry")).alias("status"),
    )


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Add the canonical ``names`` of the requested terms and, for invalid requests, the refusal ``reason``."""
    first_invalid_term = get(
        F.filter("terms", lambda entry: _term_status(entry) != "ok"), 0
    )
    has_metric = size("metric_terms") > 0
    failure_reason = when(isnotnull("failure"), _term_status(col("failure")))
    return (
        requests.select("*", _resolved_terms())
        .withColumn("failure", first_invalid_term)
        .select(
            *requests.columns,
            col("terms.match.name").alias("names"),
            when(has_metric, failure_reason).otherwise("no_metric").alias("reason"),
            when(has_metric, col("failure.term")).alias("failed_term"),
        )
    )


def get_refused_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with the reason and the first invalid term."""
    return (
        _validate_requests(requests)
        .where(isnotnull("reason"))
        .select("request_id", "asked_at", "reason", "failed_term")
    )


def _service_scope(service: Column) -> Column:
    return concat(lit("service:"), service)


def _salted_scope(scope: str, hash_column: str) -> Column:
    return concat(lit(f"{scope}:"), pmod(F.hash(hash_column), _SALT_BUCKETS))


def _all_salted_scopes(scope: str) -> Column:
    return transform(
        sequence(lit(0), lit(_SALT_BUCKETS - 1)),
        lambda salt: concat(lit(f"{scope}:"), salt),
    )


def _scopes_of_service() -> Column:
    return array(_service_scope(col("service")), _salted_scope("each", "service"))


def _get_accepted_requests(requests: DataFrame, *timestamp_keys: str) -> DataFrame:
    """Return valid requests with a ``question`` hash of the time range, services, dimensions and ``timestamp_keys``."""
    lookback_offset = -coalesce("window_minutes", lit(WINDOW_MINUTES)).cast("bigint")
    query_params = {
        "by_service": array_contains("names", "service"),
        "by_minute_bucket": array_contains("names", "minute_bucket"),
        "first_minute": clock.to_epoch_minute_ceil(
            clock.add_minutes("asked_at", lookback_offset)
        ),
        "asked_minute": clock.to_epoch_minute("asked_at"),
        "services": when(
            size("services") > 0, sort_array(array_distinct(array_compact("services")))
        ),
    }
    timestamp_micros = [unix_micros(name) for name in timestamp_keys]
    question_hash = unhex(md5(to_json(struct(*query_params, *timestamp_micros)))).alias(
        "question"
    )
    accepted = (
        _validate_requests(requests).where(isnull("reason")).withColumns(query_params)
    )
    return materialize(
        accepted.select(
            "request_id", "names", question_hash, *query_params, *timestamp_keys
        )
    )


def _join_covered_minutes(
    accepted: DataFrame, minutes: DataFrame, default_scopes: Column
) -> DataFrame:
    """Range join each distinct question to the ``minutes`` in its time range that share one of its ``scopes``."""
    scopes = coalesce(transform("services", _service_scope), default_scopes)
    questions = (
        accepted.drop("request_id", "names")
        .distinct()
        .withColumn("scope", explode(scopes))
        .drop("services")
    )
    points = minutes.withColumn("scope", explode("scopes")).withColumn(
        "minute", clock.to_epoch_minute("minute_bucket")
    )
    return range_join(
        points,
        materialize(questions),
        ["scope"],
        "minute",
        "first_minute",
        "asked_minute",
    )


def _aggregate_answers(
    accepted: DataFrame, covered_minutes: DataFrame, measure: Callable[[Term], Column]
) -> DataFrame:
    group_keys = [
        when(col(f"by_{dimension}"), col(dimension)).alias(dimension)
        for dimension in GOLD_KEY
    ]
    metric_names = [metric.name for metric in SERVICE_HEALTH.metrics]
    aggregates = [
        measure(metric).cast("double").alias(metric.name)
        for metric in SERVICE_HEALTH.metrics
    ]
    return (
        covered_minutes.groupBy("question", *group_keys)
        .agg(*aggregates)
        .join(accepted, "question")
        .unpivot(
            ["request_id", "names", *GOLD_KEY],
            metric_names,
            "metric_name",
            "metric_value",
        )
        .where(array_contains("names", col("metric_name")))
        .select(*_ANSWER_KEY, "metric_value")
    )


def subtotals_in_range(
    requests: DataFrame, gold: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid requests, and their distinct questions joined to the per-minute subtotals in range.

    Fleet-wide questions join to one pre-aggregated row per minute instead of one row per service.
    """
    scopes = when(grouping("service") == 1, _all_salted_scopes("fleet")).otherwise(
        _scopes_of_service()
    )
    subtotals = gold.groupingSets([GOLD_KEY, ["minute_bucket"]], *GOLD_KEY).agg(
        scopes.alias("scopes"),
        *[metric.subtotal() for metric in SERVICE_HEALTH.metrics],
    )
    accepted = _get_accepted_requests(requests)
    default_scopes = when(col("by_service"), _all_salted_scopes("each")).otherwise(
        array(_salted_scope("fleet", "question"))
    )
    return accepted, _join_covered_minutes(accepted, subtotals, default_scopes)


def answer(requests: DataFrame, gold: DataFrame) -> DataFrame:
    """Answer all valid requests with a single range join, returning one row per request, group and metric."""
    return _aggregate_answers(*subtotals_in_range(requests, gold), Term.from_subtotals)


def answer_point_in_time(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Answer each request using only data landed by ``asked_at``. ``history`` is from :func:`replay.exact_history`."""
    accepted = _get_accepted_requests(requests, "asked_at")
    minutes = (
        history.select(*GOLD_KEY).distinct().withColumn("scopes", _scopes_of_service())
    )
    lookup_columns = [
        "question",
        "asked_at",
        "by_service",
        "by_minute_bucket",
        *GOLD_KEY,
    ]
    lookups = materialize(
        _join_covered_minutes(accepted, minutes, _all_salted_scopes("each")).select(
            lookup_columns
        )
    )
    return _aggregate_answers(
        accepted, replay.gold_as_of(history, lookups, "asked_at"), Term.measure
    )


def evaluate_answers(
    actual: DataFrame,
    requests: DataFrame,
    deliveries: DataFrame,
    tolerance: float = 0.0,
) -> DataFrame:
    """Evaluate an assistant's answers against point-in-time expected values, per request hour and metric.

    ``actual`` has the output schema of :func:`answer`. An answer is ``agreeing`` if all its reported values match the
    expected value within rounding error and a relative ``tolerance``. It is ``missing`` if expected but not reported,
    and ``unfounded`` if reported but not expected. ``drifted_count`` counts expected values that later deliveries
    changed, which is not an assistant error.
    """
    history = materialize(replay.exact_history(deliveries))
    latest = answer(
        requests, aggregate_health(history.where(isnull("visible_through")), *GOLD_KEY)
    )
    comparison = _compare_answer_sets(
        [actual, answer_point_in_time(requests, history), latest],
        ["said", "due", "settled"],
    )
    expected = col("due_low.metric_value")

    def matches_expected(column: str) -> Column:
        value = col(f"{column}.metric_value")
        is_close = F.abs(value - expected) <= _ROUNDING_TOLERANCE + tolerance * F.abs(
            expected
        )
        return isnotnull(column) & coalesce(is_close, value.eqNullSafe(expected))

    grade = (
        when(isnull("said_low"), "missing")
        .when(isnull("due_low"), "unfounded")
        .when(matches_expected("said_low") & matches_expected("said_high"), "agreeing")
        .otherwise("differing")
    )
    grades = ("agreeing", "differing", "missing", "unfounded")
    request_hours = requests.select(
        "request_id", clock.truncate_to_hour("asked_at").alias("asked_hour")
    )
    return (
        comparison.where(isnotnull("said_low") | isnotnull("due_low"))
        .join(request_hours, "request_id", "left")
        .withColumn("grade", grade)
        .groupBy("asked_hour", "metric_name")
        .agg(
            count_distinct("request_id").alias("request_count"),
            count("*").alias("figure_count"),
            *[count_if(col("grade") == name).alias(f"{name}_count") for name in grades],
            count_if(isnotnull("due_low") & ~matches_expected("settled_low")).alias(
                "drifted_count"
            ),
        )
        .withColumn("agreement_rate", col("agreeing_count") / col("figure_count"))
    )


def _compare_answer_sets(
    answer_sets: Sequence[DataFrame], labels: Sequence[str]
) -> DataFrame:
    """Return each set's min and max value per answer key, wrapped in structs to distinguish null from missing."""
    labelled = [
        df.select(*_ANSWER_KEY, "metric_value", lit(label).alias("of"))
        for df, label in zip(answer_sets, labels)
    ]
    aggregates = [
        agg_fn(when(col("of") == label, struct("metric_value"))).alias(
            f"{label}_{suffix}"
        )
        for label in labels
        for suffix, agg_fn in (("low", F.min), ("high", F.max))
    ]
    return reduce(DataFrame.union, labelled).groupBy(*_ANSWER_KEY).agg(*aggregates)
