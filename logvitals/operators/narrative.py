"""Generate plain-text root cause reports for use in tickets or as grounding context for an assistant.

Sentences are templates populated from the incident's metrics. Each recommendation is included only when the
supporting evidence is present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from logvitals.functions import clock
from logvitals.functions.measures import DEGRADED_ERROR_RATE, is_error
from logvitals.functions.text import format_percent
from logvitals.operators import incidents
from logvitals.operators.incidents import INCIDENT_KEY
from logvitals.sources.scratch import materialize

# A failed request with at least this latency was probably blocked waiting on a resource.
_SLOW_FAILURE_MS = 2_000
# Error counts below this may be noise and do not justify changing a service.
_MIN_ERRORS = 3
_MAX_LISTED_NAMES = 10

# Section column names mapped to their headings, in report order.
_SECTIONS = {
    "summary": "Summary",
    "start_time": "Start time",
    "impact": "Impact",
    "timeline": "Timeline",
    "suspected_root_cause": "Suspected root cause",
    "next_steps": "Next steps",
}

_format = format_string


def build_narratives(
    events: DataFrame, gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Return one row per incident with the report sections and the full ``report`` text."""
    sections = _build_report_facts(events, gold, threshold).select(
        *INCIDENT_KEY,
        incidents.summary_text(),
        clock.format_utc("start_minute").alias("start_time"),
        _impact_text().alias("impact"),
        _timeline_text().alias("timeline"),
        _root_cause_text().alias("suspected_root_cause"),
        _next_steps_text().alias("next_steps"),
    )
    report = concat_ws(
        "\n", *[concat(lit(f"{title}: "), name) for name, title in _SECTIONS.items()]
    )
    return sections.withColumn("report", report).drop("start_time")


def _build_report_facts(
    events: DataFrame, gold: DataFrame, threshold: float
) -> DataFrame:
    minutes = materialize(incidents.get_incident_minutes(gold, threshold))
    errors = materialize(
        incidents.join_incident_events(events.where(is_error()), minutes)
    )
    incidents_with_cause = materialize(
        incidents.with_suspected_cause(incidents.aggregate_incidents(minutes), errors)
    )
    suspected_dependencies = incidents_with_cause.select(
        *INCIDENT_KEY, "suspected_dependency"
    )

    timeline_stats = minutes.groupBy(INCIDENT_KEY).agg(
        min_by("error_rate", "minute_bucket").alias("opening_rate"),
        F.min(struct(-col("error_rate"), "minute_bucket"))["minute_bucket"].alias(
            "peak_minute"
        ),
    )
    error_stats = (
        errors.join(suspected_dependencies, INCIDENT_KEY)
        .groupBy(INCIDENT_KEY)
        .agg(
            count_if(col("dependency") == col("suspected_dependency")).alias(
                "blaming_errors"
            ),
            count_if(col("latency_ms") >= _SLOW_FAILURE_MS).alias("slow_errors"),
            count_if(col("status_code") == 503).alias("unavailable_errors"),
        )
    )
    dependency_minutes = minutes.select(
        col("service").alias("suspected_dependency"), "minute_bucket"
    )
    overlap = (
        minutes.join(
            suspected_dependencies.where(col("suspected_dependency") != col("service")),
            INCIDENT_KEY,
        )
        .join(
            dependency_minutes, ["suspected_dependency", "minute_bucket"], "left_semi"
        )
        .groupBy(INCIDENT_KEY)
        .agg(count("*").alias("shared_minutes"))
    )
    next_minute_rates = gold.select(
        "service",
        clock.add_minutes("minute_bucket", -1).alias("end_minute"),
        col("error_rate").alias("rate_after"),
    )
    return (
        incidents.with_affected_scope(incidents_with_cause, errors)
        .join(timeline_stats, INCIDENT_KEY)
        .join(error_stats, INCIDENT_KEY, "left")
        .join(overlap, INCIDENT_KEY, "left")
        .join(next_minute_rates, ["service", "end_minute"], "left")
    )


def _join_sentences(*sentences: Column) -> Column:
    """Concatenate the non-null sentences, separated by spaces."""
    return concat_ws(" ", *sentences)


def _is_error_majority(count_column: str) -> Column:
    return col(count_column) * 2 > col("error_count")


def _has_few_errors() -> Column:
    return col("error_count") < _MIN_ERRORS


def _impact_text() -> Column:
    def format_list(title: str, column: str) -> Column:
        shown = array_join(F.slice(column, 1, _MAX_LISTED_NAMES), ", ")
        overflow = size(column) - _MAX_LISTED_NAMES
        return when(
            overflow > 0, _format(f"{title} hit: %s and %d more.", shown, overflow)
        ).when(size(column) > 0, _format(f"{title} hit: %s.", shown))

    return _join_sentences(
        _format(
            "%d of %d requests failed. Known traces hit: %d.",
            "error_count",
            "request_count",
            "failed_traces",
        ),
        when(
            isnotnull("worst_p95_latency_ms"),
            _format("P95 latency reached %.0f ms.", "worst_p95_latency_ms"),
        ),
        format_list("Endpoints", "endpoints"),
        format_list("Regions", "regions"),
    )


def _timeline_text() -> Column:
    start_time = clock.format_utc("start_minute")
    end_time = clock.format_utc(clock.add_minutes("end_minute", 1))
    peak_text = _format(
        "It peaked at %s at %s.",
        format_percent(col("peak_error_rate")),
        clock.format_utc("peak_minute"),
    )
    recovered_text = _format(
        "At %s it was back to %s.", end_time, format_percent(col("rate_after"))
    )
    unconfirmed_text = _format(
        "No requests are on record for %s, so recovery is not confirmed.", end_time
    )
    return _join_sentences(
        _format(
            "At %s the error rate stood at %s.",
            start_time,
            format_percent(col("opening_rate")),
        ),
        when(col("peak_minute") > col("start_minute"), peak_text),
        when(isnotnull("rate_after"), recovered_text).otherwise(unconfirmed_text),
    )


def _root_cause_text() -> Column:
    dependency_text = _format(
        "%d of %d errors blame '%s'.",
        "blaming_errors",
        "error_count",
        "suspected_dependency",
    )
    no_dependency_text = (
        "No error names a dependency, so the fault is probably in the service itself."
    )
    cascade_text = _format(
        "It was itself degraded in %d of these minutes, which points to a cascade.",
        "shared_minutes",
    )
    return _join_sentences(
        when(isnotnull("suspected_dependency"), dependency_text).otherwise(
            no_dependency_text
        ),
        when(col("shared_minutes") > 0, cascade_text),
        when(
            isnotnull("top_message"),
            _format('The commonest message is "%s".', "top_message"),
        ),
        when(
            _has_few_errors(),
            _format(
                "The evidence is thin: only %d of the requests failed.", "error_count"
            ),
        ),
    )


def _next_steps_text() -> Column:
    dependency = col("suspected_dependency")
    return _join_sentences(
        when(
            col("shared_minutes") > 0,
            _format("Page the owners of '%s' and work its incident first.", dependency),
        )
        .when(
            dependency.isNotNull(),
            _format("Check the health and recent changes of '%s'.", dependency),
        )
        .when(
            _has_few_errors(),
            _format("Watch %s for more failures before changing anything.", "service"),
        )
        .otherwise(
            _format(
                "Look for a release or setting of %s that changed just before, and undo it.",
                "service",
            )
        ),
        when(
            _is_error_majority("slow_errors"),
            "Most failures were slow: look for exhausted connection pools, and shorten timeouts or trip a breaker.",
        ),
        when(
            _is_error_majority("unavailable_errors"),
            "Most failures were 503s: add capacity or shed load, and limit retries.",
        ),
        when(
            (size("regions") == 1) & (col("error_count") > 1),
            _format(
                "Only %s saw errors: consider moving traffic away from it.",
                get("regions", 0),
            ),
        ),
        when(
            isnull("rate_after"),
            "Confirm that the service is up and its logs are arriving.",
        ),
    )
