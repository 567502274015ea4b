"""Normalize and group error messages by masking their request-specific parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    trim,
    xxhash64,
)

from logvitals.functions import graph
from logvitals.functions.joins import with_totals
from logvitals.functions.measures import weighted_mode, is_error
from logvitals.functions.text import ascii_lower, mask_digits
from logvitals.operators.gold import minute_bucket
from logvitals.sources.scratch import materialize

_DEPENDENCY_PLACEHOLDER = "<dependency>"
_STACK_FRAMES_PATTERN = r"(?:\r?\n[ \t]++at [^\n]*+)++"


def signature(message: Column) -> Column:
    """Return a message's first line with numbers, ASCII case and spacing normalized. Null becomes an empty string."""
    first_line = substring_index(coalesce(message, lit("")), "\n", 1)
    return trim(regexp_replace(mask_digits(ascii_lower(first_line)), r"[ \t]+", " "))


def template(message: Column, dependency: Column) -> Column:
    """Normalize a full message, replacing numbers and its dependency with placeholders and stripping stack frames."""
    masked = replace(
        message, coalesce(dependency, lit("")), lit(_DEPENDENCY_PLACEHOLDER)
    )
    return trim(
        regexp_replace(
            mask_digits(lower(regexp_replace(masked, _STACK_FRAMES_PATTERN, ""))),
            r"\s+",
            " ",
        )
    )


def error_signatures(events: DataFrame) -> DataFrame:
    """Group each service's errors by signature, with first and last seen timestamps and an example event."""
    first_event = F.min(struct("event_ts", "event_id"))
    return (
        events.where(is_error())
        .groupBy("service", signature(col("message")).alias("signature"))
        .agg(
            count("*").alias("error_count"),
            count_distinct("message").alias("message_count"),
            first_event["event_ts"].alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
            first_event["event_id"].alias("example_event_id"),
        )
    )


def frequent_messages(events: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the patterns that account for at least ``min_percent`` of error messages across all services.

    Counts are partially aggregated before the shuffle, so exact counts cost little more than a sketch would.
    """
    counts = materialize(
        events.where(is_error() & isnotnull("message"))
        .groupBy(mask_digits(col("message")).alias("pattern"))
        .agg(count("*").alias("estimated_count"))
    )
    total = lit(counts.agg(F.sum("estimated_count")).first()[0]).cast("bigint")
    return counts.where(100 * col("estimated_count") >= min_percent * total).withColumn(
        "total_errors", total
    )


def cluster_message_templates(
    events: DataFrame, min_share: float = 0.1, min_cooccurrences: int = 2
) -> DataFrame:
    """Cluster message templates that describe the same failure. Return one row per template with its ``family``.

    Two templates, regardless of language, are linked if they repeatedly co-occur in the same ``occasion``, a
    (service, minute, dependency) group, or if they differ only in the dependency name. Each family is named after
    its most frequent template. Each template gets at most a few edges, which avoids a pairwise comparison.
    """
    occurrences = materialize(
        events.where(is_error() & col("message").rlike(r"\S"))
        .groupBy(
            template(col("message"), col("dependency")).alias("template"),
            struct("service", minute_bucket(), "dependency").alias("occasion"),
        )
        .agg(count("*").alias("errors"), F.min("event_ts").alias("first_seen"))
    )
    templates = materialize(
        occurrences.groupBy("template")
        .agg(
            F.sum("errors").alias("error_count"),
            count("*").alias("occasions"),
            count_distinct("occasion.service").alias("service_count"),
            F.min("first_seen").alias("first_seen"),
        )
        .withColumn("node", struct((-col("error_count")).alias("rarity"), "template"))
    )
    edges = _link_cooccurring_templates(
        occurrences, templates, min_share, min_cooccurrences
    ).union(_link_dependency_variants(occurrences, templates))
    components = graph.connected_components(templates, edges).select(
        col("component.template").alias("family"),
        "template",
        "error_count",
        "service_count",
        "first_seen",
    )
    family_aggs = {
        "family_size": (F.sum, lit(1)),
        "family_errors": (F.sum, "error_count"),
    }
    return with_totals(components, ["family"], ["template"], **family_aggs)


def _link_cooccurring_templates(
    occurrences: DataFrame,
    templates: DataFrame,
    min_share: float,
    min_cooccurrences: int,
) -> DataFrame:
    """Link each template to the more frequent template it usually co-occurs with.

    The candidate target in each ``occasion`` group is the template with the most errors overall. An edge is kept if
    its target accounts for at least half of the groups in which the source is not itself the target, at least
    ``min_share`` of all the source's groups, and at least ``min_cooccurrences`` groups.
    """
    node_occurrences = occurrences.join(templates, "template").select(
        "occasion", "occasions", col("node").alias("source")
    )
    min_support = greatest(
        F.sum("count") / 2, min_share * col("occasions"), lit(min_cooccurrences)
    )
    return (
        with_totals(
            node_occurrences, ["occasion"], ["source"], target=(F.min, "source")
        )
        .where(col("source") != col("target"))
        .groupBy("source", "occasions", "target")
        .count()
        .groupBy("source", "occasions")
        .agg(
            weighted_mode(col("target"), col("count")).alias("target"),
            (F.max("count") >= min_support).alias("is_usual"),
        )
        .where("is_usual")
        .select("source", "target")
    )


def _link_dependency_variants(
    occurrences: DataFrame, templates: DataFrame
) -> DataFrame:
    """Link each template containing a known dependency name to the variant with the placeholder instead."""
    dependency_names = occurrences.select(
        lower("occasion.dependency").alias("word")
    ).distinct()
    tokens = array_distinct(regexp_extract_all("template", lit(r"[^ :,;()]+"), 0))
    # Key the exploded tokens by template hash to avoid shuffling the template text, which can be very long.
    hashed_templates = templates.withColumn("hash", xxhash64("template"))
    return (
        hashed_templates.select("hash", explode(tokens).alias("word"))
        .join(dependency_names, "word", "left_semi")
        .join(hashed_templates, "hash")
        .select(
            col("node").alias("source"),
            replace("template", "word", lit(_DEPENDENCY_PLACEHOLDER)).alias("template"),
        )
        .join(templates, "template")
        .select("source", col("node").alias("target"))
    )
