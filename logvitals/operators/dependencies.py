"""Infer the service dependency graph from logs and analyze how failures propagate through it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    element_at,
    explode,
    isnotnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from logvitals.functions import graph
from logvitals.functions.joins import with_totals
from logvitals.functions.measures import (
    DEGRADED_ERROR_RATE,
    weighted_mode,
    is_error,
    latency_percentile,
    ratio,
    request_counts,
)
from logvitals.operators import incidents
from logvitals.operators.gold import hour_bucket, minute_bucket
from logvitals.operators.incidents import INCIDENT_KEY
from logvitals.sources.scratch import materialize


def dependency_health(events: DataFrame) -> DataFrame:
    """Aggregate callers, call counts and latency per dependency and hour, with the error rate from its own logs."""
    key_cols = ["dependency", "hour_bucket"]
    call_latency = when(isnotnull("dependency"), col("latency_ms")).alias("latency_ms")
    counts = materialize(
        events.groupBy("service", "dependency", hour_bucket(), call_latency).agg(
            *request_counts()
        )
    )
    calls = counts.where(isnotnull("dependency"))
    call_metrics = calls.groupBy(key_cols).agg(
        F.sum("request_count").alias("event_count"),
        F.sum("error_count").alias("error_count"),
        latency_percentile(95, col("request_count")),
    )
    callers = (
        calls.groupBy(*key_cols, "service")
        .agg(F.sum("request_count").alias("calls"))
        .groupBy(key_cols)
        .agg(
            count("*").alias("caller_count"),
            weighted_mode(col("service"), col("calls")).alias("top_caller"),
        )
    )
    own_error_rates = counts.groupBy(
        col("service").alias("dependency"), "hour_bucket"
    ).agg(ratio(F.sum("error_count"), F.sum("request_count")).alias("own_error_rate"))
    return (
        call_metrics.join(callers, key_cols)
        .join(own_error_rates, key_cols, "left")
        .select(
            *key_cols,
            "event_count",
            "error_count",
            "caller_count",
            "p95_latency_ms",
            "top_caller",
            "own_error_rate",
        )
    )


def cascade_root_causes(
    events: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Trace each degraded service minute to its root cause, following the dependency with the most errors per hop."""
    edges = (
        events.groupBy("service", minute_bucket(), "dependency")
        .agg(*request_counts())
        .groupBy(col("service").alias("source"), "minute_bucket")
        .agg(
            ratio(F.sum("error_count"), F.sum("request_count")).alias("error_rate"),
            weighted_mode(col("dependency"), col("error_count")).alias("target"),
        )
        .where(col("error_rate") >= threshold)
    )
    return graph.follow_chains(edges, "minute_bucket").select(
        col("source").alias("service"),
        "minute_bucket",
        element_at("path", -1).alias("root_cause"),
        (size("path") - 1).alias("hops"),
        col("path").alias("blame_path"),
        "is_cycle",
    )


def blast_radius(events: DataFrame) -> DataFrame:
    """Return every service that each dependency's failure can affect, directly or transitively."""
    reachable = graph.shortest_hops(
        events.select(col("dependency").alias("source"), col("service").alias("target"))
    )
    with_counts = with_totals(reachable, ["source"], ["target"], size=(F.sum, lit(1)))
    return with_counts.toDF("dependency", "service", "hops", "affected_count")


def blame_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score services and external systems with PageRank over the dependency graph, weighted by error count."""
    edges = materialize(
        events.where(is_error() & (col("dependency") != col("service")))
        .groupBy(col("service").alias("source"), col("dependency").alias("target"))
        .agg(count("*").alias("weight"))
    )
    inbound_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    return (
        graph.page_rank(edges, iterations, damping)
        .join(inbound_weights, "node", "left")
        .select(
            col("node").alias("node_name"),
            zeroifnull("weight").alias("blamed_errors"),
            col("score").alias("blame_score"),
        )
    )


def incident_clusters(
    events: DataFrame, gold: DataFrame, threshold: float = DEGRADED_ERROR_RATE
) -> DataFrame:
    """Cluster concurrent incidents into outages through their suspected dependencies.

    Incidents that share a suspected dependency in the same minute are grouped together, along with that dependency's
    own incident. Linking each to the earliest of them yields the same connected components as linking every pair.
    """
    minute_index = incidents.build_minute_index(gold, threshold)
    suspected_deps = incidents.find_suspected_dependencies(
        incidents.join_incident_events(events.where(is_error()), minute_index)
    )
    incident_id = struct("start_minute", "service")
    link_names = array_compact(array("service", "suspected_dependency"))
    link_keys = materialize(
        minute_index.join(suspected_deps, INCIDENT_KEY, "left").select(
            incident_id.alias("source"),
            "minute_bucket",
            explode(link_names).alias("name"),
        )
    )
    edges = with_totals(
        link_keys, ["name", "minute_bucket"], ["source"], target=(F.min, "source")
    )
    nodes = minute_index.where(col("minute_bucket") == col("start_minute")).select(
        incident_id.alias("node")
    )
    components = graph.connected_components(nodes, edges)
    return with_totals(
        components, ["component"], ["node"], cluster_size=(F.sum, lit(1))
    ).select(
        "node.service",
        "node.start_minute",
        col("component.service").alias("lead_service"),
        col("component.start_minute").alias("lead_start_minute"),
        "cluster_size",
    )
