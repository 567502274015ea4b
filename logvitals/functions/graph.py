"""Graph algorithms implemented as iterative joins over an edge table ``(source, target)``.

Intermediate results are written to the shared checkpoint directory, which truncates lineage and limits recomputation
after an executor failure to a few iterations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    zeroifnull,
)

from logvitals.functions.joins import with_totals
from logvitals.sources.scratch import reliable_checkpoint, materialize

_HUB_SALTS = 64
_STEPS_PER_CHECKPOINT = 5


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return ``(source, target, hops)`` from each node to every other reachable node, using breadth-first search."""
    distinct_edges = materialize(
        edges.select("source", "target")
        .where(col("source") != col("target"))
        .distinct()
    )
    next_hops = distinct_edges.toDF("via", "target")
    levels = [distinct_edges.withColumn("hops", lit(1))]
    while True:
        visited = reduce(DataFrame.unionByName, levels)
        frontier = materialize(
            levels[-1]
            .select("source", col("target").alias("via"))
            .join(next_hops, "via")
            .where(col("source") != col("target"))
            .select("source", "target")
            .distinct()
            .join(visited, ["source", "target"], "left_anti")
            .withColumn("hops", lit(len(levels) + 1))
        )
        if frontier.isEmpty():
            return visited
        levels.append(frontier)


def follow_chains(edges: DataFrame, scope_col: str) -> DataFrame:
    """Follow the path from each node until it ends or cycles, in a graph where each node has at most one target.

    ``edges`` has one row per ``scope_col`` and ``source``; a null ``target`` ends a chain. The result adds ``path`` and
    ``is_cycle``. Uses pointer jumping: each iteration appends the path found so far from the next node, doubling the
    distance covered.
    """
    is_active = col("target").isNotNull() & ~array_contains("path", col("target"))
    paths = materialize(
        edges.select(scope_col, "source", "target", array("source").alias("path"))
    )
    while not paths.where(is_active).isEmpty():
        next_paths = paths.toDF(scope_col, "target", "next_target", "next_path")
        extended = (
            paths.where(is_active)
            .join(next_paths, [scope_col, "target"], "left")
            .select(
                scope_col,
                "source",
                col("next_target").alias("target"),
                array_union("path", coalesce("next_path", array("target"))).alias(
                    "path"
                ),
            )
        )
        paths = materialize(paths.where(~is_active).unionByName(extended))
    return paths.select(
        scope_col, "source", "path", col("target").isNotNull().alias("is_cycle")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank as ``(node, score)``, with scores summing to 1.

    ``edges`` must be materialized and contain distinct edges with a ``weight``. Teleport mass and the scores of
    dangling nodes are distributed uniformly. That uniform share is stored once, on a virtual hub node with a null id,
    which represents every node and so has all their transitions. Each iteration is then one join and one aggregation,
    with no global total to collect in between.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    node_ids = edges.select(
        explode(array("source", "target")).alias("source")
    ).distinct()
    nodes = materialize(node_ids.join(out_weights, "source", "left"))
    node_count = max(nodes.count(), 1)
    hub = lit(None).cast(edges.schema["source"].dataType)

    edge_share = damping * col("weight") / col("out_weight")
    teleport_share = when(isnull("out_weight"), 1.0).otherwise(1 - damping) / node_count
    node_transitions = edges.join(nodes, "source").select(
        "source", "target", edge_share.alias("share")
    )
    node_transitions = node_transitions.union(
        nodes.select("source", hub, teleport_share)
    ).withColumn("salt", lit(0))
    hub_transitions = (
        node_transitions.groupBy("target")
        .agg(F.sum("share").alias("share"))
        .withColumns({"source": hub, "salt": pmod(F.hash("target"), _HUB_SALTS)})
    )
    transitions = materialize(node_transitions.unionByName(hub_transitions))

    salts = explode(
        sequence(lit(0), when(isnull("node"), _HUB_SALTS - 1).otherwise(0))
    ).alias("node_salt")
    join_condition = col("source").eqNullSafe(col("node")) & (
        col("salt") == col("node_salt")
    )
    target_node = col("target").alias("node")
    incoming_rank = F.sum(col("held") * col("share")).alias("held")
    ranks = edges.sparkSession.range(1).select(
        hub.alias("node"), lit(1 / node_count).alias("held")
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            ranks.select("*", salts)
            .join(transitions, join_condition)
            .groupBy(target_node)
            .agg(incoming_rank)
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = reliable_checkpoint(ranks)
    uniform_share = (
        ranks.where(isnull("node")).agg(zeroifnull(F.sum("held"))).first()[0]
    )
    node_ranks = nodes.select(col("source").alias("node")).join(ranks, "node", "left")
    return node_ranks.select(
        "node", (zeroifnull("held") + uniform_share).alias("score")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node in each ``node``'s connected component (possibly itself).

    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). It converges in few iterations even on long chains, and only computes a minimum per node.
    """
    current_edges = materialize(_orient_edges(edges.select("source", "target")))
    while not _is_star_forest(current_edges):
        neighbours = _with_min_neighbour(
            current_edges.union(current_edges.select("target", "source"))
        )
        large_star = materialize(
            _orient_edges(
                neighbours.where(col("target") > col("source")).select(
                    "target", "lowest"
                )
            )
        )
        small_star = _with_min_neighbour(large_star).select(
            explode(array("source", "target")), "lowest"
        )
        current_edges = materialize(_orient_edges(small_star))
    labelled = nodes.join(current_edges.toDF("node", "component"), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Orient each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    left_col, right_col = pairs.columns
    oriented = pairs.select(
        greatest(left_col, right_col).alias("source"),
        least(left_col, right_col).alias("target"),
    )
    return oriented.where(col("source") != col("target")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the smallest node among each edge's source and its neighbours."""
    return with_totals(
        edges, ["source"], ["target"], lowest=(F.min, least("source", "target"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("source", "target")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.where((col("side") == 0) & (col("degree") > 1)).isEmpty()
