"""An exact Jaccard similarity self-join of documents on word shingles, implemented as a metric-space join.

1. Exact duplicates, and near duplicates that differ only in shingles unique to them, are collapsed into one *node*
   and add no further cost.
2. Nearly all document pairs are at distance 1, where pivots cannot separate them. The data is therefore partitioned by
   prefix filtering first: nodes connected by their rarest shingles form a root *region*, and no link crosses regions.
3. Pivots partition a region into Voronoi cells, documents near a boundary are replicated using triangle-inequality
   windows, and each cell becomes a new region (see :mod:`voronoi`). Spark runs the levels too large for one task.
4. A large region that pivots cannot split is a dense cluster of near duplicates. Its *core*, the nodes close to its
   pivot, is linked by the triangle inequality alone. The remaining nodes are compared in bounded-size tiles.

Tasks return link counts and a spanning forest rather than individual pairs.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from logvitals.functions.joins import with_totals
from logvitals.functions.ordered import top_per_key
from logvitals.llm import arrays, shingles, voronoi
from logvitals.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarise_links,
    with_components,
)
from logvitals.llm.rows import nest_columns, deduplicate_by_id, unnest_columns
from logvitals.sources.scratch import materialize, materialize_result

# Minimum weight of a set, in shingles. A task holds a matrix of all its sets, so even small sets take up memory.
_MIN_WEIGHT = 1024
_REGION_SCHEMA = (
    "region bigint, radius double, parent_weight bigint, "
    "node bigint, copies bigint, shingles binary, at_home boolean, to_pivot double"
)


def similarity_join(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    count_links: bool = True,
    task_shingles: int = 1_500_000,
) -> DataFrame:
    """Self-join ``(doc_id, text)`` rows by similarity and return ``(doc_id, n_shingles, component_id, n_links)``.

    Two documents are linked if the Jaccard similarity of their sets of ``shingle_size``-word shingles is at least
    ``threshold``. Shingles are compared by 64-bit hash. ``component_id`` is the smallest id in the connected component,
    and ``n_links`` is the number of other documents linked directly. Setting ``count_links=False`` omits that column
    and needs far fewer comparisons for dense clusters of near duplicates. ``task_shingles`` bounds memory per task and
    does not affect the result.

    Null or blank texts have no shingles and are never linked; long texts are not truncated. Rows are deduplicated by
    ``doc_id``, keeping the greatest text. Rows with a null id are never linked and have a null ``component_id``. Other
    columns are ignored, and empty input produces an empty result.
    """
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError("threshold must lie in (0, 1], and width be 1 or more")
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    max_distance = float(1 - min_similarity)
    # Sets within max_distance / 2 of a pivot all link directly; those within max_distance at least connect through it.
    core_radius = (max_distance / 2 if count_links else max_distance) - voronoi.EPSILON

    def build_result() -> DataFrame:
        digest = when(isnotnull("doc_id"), col("digest"))
        shingle_sets = materialize(
            shingles.with_prefixes(documents, shingle_size, min_similarity).withColumn(
                "digest", digest
            )
        )
        candidates = shingle_sets.where(isnotnull("digest"))
        nodes = materialize(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("copies"),
                *[first(name).alias(name) for name in ("shingles", "prefix")],
            )
        )
        regions = _leaf_regions(
            _root_regions(nodes, max_distance), max_distance, core_radius, task_shingles
        )
        link_summaries = materialize(
            _find_links(regions, min_similarity, task_shingles)
        )
        node_stats = (
            with_components(nodes.select("node", "digest", "copies"), link_summaries)
            .join(
                link_summaries.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .select(
                "digest",
                "component",
                (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            )
        )
        all_documents = candidates.join(node_stats, "digest").unionByName(
            shingle_sets.where(isnull("digest")), allowMissingColumns=True
        )
        link_columns = [zeroifnull("n_links").alias("n_links")] if count_links else []
        return all_documents.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
            *link_columns,
        )

    return materialize_result(documents.sparkSession, build_result)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each :func:`similarity_join` component.

    All columns are preserved, and rows with a null id are always kept.
    """
    components = similarity_join(documents, threshold, shingle_size, count_links=False)
    duplicates = components.where(col("doc_id") != col("component_id"))
    deduplicated = deduplicate_by_id(
        nest_columns(documents, doc_id=col("doc_id").cast("bigint")),
        "doc_id",
        [desc("row.text")],
    )
    return unnest_columns(deduplicated.join(duplicates, "doc_id", "left_anti"))


def _root_regions(nodes: DataFrame, max_distance: float) -> DataFrame:
    """Group nodes connected by shared prefix (rarest) shingles into regions, dropping nodes that share none."""
    postings = nodes.select("node", explode("prefix").alias("shingle"))
    postings_with_root = with_totals(
        postings, ["shingle"], ["node"], root=(F.min, "node")
    )
    edges = materialize(
        postings_with_root.where(col("node") != col("root"))
        .select("node", "root")
        .distinct()
    )
    endpoints = edges.select(explode(array("node", "root")).alias("node"))
    return with_components(nodes.join(endpoints, "node", "left_semi"), edges).select(
        col("component").alias("region"),
        lit(voronoi.initial_radius(max_distance)).alias("radius"),
        lit(None).cast("bigint").alias("parent_weight"),
        "node",
        "copies",
        "shingles",
        lit(True).alias("at_home"),
        lit(1.0).alias("to_pivot"),
    )


def _leaf_regions(
    regions: DataFrame, max_distance: float, core_radius: float, task_capacity: int
) -> DataFrame:
    """Split regions until each fits in one task or is a dense cluster that cannot be split further.

    Rows in dense clusters include their region's statistics; these columns are null for all other rows.
    """
    weight = greatest(length("shingles") / 8, lit(_MIN_WEIGHT)).cast("bigint")
    in_core = col("in_core")
    has_shrunk = coalesce(
        F.sum(weight) <= voronoi.RADIUS_DECAY * F.max("parent_weight"), lit(True)
    )
    # If most sets are within max_distance of the pivot, splitting would replicate nearly all of them into each cell.
    is_sparse = F.sum((col("to_pivot") > max_distance).cast("int")) * 2 > F.count("*")
    region_aggregates = [
        F.sum(weight).alias("weight"),
        (has_shrunk & is_sparse).alias("is_due"),
        F.sum(when(in_core, weight).otherwise(0)).alias("core_weight"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.sum(when(in_core & col("at_home"), col("copies")).otherwise(0)).alias(
            "core_home_copies"
        ),
        F.min(when(in_core, col("node"))).alias("core_root"),
    ]
    leaves = []
    while True:
        regions = materialize(
            regions.withColumn("in_core", col("to_pivot") <= core_radius)
        )
        oversized_regions = materialize(
            regions.groupBy("region")
            .agg(*region_aggregates)
            .where(col("weight") > task_capacity)
        )
        regions_with_stats = regions.join(oversized_regions, "region", "left")
        leaves.append(regions_with_stats.where("is_due IS NOT TRUE"))
        if oversized_regions.where("is_due").isEmpty():
            return reduce(DataFrame.unionByName, leaves)
        regions = _split_regions(
            regions_with_stats.where("is_due"), max_distance, task_capacity
        )


def _split_regions(
    regions: DataFrame, max_distance: float, task_capacity: int
) -> DataFrame:
    """Run one level of Voronoi partitioning. All chunks of a region get the same sample, so they derive the same cells."""

    def assign_to_cells(chunk: pa.Table, sample: pa.Table) -> pa.Table:
        if not len(chunk):
            return pa.table({})
        region_id, radius, weight = (
            chunk[name][0].as_py() for name in ("region", "radius", "weight")
        )
        is_primary = chunk["at_home"].to_numpy()
        cells = voronoi.split(
            _unpack_shingle_sets(chunk),
            is_primary,
            _unpack_shingle_sets(sample.sort_by("place")),
            radius,
            max_distance,
        )
        cell_sizes = [len(cell.members) for cell in cells]
        cell_ids = arrays.mix64(
            arrays.mix64(np.array([region_id]))
            + np.arange(1, len(cells) + 1, dtype=np.uint64)
        )
        members = chunk.take(np.concatenate([cell.members for cell in cells]))
        return pa.table(
            {
                "region": np.repeat(cell_ids.view(np.int64), cell_sizes),
                "radius": np.repeat([cell.radius for cell in cells], cell_sizes),
                "parent_weight": np.full(len(members), weight),
                **{name: members[name] for name in ("node", "copies", "shingles")},
                "at_home": np.concatenate([cell.at_home for cell in cells]),
                "to_pivot": np.concatenate([cell.to_pivot for cell in cells]),
            }
        )

    num_chunks = ceil(col("weight") / task_capacity)
    hash_order = [xxhash64("region", "node"), "node"]
    sample = top_per_key(
        regions.where("at_home"), ["region"], hash_order, voronoi.SAMPLE_SIZE, "place"
    )
    # Re-alias every column: Spark prunes columns from one side of a cogroup if they are shared with the other side.
    replicated_samples = sample.select(
        "region", _explode_range(num_chunks), "place", "shingles"
    ).toDF("of", "chunk", "place", "shingles")
    chunked = regions.withColumn("chunk", pmod(xxhash64("node"), num_chunks))
    return (
        chunked.groupBy("region", "chunk")
        .cogroup(replicated_samples.groupBy("of", "chunk"))
        .applyInArrow(assign_to_cells, _REGION_SCHEMA)
    )


def _find_links(
    regions: DataFrame, min_similarity: Fraction, task_capacity: int
) -> DataFrame:
    """Return ``(node, links, root)`` per tile: each node's count of linked documents and its local component root."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        node_ids, copy_counts, chunk_ids, is_primary = (
            tile[name].to_numpy() for name in ("node", "copies", "chunk", "at_home")
        )
        pair_batches = voronoi.find_neighbours(
            _unpack_shingle_sets(tile),
            is_primary,
            tile["radius"][0].as_py(),
            min_similarity,
        )
        src, dst = np.concatenate([np.zeros((0, 2), int), *pair_batches]).T
        if tile["low"][0] != tile["high"][0]:
            is_cross_chunk = chunk_ids[src] != chunk_ids[dst]
            src = src[is_cross_chunk]
            dst = dst[is_cross_chunk]
        return summarise_links(node_ids, copy_counts, src, dst)

    # Outer (non-core) chunks are numbered first, then core chunks. Each chunk is paired with every outer chunk.
    is_dense_cluster = isnotnull("weight")
    in_core = is_dense_cluster & col("in_core")
    num_outer_chunks = when(
        is_dense_cluster, ceil(2 * (col("weight") - col("core_weight")) / task_capacity)
    ).otherwise(1)
    num_core_chunks = when(
        is_dense_cluster, ceil(2 * col("core_weight") / task_capacity)
    ).otherwise(0)
    node_hash = xxhash64("node")
    chunk_id = when(
        in_core, num_outer_chunks + pmod(node_hash, num_core_chunks)
    ).otherwise(pmod(node_hash, num_outer_chunks))
    paired_chunk_id = _explode_range(
        when(in_core, num_outer_chunks).otherwise(num_outer_chunks + num_core_chunks)
    )
    tile_summaries = (
        regions.select(
            "region",
            "radius",
            "node",
            "copies",
            "shingles",
            "at_home",
            chunk_id.alias("chunk"),
            paired_chunk_id,
        )
        .withColumns({"low": least("chunk", "col"), "high": greatest("chunk", "col")})
        .groupBy("region", "low", "high")
        .applyInArrow(compare_tile, LINK_SUMMARY_SCHEMA)
    )
    core_link_count = when(
        col("at_home"), col("core_copies") - col("copies")
    ).otherwise(col("core_home_copies"))
    return tile_summaries.union(
        regions.where(in_core).select("node", core_link_count, "core_root")
    )


def _explode_range(count: Column) -> Column:
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def _unpack_shingle_sets(table: pa.Table) -> list[np.ndarray]:
    values, offsets = arrays.binary_to_ragged(table["shingles"], np.uint64)
    return np.split(values, offsets[1:-1])
