"""Near-duplicate detection for embeddings, using random-projection LSH and a multi-pass sorted neighbourhood search.

Each pass computes a signature per vector from the signs of random projections and sorts by it, which places vectors
with similar directions close together. Each vector is compared with a window of its neighbours in that order. The
window is extended to cover the vector's whole *run*, the LSH bucket of vectors sharing its signature prefix, so recall
is no worse for a large cluster of near duplicates than for a single pair. Windows are processed in bounded-size tiles.

Each vector carries its window bounds for all passes, so a pair is counted only in the first pass where it is a
candidate. This deduplicates matches across passes without materialising the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from logvitals.functions.joins import with_totals
from logvitals.functions.ordered import with_running_aggregates
from logvitals.llm import arrays, tasks
from logvitals.llm.components import (
    LINK_SUMMARY_SCHEMA,
    summarise_links,
    with_components,
)
from logvitals.llm.rows import is_finite, deduplicate_by_id
from logvitals.sources.scratch import materialize, materialize_result

_SIGNATURE_BITS = 60
_SWEEP_KEYS = ["sweep", "label", "width"]


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    passes: int = 12,
    window: int = 32,
    run_bits: int = 20,
    block: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find near duplicates in ``(vec_id, embedding, label)`` rows and return ``(vec_id, n_links, component_id, kept)``.

    Two vectors with the same label are linked if they are candidates in any pass and their cosine similarity, in double
    precision, is at least ``threshold``. See :func:`recall_lower_bound` for the probability of finding a pair.
    ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``. Each task
    compares two blocks of ``block`` vectors; the block size does not affect the result.

    Null, zero and non-finite vectors are never linked, nor are those with a null label or id. Vectors with different
    dimensions are not linked to each other. Rows are deduplicated by id, keeping the greatest embedding. Other columns
    are ignored, and empty input produces an empty result.
    """
    if (
        not 0 < run_bits <= _SIGNATURE_BITS
        or min(passes, window, block) < 1
        or threshold > 1
    ):
        raise ValueError(
            f"run_bits must be 1 to {_SIGNATURE_BITS}, sizes positive, and threshold at most 1"
        )
    tasks.prepare_session(vectors.sparkSession)

    def build_result() -> DataFrame:
        is_valid_embedding = is_finite("embedding") & exists(
            "embedding", lambda x: x != 0
        )
        deduplicated = deduplicate_by_id(
            vectors.select("vec_id", "label", "embedding"),
            "vec_id",
            [desc("embedding"), "label"],
        )
        flagged_vectors = materialize(
            deduplicated.withColumn(
                "usable", is_valid_embedding & isnotnull("label") & isnotnull("vec_id")
            )
        )
        duplicate_groups = flagged_vectors.where("usable").groupBy("label", "embedding")
        nodes = materialize(
            duplicate_groups.agg(
                F.min("vec_id").alias("node"), count("*").alias("copies")
            )
        )
        windows = _candidate_windows(nodes, passes, window, run_bits, seed)
        link_summaries = materialize(
            _find_links(nodes.join(windows, "node"), threshold, block)
        )
        link_counts = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = materialize(
            with_components(nodes, link_summaries).join(link_counts, "node", "left")
        )
        vectors_with_stats = flagged_vectors.where("usable").join(
            node_stats, ["label", "embedding"]
        )
        component_id = coalesce("component", "vec_id")
        return vectors_with_stats.unionByName(
            flagged_vectors.where("NOT usable"), allowMissingColumns=True
        ).select(
            "vec_id",
            (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    return materialize_result(vectors.sparkSession, build_result)


def recall_lower_bound(cosine: float, passes: int = 12, run_bits: int = 20) -> float:
    """Return the probability that a pair with this cosine similarity shares an LSH bucket in at least one pass.

    The bound is independent of the rest of the data, and the neighbour windows can only increase recall.
    """
    return 1 - (1 - (1 - math.acos(cosine) / math.pi) ** run_bits) ** passes


def _candidate_windows(
    nodes: DataFrame, passes: int, window: int, run_bits: int, seed: int
) -> DataFrame:
    """Return each node's ``rank`` and its window's ``first`` and ``last`` ranks, as arrays indexed by pass."""

    @arrow_udf("array<bigint>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dims = np.diff(arrays.lists_to_ragged(embeddings)[1])
        signatures = np.zeros((len(embeddings), passes), np.int64)
        for dim in np.unique(dims):
            unit_vectors = _normalise_vectors(embeddings.filter(dims == dim))
            for pass_index, hyperplanes in enumerate(
                np.random.default_rng(seed).normal(size=(passes, dim, _SIGNATURE_BITS))
            ):
                signatures[dims == dim, pass_index] = (
                    unit_vectors @ hyperplanes > 0
                ) @ (1 << np.arange(_SIGNATURE_BITS))
        return arrays.ragged_to_lists(
            signatures.ravel(), np.arange(len(embeddings) + 1) * passes
        )

    exploded_signatures = posexplode(compute_signatures("embedding")).alias(
        "sweep", "signature"
    )
    node_signatures = materialize(
        nodes.select(
            "node", "label", size("embedding").alias("width"), exploded_signatures
        )
    )
    ranked = with_running_aggregates(
        node_signatures, _SWEEP_KEYS, ["signature", "node"], sums={"rank": lit(1)}
    )
    bucketed = materialize(
        ranked.withColumn(
            "signature", shiftright("signature", _SIGNATURE_BITS - run_bits)
        )
    )
    bucket_bounds = with_totals(
        bucketed,
        [*_SWEEP_KEYS, "signature"],
        ["node"],
        first=(F.min, "rank"),
        last=(F.max, "rank"),
    )
    window_bounds = struct(
        "sweep",
        "rank",
        greatest(least("first", col("rank") - window), lit(0)).alias("first"),
        greatest("last", col("rank") + window).alias("last"),
    )
    node_windows = bucket_bounds.groupBy("node").agg(
        sort_array(collect_list(window_bounds)).alias("spans")
    )
    return node_windows.select("node", "spans.rank", "spans.first", "spans.last")


def _find_links(nodes: DataFrame, threshold: float, block: int) -> DataFrame:
    """Return ``(node, links, root)`` per tile: each node's count of linked vectors and its local component root."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        pass_index, low_block, high_block = (
            tile[name][0].as_py() for name in ("sweep", "low", "high")
        )
        node_ids = tile["node"].to_numpy().astype(np.int64)
        copy_counts = tile["copies"].to_numpy()
        rank, first_rank, last_rank = (
            arrays.lists_to_ragged(tile[name])[0].reshape(len(tile), -1)
            for name in ("rank", "first", "last")
        )
        left, right = (
            np.flatnonzero(rank[:, pass_index] // block == block_id)
            for block_id in (low_block, high_block)
        )
        unit_vectors = _normalise_vectors(tile["embedding"])
        is_ordered = rank[left, pass_index, None] < rank[right, pass_index]
        src, dst = np.nonzero(
            (unit_vectors[left] @ unit_vectors[right].T >= threshold) & is_ordered
        )
        src, dst = left[src], right[dst]
        for i in range(pass_index + 1):
            in_window = (first_rank[src, i] <= rank[dst, i]) & (
                rank[dst, i] <= last_rank[src, i]
            )
            is_new = in_window if i == pass_index else ~in_window
            src, dst = src[is_new], dst[is_new]
        return summarise_links(node_ids, copy_counts, src, dst)

    def get_block_id(rank_column: str) -> Column:
        return expr(f"`{rank_column}`[sweep] div {block}")

    return (
        nodes.withColumn("sweep", explode(sequence(lit(0), size("rank") - 1)))
        .withColumn(
            "partner", explode(sequence(get_block_id("first"), get_block_id("last")))
        )
        .withColumn("width", size("embedding"))
        .withColumns(
            {
                "low": least(get_block_id("rank"), "partner"),
                "high": greatest(get_block_id("rank"), "partner"),
            }
        )
        .groupBy(*_SWEEP_KEYS, "low", "high")
        .applyInArrow(compare_tile, LINK_SUMMARY_SCHEMA)
    )


def _normalise_vectors(embeddings: arrays.Arrow) -> np.ndarray:
    """L2-normalise equal-length vectors into matrix rows, rescaling first to avoid overflow when squaring."""
    matrix = (
        arrays.lists_to_ragged(embeddings)[0]
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
