"""Exact top-k search by inner product with MaxScore (Turtle and Flood, "Query Evaluation", 1995).

Items and queries are sparse vectors of integer weights: the terms of a text with their impact scores, or the
dimensions of a quantised embedding. Each item shard is indexed and searched with a block of queries, and Spark merges
the per-shard top-k results.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    transform,
)

from logvitals.functions.ordered import first_per_key, top_per_key
from logvitals.llm import arrays, tasks
from logvitals.llm.rows import is_finite

_FIRST_SEGMENT_SIZE = 256
_SEGMENT_GROWTH = 8


def quantise(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Convert ``(vec_id, embedding)`` to ``(id, terms, weights)``, weighting each dimension by ``floor(scale * x)``.

    Drops vectors that are null or non-finite, have a null id, or whose squared norm (and so possibly a score) would
    overflow 64 bits. Rows are deduplicated by id, keeping the embedding that sorts highest. Other columns are ignored.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    squared_norm = aggregate(
        scaled, lit(0.0), lambda acc, weight: acc + F.pow(F.abs(weight) + 1, 2)
    )
    valid_vectors = vectors.select("vec_id", "embedding").where(
        isnotnull("vec_id") & is_finite("embedding") & (squared_norm < 2.0**63)
    )
    return first_per_key(valid_vectors, ["vec_id"], [desc("embedding")]).select(
        col("vec_id").alias("id"),
        transform("embedding", lambda _, dimension: dimension).alias("terms"),
        transform(scaled, lambda weight: floor(weight)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_items: int = 16_384,
    block_queries: int = 4096,
) -> DataFrame:
    """Return ``(query_id, rank, item_id, score)`` for each query's top ``k`` items by inner product.

    Both inputs hold ``(id, terms, weights)`` with unique ids and distinct integer terms, and are scanned twice. Weights
    may be negative, and an item that shares no term with a query scores 0. Ties go to the smaller id. Rows with a null
    in these columns are ignored. With fewer than ``k`` items, each query returns all of them; with none, the result is
    empty. ``shard_items`` and ``block_queries`` do not affect the results.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    tasks.prepare_session(items.sparkSession)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return pa.table({})
        segments = _build_segments(shard)
        (terms, offsets), (weights, _) = arrays.lists_to_ragged(
            query_block["terms"]
        ), arrays.lists_to_ragged(query_block["weights"])
        query_ids = query_block["id"].to_numpy()
        results = []
        for query_id, start, end in zip(query_ids, offsets, offsets[1:]):
            top_hits = np.zeros((2, 0), np.int64)
            for segment in segments:
                threshold = int(top_hits[1, -1]) if top_hits.shape[1] == k else None
                hits = segment.competitive(
                    terms[start:end], weights[start:end], threshold
                )
                top_hits = np.hstack(
                    [top_hits, hits[:, hits[0] != query_id] if skip_own_id else hits]
                )
                top_hits = top_hits[:, np.lexsort((top_hits[0], -top_hits[1]))[:k]]
            results.append(top_hits)
        item_id, score = np.hstack(results)
        query_id = np.repeat(query_ids, [top_hits.shape[1] for top_hits in results])
        return pa.table({"query_id": query_id, "item_id": item_id, "score": score})

    queries = _filter_valid_vectors(queries)
    items = _filter_valid_vectors(items)
    num_items = items.count()
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(num_items / shard_items),
        min(parallelism, num_items // _FIRST_SEGMENT_SIZE),
        1,
    )
    num_blocks = max(math.ceil(queries.count() / block_queries), 1)
    replicated_queries = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    replicated_items = items.select(
        "*",
        _hash_partition_id(num_shards).alias("shard"),
        _explode_partition_ids(num_blocks).alias("block"),
    )
    cogrouped = replicated_queries.groupBy("block", "shard").cogroup(
        replicated_items.groupBy("block", "shard")
    )
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id bigint, item_id bigint, score bigint"
    )
    merged = top_per_key(
        shard_results, ["query_id"], [desc("score"), "item_id"], k, "rank"
    )
    return merged.select("query_id", "rank", "item_id", "score")


class Segment:
    """An inverted index over a subset of items, with a sorted posting list of items and weights for each term."""

    def __init__(self, items: pa.Table) -> None:
        self._ids = items["id"].to_numpy()
        terms, offsets = arrays.lists_to_ragged(items["terms"])
        order = np.argsort(terms, kind="stable")
        self._holders = arrays.row_indices(offsets)[order]
        self._weights = arrays.lists_to_ragged(items["weights"])[0][order]
        self._runs = arrays.run_offsets(terms[order])
        self._terms = terms[order[self._runs[:-1]]]
        self._extremes = np.stack(
            [
                ufunc.reduceat(self._weights, self._runs[:-1])
                for ufunc in (np.minimum, np.maximum)
            ]
        )
        self.postings_read = 0

    def competitive(
        self, terms: np.ndarray, weights: np.ndarray, to_beat: int | None
    ) -> np.ndarray:
        """Return the ids (row 0) and scores (row 1) of the items that score at least ``to_beat``."""
        term_indices = arrays.look_up(
            self._terms, np.arange(len(self._terms)), terms, -1
        )
        term_indices, weights = (
            term_indices[term_indices >= 0],
            weights[term_indices >= 0],
        )
        upper_bounds = (self._extremes[:, term_indices] * weights).max(
            axis=0, initial=0
        )
        order = np.argsort(upper_bounds)
        term_indices = term_indices[order]
        weights = weights[order]
        postings = list(
            zip(
                self._runs[term_indices].tolist(),
                self._runs[term_indices + 1].tolist(),
                weights.tolist(),
            )
        )
        # The lowest-impact terms are non-essential as long as their upper bounds sum to less than the threshold.
        cumulative_bounds = list(accumulate(upper_bounds[order].tolist(), initial=0))
        num_non_essential = (
            0
            if to_beat is None
            else max(bisect_left(cumulative_bounds, to_beat) - 1, 0)
        )

        scores = np.zeros(len(self._ids), np.int64)
        for start, end, weight in postings[num_non_essential:]:
            item_indices = (
                slice(None)
                if end - start == len(self._ids)
                else self._holders[start:end]
            )
            scores[item_indices] += weight * self._weights[start:end]
            self.postings_read += end - start
        candidates = np.arange(len(self._ids))
        while to_beat is not None:
            competitive_indices = np.flatnonzero(
                scores >= to_beat - cumulative_bounds[num_non_essential]
            )
            candidates = candidates[competitive_indices]
            scores = scores[competitive_indices]
            if not num_non_essential or not len(candidates):
                break
            num_non_essential -= 1
            scores += self._probe(candidates, *postings[num_non_essential])
        return np.stack([self._ids[candidates], scores])

    def _probe(
        self, candidates: np.ndarray, start: int, end: int, weight: int
    ) -> np.ndarray:
        self.postings_read += len(candidates)
        item_indices = self._holders[start:end]
        weights = self._weights[start:end]
        if len(item_indices) == len(self._ids):
            return weight * weights[candidates]
        positions = np.minimum(
            np.searchsorted(item_indices, candidates), len(item_indices) - 1
        )
        return weight * weights[positions] * (item_indices[positions] == candidates)


def _build_segments(shard: pa.Table) -> list[Segment]:
    """Index a shard in segments of increasing size, so a small one sets the threshold used to prune the larger ones."""
    segments, start, size = [], 0, _FIRST_SEGMENT_SIZE
    while start < len(shard):
        segments.append(Segment(shard.slice(start, size)))
        start, size = start + size, size * _SEGMENT_GROWTH
    return segments


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("id").cast("bigint").alias("id"),
        *[col(name).cast("array<bigint>").alias(name) for name in ("terms", "weights")],
    )
    has_no_nulls = ~exists("terms", isnull) & ~exists("weights", isnull)
    return typed_vectors.where(
        isnotnull("id") & has_no_nulls & (F.size("terms") == F.size("weights"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(F.hash("id", lit(num_partitions)), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
