"""Connected components of near duplicates, built from the links found by individual tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logvitals.functions.graph import connected_components
from logvitals.llm import arrays

LINK_SUMMARY_SCHEMA = "node bigint, links bigint, root bigint"

_EDGES_PER_TASK = 1_000_000
_BATCHES_PER_CHUNK = 200


def summarise_links(
    node_ids: np.ndarray, copy_counts: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.Table:
    """Aggregate a task's matched pairs into one row per linked node, to avoid emitting every pair.

    ``src`` and ``dst`` index into the sorted ``node_ids``, and ``copy_counts`` is the number of rows each node
    represents. The result has each node's count of linked rows and the smallest node in its task-local component.
    """
    link_counts = (
        np.bincount(src, copy_counts[dst], len(node_ids))
        + np.bincount(dst, copy_counts[src], len(node_ids))
    ).astype(np.int64)
    roots = node_ids[arrays.label_components(len(node_ids), src, dst)]
    return pa.table({"node": node_ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column with the smallest node in each ``node``'s connected component.

    ``edges`` holds ``(node, root)`` pairs and should already be materialised. Paths are first compressed within each
    partition, which reduces the number of iterations in the join-based connected components algorithm.
    """
    coalesced_edges = edges.select("node", "root").coalesce(
        max(math.ceil(edges.count() / _EDGES_PER_TASK), 1)
    )
    return connected_components(
        nodes,
        coalesced_edges.mapInArrow(_compress_paths, "source bigint, target bigint"),
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        node_ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = node_ids[
            arrays.label_components(len(node_ids), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch({"source": node_ids, "target": roots})
