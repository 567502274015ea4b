"""Pack documents into training sequences with shortest-pack-first histogram packing (SPFHP).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing plan is computed from
the length histogram alone, whose size is independent of the corpus. Chunks are then assigned to slots by rank.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logvitals.llm import arrays, subwords, tasks
from logvitals.llm.byte_bpe import ID_TYPE
from logvitals.llm.rows import nest_columns, unnest_columns
from logvitals.sources.scratch import materialize

_MAX_RANK_GROUP_SIZE = 16_384


class PackingPattern(NamedTuple):
    """A layout shared by ``count`` sequences. ``parts`` holds ordered ``(chunk length, number of chunks)`` pairs."""

    filled: int
    parts: tuple[tuple[int, int], ...]
    count: int


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 1024, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, start, length, doc_tokens, token_ids)``, where ``token_ids`` is a blob of little-endian unsigned
    32-bit integers. A null or empty text yields only the EOS token, and long texts are never truncated. Every row is
    chunked, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = subwords.load(tokenizer_json.value).encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        doc_tokens = np.diff(offsets)
        chunk_offsets = arrays.lengths_to_offsets(-(-doc_tokens // capacity))
        doc_indices = arrays.row_indices(chunk_offsets)
        start = (np.arange(len(doc_indices)) - chunk_offsets[doc_indices]) * capacity
        bounds = np.append(offsets[doc_indices] + start, len(ids))
        fields = [
            start,
            np.diff(bounds),
            doc_tokens[doc_indices],
            arrays.ragged_to_binary(ids, bounds),
        ]
        names = ["start", "length", "doc_tokens", "token_ids"]
        return arrays.ragged_to_lists(
            pa.StructArray.from_arrays(fields, names), chunk_offsets
        )

    chunk_type = (
        "struct<start: bigint, length: bigint, doc_tokens: bigint, token_ids: binary>"
    )
    chunked = documents.select(
        "doc_id",
        tasks.map_text_batches(documents, chunk_batch, f"array<{chunk_type}>").alias(
            "pieces"
        ),
    )
    return chunked.select("doc_id", inline("pieces"))


def assign_sequences(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to chunks ``(doc_id, start, length)``.

    Chunks of equal length are ranked deterministically from ``doc_id`` and ``start``; duplicate rows each get their
    own slot. Other columns pass through unless an output column has the same name. Empty input returns no rows.
    Raises ValueError if a length is null or outside ``1..capacity``.
    """
    nested = materialize(
        nest_columns(
            chunks, length=col("length").cast("int"), lot=xxhash64("doc_id", "start")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(nested.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Salt frequent lengths to avoid skew. Each group's ranks are offset by the chunk count of the preceding groups.
    group_size = min(_MAX_RANK_GROUP_SIZE, sum(histogram.values()) // capacity + 1)
    groups_per_length = ",".join(
        str(math.ceil(histogram.get(length, 1) / group_size))
        for length in range(capacity + 1)
    )
    salted = nested.withColumn(
        "group", pmod("lot", expr(f"array({groups_per_length})")[col("length")])
    )
    prior_groups = (
        Window.partitionBy("length")
        .orderBy("group")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_offsets = (
        salted.groupBy("length", "group")
        .count()
        .withColumn("base", zeroifnull(F.sum("count").over(prior_groups)))
    )
    group_window = Window.partitionBy("length", "group").orderBy(
        "row.doc_id", "row.start"
    )
    rank = col("base") + row_number().over(group_window) - 1
    ranked = salted.join(rank_offsets, ["length", "group"]).withColumn("rank", rank)

    # Each length adds at most three patterns, so the size of this broadcast is bounded by the capacity alone.
    names = [
        "slot_length",
        "first_rank",
        "end_rank",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    columns = (
        np.array(list(_slots(shortest_pack_first(histogram, capacity))), np.int64)
        .reshape(-1, len(names))
        .T
    )
    slots = chunks.sparkSession.createDataFrame(pa.table(dict(zip(names, columns))))
    join_condition = expr(
        "length = slot_length AND first_rank <= rank AND rank < end_rank"
    )
    return unnest_columns(
        ranked.join(broadcast(slots), join_condition),
        sequence_id=expr("first_sequence + (rank - first_rank) div repeats"),
        offset=expr("first_offset + (rank - first_rank) % repeats * length"),
    )


def build_sequences(
    assigned_chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks and pad to ``capacity``, returning ``(sequence_id, n_tokens, doc_ids, offsets, token_ids)``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks)
        .withColumns(
            {
                "doc_ids": col("parts.doc_id"),
                "offsets": col("parts.offset"),
                "token_ids": padded,
            }
        )
        .drop("parts")
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks, longest first, into the shortest sequences with room, opening new sequences when none has room."""
    patterns: list[PackingPattern] = []

    def extend_pattern(
        pattern: PackingPattern, length: int, repeats: int, count: int
    ) -> None:
        if count and repeats:
            parts = dict(pattern.parts)
            parts[length] = parts.get(length, 0) + repeats
            heapq.heappush(
                patterns,
                PackingPattern(
                    pattern.filled + length * repeats, tuple(parts.items()), count
                ),
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_packed = min(remaining, shortest.count)
            extend_pattern(shortest, length, 1, num_packed)
            if num_packed < shortest.count:
                heapq.heappush(
                    patterns, shortest._replace(count=shortest.count - num_packed)
                )
            remaining -= num_packed
        num_full, remainder = divmod(remaining, capacity // length)
        extend_pattern(PackingPattern(0, (), 0), length, capacity // length, num_full)
        extend_pattern(PackingPattern(0, (), 0), length, remainder, 1)
    return sorted(patterns, reverse=True)


def _slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield ``(length, first_rank, end_rank, repeats, first_sequence, first_offset)`` for each part of each pattern."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.parts:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.count
            yield length, first_rank, next_rank[length], repeats, sequence_id, offset
            offset += length * repeats
        sequence_id += pattern.count
