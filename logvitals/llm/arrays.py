"""NumPy and Arrow helpers for code that runs inside a Spark task.

A ragged array is a pair ``(values, offsets)``, whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

Arrow = pa.Array | pa.ChunkedArray

_SLICE_BYTES = 4 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def pad_rows(
    values: np.ndarray, offsets: np.ndarray, pad_width: int, fill_value: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Pad around each row so that a sliding window cannot span two rows.

    Returns the padded array and the position of each original value in it.
    """
    positions = np.arange(len(values)) + (row_indices(offsets) + 1) * pad_width
    padded = np.full(len(values) + len(offsets) * pad_width, fill_value, values.dtype)
    padded[positions] = values
    return padded, positions


def look_up(
    sorted_keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: int = 0,
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if missing. Queries are sorted for CPU cache locality."""
    result = np.full(len(query_keys), default, values.dtype)
    if len(sorted_keys):
        order = np.argsort(query_keys)
        sorted_queries = query_keys[order]
        positions = np.minimum(
            np.searchsorted(sorted_keys, sorted_queries), len(sorted_keys) - 1
        )
        is_match = sorted_keys[positions] == sorted_queries
        result[order[is_match]] = values[positions[is_match]]
    return result


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component.

    The graph has nodes ``0..num_nodes - 1`` and undirected edges ``src``-``dst``.
    """
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def combine_chunks(column: Arrow) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lists_to_ragged(lists: Arrow) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric list column to a ragged array. The column must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def ragged_to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to a binary column. Spark copies binary values in bulk, but lists element by element."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def binary_to_ragged(blobs: Arrow, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary or string column to a ragged array. The column must not contain nulls."""
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    column = combine_chunks(blobs.cast(pa.large_binary()))
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def iter_slices(texts: Arrow) -> Iterator[slice]:
    """Split a text column into row slices of a few megabytes to bound memory use. Individual texts are never split."""
    bounds = run_offsets(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // _SLICE_BYTES
    )
    return map(slice, bounds[:-1], bounds[1:])
