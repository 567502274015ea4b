"""Pivot-based Voronoi partitioning for the Jaccard similarity join.

Jaccard distance is a metric, so the triangle inequality bounds how far outside a cell a neighbour of one of its sets
can lie. Every set is assigned to one *home* cell and replicated into the *window* (overlap margin) of each later cell
within that bound. A cell emits only the pairs that include at least one of its home sets, so every pair of neighbours
is found exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from logvitals.llm import arrays

SAMPLE_SIZE = 32
"""Number of sets sampled from a region as pivot candidates."""
RADIUS_DECAY = 0.9
"""A cell that retains more than this fraction of its parent region's sets is not split again."""
EPSILON = 1e-9
"""Floating-point tolerance: rounding may widen a window, but must not narrow it."""

_LEAF_SIZE = 8
_DENSE_COLUMNS = 2048

Sets = Sequence[np.ndarray]


class Cell(NamedTuple):
    """One partition of a region. ``radius`` is the radius to use when splitting it further."""

    members: np.ndarray
    at_home: np.ndarray
    to_pivot: np.ndarray
    radius: float


def initial_radius(max_distance: float) -> float:
    """Return the top-level cell radius, chosen so that a cell and its window exclude sets disjoint from the pivot."""
    return (1 - max_distance) * 2 / 3


def split(
    sets: Sets, is_home: np.ndarray, sample: Sets, radius: float, max_distance: float
) -> list[Cell]:
    """Partition sets into cells, co-locating pairs within ``max_distance``. Cell boundaries depend only on the sample.

    Pivots are the most central sets of the sample that lie more than ``radius`` apart. If their windows would add
    more comparisons than partitioning saves, fall back to a single cell around the most central set.
    """
    sample_distances = _jaccard_distances(sample, sample)
    pivots: list[int] = []
    for candidate in np.argsort(sample_distances.sum(axis=1), kind="stable"):
        if (sample_distances[candidate, pivots] > radius).all():
            pivots.append(candidate)
    sample_cells = _build_cells(
        sample_distances[:, pivots], np.ones(len(sample), bool), radius, max_distance
    )
    if sum(len(cell.members) ** 2 for cell in sample_cells) > len(sample) ** 2:
        pivots, radius = pivots[:1], 1.0
    return _build_cells(
        _jaccard_distances(sets, [sample[pivot] for pivot in pivots]),
        is_home,
        radius,
        max_distance,
    )


def find_neighbours(
    sets: Sets, is_home: np.ndarray, radius: float, threshold: Fraction
) -> Iterator[np.ndarray]:
    """Yield arrays of index pairs with similarity >= ``threshold`` and at least one home set. Each pair occurs once."""
    stack = [(np.arange(len(sets)), is_home, radius, True)]
    while stack:
        members, home_mask, radius, can_split = stack.pop()
        if len(members) < 2 or not home_mask.any():
            continue
        region = [sets[member] for member in members]
        if len(region) <= _LEAF_SIZE or not can_split:
            pairs = _similar_pairs(region, threshold)
            yield members[pairs[home_mask[pairs].any(axis=1)]]
            continue
        home_idx = np.flatnonzero(home_mask)
        sample = [
            region[member]
            for member in home_idx[np.argsort(arrays.mix64(home_idx))[:SAMPLE_SIZE]]
        ]
        for cell in split(region, home_mask, sample, radius, float(1 - threshold)):
            can_split = len(cell.members) <= RADIUS_DECAY * len(region)
            stack.append((members[cell.members], cell.at_home, cell.radius, can_split))


def _build_cells(
    distances: np.ndarray, is_home: np.ndarray, radius: float, max_distance: float
) -> list[Cell]:
    """Return the outer cell (sets farther than ``radius`` from every pivot), followed by one cell per pivot."""
    nearest_distance = distances.min(axis=1)
    home_cell = np.where(nearest_distance > radius, 0, distances.argmin(axis=1) + 1)
    outer_members = np.flatnonzero(
        np.where(
            is_home, home_cell == 0, nearest_distance > radius - max_distance - EPSILON
        )
    )
    cells = [
        Cell(outer_members, is_home[outer_members], np.ones(len(outer_members)), radius)
    ]
    # If p is the pivot nearest to y, and d(x, y) <= max_distance, then
    # d(x, p) <= d(y, p) + max_distance <= nearest_distance(x) + 2 * max_distance.
    upper_bound = (
        np.minimum(nearest_distance + max_distance, radius) + max_distance + EPSILON
    )
    for cell_id, pivot_distance in enumerate(distances.T, start=1):
        members = np.flatnonzero(
            (pivot_distance <= upper_bound) & (~is_home | (home_cell <= cell_id))
        )
        cells.append(
            Cell(
                members,
                (is_home & (home_cell == cell_id))[members],
                pivot_distance[members],
                radius / 2,
            )
        )
    return cells


def _jaccard_distances(sets: Sets, pivots: Sets) -> np.ndarray:
    """Return the Jaccard distance matrix, with one row per set and one column per pivot."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    pivot_shingles, inverse = np.unique(np.concatenate(pivots), return_inverse=True)
    pivot_offsets = arrays.lengths_to_offsets([len(pivot) for pivot in pivots])
    pivot_bits = np.zeros(len(pivot_shingles), np.int64)
    np.bitwise_or.at(pivot_bits, inverse, 1 << arrays.row_indices(pivot_offsets))
    bitmasks = arrays.look_up(pivot_shingles, pivot_bits, np.concatenate(sets))
    offsets = arrays.lengths_to_offsets(bitmasks != 0)[arrays.lengths_to_offsets(sizes)]
    bitmasks = bitmasks[bitmasks != 0]
    overlaps = np.stack(
        [
            arrays.row_sums(bitmasks >> pivot & 1, offsets)
            for pivot in range(len(pivots))
        ],
        axis=1,
    )
    return 1 - overlaps / (sizes[:, None] + np.diff(pivot_offsets) - overlaps)


def _similar_pairs(sets: Sets, threshold: Fraction) -> np.ndarray:
    """Return index pairs that meet ``threshold``, using exact integer arithmetic. Expects a bounded number of sets."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    overlaps = _intersection_sizes(sets, sizes)
    left, right = np.nonzero(
        np.triu(overlaps >= sizes * threshold.numerator // threshold.denominator, 1)
    )
    intersection = overlaps[left, right].astype(np.int64)
    is_match = (
        intersection * threshold.denominator
        >= (sizes[left] + sizes[right] - intersection) * threshold.numerator
    )
    return np.stack([left[is_match], right[is_match]], axis=1)


def _intersection_sizes(sets: Sets, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes, valid above the diagonal only.

    Rare shingles are counted pair by pair, and common ones by matrix multiplication.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_idx = arrays.row_indices(arrays.lengths_to_offsets(sizes))[order]
    run_offsets = arrays.run_offsets(shingles[order])
    run_lengths = np.diff(run_offsets)
    is_common = run_lengths > max(_LEAF_SIZE, len(sets) // 32)
    is_common_entry = np.repeat(is_common, run_lengths)
    overlaps = np.zeros((len(sets), len(sets)), np.int32)

    remaining_in_run = (
        np.repeat(run_offsets[1:], run_lengths) - np.arange(len(set_idx)) - 1
    )
    entries = np.flatnonzero(~is_common_entry)
    step = 1
    while len(entries := entries[remaining_in_run[entries] >= step]):
        np.add.at(
            overlaps.ravel(),
            set_idx[entries] * len(sets) + set_idx[entries + step],
            np.int32(1),
        )
        step += 1

    set_idx = set_idx[is_common_entry]
    column_offsets = arrays.lengths_to_offsets(run_lengths[is_common])
    for block_start in range(0, len(column_offsets) - 1, _DENSE_COLUMNS):
        block_offsets = column_offsets[block_start : block_start + _DENSE_COLUMNS + 1]
        incidence = np.zeros((len(sets), len(block_offsets) - 1), np.float32)
        incidence[
            set_idx[block_offsets[0] : block_offsets[-1]],
            arrays.row_indices(block_offsets),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
