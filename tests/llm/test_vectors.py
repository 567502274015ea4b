"""Tests for embedding deduplication and top-k search against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from logvitals.llm import embedding_dedup, maxscore
from tests.comparison import to_sorted_tuples
from tests.llm.samples import with_clashing_columns, connected_components, embeddings
from tests.samples import frame

EMBEDDING_DIM = 24
INVALID_VECTORS = [
    None,
    [math.nan] * EMBEDDING_DIM,
    [1.0] * (EMBEDDING_DIM - 1) + [math.inf],
    [None] + [1.0] * (EMBEDDING_DIM - 1),
]
SPARSE = "id bigint, terms array<bigint>, weights array<bigint>"


@pytest.fixture(scope="module")
def vectors():
    """Return unrelated vectors, a cluster much larger than a window, exact duplicates, and pairs around the similarity threshold."""
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(400, EMBEDDING_DIM))
    cluster = base_vectors[0] + 0.12 * rng.normal(size=(150, EMBEDDING_DIM))
    borderline_vectors = base_vectors[1:150] + 0.19 * rng.normal(
        size=(149, EMBEDDING_DIM)
    )
    matrix = np.vstack(
        [base_vectors, cluster, borderline_vectors, cluster[[3] * 20]]
    ).astype(np.float32)
    return [
        (vec_id, row, vec_id % 7 // 6)
        for vec_id, row in enumerate(rng.permutation(matrix).tolist())
    ]


def expected_edges(vectors):
    matrix = np.array([row for _, row, _ in vectors])
    similarities = matrix @ matrix.T / np.outer(*[np.linalg.norm(matrix, axis=1)] * 2)
    pairs = combinations(vectors, 2)
    return [
        (left[0], right[0])
        for left, right in pairs
        if left[2] == right[2] and similarities[left[0], right[0]] >= 0.98
    ]


def test_long_runs_find_every_edge_exactly_once(cluster_like, vectors):
    edges = expected_edges(vectors)
    degrees = Counter(node for edge in edges for node in edge)
    components = connected_components(range(len(vectors)), edges)
    result_df = embedding_dedup.find_near_duplicates(
        embeddings(cluster_like, vectors), window=2, run_bits=4, block=100
    )
    assert to_sorted_tuples(result_df) == [
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in components.items()
    ]


def test_recall_is_high_for_pairs_and_clusters_with_minimum_window(spark, vectors):
    expected_degrees = Counter(
        node for edge in expected_edges(vectors) for node in edge
    )
    actual_degrees = {
        row[0]: row[1]
        for row in to_sorted_tuples(
            embedding_dedup.find_near_duplicates(embeddings(spark, vectors), window=1)
        )
    }
    assert all(
        degree <= expected_degrees[vec_id] for vec_id, degree in actual_degrees.items()
    )
    for group in (
        [n for n in expected_degrees if expected_degrees[n] == 1],
        [n for n in expected_degrees if expected_degrees[n] > 1],
    ):
        assert sum(actual_degrees[vec_id] for vec_id in group) >= 0.95 * sum(
            expected_degrees[vec_id] for vec_id in group
        )
    assert embedding_dedup.recall_lower_bound(0.98) > 0.97


def test_invalid_vectors_have_no_near_duplicates(spark):
    ones = [1.0] * EMBEDDING_DIM
    unmatched = (
        [(vector, 0) for vector in [*INVALID_VECTORS, [], [0.0] * EMBEDDING_DIM] * 2]
        + [(ones, None)] * 2
        + [(ones[1:], 0)]
    )
    rows = [(vec_id, *row) for vec_id, row in enumerate(unmatched, start=10)]
    rows += [
        (1, ones, 0),
        (2, [1e30] * EMBEDDING_DIM, 0),
        (2, [1e30] * EMBEDDING_DIM, 0),
        (3, ones, 1),
        (None, ones, 0),
    ]
    result_df = embedding_dedup.find_near_duplicates(
        with_clashing_columns(embeddings(spark, rows), "kept", "usable")
    )
    expected_for_valid_vectors = [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert to_sorted_tuples(result_df) == expected_for_valid_vectors + [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(unmatched))
    ]


def brute_force_top_k(queries, items, k, skip_own_id):
    def rank_items(query_id, query):
        scores = {
            n: sum(weight * item.get(term, 0) for term, weight in query.items())
            for n, item in items.items()
        }
        return sorted(
            (-score, n)
            for n, score in scores.items()
            if n != query_id or not skip_own_id
        )[:k]

    return [
        (query_id, rank, item_id, -score)
        for query_id, query in sorted(queries.items())
        for rank, (score, item_id) in enumerate(rank_items(query_id, query), start=1)
    ]


def test_quantised_search_is_exact_across_shards_with_ties_and_invalid_rows(
    cluster_like, vectors
):
    valid_rows = vectors + [
        (-50, [0.0] * EMBEDDING_DIM, None),
        (-100, [-1e6, 2.5], 0),
        (-150, [], 0),
    ]
    invalid_rows = [
        (1000 + 50 * n, vector, 0)
        for n, vector in enumerate([*INVALID_VECTORS, [1e30]])
    ] + [(None, [9.0] * EMBEDDING_DIM, 0)]
    items_df = maxscore.quantise(
        with_clashing_columns(
            embeddings(cluster_like, valid_rows + valid_rows[:9] + invalid_rows),
            "id",
            "terms",
        )
    )
    result_df = maxscore.top_k(
        items_df.where("id % 50 = 0"),
        items_df,
        5,
        skip_own_id=True,
        shard_items=400,
        block_queries=8,
    )
    weights = {
        vec_id: dict(enumerate(math.floor(256 * x) for x in vector))
        for vec_id, vector, _ in valid_rows
    }
    queries = {vec_id: vector for vec_id, vector in weights.items() if vec_id % 50 == 0}
    assert to_sorted_tuples(result_df) == brute_force_top_k(
        queries, weights, 5, skip_own_id=True
    )


@pytest.mark.parametrize("item_count", [2, 3000])
def test_sparse_search_is_exact_with_negative_weights_and_few_items(spark, item_count):
    rng = Random(3)

    def generate_sparse_vectors(count, term_limit):
        return {
            n: {t: rng.randint(-3, 9) for t in rng.sample(range(60), n % term_limit)}
            for n in range(count)
        }

    def to_dataframe(vectors):
        rows = [
            {"id": n, "terms": list(vector), "weights": list(vector.values())}
            for n, vector in vectors.items()
        ]
        return frame(
            spark,
            [*rows, {"id": -1}, {"id": -2, "terms": [1], "weights": [None]}],
            SPARSE,
        )

    queries = generate_sparse_vectors(40, 9)
    items = generate_sparse_vectors(item_count, 12)
    result_df = maxscore.top_k(to_dataframe(queries), to_dataframe(items), 3)
    assert to_sorted_tuples(result_df) == brute_force_top_k(
        queries, items, 3, skip_own_id=False
    )


def test_low_weight_common_term_is_probed_without_full_postings_scan():
    rows = [
        {"id": n, "terms": [0, 1 + n % 100], "weights": [1 + n % 3, 50]}
        for n in range(10_000)
    ]
    segment = maxscore.Segment(pa.Table.from_pylist(rows))
    ids, scores = segment.competitive(np.array([0, 8]), np.array([1, 1]), to_beat=53)
    assert ids.tolist() == list(range(107, 10_000, 300)) and set(scores) == {53}
    assert segment.postings_read == 200
