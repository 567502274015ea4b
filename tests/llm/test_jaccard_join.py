"""Test the metric-space Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logvitals.llm import arrays, jaccard_join, voronoi
from logvitals.llm.shingles import with_prefixes
from tests.comparison import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORDS,
    with_clashing_columns,
    connected_components,
    documents,
    apply_random_edits,
    random_text,
)


def brute_force(rows, threshold=Fraction(3, 4), shingle_size=5):
    def build_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    docs_with_id = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    sets = {doc_id: build_shingles(text) for doc_id, text in docs_with_id}
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(sets.items(), 2)
        if left_set
        and len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]
    component = connected_components(sets, edges)
    degree = Counter(node for edge in edges for node in edge)
    null_id_sizes = sorted(
        len(build_shingles(text or "")) for doc_id, text in rows if doc_id is None
    )
    return [(None, size, None, 0) for size in null_id_sizes] + [
        (n, len(sets[n]), component[n], degree[n]) for n in sets
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(60)
    ] + [base_text.title()] * 3
    for _ in range(50):
        texts.append(
            apply_random_edits(rng, texts[-1] if len(texts) > 63 else texts[0], 3)
        )
    texts += [
        f"{passage} {random_text(rng, num_words)}" for num_words in range(0, 40, 2)
    ]
    texts += [random_text(rng, num_words) for num_words in range(1, 30)] + [
        long_text,
        "other " * 2000 + long_text[14_000:],
    ]
    # Sharing 3 of 4 shingles exactly meets the threshold; 3 of 5 falls below it.
    texts += [
        " ".join(WORDS[:7]),
        "\n".join(WORDS[:8]),
        " ".join(WORDS[20:27]),
        " ".join(WORDS[20:29]),
    ]
    # Copies of a page with unique suffixes: long copies all match each other, short ones match only the original.
    for page in (random_text(rng, 50), random_text(rng, 8)):
        texts += [page, *[f"{page} stamp{i}" for i in range(12)]]
    texts += ["Few words", " few\tWORDS\n", "few words more"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + EDGE_CASE_TEXTS


@pytest.mark.parametrize("task_shingles", [1_500_000, 25_000])
def test_counts_each_edge_once_regardless_of_partitioning(spark, corpus, task_shingles):
    docs_df = with_clashing_columns(
        documents(spark, corpus), "n_shingles", "component_id"
    )
    assert to_sorted_tuples(
        jaccard_join.similarity_join(docs_df, task_shingles=task_shingles)
    ) == brute_force(corpus)


def test_components_only_mode_is_exact_at_custom_threshold(cluster_like, corpus):
    docs_df = documents(cluster_like, corpus)
    result_df = jaccard_join.similarity_join(
        docs_df, 0.8, 3, count_links=False, task_shingles=40_000
    )
    assert to_sorted_tuples(result_df) == [
        row[:3] for row in brute_force(corpus, Fraction(4, 5), 3)
    ]


def test_drop_near_duplicates_keeps_one_row_per_component_and_preserves_schema(spark):
    docs_df = with_clashing_columns(
        documents(
            spark,
            [
                (2, "same text", "b"),
                (1, "Same text", "a"),
                (3, None),
                (4, None),
                *EDGE_CASE_TEXTS,
            ],
        )
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [row[0] for row in to_sorted_tuples(deduped_df)] == [
        None,
        None,
        -9006,
        1,
        3,
        4,
        9001,
        9002,
        9003,
        9004,
        9005,
    ]


def test_suffixed_copies_share_a_digest_and_unrelated_documents_get_null(spark):
    rng = Random(2)
    page = random_text(rng, 50)
    rows = [
        (n, f"{page} stamp{n}" if n % 3 == 0 else random_text(rng, 50))
        for n in range(900)
    ]
    digest_counts_df = (
        with_prefixes(documents(spark, rows), 5, Fraction(3, 4))
        .groupBy("digest")
        .count()
    )
    assert [
        (digest is None, count) for digest, count in to_sorted_tuples(digest_counts_df)
    ] == [(True, 600), (False, 300)]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(9, 10), Fraction(1)]),
)
def test_find_neighbours_emits_each_pair_with_a_home_cell_member_once(seed, threshold):
    rng = Random(seed)
    sets = [
        set(range(start := rng.randrange(150), start + rng.randint(16, 24)))
        for _ in range(90)
    ]
    home_mask = np.array([rng.random() < 0.7 for _ in sets])
    radius = voronoi.initial_radius(float(1 - threshold))
    pair_batches = voronoi.find_neighbours(
        [np.array(sorted(shingles), np.uint64) for shingles in sets],
        home_mask,
        radius,
        threshold,
    )
    assert sorted(tuple(pair) for pairs in pair_batches for pair in pairs.tolist()) == [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if home_mask[[left, right]].any()
        and len(sets[left] & sets[right]) >= threshold * len(sets[left] | sets[right])
    ]


def test_split_partitions_a_chain_and_replicates_only_boundary_sets():
    sets = [np.arange(start, start + 40, dtype=np.uint64) for start in range(1000)]
    cells = voronoi.split(sets, np.ones(len(sets), bool), sets[::32], 0.5, 0.25)
    assert (
        sum(cell.at_home.sum() for cell in cells)
        == len(sets)
        < sum(len(cell.members) for cell in cells)
        < 1500
    )
    assert max(len(cell.members) for cell in cells) < 250


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_label_components_uses_smallest_node_as_label(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(arrays.label_components(20, src, dst))
    ) == connected_components(range(20), edges)
