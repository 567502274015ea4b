"""Tests for the regex patterns on handwritten cases, the CRF against brute force, and the tagger on held-out examples.

All credentials in this module are fake.
"""

from __future__ import annotations

from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from logvitals.llm import arrays, crf, secret_examples, secret_scan
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    random_text,
)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(10)
    training_texts = [
        ". ".join(random_text(rng, 8).capitalize() for _ in range(6))
        for _ in range(300)
    ]
    return secret_scan.train_tagger(
        documents(spark, [*enumerate(training_texts), *EDGE_CASE_TEXTS])
    )


def path_score(model, scores, tags):
    transitions = pairwise([crf.OUTSIDE, *tags, crf.OUTSIDE])
    return sum(scores[i, tag] for i, tag in enumerate(tags)) + sum(
        model.transitions[transition] for transition in transitions
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    model = crf.LinearChainCRF(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    offsets = arrays.lengths_to_offsets([5, 0, 1, 6, 3])
    scores = rng.normal(size=(offsets[-1], 3)) * 3 + [seed % 4, 0, 0]
    decoded_paths = np.split(model.viterbi(scores, offsets), offsets[1:-1])
    for tags, sequence_scores in zip(decoded_paths, np.split(scores, offsets[1:-1])):
        assert tuple(tags) == max(
            product(range(3), repeat=len(sequence_scores)),
            key=lambda path: path_score(model, sequence_scores, path),
        )


def test_log_likelihood_gradient_matches_finite_differences():
    rng = np.random.default_rng(11)
    model = crf.LinearChainCRF(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    is_token = np.arange(4)[:, None] < [3, 1]
    features = rng.integers(4, size=(2, 4))
    tags = np.array([1, 1, 2, 0])

    def log_likelihood():
        total = 0
        for token_indices in ([0, 2, 3], [1]):
            scores = model.scores(features[:, token_indices])
            all_path_scores = [
                path_score(model, scores, path)
                for path in product(range(3), repeat=len(token_indices))
            ]
            total += path_score(
                model, scores, tags[token_indices]
            ) - np.logaddexp.reduce(all_path_scores)
        return total

    for weights, gradients in zip(
        (model.emissions, model.transitions),
        crf.gradient(model, features, tags, is_token),
    ):
        for index in np.ndindex(weights.shape):
            baseline = log_likelihood()
            weights[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradients[index], abs=1e-3
            )


def test_tagger_has_high_precision_and_recall_on_held_out_secrets(tagger):
    rng = Random(12)
    examples = secret_examples.generate_examples(
        [random_text(rng, 60) for _ in range(100)], 1000, seed=1
    )
    predicted_spans = set(
        zip(
            *secret_scan.predict_spans(
                pa.array([example.text for example in examples]), tagger
            )
        )
    )
    expected_spans = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted_spans & expected_spans) >= 0.9 * max(
        len(expected_spans), len(predicted_spans)
    )


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("é🙂 PassWord' := abcdefghijkl", []),
        ("é🙂 API_key\" = 'abcdefghijkl'", [("assign", 15, 27)]),
        ("token=abcdefghijk ſecret=abcdefghijkl token=secret: abcdefghijkl", []),
        ("passwd:0123456789abcdefG", [("assign", 7, 24), ("hex", 7, 23)]),
        (
            "AKIA" + "Z" * 13 + " xAKIA" + "1" * 16,
            [("access", 19, 39), ("hex", 23, 39)],
        ),
        ("f" * 15 + "F" + "f" * 16, [("hex", 16, 32)]),
    ],
)
def test_patterns_match_leftmost_and_enforce_min_length(tagger, text, spans):
    assert [
        span
        for span in secret_scan.find(pa.array([text]), tagger)[0]
        if span[0] != secret_scan.TAGGER_KIND
    ] == spans


def test_scan_and_redact_combine_tagger_and_patterns_and_preserve_clean_documents(
    spark, tagger
):
    long_text = random_text(Random(13), 100_000)
    templates = ["{} Authorization: Bearer {} kalomi", "{} password={} kalomi"]
    secrets = ["Zq81LmXw04RtYp73KdNv55Hs", "0a1b2c3d4e5f60718293"]
    secret_rows = [
        (n, template.format(long_text, secret))
        for n, (template, secret) in enumerate(zip(templates, secrets))
    ]
    clean_rows = [
        *EDGE_CASE_TEXTS,
        (2, f"{long_text} write to kalomi.12@mail3.example.com or 10.20.30.40"),
    ]
    documents_df = with_clashing_columns(
        documents(spark, secret_rows + clean_rows), "secrets"
    )

    flagged_rows = to_records(
        secret_scan.scan(documents_df, tagger)
        .where("size(secrets) > 0")
        .orderBy("doc_id")
    )
    assert [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["secrets"]
        ]
        for row in flagged_rows
    ] == [
        [("tagged", secrets[0])],
        [("assign", secrets[1]), ("hex", secrets[1])],
    ]
    redacted_rows = [
        (n, template.format(long_text, "[REDACTED]"))
        for n, template in enumerate(templates)
    ]
    assert to_sorted_tuples(
        secret_scan.redact(documents_df, tagger)
    ) == to_sorted_tuples(
        with_clashing_columns(documents(spark, redacted_rows + clean_rows), "secrets")
    )
