"""Tests for the sharded language model against a reference implementation, and the classifier on held-out low-quality text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from logvitals.llm import kneser_ney, quality
from logvitals.llm.kneser_ney import (
    END,
    LOWER,
    NUMBER,
    OTHER,
    START,
    STUTTER,
    TITLE,
    UPPER,
)
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORDS,
    with_clashing_columns,
    documents,
    random_text,
)


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, vocabulary, texts, min_count):
        self.vocabulary = vocabulary
        self.min_count = min_count
        self.after, self.discounts = defaultdict(dict), {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for order in range(vocabulary.order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[order] = kneser_ney.discounts(counts_of_counts)
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        order = self.vocabulary.order
        ids = (
            [START] * (order - 1)
            + self.vocabulary.ids(pa.array([text or ""]))[0].tolist()
            + [END]
        )
        return [tuple(ids[i : i + order]) for i in range(len(ids) - order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.vocabulary.last_id - 1)
        counts = self.after[ngram[:-1]]
        min_count = self.min_count if len(ngram) == self.vocabulary.order else 1
        discounted = {
            word: n - self.discounts[len(ngram)][min(n, 3) - 1]
            for word, n in counts.items()
            if n >= min_count
        }
        total = sum(counts.values()) or 1
        return (
            discounted.get(ngram[-1], 0)
            + (total - sum(discounted.values())) * self.probability(ngram[1:])
        ) / total

    def perplexity(self, text):
        class_penalties = dict.fromkeys(range(LOWER, STUTTER), self.probability(())) | {
            STUTTER: self.probability(()) ** 2
        }
        return math.exp(
            -np.mean(
                [
                    math.log(self.probability(g) * class_penalties.get(g[-1], 1))
                    for g in self.ngrams(text)
                ]
            )
        )


def test_out_of_vocabulary_tokens_map_to_classes():
    vocabulary = kneser_ney.Vocabulary(pa.array(["so", ".", "\n"]), 3)
    first_vocab_id = STUTTER + 1
    ids, offsets = vocabulary.ids(
        pa.array(["so été Été ÉTÉ 42 東京%...\n", "", " so so ", "so so so so "])
    )
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [
            first_vocab_id,
            LOWER,
            TITLE,
            UPPER,
            NUMBER,
            OTHER,
            OTHER,
            OTHER,
            first_vocab_id + 1,
            first_vocab_id + 1,
            first_vocab_id + 1,
            first_vocab_id + 2,
        ],
        [],
        [first_vocab_id, first_vocab_id],
        [first_vocab_id, first_vocab_id, STUTTER, STUTTER],
    ]


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.discounts({1: 100})
        == kneser_ney.discounts({1: 100, 2: 1, 3: 90, 4: 1})
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(("order", "min_count"), [(3, 2), (4, 1)])
def test_sharded_perplexity_matches_reference(cluster_like, order, min_count):
    rng = Random(14)
    training_texts = [random_text(rng, 60) for _ in range(120)] + [None]
    model = kneser_ney.train(
        documents(cluster_like, enumerate(training_texts)), order, 100, min_count
    )
    reference = ReferenceKneserNey(model.vocabulary, training_texts, min_count)
    for context in [ngram[:-1] for ngram in reference.ngrams(training_texts[0])[:5]]:
        assert sum(
            reference.probability((*context, n)) for n in range(END, 109)
        ) == pytest.approx(1)

    texts = [
        training_texts[0],
        random_text(rng, 80),
        "UNSEEN 12 !",
        f"{WORDS[0]} {WORDS[1]} " * 1500,
        "",
        None,
    ]
    documents_df = documents(cluster_like, [*enumerate(texts), (1, texts[1])])
    result_df = kneser_ney.compute_perplexities(
        documents_df, model, passes=2, task_ngrams=300
    )
    assert to_sorted_tuples(result_df.drop("text_hash")) == [
        (
            doc_id,
            len(reference.ngrams(text)) - 1,
            pytest.approx(reference.perplexity(text), rel=1e-5),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_drops_low_quality_text_and_keeps_clean_text_per_language(spark):
    rng = Random(15)
    text_generators = {
        "en": lambda: random_text(rng, 150),
        "de": lambda: " ".join(
            word for _ in range(25) for word in rng.sample("uvwxyz", 6)
        ),
    }
    clean_rows = [
        (n, text_generators[lang](), lang) for n, lang in enumerate(["en", "de"] * 300)
    ]
    clean_rows += [
        (700, random_text(rng, 50_000), "en"),
        (701, random_text(rng, 100), None),
        (702, "nieznany język", "pl"),
    ]
    # Deliberately corrupted texts.
    low_quality = [
        random_text(rng, 80).upper(),
        random_text(rng, 80).replace(" ", " | "),
        f"{WORDS[0]} " * 80,
        "qzx wvk jjp " * 20,
    ]
    low_quality = [
        (None, low_quality[0], "en"),
        *[(800 + n, text, "en") for n, text in enumerate(low_quality)],
    ]
    low_quality.append((810, text_generators["en"](), "de"))
    documents_df = with_clashing_columns(
        documents(spark, clean_rows + low_quality + EDGE_CASE_TEXTS),
        "perplexity",
        "kept",
    )
    classified_df = quality.classify(documents_df, spark.range(400).toDF("doc_id"))

    records = to_records(classified_df)
    assert len(records) == documents_df.count() and all(
        row["perplexity"] > 1 for row in records
    )
    cutoffs = {row["lang"]: row["cutoff"] for row in records}
    assert cutoffs["de"] < cutoffs["en"] / 3
    tier_counts = Counter(row["tier"] for row in records if row["lang"] == "en")
    assert all(95 <= tier_counts[tier] <= 110 for tier in ("head", "middle", "tail"))
    filtered_df = quality.drop_rejected(documents_df, classified_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert [
        row[:3]
        for row in to_sorted_tuples(
            filtered_df.where("lang IS NOT NULL OR doc_id = 701")
        )
    ] == clean_rows


def test_rejects_nothing_without_trusted_documents(spark):
    classified_df = quality.classify(
        documents(spark, EDGE_CASE_TEXTS), spark.range(0).toDF("doc_id")
    )
    assert to_sorted_tuples(classified_df.select("cutoff", "kept")) == [
        (None, True)
    ] * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("size", [1, 2, 4, 10])
def test_vocabulary_selects_most_frequent_tokens_and_breaks_ties_alphabetically(
    spark, size
):
    texts_df = spark.createDataFrame(
        [("oak elm ash fir oak",)] * 3 + [("yew pine yew",), ("",)], "text string"
    )
    assert (
        kneser_ney.most_frequent_tokens(texts_df, size).to_pylist()
        == ["oak", "ash", "elm", "fir", "yew"][:size]
    )
