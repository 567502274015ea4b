"""Test license detection on embedded license texts, and winnowing and alignment against their definitions."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from logvitals.llm import license_scan
from logvitals.llm.license_templates import TEMPLATES, Template
from tests.comparison import to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    apply_random_edits,
    random_text,
)

(MIT_TERMS,) = [
    template.text for template in TEMPLATES if template[:2] == ("MIT", "terms")
]


def find(*texts):
    return license_scan.FingerprintIndex(TEMPLATES, 0.6).find(pa.array(texts))


def test_each_embedded_template_matches_only_itself():
    rng = Random(7)
    for template, matches in zip(
        TEMPLATES,
        find(*[f"é {random_text(rng, 9)}\n{tmpl.text}\nend" for tmpl in TEMPLATES]),
    ):
        assert [(*match[:2], match[4]) for match in matches] == [
            (template.license, template.form, 1.0)
        ]


def test_coverage_reflects_edits_and_truncation():
    words = MIT_TERMS.split()
    # Intentionally altered copies of the license terms.
    reworded = apply_random_edits(Random(8), " ".join(words), 20)
    with_insertion = " ".join(words[:80] + ["extra"] * 15 + words[80:])
    results = find(
        reworded, with_insertion, " ".join(words[:120]), " ".join(words[:40])
    )
    assert [[round(match[4], 1) for match in matches] for matches in results] == [
        [0.9],
        [1.0],
        [0.7],
        [],
    ]


def test_ignores_near_misses_and_notices_split_across_documents():
    assert (
        find(
            "All rights",
            "reserved",
            "Released under the Acme License",
            "Licensed under CC BY 2.0",
        )
        == [[]] * 4
    )


def test_scans_full_documents_and_reports_code_point_offsets(spark):
    long_text = random_text(Random(9), 100_000)
    texts = [
        "東京🙂 RELEASED under\n * the MIT licence. All rights reserved.",
        f"{long_text} Licensed under CC BY-NC 4.0.",
    ]
    result_df = license_scan.scan(
        with_clashing_columns(
            documents(spark, [*enumerate(texts), *EDGE_CASE_TEXTS]), "licenses"
        )
    )
    assert result_df.where("size(licenses) = 0").count() == len(EDGE_CASE_TEXTS)
    assert to_sorted_tuples(result_df.selectExpr("doc_id", "inline(licenses)")) == [
        (0, "LicenseRef-All-Rights-Reserved", "notice", 39, 58, 1.0),
        (0, "MIT", "notice", 4, 37, 1.0),
        (1, "CC-BY-NC-4.0", "notice", len(long_text) + 1, len(long_text) + 28, 1.0),
    ]


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="3 words"):
        license_scan.FingerprintIndex([Template("Own", "notice", "Ours only")], 0.6)


@given(st.lists(st.integers(0, 9), min_size=4))
def test_winnowing_selects_minimum_of_each_window(values):
    positions = license_scan.winnow(np.array(values), 4).tolist()
    for start in range(len(values) - 3):
        assert min(values[start : start + 4]) in [
            values[i] for i in positions if start <= i < start + 4
        ]


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=12)
)
def test_full_width_banded_alignment_matches_smith_waterman_score(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, column in np.ndindex(len(template), len(words)):
        diagonal_score = scores[row, column] + (
            2 if template[row] == words[column] else -2
        )
        scores[row + 1, column + 1] = max(
            0, diagonal_score, scores[row, column + 1] - 1, scores[row + 1, column] - 1
        )
    assert license_scan.align(template, words, -12, 12).score == scores.max()
