"""License detection in text: winnowed fingerprints select candidates, and banded alignment scores them.

Winnowing is from Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
Only the templates are winnowed. Every word n-gram in a text is looked up, so no potential hit is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from logvitals.llm import arrays, tasks
from logvitals.llm.license_templates import TEMPLATES, Template
from logvitals.llm.tokens import Tokens, to_vocabulary_ids, tokenize

_NGRAM_SIZE = 3
_MAX_WINNOW_WINDOW = 4
_WORD_BITS = 21
_MAX_TEMPLATE_WORDS = 2_000_000
_MATCH, _MISMATCH, _GAP = 2, -2, -1
_MATCH_FIELDS = {
    "license": "string",
    "form": "string",
    "start": "bigint",
    "end": "bigint",
    "coverage": "double",
}
_MATCHES_TYPE = pa.list_(
    pa.struct(
        [
            (name, dtype.replace("bigint", "int64"))
            for name, dtype in _MATCH_FIELDS.items()
        ]
    )
)


class Alignment(NamedTuple):
    """A local alignment with ``matched`` template words, spanning word positions ``first`` to ``last`` of a text."""

    score: int
    matched: int
    first: int
    last: int


def scan(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add ``licenses``: the ``(license, form, start, end, coverage)`` of each template match in ``text``, in order.

    Case, punctuation and line breaks are ignored. ``coverage`` is the fraction of template words matched and must be
    at least ``min_coverage``. Notices require full coverage, since a single word can distinguish two licenses. Spans
    are in code points, with an exclusive end. Overlapping matches are resolved by alignment score, then coverage,
    then template order. The index is broadcast, so the templates are limited to two million words in total.

    Null and empty texts have no matches, and long texts are not truncated. Each input row produces one output row,
    regardless of its other columns. An existing ``licenses`` column is replaced.
    """
    index = documents.sparkSession.sparkContext.broadcast(
        FingerprintIndex(templates, min_coverage)
    )
    return_type = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _MATCH_FIELDS.items())}>>"
    licenses = tasks.map_text_batches(
        documents,
        lambda texts: pa.array(index.value.find(texts), _MATCHES_TYPE),
        return_type,
    )
    return documents.withColumn("licenses", licenses)


class FingerprintIndex:
    """An inverted index from fingerprints to ``(template id, word position)`` postings."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        tokens = tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        self._templates = list(templates)
        self._vocabulary = _normalise_tokens(tokens).unique().sort()
        words, _, offsets = self._words(tokens)
        if (
            not templates
            or len(words) > _MAX_TEMPLATE_WORDS
            or np.diff(offsets).min() < _NGRAM_SIZE
        ):
            raise ValueError(
                f"templates need {_NGRAM_SIZE} words each, and may have {_MAX_TEMPLATE_WORDS} in all"
            )
        self._needed = [
            1.0 if template.form == "notice" else min_coverage for template in templates
        ]
        self._wordings, self._fewest_hits = [], []
        self._postings: dict[int, list[tuple[int, int]]] = {}
        for template_id, template_words in enumerate(np.split(words, offsets[1:-1])):
            fingerprints = _fingerprints(
                template_words, np.arange(len(template_words) - _NGRAM_SIZE + 1)
            )
            positions = winnow(
                fingerprints, min(_MAX_WINNOW_WINDOW, 1 + len(fingerprints) // 16)
            )
            for position in positions.tolist():
                self._postings.setdefault(int(fingerprints[position]), []).append(
                    (template_id, position)
                )
            self._wordings.append(template_words.tolist())
            # An edited word changes every fingerprint that includes it, so far fewer fingerprints match than words.
            self._fewest_hits.append(
                len(positions) * self._needed[template_id] ** _NGRAM_SIZE / 3
            )

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the license matches for each text."""
        tokens = tokenize(texts)
        words, token_indices, offsets = self._words(tokens)
        selected = []
        for text_index, hits in self._hits(words, offsets).items():
            start = offsets[text_index]
            best = _select_non_overlapping(
                self._aligned(words[start : offsets[text_index + 1]].tolist(), hits)
            )
            selected += [
                (template_id, coverage, start + alignment.first, start + alignment.last)
                for template_id, coverage, alignment in best
            ]
        first_tokens, last_tokens = (
            token_indices[[match[field] for match in selected]] for field in (2, 3)
        )
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for (template_id, coverage, _, _), text_index, start, end in zip(
            selected, *tokens.spans(first_tokens, last_tokens)
        ):
            matches[text_index].append(
                (*self._templates[template_id][:2], start, end, coverage)
            )
        return matches

    def _words(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's vocabulary id (0 if in no template), each word's token index, and per-text offsets."""
        token_indices = np.flatnonzero(
            np.array(pc.utf8_is_alnum(tokens.forms), bool)[tokens.form_of]
        )
        vocab_ids = to_vocabulary_ids(_normalise_tokens(tokens), self._vocabulary)
        return (
            vocab_ids[tokens.form_of[token_indices]],
            token_indices,
            np.searchsorted(token_indices, tokens.offsets),
        )

    def _hits(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, list[int]]]:
        """Return each hit's diagonal (the template's start position assuming no edits), by text and template."""
        starts = np.flatnonzero(words[: max(len(words) - _NGRAM_SIZE + 1, 0)])
        for step in range(1, _NGRAM_SIZE):
            starts = starts[words[starts + step] > 0]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + _NGRAM_SIZE <= offsets[text_indices + 1]
        starts = starts[in_bounds]
        text_indices = text_indices[in_bounds]
        hits: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        candidates = zip(
            _fingerprints(words, starts).tolist(),
            text_indices.tolist(),
            (starts - offsets[text_indices]).tolist(),
        )
        for fingerprint, text_index, start in candidates:
            for template_id, position in self._postings.get(fingerprint, ()):
                hits[text_index][template_id].append(start - position)
        return hits

    def _aligned(
        self, words: list[int], hits: dict[int, list[int]]
    ) -> Iterator[tuple[int, float, Alignment]]:
        for template_id, diagonals in hits.items():
            template_words = self._wordings[template_id]
            padding = min(2 + len(template_words) // 8, 32)
            for band in _group_diagonals(
                sorted(diagonals), 2 * padding, len(template_words) // 2
            ):
                if len(band) >= self._fewest_hits[template_id]:
                    alignment = align(
                        template_words, words, band[0] - padding, band[-1] + padding
                    )
                    if (
                        coverage := alignment.matched / len(template_words)
                    ) >= self._needed[template_id]:
                        yield template_id, coverage, alignment


def winnow(fingerprints: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the minimum fingerprint in each sliding window, taking the rightmost on ties."""
    windows = sliding_window_view(fingerprints, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: Sequence[int], words: Sequence[int], low: int, high: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment, with template word ``i`` limited to ``i + low..i + high``."""
    empty_cell = (0, 0, 0)
    best = Alignment(0, 0, 0, 0)
    prev_cells = [empty_cell] * (high - low + 2)
    for row, expected in enumerate(template):
        cells = [empty_cell] * len(prev_cells)
        for position in range(max(row + low, 0), min(row + high + 1, len(words))):
            band_index = position - row - low
            score, matched, first = prev_cells[band_index]
            if words[position] == expected:
                cell = (score + _MATCH, matched + 1, first if matched else position)
                if cell[0] > best.score:
                    best = Alignment(*cell, position)
            else:
                cell = (score + _MISMATCH, matched, first)
            score, matched, first = max(
                prev_cells[band_index + 1], cells[band_index - 1]
            )
            cell = max(cell, (score + _GAP, matched, first))
            if cell[0] > 0:
                cells[band_index] = cell
        prev_cells = cells
    return best


def _normalise_tokens(tokens: Tokens) -> pa.Array:
    return pc.replace_substring(pc.utf8_lower(tokens.forms), "licence", "license")


def _fingerprints(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return arrays.mix64(
        sum(
            words[starts + step].astype(np.int64) << step * _WORD_BITS
            for step in range(_NGRAM_SIZE)
        )
    )


def _group_diagonals(
    diagonals: list[int], max_gap: int, max_width: int
) -> Iterator[list[int]]:
    """Group sorted diagonals into bands, each narrow enough to represent a single occurrence."""
    band = diagonals[:1]
    for diagonal in diagonals[1:]:
        if diagonal - band[-1] > max_gap or diagonal - band[0] > max_width:
            yield band
            band = []
        band.append(diagonal)
    yield band


def _select_non_overlapping(
    matches: Iterator[tuple[int, float, Alignment]],
) -> list[tuple[int, float, Alignment]]:
    covered_positions: set[int] = set()
    selected = []
    for template_id, coverage, alignment in sorted(
        matches, key=lambda match: (-match[2].score, -match[1], match[0])
    ):
        if covered_positions.isdisjoint(
            span := range(alignment.first, alignment.last + 1)
        ):
            covered_positions.update(span)
            selected.append((template_id, coverage, alignment))
    return sorted(selected, key=lambda match: match[2].first)
