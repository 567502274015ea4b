"""Detect credentials in text with regex rules, plus a conditional random field (CRF) for those the rules miss."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from logvitals.llm import arrays, crf, secret_examples, tasks
from logvitals.llm.secret_examples import Example
from logvitals.llm.tokens import Tokens, to_vocabulary_ids, tokenize


class Rule(NamedTuple):
    """A regex rule: the last group of each leftmost, non-overlapping match is a secret if its length is >= ``least``."""

    kind: str
    pattern: str
    least: int


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Rule("access", r"(AKIA[A-Z0-9]{14,})", 18),
    Rule("hex", r"([0-9a-f]{16,})", 16),
)
TAGGER_KIND = "tagged"
"""The kind assigned to spans detected only by the tagger."""

# Tokens with their own lexical feature. All other tokens are represented by their word shape.
_SECRET_KEYWORDS = "password passwd pwd passphrase secret token key apikey credential authorization bearer".split()
_LEXICON = [
    *_SECRET_KEYWORDS,
    *"api access private client auth basic db is postgres https".split(),
    *"ghp glpat hf npm sk live xoxb".split(),
    *"id commit sha256 md5 checksum etag request version name host null redacted environ".split(),
    *string.punctuation,
    "\n",
]
_LENGTH_BUCKET_BOUNDS = [3, 5, 8, 12, 16, 20, 32]
_CONTEXT_OFFSETS = (-5, -4, -3, -2, -1, 0, 1, 2)
_LOWER, _UPPER, _DIGIT, _NOT_HEX, _NOT_ASCII, _INNER_UPPER = (
    1 << bit for bit in range(6)
)
_NUM_TOKEN_SHAPES = 2 * _INNER_UPPER
_BYTE_CLASS_FLAGS = np.array(
    [
        _LOWER * byte.islower()
        | _UPPER * byte.isupper()
        | _DIGIT * byte.isdigit()
        | _NOT_HEX * (byte not in string.hexdigits.encode())
        | _NOT_ASCII * (not byte.isascii())
        for byte in (bytes([value]) for value in range(256))
    ],
    np.uint8,
)
# Number of features per template: each lexicon entry or word shape, with or without a trailing space.
_TEMPLATE_SIZE = 2 * (
    1 + len(_LEXICON) + _NUM_TOKEN_SHAPES * (len(_LENGTH_BUCKET_BOUNDS) + 1)
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def train_tagger(documents: DataFrame, max_examples: int = 4000) -> crf.LinearChainCRF:
    """Train the tagger on ``max_examples`` synthetic examples: document excerpts with random secrets inserted."""
    excerpts = secret_examples.sample_excerpts(documents, max_examples)
    clean_excerpts = [
        text
        for text, spans in zip(excerpts, _match_rules(pa.array(excerpts, pa.string())))
        if not spans
    ]
    return fit_tagger(secret_examples.generate_examples(clean_excerpts, max_examples))


def fit_tagger(examples: Sequence[Example]) -> crf.LinearChainCRF:
    """Fit the tagger on short labelled texts."""
    tokens = tokenize(pa.array([example.text for example in examples], pa.string()))
    token_indices = np.arange(len(tokens.form_of))
    _, starts, _ = tokens.spans(token_indices, token_indices)
    tags = np.full(len(token_indices), crf.OUTSIDE)
    for example, offset, end in zip(examples, tokens.offsets, tokens.offsets[1:]):
        for span in example.spans:
            start_token, end_token = offset + np.searchsorted(starts[offset:end], span)
            tags[start_token:end_token] = crf.BEGIN
            tags[start_token + 1 : end_token] = crf.INSIDE
    features = np.stack(list(_extract_features(tokens)))
    return crf.fit(features, tags, tokens.offsets, len(features) * _TEMPLATE_SIZE)


def scan(
    documents: DataFrame, tagger: crf.LinearChainCRF, whole_matches: bool = False
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans in ``text``, in code points with an exclusive end.

    Includes the matches of :data:`RULES` and any tagger spans not contained in one, sorted by start and then by rule
    order. Null or empty texts have no spans, and long texts are not truncated. Returns one row per input row,
    regardless of its other columns; an existing ``secrets`` column is replaced.

    An assignment's span covers only its value or, with ``whole_matches``, the keyword through the end of the value.
    """
    return_type = "array<struct<kind: string, start: bigint, end: bigint>>"
    spans = tasks.map_text_batches(
        documents,
        lambda texts: pa.array(find(texts, tagger, whole_matches), _SPANS_TYPE),
        return_type,
    )
    return documents.withColumn("secrets", spans)


def redact(
    documents: DataFrame, tagger: crf.LinearChainCRF, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each :func:`scan` span in ``text`` with ``mask``, merging overlaps. Everything else is unchanged."""

    def mask_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, find(texts, tagger))
        return pa.array(
            [
                mask_spans(text.as_py(), spans) if spans else None
                for text, spans in scanned
            ],
            pa.string(),
        )

    return documents.withColumn(
        "text",
        coalesce(tasks.map_text_batches(documents, redact_batch, "string"), "text"),
    )


def find(
    texts: pa.Array, tagger: crf.LinearChainCRF, whole_matches: bool = False
) -> list[list[Span]]:
    """Return the secret spans in each text, combining rule matches and tagger predictions."""
    spans_by_text = _match_rules(texts, whole_matches)
    for text_index, start, end in zip(
        *(values.tolist() for values in predict_spans(texts, tagger))
    ):
        spans_by_text[text_index].append((TAGGER_KIND, start, end))
    return [
        list(_deduplicate_spans(sorted(spans, key=lambda span: span[1])))
        for spans in spans_by_text
    ]


def predict_spans(
    texts: pa.Array, tagger: crf.LinearChainCRF
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, starts and ends of the spans predicted by the tagger."""
    tokens = tokenize(texts)
    tags = np.append(
        tagger.viterbi(tagger.scores(_extract_features(tokens)), tokens.offsets),
        np.int8(crf.OUTSIDE),
    )
    is_continuation = (tags == crf.INSIDE) & (np.roll(tags, 1) != crf.OUTSIDE)
    is_continuation[tokens.offsets] = False
    tagged = np.flatnonzero(tags != crf.OUTSIDE)
    return tokens.spans(
        tagged[~is_continuation[tagged]], tagged[~is_continuation[tagged + 1]]
    )


def _match_rules(texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
    group = 0 if whole_matches else 1
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    for rule in RULES:
        # Prefilter with Arrow's regex engine, which rejects most texts quickly but does not report match positions.
        for i in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
            matches = re.finditer(rule.pattern, texts[i].as_py(), re.ASCII)
            spans_by_text[i] += [
                (rule.kind, *match.span(group))
                for match in matches
                if len(match[1]) >= rule.least
            ]
    return spans_by_text


def _deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for kind, start, end in spans:
        if kind != TAGGER_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _extract_features(tokens: Tokens) -> Iterator[np.ndarray]:
    return (
        values + template_index * _TEMPLATE_SIZE
        for template_index, values in enumerate(_templates(tokens))
    )


def _templates(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield per-token features: context lexicon ids or shapes, character classes, length and document-level flags."""
    data, bounds = arrays.binary_to_ragged(tokens.forms, np.uint8)
    byte_flags = _BYTE_CLASS_FLAGS.take(data)
    is_inner_upper = byte_flags & _UPPER > 0
    is_inner_upper[bounds[:-1]] = False
    form_flags = np.bitwise_or.reduceat(
        byte_flags | is_inner_upper * np.uint8(_INNER_UPPER), bounds[:-1]
    ).astype(np.int16)
    # Require a digit for hex, so that ordinary words using only the letters a-f are not treated as hex.
    form_flags[form_flags & _DIGIT == 0] |= _NOT_HEX
    length_buckets = np.searchsorted(
        _LENGTH_BUCKET_BOUNDS, np.diff(bounds), "right"
    ).astype(np.int16)
    lexicon_ids = to_vocabulary_ids(pc.ascii_lower(tokens.forms), pa.array(_LEXICON))
    shape_ids = 1 + len(_LEXICON) + length_buckets * _NUM_TOKEN_SHAPES + form_flags
    feature_ids = (
        2 * np.where(lexicon_ids > 0, lexicon_ids, shape_ids) + tokens.is_glued
    ).astype(np.int16)

    padded, positions = arrays.pad_rows(
        feature_ids[tokens.form_of], tokens.offsets, max(map(abs, _CONTEXT_OFFSETS))
    )
    for offset in _CONTEXT_OFFSETS:
        yield np.roll(padded, -offset).take(positions)
    token_flags = form_flags[tokens.form_of]
    yield token_flags
    yield length_buckets[tokens.form_of]

    token_counts = np.diff(tokens.offsets)
    is_secret_keyword = (lexicon_ids > 0) & (lexicon_ids <= len(_SECRET_KEYWORDS))
    is_code_punctuation = np.isin(
        lexicon_ids, [_LEXICON.index(char) + 1 for char in "=:_\"'{}/"]
    )
    mentions_secrets = (
        arrays.row_sums(is_secret_keyword[tokens.form_of], tokens.offsets) > 0
    )
    looks_like_code = (
        10 * arrays.row_sums(is_code_punctuation[tokens.form_of], tokens.offsets)
        > token_counts
    )
    yield token_flags + np.repeat(
        (_NUM_TOKEN_SHAPES * (2 * looks_like_code + mentions_secrets)).astype(np.int16),
        token_counts,
    )
