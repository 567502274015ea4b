"""Vectorised tokenization of text batches into words and symbols."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logvitals.llm import arrays

_SPACES = " \t\v\f\r"
# UTF-8 lead byte of U+2000. Code points from there on cover punctuation, symbols and scripts written without spaces.
_MIN_SYMBOL_LEAD_BYTE = 0xE2
_MIN_FOUR_BYTE_LEAD = 0xF0
_IS_WORD_BYTE = np.array(
    [
        bytes([byte]).isalnum() or 0x80 <= byte < _MIN_SYMBOL_LEAD_BYTE
        for byte in range(256)
    ]
)
_IS_SYMBOL_BYTE = ~_IS_WORD_BYTE & ~np.isin(np.arange(256), list(_SPACES.encode()))


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens of a text batch. Features of the token string are computed once, on ``forms``."""

    forms: pa.Array
    """The surface forms in the batch; may contain duplicates."""
    is_glued: np.ndarray
    """Per form: true if it has no trailing space."""
    form_of: np.ndarray
    """Per token: its index into ``forms``."""
    offsets: np.ndarray
    """Per text: the index of its first token."""
    data: np.ndarray
    token_bytes: np.ndarray
    text_bytes: np.ndarray

    def spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token range's text index, and its start and exclusive end within that text in code points."""
        text_idx = np.searchsorted(self.offsets, first, "right") - 1
        end_offsets = (
            self.token_bytes[last]
            + pc.binary_length(self.forms.take(self.form_of[last])).to_numpy()
        )
        byte_offsets = np.stack(
            [self.text_bytes[text_idx], self.token_bytes[first], end_offsets]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), byte_offsets
        )
        return text_idx, start - text_start, end - text_start


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into alphanumeric runs and single-character symbols. Spaces are dropped; newlines are tokens."""
    data, text_offsets = arrays.binary_to_ragged(texts, np.uint8)
    in_word = _IS_WORD_BYTE.take(data)
    lead_idx = np.flatnonzero(data >= _MIN_SYMBOL_LEAD_BYTE)
    in_word[
        np.concatenate(
            [
                lead_idx + 1,
                lead_idx + 2,
                lead_idx[data[lead_idx] >= _MIN_FOUR_BYTE_LEAD] + 3,
            ]
        )
    ] = False
    follows_word = np.concatenate([[False], in_word])
    follows_word[text_offsets] = False
    starts = np.flatnonzero(_IS_SYMBOL_BYTE.take(data) | (in_word & ~follows_word[:-1]))

    raw_tokens = (
        arrays.ragged_to_binary(data, np.append(starts, len(data)))
        .view(pa.string())
        .dictionary_encode()
    )
    forms = pc.ascii_rtrim(raw_tokens.dictionary, _SPACES)
    no_space_after = (
        pc.binary_length(forms).to_numpy()
        == pc.binary_length(raw_tokens.dictionary).to_numpy()
    )
    offsets = np.searchsorted(starts, text_offsets)
    return Tokens(
        forms,
        no_space_after,
        raw_tokens.indices.to_numpy(),
        offsets,
        data,
        starts,
        text_offsets,
    )


def to_vocabulary_ids(forms: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the 1-based vocabulary index of each form, or 0 for out-of-vocabulary forms."""
    return pc.index_in(forms, vocabulary).fill_null(-1).to_numpy() + 1
