"""Encode text to token ids using a ``tokenizers`` file, caching each distinct word's ids per worker."""

from __future__ import annotations

import codecs
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logvitals.llm import arrays
from logvitals.llm.byte_bpe import ID_TYPE

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_LENGTH = 64
# Lead bytes of whitespace characters in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# A byte-level model maps printable bytes to their Latin-1 characters, and the rest, in order, to U+0100 onwards.
_UNPRINTABLE = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class SubwordEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, without truncation or padding.

    A byte-level tokenizer never merges across the space before a word, or from an ASCII letter or digit into
    punctuation, so texts are split at those boundaries. A text is encoded whole if it contains an added token or
    any other kind of tokenizer is used.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        splitter = self._tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        self._may_cut = is_byte_level and self._tokenizer.normalizer is None
        self._added = [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as a ragged array."""
        data, text_offsets = arrays.binary_to_ragged(texts, np.uint8)
        is_boundary = (
            _word_boundaries(data, text_offsets)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        if self._added:
            for text_idx in np.flatnonzero(
                pc.match_substring_regex(texts, "|".join(self._added))
            ):
                is_boundary[text_offsets[text_idx] : text_offsets[text_idx + 1]] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            arrays.ragged_to_binary(data, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        encodings = pa.array(
            self._encode_words(words.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        ids, id_offsets = arrays.binary_to_ragged(
            encodings.take(words.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        return [
            ids or self._encode_word(word)
            for word, ids in zip(words, map(self._known.get, words))
        ]

    def _encode_word(self, word: str) -> bytes:
        if self._may_cut and word.removeprefix(" ").isalpha():
            # The pre-tokenizer would not split this any further, and calling the model directly is four times as fast.
            ids = [
                token.id
                for token in self._model.tokenize(
                    codecs.charmap_decode(word.encode(), None, _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= _MAX_CACHED_LENGTH:
            self._known[word] = packed
        return packed


@lru_cache(maxsize=1)
def load(definition: str) -> SubwordEncoder:
    """Return an encoder for the contents of a tokenizer file, cached on each worker across tasks."""
    return SubwordEncoder(definition)


def _word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_positions] = ~np.isin(
        np.arange(256), list(_WHITESPACE_LEAD_BYTES)
    )[data[space_positions + 1]]
    is_boundary[text_offsets - 1] = False
    is_alphanumeric = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_boundary[1:-1] |= is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    return is_boundary
