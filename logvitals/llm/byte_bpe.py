"""Byte-level byte-pair encoding (BPE), implemented as a tree reduction.

Encodings form a monoid: ``encode(a + b) = combine(encode(a), encode(b))``. A text is therefore split in half
recursively, and adjacent halves are combined by re-encoding a window around the split point. The window doubles until
the tokens outside it are provably final. A split can affect two stages, each with its own correctness condition:

- Pre-tokenisation by the split pattern. At a *safe boundary* one match ends and the next begins regardless of the
  wider context, so it is sufficient for the window to start and end on safe boundaries.
- The merges within one match. A token sequence is the encoding of its bytes if and only if every adjacent pair is the
  encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so it is sufficient to
  check the token pair across each edge of the window.

Token ids are stored as packed little-endian unsigned 32-bit integers, ready to be written to a training file.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from logvitals.llm import arrays, tasks

# The pre-tokenisation pattern used to build the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# Matches the character before a safe boundary: it ends a run of letters, digits or symbols and starts no contraction.
_SAFE_BOUNDARY_REGEX = regex.compile(
    r"\p{L}(?=\P{L})|\p{N}(?=\P{N})|[^\s\p{L}\p{N}'](?=[\s\p{L}\p{N}])"
)
_MAX_CACHED_MATCHES = 600_000
_MAX_CACHED_LENGTH = 64

Node = TypeVar("Node")


def encode(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Add a ``token_ids`` column by tokenising ``text`` with the given rank file, without special tokens.

    The file is read on the driver and broadcast to the executors. Null or empty texts produce no ids, and long texts
    are not truncated. Each input row produces one output row, regardless of its other columns. An existing
    ``token_ids`` column is overwritten.
    """
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_bytes()
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_codec(broadcast_ranks.value).encode, texts.to_pylist()),
            pa.binary(),
        )

    return documents.withColumn(
        "token_ids", tasks.map_text_batches(documents, encode_batch, "binary")
    )


def decode(encodings: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, null if the ids are null, malformed or unknown."""
    tasks.prepare_session(encodings.sparkSession)
    broadcast_ranks = encodings.sparkSession.sparkContext.broadcast(
        Path(ranks_file).read_bytes()
    )

    @arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_codec(broadcast_ranks.value).decode, token_ids.to_pylist()),
            pa.binary(),
        )

    return encodings.withColumn("decoded", decode_batch("token_ids"))


class Codec:
    """BPE encoder and decoder. Each line of the rank file holds a base64 token and its rank, which is also its id.

    The leaf sizes only affect performance. ``text_leaf`` is measured in characters when encoding and in ids when
    decoding; ``match_leaf`` is measured in bytes.
    """

    def __init__(
        self, rank_lines: bytes, text_leaf: int = 2048, match_leaf: int = 16
    ) -> None:
        entries = (line.split() for line in rank_lines.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        token_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )
        self._is_token = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        self._text_leaf = text_leaf
        self._match_leaf = match_leaf
        self._known = _EncodingCache(self._encode_match)

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""

        def encode_range(start: int, end: int) -> bytes:
            return b"".join(
                map(
                    self._known.__getitem__,
                    _SPLIT_REGEX.findall(text[start:end], concurrent=False),
                )
            )

        def find_safe_boundary(start: int, end: int) -> int | None:
            match = _SAFE_BOUNDARY_REGEX.search(text, start, end)
            return match.end() if match else None

        def is_leaf(start: int, end: int) -> bool:
            return (
                end - start <= self._text_leaf or find_safe_boundary(start, end) is None
            )

        def combine(left: bytes, right: bytes, start: int, mid: int, end: int) -> bytes:
            window_start = window_end = None
            width = 8
            while window_start is None or window_end is None:
                width *= 2
                if window_start is None:
                    window_start = (
                        start
                        if mid - width <= start
                        else find_safe_boundary(mid - width, mid)
                    )
                if window_end is None:
                    window_end = (
                        end
                        if mid + width >= end
                        else find_safe_boundary(mid, mid + width)
                    )
            prefix = (
                left[: len(left) - len(encode_range(window_start, mid))]
                if window_start > start
                else b""
            )
            suffix = (
                right[len(encode_range(mid, window_end)) :] if window_end < end else b""
            )
            return prefix + encode_range(window_start, window_end) + suffix

        return _tree_reduce(0, len(text), is_leaf, encode_range, combine)

    def decode(self, token_ids: bytes | None) -> bytes | None:
        """Decode packed token ids to bytes by tree reduction. Return ``None`` for null or invalid input."""
        if token_ids is None or len(token_ids) % ID_TYPE.itemsize:
            return None
        ids = np.frombuffer(token_ids, ID_TYPE)
        if ids.max(initial=0) >= len(self._tokens) or not self._is_token[ids].all():
            return None
        return _tree_reduce(
            0,
            len(ids),
            lambda start, end: end - start <= self._text_leaf,
            lambda start, end: arrays.binary_to_ragged(
                self._tokens.take(ids[start:end]), np.uint8
            )[0].tobytes(),
            lambda left, right, *_: left + right,
        )

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        tokens = [data]
        if data not in self._ranks:
            tokens = _tree_reduce(
                0,
                len(data),
                lambda start, end: end - start <= self._match_leaf,
                lambda start, end: self._merged(data[start:end]),
                lambda left, right, *_: self._joined(left, right),
            )
        return np.array([self._ranks[token] for token in tokens], ID_TYPE).tobytes()

    def _joined(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        width = 1
        while True:
            prefix, suffix = left[:-width], right[width:]
            window = self._merged(b"".join(left[-width:] + right[:width]))
            if self._stay_apart(prefix[-1:] + window[:1]) and self._stay_apart(
                window[-1:] + suffix[:1]
            ):
                return prefix + window + suffix
            width *= 2

    def _stay_apart(self, token_pair: Sequence[bytes]) -> bool:
        return len(token_pair) < 2 or self._merged(b"".join(token_pair)) == token_pair

    def _merged(self, data: bytes) -> list[bytes]:
        """Apply standard BPE: merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
        get_rank = self._ranks.get
        tokens = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(left + right, math.inf) for left, right in pairwise(tokens)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != math.inf:
            i = pair_ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(tokens[i - 1] + tokens[i], math.inf)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(tokens[i] + tokens[i + 1], math.inf)
        return tokens


class _EncodingCache(dict):
    """Bounded cache of encodings for short matches. Subclasses ``dict`` so that cache hits avoid a Python call."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, match: str) -> bytes:
        ids = self._compute(match)
        if len(self) >= _MAX_CACHED_MATCHES:
            self.clear()
        if len(match) <= _MAX_CACHED_LENGTH:
            self[match] = ids
        return ids


def _tree_reduce(
    start: int,
    end: int,
    is_leaf: Callable[[int, int], bool],
    map_leaf: Callable[[int, int], Node],
    combine: Callable[[Node, Node, int, int, int], Node],
) -> Node:
    """Recursively split a range in half, apply ``map_leaf`` to each leaf and combine the results."""
    if is_leaf(start, end):
        return map_leaf(start, end)
    mid = (start + end) // 2
    return combine(
        _tree_reduce(start, mid, is_leaf, map_leaf, combine),
        _tree_reduce(mid, end, is_leaf, map_leaf, combine),
        start,
        mid,
        end,
    )


@lru_cache(maxsize=1)
def _get_codec(rank_lines: bytes) -> Codec:
    return Codec(rank_lines)
