"""Test tree-reduced byte-pair encoding against tiktoken, and round-trip decoding."""

from __future__ import annotations

import base64
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from logvitals.llm import byte_bpe, queries
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    random_text,
)

FRAGMENTS = [
    *"aeinst'  \n\n\t\xa0\x1c\x85.!=017é東🙂",
    "'ll",
    "'re",
    "tion",
    "the",
    "    ",
    "<|endoftext|>",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)


@pytest.fixture(scope="module")
def ranks_file():
    return queries.tokenizer_path(queries.RANKS_FILE)


@pytest.fixture(scope="module")
def expected_ids(ranks_file):
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text), byte_bpe.ID_TYPE
    ).tobytes()


@pytest.fixture(scope="module")
def deep_codec(ranks_file):
    """Return a codec with the minimum leaf sizes, so the input is split at every position."""
    return byte_bpe.Codec(Path(ranks_file).read_bytes(), text_leaf=1, match_leaf=1)


@settings(deadline=None, max_examples=400)
@given(
    tricky_texts
    | st.text("aeinst", max_size=200)
    | st.text("01", max_size=200)
    | st.text("-=.", max_size=200)
)
def test_tree_reduced_encoding_matches_tiktoken(deep_codec, expected_ids, text):
    assert deep_codec.encode(text) == expected_ids(text)
    assert deep_codec.decode(deep_codec.encode(text)) == text.encode()


def test_encode_decode_round_trips_full_documents(spark, ranks_file, expected_ids):
    long_text = random_text(Random(4), 40_000)
    texts = [
        long_text,
        long_text[:40_000].replace(" ", ""),
        "a" * 50_001,
        " " * 5001 + "x",
        "7" * 9000 + " it's " + "=" * 9000,
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), *EDGE_CASE_TEXTS]), "token_ids", "decoded"
    )
    records = to_records(
        byte_bpe.decode(byte_bpe.encode(docs_df, ranks_file), ranks_file)
    )
    assert len(records) == len(texts) + len(EDGE_CASE_TEXTS)
    for row in records:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_invalid_token_ids_decode_to_null(spark, ranks_file):
    invalid_df = spark.createDataFrame(
        [(None,), (b"\x01",), (b"\xff" * 4,)], "token_ids binary"
    )
    assert (
        to_sorted_tuples(byte_bpe.decode(invalid_df, ranks_file).select("decoded"))
        == [(None,)] * 3
    )
