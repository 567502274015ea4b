"""Test that sequence packing preserves every token and adds little padding."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logvitals.llm import packing, queries, subwords
from logvitals.llm.byte_bpe import ID_TYPE
from tests.comparison import to_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    random_text,
)
from tests.llm.test_byte_bpe import tricky_texts


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(queries.tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return subwords.SubwordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None)
@given(
    st.lists(
        tricky_texts | tricky_texts.map(lambda text: text.replace("<|", "")),
        min_size=1,
        max_size=4,
    )
)
def test_subword_encoder_matches_reference_tokenizer(encoders, texts):
    subword_encoder, reference_tokenizer = encoders
    ids, offsets = subword_encoder.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_documents_can_be_reconstructed_from_packed_sequences(cluster_like):
    rng, capacity = Random(5), 64
    texts = (
        [random_text(rng, rng.randint(1, 40)) for _ in range(400)]
        + ["same length"] * 300
        + [random_text(rng, 9000)]
    )
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS]
    tokenizer_file = queries.tokenizer_path(queries.TOKENIZER_FILE)
    chunks_df = packing.chunk_documents(
        with_clashing_columns(documents(cluster_like, rows), "start", "pieces"),
        tokenizer_file,
        capacity,
    )
    assigned_df = packing.assign_sequences(
        chunks_df.selectExpr("*", "'clutter' AS rank", "'clutter' AS offset"), capacity
    )
    sequences = {
        row["sequence_id"]: row
        for row in to_records(packing.build_sequences(assigned_df, capacity, pad_id=7))
    }
    assert sorted(sequences) == list(range(len(sequences)))

    recovered_tokens = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(to_records(assigned_df), key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["token_ids"], ID_TYPE)[
            chunk["offset"] :
        ][: chunk["length"]]
        recovered_tokens.update(
            (chunk["doc_id"], chunk["doc_tokens"], *token)
            for token in enumerate(ids, chunk["start"])
        )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert recovered_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )

    for sequence_id, sequence in sequences.items():
        assert sequence["n_tokens"] == sequence_lengths[sequence_id] <= capacity
        padding = np.frombuffer(sequence["token_ids"], ID_TYPE)[
            sequence_lengths[sequence_id] :
        ]
        assert padding.tolist() == [7] * (capacity - sequence_lengths[sequence_id])
    assert sequence_lengths.total() > 0.97 * capacity * len(sequences)


def test_assigns_chunks_to_shortest_sequences_first():
    assert packing.shortest_pack_first({7: 2, 6: 3, 3: 4, 10: 1}, 10) == [
        packing.PackingPattern(10, ((10, 1),), 1),
        packing.PackingPattern(10, ((7, 1), (3, 1)), 1),
        packing.PackingPattern(9, ((6, 1), (3, 1)), 3),
        packing.PackingPattern(7, ((7, 1),), 1),
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_plan_covers_all_chunks_with_bounded_pattern_count(histogram):
    patterns = packing.shortest_pack_first(histogram, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.filled
            == sum(length * repeats for length, repeats in pattern.parts)
            <= 40
        )
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.parts}
        )
    assert packed_counts == Counter(histogram) and len(patterns) <= 3 * len(histogram)


@pytest.mark.parametrize("length", [None, 9])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.assign_sequences(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id bigint, start bigint, length bigint"
            ),
            8,
        )
