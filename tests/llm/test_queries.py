"""Tests for the built-in corpus queries and the pipeline on recorded, synthetic and empty tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from random import Random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logvitals.llm import queries, statements
from logvitals.llm.byte_bpe import ID_TYPE
from tests.comparison import assert_results_equal, to_records, to_sorted_tuples
from tests.helpers import get_case_result, session_with
from tests.llm.samples import (
    DOCUMENTS,
    EMBEDDINGS,
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    documents,
    apply_random_edits,
    random_text,
)
from tests.samples import write_file

LABELS = "doc_id bigint, quality int, toxic int"
ALL_QUERIES = [
    queries.document_components,
    queries.embedding_components,
    queries.document_licenses,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.deduplicated_lines,
    queries.document_shards,
    queries.document_secrets,
    queries.document_quality,
    queries.nearest_embeddings,
    corpus_pipeline.run,
]
QUERIES_BY_NAME = {query.__name__: query for query in ALL_QUERIES}


@pytest.fixture(scope="module")
def folder(recordings):
    return str(recordings / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        to_sorted_tuples(
            queries.read_table(spark, folder, "documents").select("doc_id", "text")
        )
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_path(queries.TOKENIZER_FILE))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.document_components, statements.DOCUMENT_COMPONENTS_SQL),
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES_SQL),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["components", "lines", "nearest"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_results_equal(query(spark, folder), connection.sql(sql).to_arrow_table())


def test_token_digests_match_reference_tokenizer(spark, folder, texts, tokenizer):
    ids_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], ID_TYPE)
        for doc_id, text in texts.items()
    }
    assert to_sorted_tuples(queries.token_round_trip(spark, folder)) == [
        (doc_id, len(ids) - 1, sha256(ids[:-1]), sha256(texts[doc_id].encode()))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert to_sorted_tuples(
        queries.packed_pieces(spark, folder).drop("sequence_id", "offset")
    ) == [
        (
            doc_id,
            start,
            len(piece := ids[start : start + 1024]),
            zlib.crc32(piece),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 1024)
    ]


def test_shard_metadata_covers_every_document(spark, folder, texts):
    shards_df = queries.document_shards(spark, folder).select(
        "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assert to_sorted_tuples(shards_df) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]


def test_secret_spans_include_all_baseline_regex_matches(spark, folder, texts):
    rules = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    results = to_records(queries.document_secrets(spark, folder))
    assert len(results) == len(texts) and any(row["spans"] for row in results)
    for row in results:
        text = texts[row["doc_id"]]
        matches = [
            (kind, match, min_length)
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, text)
        ]
        spans = [
            (kind, *match.span())
            for kind, match, min_length in matches
            if len(match[1]) >= min_length
        ]
        expected = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row["base_sha256"] == sha256(",".join(expected).encode()) and set(
            expected
        ) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind, _, _ in rules
        )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    rng = Random(17)
    # These credentials are fake.
    test_texts = [
        "é🙂 API_key\" = 'abcdefghijkl'",
        "passwd:0123456789abcdefG",
        "token=abcdefghijk",
        None,
    ]
    corpus_df = documents(
        spark,
        list(enumerate([*test_texts, *(random_text(rng, 60) for _ in range(50))])),
    )
    corpus_df.write.parquet(str(tmp_path / "documents.parquet"))
    results = to_records(
        queries.document_secrets(spark, str(tmp_path)).orderBy("doc_id")
    )
    for row, spans in zip(
        results, [["assign:3:27"], ["assign:0:24", "hex:7:23"], [], []]
    ):
        assert row["base_sha256"] == sha256(",".join(spans).encode()) and set(
            spans
        ) <= set(row["spans"].split(","))


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    rng = Random(16)
    clean_texts = {doc_id: random_text(rng, 100) for doc_id in range(200)}
    passage = "\n".join(random_text(rng, 20) for _ in range(3))
    unique_text = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    # (input, expected output or None if dropped). Inputs include deliberate defects and a fake credential.
    cases = [
        (random_text(rng, 80).upper(), None),
        (passage, passage),
        (f"{unique_text}\n{passage}", unique_text),
        (passage, None),
        (clean_texts[0], None),
        (apply_random_edits(rng, clean_texts[1], 1), None),
        (
            f"{long_text} password=0a1b2c3d4e5f60718293",
            f"{long_text} password=[REDACTED]",
        ),
    ]
    rows = [
        *clean_texts.items(),
        (2, clean_texts[2]),
        *[(1000 + n, text) for n, (text, _) in enumerate(cases)],
    ]
    corpus_df = documents(
        spark,
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in rows]
        + EDGE_CASE_TEXTS,
    )
    with_clashing_columns(corpus_df).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [{"doc_id": n, "quality": 1} for n in range(150)] + [{"doc_id": 1000}]
    write_file(tmp_path / "labels.parquet", labels, LABELS)

    ids_by_doc = {}
    for piece in to_records(
        corpus_pipeline.run(spark, str(tmp_path))
        .where("doc_id BETWEEN 0 AND 2000")
        .orderBy("start")
    ):
        ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["token_ids"], ID_TYPE)
        )
    expected = clean_texts | {
        1000 + n: output for n, (_, output) in enumerate(cases) if output
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in ids_by_doc.items()
    } == expected


def test_stages_that_modify_text_recompute_n_chars(spark, folder):
    df = documents(
        spark,
        [
            (1, "a\nb\nc", None, None, 5),
            (2, "é\na\nb\nc", None, None, 7),
            (3, None, None, None, 9),
        ],
    )
    assert to_sorted_tuples(
        corpus_pipeline.deduplicate_lines(spark, df, folder).select("n_chars")
    ) == [(1,), (5,), (9,)]


@pytest.fixture(scope="module")
def on_empty_tables(spark, run_ahead, tmp_path_factory):
    empty_corpus_dir = tmp_path_factory.mktemp("no_corpus")
    for name, schema in {
        "documents": DOCUMENTS,
        "embeddings": EMBEDDINGS,
        "labels": LABELS,
    }.items():
        write_file(empty_corpus_dir / f"{name}.parquet", [], schema)

    def run(name):
        return QUERIES_BY_NAME[name](
            session_with(spark, {}), str(empty_corpus_dir)
        ).collect()

    return run_ahead(test_empty_tables_give_no_rows, run)


@pytest.mark.parametrize("name", QUERIES_BY_NAME)
def test_empty_tables_give_no_rows(on_empty_tables, name):
    assert get_case_result(on_empty_tables, name=name) == []
