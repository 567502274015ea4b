"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of corpus tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, isnotnull, when

from logvitals.llm import (
    jaccard_join,
    line_dedup,
    packing,
    quality,
    queries,
    secret_scan,
)
from logvitals.llm.tasks import ensure_parallelism
from logvitals.sources.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on the trusted documents."""
    return quality.drop_rejected(
        docs, quality.classify(docs, queries.read_trusted_ids(spark, sf_dir))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated three-line spans, keeping the first occurrence, and drop documents left empty."""
    return _refresh_char_count(line_dedup.without_repeated_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _refresh_char_count(
        secret_scan.redact(ensure_parallelism(docs), secret_scan.train_tagger(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into 1,024-token sequences."""
    chunks = packing.chunk_documents(
        ensure_parallelism(docs), queries.tokenizer_path(queries.TOKENIZER_FILE)
    )
    return packing.assign_sequences(chunks.withColumn("ids_crc32", crc32("token_ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text``, leaving it unchanged where either is null."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", when(isnotnull("n_chars"), coalesce(length, "n_chars"))
    )
