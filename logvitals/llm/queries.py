"""Predefined corpus queries. Each takes a Spark session and a directory containing the Parquet tables it reads."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline_outer,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from logvitals.llm import (
    byte_bpe,
    embedding_dedup,
    jaccard_join,
    license_scan,
    line_dedup,
    maxscore,
    packing,
    quality,
    secret_scan,
    sharding,
)
from logvitals.llm.tasks import ensure_parallelism
from logvitals.sources.inputs import input_path
from logvitals.sources.scratch import materialize

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table."""
    return spark.read.parquet(input_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality and never labelled low quality or toxic."""
    is_trusted = (F.min("quality") == 1) & (zeroifnull(F.max("toxic")) == 0)
    return (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(is_trusted.alias("is_good"))
        .where("is_good")
    )


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return os.path.join(directory, filename)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard_join.similarity_join(read_table(spark, data_dir, "documents"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, using a cosine similarity threshold of 0.98."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match in each document, or one row with a null license if it has no match."""
    return license_scan.scan(_read_texts(spark, data_dir)).select(
        "doc_id", inline_outer("licenses")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks_path = tokenizer_path(RANKS_FILE, tokenizer_dir)
    return byte_bpe.decode(
        byte_bpe.encode(_read_texts(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        (length("token_ids") / byte_bpe.ID_TYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document chunks to 1,024-token sequences, replacing each chunk's token ids with a checksum."""
    chunks = packing.chunk_documents(
        _read_texts(spark, data_dir), tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.assign_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line passages from each document and count the lines removed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        metadata, ["lang", "source", "size"], shards, ["text_crc32", "doc_id"]
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a digest of the rule-matched spans."""
    tagger = secret_scan.train_tagger(read_table(spark, data_dir, "documents"))
    rule_kinds = [rule.kind for rule in secret_scan.RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.scan(
        _read_texts(spark, data_dir), tagger, whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, rule_kinds),
        sha2(format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_spans(secret_scan.TAGGER_KIND),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    return quality.classify(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    ).drop("text_hash")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """For each embedding whose id is divisible by ``every``, find the top ``k`` others by quantised inner product."""
    items = materialize(maxscore.quantise(read_table(spark, data_dir, "embeddings")))
    neighbours = maxscore.top_k(
        items.where(col("id") % every == 0), items, k, skip_own_id=True
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
