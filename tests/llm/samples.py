"""Builders for small test corpora. All words and texts in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import frame

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"
WORDS = [
    "".join(syllables)
    for syllables in product(("ka", "lo", "mi", "ren", "su", "tá", "vo"), repeat=3)
]

# Null and blank texts, duplicate rows, conflicting texts for one ID, null IDs, and unusual characters.
EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "two texts"),
    (None, "twice the same row"),
    (None, None),
    (-9006, "İstanbul\xa0ſ 東京 🙂\x00\x1c\N{LINE SEPARATOR}end"),
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "row text_hash digest shard node rank length group lot covered position bin _block _salt _place col"

_ZIPF = list(accumulate(1 / rank for rank in range(1, len(WORDS) + 1)))


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, cum_weights=_ZIPF, k=num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples, filling omitted trailing columns with null."""
    return frame(
        spark,
        [
            dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))
            for row in rows
        ],
        DOCUMENTS,
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(
        spark,
        [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows],
        EMBEDDINGS,
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names need quoting or collide with the operators' columns."""
    return df.select(
        "*",
        *[
            lit("clutter").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES.split(), "odd.name", *extra_names)
        ],
    )


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
