"""Corpus-wide passage deduplication using sliding windows of lines. Runs entirely in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    inline,
    isnull,
    lit,
    md5,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from logvitals.functions.joins import null_safe_join
from logvitals.functions.projection import pushdown_barrier
from logvitals.llm.rows import nest_columns, document_keys, unnest_columns
from logvitals.sources.scratch import materialize, materialize_result

_SPACES = " \t\r\v\f"


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate runs of ``window`` lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are trimmed for comparison. Blank lines do not count towards a window, and are removed only when they fall
    inside a removed window. The first occurrence, ordered by ``doc_id`` and then by position in the document, is not
    treated as a duplicate. ``n_lines`` is the original line count.

    Null texts and texts with fewer than ``window`` lines are unchanged, and long texts are not truncated. Null ids
    sort last, and different texts with the same id are ordered by hash. Duplicate rows all get the same result, since
    none precedes another. Other columns pass through unless they share a name with an output column. Empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("window must be 1 or more")
    removals = materialize_result(
        documents.sparkSession,
        lambda: _covered_lines(materialize(_hash_line_windows(documents, window))),
    )
    # Avoid a broadcast join: removals grow with the corpus, and their Parquet size is a poor estimate of memory use.
    joined = null_safe_join(
        nest_columns(documents, **document_keys()),
        removals.hint("merge"),
        list(document_keys()),
        "left",
    )
    text = col("row.text")
    removed_indices = col("covered")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return unnest_columns(
        joined,
        # Passing the lines as a lambda argument splits the text once instead of once per line.
        text=when(removed_indices.isNull(), text).otherwise(
            transform(array(split(text, "\n")), join_remaining_lines)[0]
        ),
        n_lines=when(text != "", size(split(text, "\n"))).otherwise(0).cast("bigint"),
        n_removed=zeroifnull(array_size(removed_indices)).cast("bigint"),
    )


def without_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Apply :func:`remove_repeated_lines`, keeping the input columns and dropping documents that become blank."""
    deduplicated = remove_repeated_lines(
        nest_columns(documents, doc_id=col("doc_id"), text=col("text")), window
    )
    return unnest_columns(
        deduplicated.where((col("n_removed") == 0) | col("text").rlike(r"\S")),
        text=col("text"),
    )


def _hash_line_windows(documents: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with a 128-bit ``digest`` and its ``first`` and ``last`` line numbers."""
    indexed_lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            index.alias("number"), btrim(line, lit(_SPACES)).alias("content")
        ),
    )
    lines = documents.select(
        *[key.alias(name) for name, key in document_keys().items()],
        pushdown_barrier(
            F.filter(indexed_lines, lambda line: line["content"] != "").alias("lines")
        ),
    )

    def hash_window(start: Column) -> Column:
        window_lines = [col("lines")[start + offset] for offset in range(window)]
        return struct(
            unhex(
                md5(concat_ws("\n", *[line["content"] for line in window_lines]))
            ).alias("digest"),
            window_lines[0]["number"].alias("first"),
            window_lines[-1]["number"].alias("last"),
        )

    starts = when(size("lines") >= window, sequence(lit(0), size("lines") - window))
    return lines.select(*document_keys(), inline(transform(starts, hash_window)))


def _covered_lines(windows: DataFrame) -> DataFrame:
    """Return the line numbers covered by duplicate windows, for each document that has any."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *document_keys(), "first")
    # Materialize first: AQE can split a skewed digest in a join of two tables, but not in a join to an aggregate.
    repeated_digests = materialize(
        windows.groupBy("digest")
        .agg(F.min(sort_key).alias("origin"), count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )
    duplicates = windows.join(repeated_digests, "digest").where(
        sort_key > col("origin")
    )
    line_numbers = array_distinct(flatten(collect_list(sequence("first", "last"))))
    return duplicates.groupBy(*document_keys()).agg(line_numbers.alias("covered"))
