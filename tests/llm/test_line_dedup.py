"""Test line deduplication against hand-written cases and a sequential reference implementation."""

from __future__ import annotations

from random import Random

from logvitals.llm import line_dedup
from tests.comparison import to_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns, documents


def reference_line_dedup(texts):
    seen = set()
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    cases = [
        ("a b c d", "a b c d", 4, 0),
        ("x a b c d y", "x y", 6, 4),
        ("a b z c d", "a b z c d", 5, 0),
        ("p q r p q r s", "p q r s", 7, 3),
        (" \tb\r  c d ", " ", 6, 4),
        ("    ", "    ", 5, 0),
        ("a b", "a b", 2, 0),
    ]
    docs_df = documents(
        spark,
        [(doc_id, case[0].replace(" ", "\n")) for doc_id, case in enumerate(cases)],
    )
    result_df = line_dedup.remove_repeated_lines(docs_df).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert to_sorted_tuples(result_df) == [
        (doc_id, case[1].replace(" ", "\n"), *case[2:])
        for doc_id, case in enumerate(cases)
    ]


def test_matches_reference_on_skewed_corpus_without_python_udfs(cluster_like, capsys):
    rng = Random(6)
    lines = ["hot"] * 8 + [" hot ", "", " "] + list("abcdefghijklmnop")
    texts = [
        "\n".join(rng.choices(lines, k=size))
        for size in [*range(40), 30_000, *range(40)]
    ]
    result_df = line_dedup.remove_repeated_lines(
        documents(cluster_like, reversed(list(enumerate(texts))))
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(result_df.select("doc_id", "text", "n_removed"))
    ] == list(reference_line_dedup(texts))
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_preserves_edge_case_rows_and_extra_columns_and_drops_emptied_documents(spark):
    passage = "one\ntwo\nthree"
    unchanged_rows = [*EDGE_CASE_TEXTS, (1, passage), (1, passage)]
    docs_df = with_clashing_columns(
        documents(
            spark, [*unchanged_rows, (2, f"{passage}\n"), (None, f"own\n{passage}")]
        ),
        "n_removed",
    )
    expected_df = with_clashing_columns(
        documents(spark, [*unchanged_rows, (None, "own")]), "n_removed"
    )
    result_df = line_dedup.without_repeated_lines(docs_df)
    assert result_df.dtypes == expected_df.dtypes and to_sorted_tuples(
        result_df
    ) == to_sorted_tuples(expected_df)
