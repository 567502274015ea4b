"""Tests for Hilbert curve indexing, balanced sharding and data skipping."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest

from logvitals.llm import sharding
from tests.comparison import to_records, to_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, with_clashing_columns, documents


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("count", [3, 1003])
def test_shards_are_balanced_contiguous_hilbert_ranges_with_nulls_and_ties(
    cluster_like, count
):
    base_rows = [
        (
            n,
            "x" * 10**5 * (n == 0),
            ["en", "de", None][n % 3],
            f"s{min(n % 20, 5)}",
            n % 4,
        )
        for n in range(count)
    ]
    documents_df = with_clashing_columns(
        documents(cluster_like, (EDGE_CASE_TEXTS + base_rows)[:count]), "slot"
    )
    sharded_df = sharding.assign_shards(documents_df, ["lang", "source", "n_chars"], 8)
    assert to_sorted_tuples(
        sharded_df.drop("shard", "slot", "curve_index")
    ) == to_sorted_tuples(documents_df.drop("shard", "slot"))
    assignments = to_sorted_tuples(sharded_df.select("shard", "slot", "curve_index"))
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert [assignment[:2] for assignment in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]
    assert {shard_sizes[shard] for shard in range(8)} == {count // 8, count // 8 + 1}
    assert [index for _, _, index in assignments] == sorted(
        index for _, _, index in assignments
    )


def test_filter_on_either_dimension_skips_most_written_shards(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS skewed", "lpad(id div 64, 2, '0') AS name"
    )
    sharding.write_shards(
        sharding.assign_shards(grid_df, ["skewed", "name"], 16),
        str(tmp_path / "shards"),
    )
    shard_stats = to_records(
        sharding.shard_ranges(
            spark.read.parquet(str(tmp_path / "shards")), ["skewed", "name"]
        )
    )
    assert [shard["n_rows"] for shard in shard_stats] == [256] * 16
    for column, value in [("skewed", 30.0), ("name", "40")]:
        assert (
            sum(
                shard[f"min_{column}"] <= value <= shard[f"max_{column}"]
                for shard in shard_stats
            )
            == 4
        )
