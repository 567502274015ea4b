"""Join strategies that Spark does not provide directly."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

_BITS_PER_GRID = 4
_SALTS = 256
_BITMAP_WORDS = 1 << 22
_SPLIT_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping only the left side's join key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    **aggregates: tuple[Callable, Column | str],
) -> DataFrame:
    """Add per-key aggregates to each row, such as ``size=(F.sum, F.lit(1))``. Supports sum, min and max.

    A window would send all rows of a key to one task, as would a join to their aggregate, which adaptive query
    execution cannot split. Instead, each key is salted with a hash of ``salt_by``, columns that vary within the key,
    and only the partial aggregates are combined. ``rows`` is read twice, so it should be materialized.
    """
    salted = _add_salt(rows, salt_by)
    key_window = Window.partitionBy(*keys)
    subtotals = salted.groupBy(*keys, "_salt").agg(
        *[agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]
    )
    totals = subtotals.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return null_safe_join(salted, totals, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe inner or left join for ``rows`` whose join keys may be heavily skewed.

    Keys are salted as in :func:`with_totals`. A ``lookup`` row is replicated only for the salts present for its key.
    """
    salted = _add_salt(rows, salt_by)
    salted_lookup = null_safe_join(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return null_safe_join(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def might_match(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows whose keys occur in ``other``, with possible false positives, without shuffling ``rows``.

    Broadcasts the non-zero words of a bitmap of hashed keys: at most four million rows, regardless of the key count.
    """
    return split_by_match(rows, other, keys, _BITMAP_WORDS)[0]


def split_by_match(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    num_words: int = _SPLIT_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches (see :func:`might_match`) and definite non-matches.

    Uses a bitmap of ``num_words`` words. No key appears in both results.
    """
    key_hash = xxhash64(*keys)
    word_index = shiftright(key_hash, 6).bitwiseAND(num_words - 1)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi"), rows.join(
        broadcast(bitmap), is_set, "left_anti"
    )


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    point_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join points to ranges on ``keys`` and ``start_col <= point_col <= end_col``, all three being integer columns.

    Implemented as an equi-join on grid cells. Each range uses the grid whose cell width is the largest power of 16 not
    exceeding its length, so it covers at most 17 cells regardless of size and produces few out-of-range candidates.
    Points are replicated once for each grid in use, up to 16 grids.
    """
    length_bits = length(F.bin(col(end_col) - col(start_col) + 1)) - 1
    ranges_with_grid = ranges.where(col(start_col) <= col(end_col)).withColumn(
        "_grid", length_bits - length_bits % _BITS_PER_GRID
    )
    grids = [row[0] for row in ranges_with_grid.select("_grid").distinct().collect()]

    def to_cell(col_name: str) -> Column:
        return call_function("shiftright", col(col_name), col("_grid"))

    range_cells = ranges_with_grid.withColumn(
        "_cell", explode(sequence(to_cell(start_col), to_cell(end_col)))
    )
    point_cells = points.withColumn(
        "_grid", explode(lit(grids).cast("array<int>"))
    ).withColumn("_cell", to_cell(point_col))
    return (
        point_cells.join(range_cells, [*keys, "_grid", "_cell"])
        .where(col(point_col).between(col(start_col), col(end_col)))
        .drop("_grid", "_cell")
    )


def _add_salt(rows: DataFrame, salt_by: Sequence[str]) -> DataFrame:
    return rows.withColumn("_salt", pmod(xxhash64(*salt_by), _SALTS))
