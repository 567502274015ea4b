"""Helpers for passing input columns through a transformation without name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull, isnull, struct, xxhash64

from logvitals.functions.ordered import first_per_key


def nest_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns``, so that their names cannot collide."""
    return rows.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in extra_columns.items()],
    )


def unnest_columns(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_columns``, replacing any column with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name: value.alias(name) for name, value in output_columns.items()}
        ).values()
    )


def document_keys() -> dict[str, Column]:
    """Return a composite key that only duplicate rows share, even when ``doc_id`` is null or not unique."""
    return {"doc_id": col("doc_id").cast("bigint"), "text_hash": xxhash64("text")}


def deduplicate_by_id(
    rows: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per ``key`` according to ``order_by``, plus all rows with a null key."""
    return first_per_key(rows.where(isnotnull(key)), [key], order_by).unionByName(
        rows.where(isnull(key))
    )


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite. The result is never null."""
    return forall(vector, lambda component: F.abs(component) < float("inf")).eqNullSafe(
        True
    )
