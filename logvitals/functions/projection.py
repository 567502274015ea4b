"""Projection helper that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: Column) -> Column:
    """Project named expressions so that downstream filters reuse their values instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which could repeat a JSON parse
    for every field the filter references. It does not push filters through a generator.
    """
    return inline(array(struct(*columns)))
