"""Registry of built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logvitals.queries import (
    alerting,
    corrections,
    delivery,
    failures,
    health,
    layers,
    metrics,
    outages,
    streams,
)
from logvitals.queries.recording import Source


def all_queries() -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            layers,
            health,
            metrics,
            outages,
            failures,
            alerting,
            delivery,
            corrections,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
