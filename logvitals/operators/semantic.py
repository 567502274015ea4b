"""Semantic layer: canonical definitions of dimensions, facts and metrics, with their synonyms."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    lit,
    map_from_entries,
    struct,
    trim,
    try_divide,
)

from logvitals.functions.text import ascii_lower
from logvitals.operators.gold import key_violations
from logvitals.sources.schemas import GOLD_KEY

Condition = tuple[str, str, object]

_AGGREGATES = {"sum": F.sum, "avg": avg, "min": F.min, "max": F.max}
_COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(list(values)),
}


class InvalidTermError(ValueError):
    """Raised when a term is unknown, ambiguous or of the wrong kind for its role in a query."""


@dataclass(frozen=True)
class Term:
    """A ``dimension`` or ``fact`` that maps to the column of the same name, or a ``metric`` that aggregates a fact."""

    kind: str
    name: str
    synonyms: tuple[str, ...] = ()
    aggregate: str | None = None
    fact: str | None = None

    def measure(self) -> Column:
        """Return the aggregate expression for this metric."""
        return _AGGREGATES[self.aggregate](self.fact).alias(self.name)

    def subtotal(self) -> Column:
        """Return a partial aggregate of this metric that :meth:`from_subtotals` can merge."""
        agg_fn = F.sum if self.aggregate == "avg" else _AGGREGATES[self.aggregate]
        return struct(
            agg_fn(self.fact).alias("value"), count(self.fact).alias("rows")
        ).alias(self.name)

    def from_subtotals(self) -> Column:
        """Merge partial aggregates into the final metric value."""
        if self.aggregate == "avg":
            return try_divide(F.sum(f"{self.name}.value"), F.sum(f"{self.name}.rows"))
        return _AGGREGATES[self.aggregate](f"{self.name}.value")


class SemanticModel:
    """The terms defined for one table, matched by name or synonym, ignoring ASCII case and surrounding spaces."""

    def __init__(self, key: Sequence[str], terms: Sequence[Term]):
        self.key = tuple(key)
        self.metrics = [term for term in terms if term.kind == "metric"]
        self._vocabulary: dict[str, Term] = {}
        for term in terms:
            for name in (term.name, *term.synonyms):
                if self._vocabulary.setdefault(_normalize_term(name), term) != term:
                    raise InvalidTermError(
                        f"{name!r} is ambiguous: it names more than one term."
                    )

    def resolve(self, name: str, *kinds: str) -> Term:
        """Resolve a name or synonym to its term, whose kind must be one of ``kinds``."""
        term = self._vocabulary.get(_normalize_term(name))
        if term is None:
            known_names = sorted(
                alias
                for alias, entry in self._vocabulary.items()
                if entry.kind in kinds
            )
            raise InvalidTermError(
                f"Unknown {' or '.join(kinds)} {name!r}. Known: {', '.join(known_names)}."
            )
        if term.kind not in kinds:
            raise InvalidTermError(
                f"{name!r} is a {term.kind}, not a {' or '.join(kinds)}."
            )
        return term

    def lookup(self, column: Column) -> Column:
        """Map a column of names or synonyms to a struct of canonical ``name`` and ``kind``, or null if unknown."""
        entries = [
            struct(
                lit(alias),
                struct(lit(term.name).alias("name"), lit(term.kind).alias("kind")),
            )
            for alias, term in self._vocabulary.items()
        ]
        return map_from_entries(array(*entries))[ascii_lower(trim(column))]

    def query(
        self,
        rows: DataFrame,
        metrics: Sequence[str],
        dimensions: Sequence[str] = (),
        where: Sequence[Condition] = (),
        highest_first: str | None = None,
    ) -> DataFrame:
        """Aggregate ``metrics`` by ``dimensions``, or into a single row if there are no dimensions.

        Conditions in ``where`` are tuples such as ``("p95", ">", 500)``.
        """
        if not metrics:
            raise InvalidTermError("A question needs at least one metric.")
        group_keys = [term.name for term in self._distinct(dimensions, "dimension")]
        measures = [term.measure() for term in self._distinct(metrics, "metric")]
        result = self._filtered(rows, where).groupBy(*group_keys).agg(*measures)
        if highest_first is None:
            return result
        return result.orderBy(
            desc(self.resolve(highest_first, "metric", "dimension").name), *group_keys
        )

    def facts(
        self,
        rows: DataFrame,
        facts: Sequence[str],
        dimensions: Sequence[str] = (),
        where: Sequence[Condition] = (),
    ) -> DataFrame:
        """Select row-level dimensions and facts under their canonical names, without aggregating."""
        terms = [
            *self._distinct(dimensions, "dimension"),
            *self._distinct(facts, "fact"),
        ]
        return self._filtered(rows, where).select(*[term.name for term in terms])

    def key_violations(self, rows: DataFrame) -> DataFrame:
        """Return null or duplicate values of the declared key, which would cause metrics to double-count rows."""
        return key_violations(rows, self.key)

    def _distinct(self, names: Sequence[str], kind: str) -> list[Term]:
        return list(dict.fromkeys(self.resolve(name, kind) for name in names))

    def _filtered(self, rows: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
        for name, comparison, value in conditions:
            if comparison not in _COMPARISONS:
                raise ValueError(
                    f"Unknown comparison {comparison!r}. Known: {', '.join(_COMPARISONS)}."
                )
            rows = rows.where(
                _COMPARISONS[comparison](
                    col(self.resolve(name, "dimension", "fact").name), value
                )
            )
        return rows


def _normalize_term(name: str) -> str:
    return "".join(char.lower() if char.isascii() else char for char in name.strip(" "))


# Semantic model for the serving table: canonical names with the synonyms that on-call engineers use.
# avg_error_rate weights every service minute equally, whereas the dashboard's error rate is weighted by request count.
SERVICE_HEALTH = SemanticModel(
    GOLD_KEY,
    [
        Term("dimension", "service", ("service name", "microservice", "component")),
        Term("dimension", "minute_bucket", ("time", "minute", "timestamp")),
        Term("fact", "request_count"),
        Term("fact", "error_count"),
        Term("fact", "error_rate", ("error percentage", "failure rate")),
        Term("fact", "p95_latency_ms", ("latency", "response time", "p95")),
        Term("metric", "total_requests", ("traffic", "volume"), "sum", "request_count"),
        Term("metric", "total_errors", (), "sum", "error_count"),
        Term("metric", "avg_error_rate", ("average error rate",), "avg", "error_rate"),
        Term(
            "metric",
            "worst_p95_latency",
            ("worst latency", "peak latency"),
            "max",
            "p95_latency_ms",
        ),
    ],
)
