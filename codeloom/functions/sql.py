"""Helpers for building SQL expressions from Python values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate that matches ``value`` against the given strings."""
    return f"{value} IN ({', '.join(map(quote, choices))})"


def struct_of(values: Iterable[str]) -> str:
    """Build a struct of ``values``. Structs compare field by field, so they work as composite sort keys."""
    return f"struct({', '.join(values)})"
