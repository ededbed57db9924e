"""Aggregation helpers. All use map-side partial aggregation, so hot keys do not skew the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.functions.sql import exprs, struct_of


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def summarise(rows: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the given aliased SQL aggregates."""
    return rows.groupBy(*exprs(*keys)).agg(*exprs(*aggregates))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Iterable[str]
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key."""
    return _pick_per_key(rows, keys, "min_by", order)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Iterable[str]
) -> DataFrame:
    """Return the row with the maximum ``order`` for each key."""
    return _pick_per_key(rows, keys, "max_by", order)


def count_by(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per key in a single shuffle, returning a count column named after each table.

    Null is treated as a regular key. The count is 0 when a key is missing from a table.
    """
    tagged = union_all(
        rows.selectExpr(*keys, f"{index} AS table_no")
        for index, rows in enumerate(tables.values())
    )
    count_exprs = (
        f"count_if(table_no = {index}) AS {name}" for index, name in enumerate(tables)
    )
    return summarise(tagged, keys, *count_exprs)


def with_counts(rows: DataFrame, key: str, **tables: DataFrame) -> DataFrame:
    """Add a column for each named table with the number of its rows that match on ``key``."""
    joined = rows.join(count_by([key], **tables), key, "left")
    return joined.selectExpr(
        *rows.columns, *(f"coalesce({name}, 0) AS {name}" for name in tables)
    )


def with_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals`` to every row using a scalar subquery."""
    subquery = totals.selectExpr("struct(*)").scalar()
    return rows.withColumn("totals", subquery).selectExpr(*rows.columns, "totals.*")


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], agg_func: str, order: Iterable[str]
) -> DataFrame:
    value_struct = struct_of(name for name in rows.columns if name not in keys)
    aggregated = rows.groupBy(*exprs(*keys)).agg(
        F.expr(f"{agg_func}({value_struct}, {struct_of(order)}) AS row")
    )
    return aggregated.selectExpr(*keys, "row.*")
