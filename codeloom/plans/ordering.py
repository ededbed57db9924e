"""Ranking and window functions that avoid moving an entire table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeloom.functions.sql import struct_of
from codeloom.plans.grouping import summarise
from codeloom.plans.staging import stage

CHUNK_WIDTH = 1 << 16


def with_rank(df: DataFrame, rank_col: str, *order: Column | str) -> DataFrame:
    """Add a global, 1-based row number by ``order``, which must have no ties.

    Each partition of a distributed sort numbers its own rows, then adds an offset based on the row
    counts of the preceding partitions. The offset table has one row per partition, so it is broadcast.
    """
    sorted_df = stage(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_sizes = summarise(
        sorted_df, ["range_no"], "count(*) AS size", "max(serial) AS last_serial"
    )
    offsets = partition_sizes.selectExpr(
        "range_no", "sum(size) OVER (ORDER BY range_no) - last_serial AS shift"
    )
    return sorted_df.join(F.broadcast(offsets), "range_no").selectExpr(
        *df.columns, f"serial + shift AS {rank_col}"
    )


def distinct_rows_for_smallest_keys(
    df: DataFrame, key_cols: Sequence[str], num_keys: int
) -> DataFrame:
    """Return the distinct rows for the ``num_keys`` smallest keys, shuffling only those rows. Keys must be non-null.

    A top-k query finds the cutoff key. If duplicates leave too few keys, the next query resumes after the last one.
    """
    keys, remaining = [], df.select(*key_cols)
    while len(keys) < num_keys and (
        batch := remaining.orderBy(*key_cols).take(2 * num_keys)
    ):
        keys = [*keys, *dict.fromkeys(batch)][:num_keys]
        is_after_cutoff = F.struct(*key_cols) > F.struct(
            *(F.lit(value).alias(name) for name, value in zip(key_cols, keys[-1]))
        )
        remaining = remaining.filter(is_after_cutoff)
    # The separate bound on the first column enables predicate pushdown using Parquet statistics.
    return (
        df.filter((F.col(key_cols[0]) <= keys[-1][0]) & ~is_after_cutoff).distinct()
        if keys
        else df.limit(0)
    )


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function that can be computed chunk by chunk.

    Three SQL templates define it: ``per_chunk`` aggregates ``value`` per chunk, ``across_chunks``
    runs over those aggregates, and ``per_row`` combines the result with the rows inside a chunk.
    """

    value: str
    per_chunk: str
    across_chunks: str
    per_row: str


def running_sum(value: str) -> ChunkedWindowFunction:
    """Build a cumulative sum of ``value``, including the current row. ``value`` must be non-null."""
    return ChunkedWindowFunction(
        value,
        per_chunk="sum({value})",
        across_chunks="sum({name}) OVER ({window}) - {name}",
        per_row="{name} + sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
    )


def group_sum(value: str) -> ChunkedWindowFunction:
    """Build a sum of ``value`` over the current row's entire group."""
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return ChunkedWindowFunction(
        value,
        per_chunk="sum({value})",
        across_chunks=f"sum({{name}}) OVER ({{window}} {unbounded_frame})",
        per_row="{name}",
    )


def previous(value: str) -> ChunkedWindowFunction:
    """Build a ``lag`` that returns the nearest non-null ``value`` before the current row."""
    return _nearest_non_null(value, "max_by", "lag")


def next_non_null(value: str) -> ChunkedWindowFunction:
    """Build a ``lead`` that returns the nearest non-null ``value`` after the current row."""
    return _nearest_non_null(value, "min_by", "lead")


def with_chunked_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    chunk_width: int | None = None,
    **window_funcs: ChunkedWindowFunction,
) -> DataFrame:
    """Add window columns partitioned by ``group_cols`` and sorted by ``order``, for groups of any size.

    Groups are split into chunks of ``chunk_width`` consecutive values of the first order column,
    which must be an integer. One window runs within each chunk and another over the chunk aggregates.
    The group columns and the first order column must be non-null.
    """

    def render_sql(template: str, name: str, window: str = "") -> str:
        value = window_funcs[name].value
        sql = template.format(
            value=value, name=name, window=window, order=struct_of(order)
        )
        return f"{sql} AS {name}"

    chunk_keys = [*group_cols, "chunk_no"]
    inter_chunk_window = f"PARTITION BY {', '.join(group_cols)} ORDER BY chunk_no"
    intra_chunk_window = (
        f"PARTITION BY {', '.join(chunk_keys)} ORDER BY {', '.join(order)}"
    )

    chunked = df.selectExpr(
        "*", f"{order[0]} DIV {chunk_width or CHUNK_WIDTH} AS chunk_no"
    )
    chunk_aggregates = summarise(
        chunked,
        chunk_keys,
        *(render_sql(func.per_chunk, name) for name, func in window_funcs.items()),
    )
    inter_chunk_values = chunk_aggregates.selectExpr(
        *chunk_keys,
        *(
            render_sql(func.across_chunks, name, inter_chunk_window)
            for name, func in window_funcs.items()
        ),
    )
    return chunked.join(inter_chunk_values, chunk_keys).selectExpr(
        *df.columns,
        *(
            render_sql(func.per_row, name, intra_chunk_window)
            for name, func in window_funcs.items()
        ),
    )


def _nearest_non_null(
    value: str, agg_func: str, offset_func: str
) -> ChunkedWindowFunction:
    return ChunkedWindowFunction(
        value,
        per_chunk=agg_func + "({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
        across_chunks=offset_func + "({name}) IGNORE NULLS OVER ({window})",
        per_row="coalesce("
        + offset_func
        + "({value}) IGNORE NULLS OVER ({window}), {name})",
    )
