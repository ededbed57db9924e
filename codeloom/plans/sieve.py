"""Bloom filters that prune non-matching rows before they are shuffled for a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.sizing import fits_broadcast
from codeloom.plans.staging import stage, stage_measured

# The filter holds at most this many 64-bit words, which bounds its broadcast size. The false positive
# rate stays low up to about ten million keys. Above MAX_FILL_RATIO, the filter is saturated and skipped.
BLOOM_FILTER_WORDS = 1 << 21
MAX_FILL_RATIO = 0.5

KeyFilter = tuple[Sequence[str], DataFrame]


def bloom_filter_any(df: DataFrame, *key_filters: KeyFilter) -> DataFrame:
    """Return the rows that match any of the ``(key columns, table)`` pairs, allowing false positives.

    The tables share one Bloom filter. If they are all small enough to broadcast, or if they saturate
    the filter, ``df`` is returned unchanged.
    """
    return split(df, *key_filters)[0]


def split(df: DataFrame, *key_filters: KeyFilter) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see :func:`bloom_filter_any`) and definite non-matches."""
    if all(fits_broadcast(table) for _, table in key_filters):
        return df, df.filter("false")
    hashes = union_all(
        table.select(F.xxhash64(*key_cols).alias("key_hash"))
        for key_cols, table in key_filters
    )
    bloom_filter = stage_measured(
        summarise(
            hashes,
            [f"{_word_index_sql('key_hash')} AS word_no"],
            f"bit_or({_bits('key_hash')}) AS word",
        ),
        f"sum(bit_count(word)) > {MAX_FILL_RATIO * 64 * BLOOM_FILTER_WORDS} AS is_overfull",
    )
    if bloom_filter.metrics["is_overfull"]:
        return df, df.filter("false")
    probed = df.selectExpr("*", "false AS passes")
    for key_cols, _ in key_filters:
        key_hash = f"xxhash64({', '.join(key_cols)})"
        probed = probed.join(
            F.broadcast(bloom_filter.rows),
            F.expr(f"{_word_index_sql(key_hash)} = word_no"),
            "left",
        ).selectExpr(
            *df.columns, f"passes OR ({_bits(key_hash)} & ~word) <=> 0 AS passes"
        )
    return stage(probed.filter("passes").drop("passes")), probed.filter(
        "NOT passes"
    ).drop("passes")


def bloom_filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to the rows whose key is in ``keys``, without shuffling it. May include false positives."""
    return (
        df.join(keys, keys.columns, "left_semi")
        if fits_broadcast(keys)
        else bloom_filter_any(df, (keys.columns, keys))
    )


def _word_index_sql(key_hash: str) -> str:
    return f"(shiftright({key_hash}, 18) & {BLOOM_FILTER_WORDS - 1})"


def _bits(key_hash: str) -> str:
    return f"({' | '.join(f'shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))' for shift in (0, 6, 12))})"
