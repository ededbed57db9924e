"""Joins and shuffles that use salting to handle data skew.

An eager count over the key hashes detects skewed keys. Their rows are assigned to salt buckets by
hashing the row and its partition ID. This spreads even exact duplicates while staying deterministic
across task retries. Other keys are not salted. The result always matches the unsalted operation,
which is used directly when no key is skewed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.plans.grouping import count_by, summarise
from codeloom.plans.sizing import fits_broadcast, expansion_task_count

# Salt only the most skewed keys. This limits the broadcast key list to a few MB, while
# any key beyond the limit holds less than 1/100,000 of the rows.
MAX_SPLIT_KEYS = 100_000
MAX_SALT_BUCKETS = 4096
ROWS_PER_PIECE = 100_000
TILE_SIDE = 256
HASH_BUCKETS = 1024

# Spark cannot hash these types, even when nested in a struct or an array.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, with a ``lookup`` table that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Small lookup tables rely on
    Spark's auto-broadcast. Otherwise, skewed keys are salted. Skew is detected on ``keys_like`` if
    given, which should be a cheaper table with the same key distribution as ``rows``.
    """
    key_source = rows if keys_like is None else keys_like
    if (
        fits_broadcast(lookup)
        or (skewed_keys := _heavy_keys(keys, ROWS_PER_PIECE, pieces=key_source)) is None
    ):
        return rows.join(lookup, list(keys), how)
    salted = _with_pieces(rows, skewed_keys, keys).selectExpr(
        *rows.columns, _assign_salt_sql(rows, "piece")
    )
    replicated_lookup = _with_pieces(lookup, skewed_keys, keys).selectExpr(
        *lookup.columns, _explode_salts_sql("piece")
    )
    return salted.join(replicated_lookup, [*keys, "piece"], how).drop("piece")


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join where both sides may be skewed.

    Skewed keys are salted on both sides to spread their output across tasks. The partition count
    is fixed because adaptive query execution only sees the input size, which may be tiny.
    """
    skewed_keys = _heavy_keys(keys, TILE_SIDE, left_tiles=left, right_tiles=right)
    join_keys = [*keys, "left_tile", "right_tile"]
    num_partitions = max(expansion_task_count(left), expansion_task_count(right))
    if skewed_keys is None:
        return left.repartition(num_partitions, *keys).join(
            right.repartition(num_partitions, *keys).hint("merge"), list(keys)
        )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            _with_pieces(rows, skewed_keys, keys)
            .selectExpr(
                *rows.columns,
                _assign_salt_sql(rows, salt_col),
                _explode_salts_sql(other_salt_col),
            )
            .repartition(num_partitions, *join_keys)
        )

    salted_right = salt_and_replicate(right, "right_tile", "left_tile").hint("merge")
    joined = salt_and_replicate(left, "left_tile", "right_tile").join(
        salted_right, join_keys
    )
    return joined.drop("left_tile", "right_tile")


def cluster_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort within partitions by ``keys``, spreading skewed keys over several partitions."""
    if (
        fits_broadcast(rows)
        or (skewed_keys := _heavy_keys(keys, ROWS_PER_PIECE, pieces=rows)) is None
    ):
        return rows.repartition(*keys).sortWithinPartitions(*keys)
    salted = _with_pieces(rows, skewed_keys, keys).selectExpr(
        *rows.columns, _assign_salt_sql(rows, "piece")
    )
    return salted.repartition(*keys, "piece").sortWithinPartitions(*keys).drop("piece")


def has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a hash bucket exceeds the mean size by over ``ROWS_PER_PIECE``. Shuffles only bucket counts."""
    bucket_sizes = summarise(
        rows, [f"pmod(xxhash64({', '.join(keys)}), {HASH_BUCKETS})"], "count(*) AS size"
    )
    return bool(
        bucket_sizes.selectExpr(
            f"max(size) - sum(size) / {HASH_BUCKETS} > {ROWS_PER_PIECE}"
        ).first()[0]
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)}) AS key_hash"


def _heavy_keys(
    keys: Sequence[str], rows_per_bucket: int, **sides: DataFrame
) -> DataFrame | None:
    """Return each side's salt count per skewed key, or None if there is no skew. Keys with the same hash share counts."""
    hashed = {
        name: rows.selectExpr(_key_hash_sql(keys)) for name, rows in sides.items()
    }
    salt_count_exprs = (
        f"int(least(ceil({side} / {rows_per_bucket}), {MAX_SALT_BUCKETS})) AS {side}"
        for side in sides
    )
    total_buckets_sql = " * ".join(sides)
    skewed_keys = (
        count_by(["key_hash"], **hashed)
        .selectExpr("key_hash", *salt_count_exprs)
        .filter(f"{total_buckets_sql} > 1")
        .orderBy(F.expr(f"-({total_buckets_sql})"), "key_hash")
        .limit(MAX_SPLIT_KEYS)
    )
    arrow_table = skewed_keys.toArrow()
    return (
        skewed_keys.sparkSession.createDataFrame(arrow_table)
        if arrow_table.num_rows
        else None
    )


def _with_pieces(
    rows: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return rows.selectExpr("*", _key_hash_sql(keys)).join(
        F.broadcast(skewed_keys), "key_hash", "left"
    )


def _assign_salt_sql(rows: DataFrame, salt_col: str) -> str:
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
    )
    salt = f"xxhash64(spark_partition_id(), {', '.join(hashable_cols)})"
    return f"if({salt_col}s > 1, int(pmod({salt}, {salt_col}s)), 0) AS {salt_col}"


def _explode_salts_sql(salt_col: str) -> str:
    return f"explode(sequence(0, coalesce({salt_col}s, 1) - 1)) AS {salt_col}"
