"""Drop rows from Parquet tables by row address, without shuffling the full rows.

Only a 128-bit digest of each row's key is shuffled, along with its address (file and row index).
Rows to drop are recorded in a deletion mask with one bit per row, which is applied at scan time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.plans import skew
from codeloom.plans.grouping import summarise
from codeloom.plans.sizing import estimated_bytes, fits_broadcast
from codeloom.plans.staging import stage, stage_measured

ROW_ADDRESS = {"row_file": "bigint", "row_no": "bigint"}
KEY_DIGEST = ["key_high", "key_low"]

# Below this size a plain shuffle costs less than the extra jobs.
MIN_BYTES = 256 << 10
WORDS_PER_CHUNK = 16
# About 50 MB, covering over 250 million rows. Larger masks are joined without a broadcast hint.
MAX_BROADCAST_CHUNKS = 1 << 18
# Maximum number of candidate duplicate rows whose hashes are broadcast.
MAX_REPEATED_ROWS = 1 << 20


def should_mask(rows: DataFrame) -> bool:
    """Return whether ``rows`` is large enough for masking to be cheaper than a shuffle."""
    return estimated_bytes(rows) > MIN_BYTES and not fits_broadcast(rows)


def with_address(scan: DataFrame) -> DataFrame:
    """Add the ``ROW_ADDRESS`` columns to a Parquet scan. Relies on the unique file names that Spark writes."""
    return scan.selectExpr(
        "*",
        "xxhash64(_metadata.file_name) AS row_file",
        "_metadata.row_index AS row_no",
    )


def key_digest(key: Iterable[str]) -> list[str]:
    """Return null-safe SQL expressions that compute the ``KEY_DIGEST`` of primitive-typed columns."""
    hash_args = ", ".join(f"isnull({name}), {name}" for name in key)
    return [
        f"xxhash64('{digest_col}', {hash_args}) AS {digest_col}"
        for digest_col in KEY_DIGEST
    ]


def find_superseded_rows(digests: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Return all rows except the one with the greatest ``order`` per ``KEY_DIGEST``; ``ROW_ADDRESS`` breaks ties."""

    def flag_superseded(df: DataFrame, *salt_exprs: str) -> DataFrame:
        order_by = ", ".join(f"{name} DESC" for name in (*order, *ROW_ADDRESS))
        window = (
            f"PARTITION BY {', '.join([*KEY_DIGEST, *salt_exprs])} ORDER BY {order_by}"
        )
        return df.selectExpr(
            *digests.columns, f"row_number() OVER ({window}) > 1 AS is_beaten"
        )

    if not skew.has_skewed_key(digests, KEY_DIGEST[:1]):
        return flag_superseded(digests).filter("is_beaten").drop("is_beaten")
    first_pass_df = stage(
        flag_superseded(digests, "row_file", f"row_no DIV {skew.ROWS_PER_PIECE}")
    )
    return (
        first_pass_df.union(flag_superseded(first_pass_df.filter("NOT is_beaten")))
        .filter("is_beaten")
        .drop("is_beaten")
    )


def build_mask(addresses: DataFrame, *labels: str) -> DataFrame:
    """Build a deletion mask with one row per file chunk: its bitmap, ``masked`` row count and file ``labels``."""
    chunked_df = addresses.selectExpr(
        "row_file AS mask_file", f"{_chunk_index_sql()} AS chunk_no", "row_no", *labels
    )
    word_exprs = (
        f"bit_or(if({_word_index_sql()} = {n}, shiftleft(1L, int(row_no & 63)), 0))"
        for n in range(WORDS_PER_CHUNK)
    )
    # Addresses are unordered, so map-side aggregation would only widen the shuffled rows.
    return summarise(
        chunked_df.repartition("mask_file", "chunk_no"),
        ["mask_file", "chunk_no", *labels],
        f"array({', '.join(word_exprs)}) AS words",
        "count(*) AS masked",
    )


def drop_masked_rows(rows: DataFrame, mask: DataFrame, chunks: int) -> DataFrame:
    """Drop the ``rows`` whose address is set in ``mask``. ``chunks`` is the number of chunks in the mask."""
    if not chunks:
        return rows
    is_masked = f"row_file = mask_file AND {_chunk_index_sql()} = chunk_no AND bit_get(words[{_word_index_sql()}], int(row_no & 63)) = 1"
    bitmap_df = mask.select("mask_file", "chunk_no", "words")
    return rows.join(
        F.broadcast(bitmap_df) if chunks <= MAX_BROADCAST_CHUNKS else bitmap_df,
        F.expr(is_masked),
        "left_anti",
    )


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate like ``rows.distinct()``, for rows that are much wider than a digest and safe to rescan.

    Rows with a unique hash have no duplicates and are not shuffled. The rest are staged and
    deduplicated with a mask. The whole table is staged only if they exceed ``MAX_REPEATED_ROWS``.
    """
    if not should_mask(rows) or any(
        dtype not in ("string", "int", "bigint") for _, dtype in rows.dtypes
    ):
        return rows.distinct()
    hashed_df = rows.withColumn("row_hash", F.xxhash64(*rows.columns))
    # Nearly all hashes are unique, so map-side aggregation would only widen the shuffled rows.
    counts_df = summarise(
        hashed_df.select("row_hash").repartition("row_hash"),
        ["row_hash"],
        "count(*) AS times",
    )
    duplicate_hashes = stage_measured(
        counts_df.filter("times > 1"), "coalesce(sum(times), 0) AS rows"
    )
    if not duplicate_hashes.metrics["rows"]:
        return rows
    if duplicate_hashes.metrics["rows"] > MAX_REPEATED_ROWS:
        return _without_copies(rows)
    hashes_df = F.broadcast(duplicate_hashes.rows.select("row_hash"))
    unique_df, candidates_df = (
        hashed_df.join(hashes_df, "row_hash", how).drop("row_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(_without_copies(candidates_df))


def _without_copies(rows: DataFrame) -> DataFrame:
    addressed_df = with_address(stage(rows))
    mask_df = stage(
        build_mask(
            find_superseded_rows(
                addressed_df.selectExpr(*key_digest(rows.columns), *ROW_ADDRESS)
            )
        )
    )
    return drop_masked_rows(addressed_df, mask_df, mask_df.count()).drop(*ROW_ADDRESS)


def _chunk_index_sql() -> str:
    return f"row_no DIV {64 * WORDS_PER_CHUNK}"


def _word_index_sql() -> str:
    return f"int(shiftright(row_no, 6) % {WORDS_PER_CHUNK})"
