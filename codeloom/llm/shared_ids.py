"""Handle rows with a duplicate ``doc_id`` without skewing a single task.

Duplicates are detected from the id column alone, so a table with unique ids needs no scan of its text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from codeloom.plans.grouping import summarise
from codeloom.plans.sizing import fits_broadcast
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage_measured


def shared_ids(df: DataFrame) -> DataFrame | None:
    """Return each ``doc_id`` (including null) that occurs more than once, or None if all are unique."""
    counts = summarise(df, ["doc_id"], "count(*) AS copies")
    duplicate_ids = stage_measured(
        counts.filter("copies > 1").drop("copies"), "count(*) AS ids"
    )
    return duplicate_ids.rows if duplicate_ids.metrics["ids"] else None


def merge_shared_ids(
    df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate rows that share an id using ``merge``. Rows with a unique or null id are unchanged."""
    if (duplicate_ids := shared_ids(df)) is None:
        return df
    unique, duplicates = (
        lookup_join(df, duplicate_ids, ["doc_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(merge(duplicates))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicates among rows with a non-null id, aggregating only rows that share an id."""
    return merge_shared_ids(df, lambda duplicates: duplicates.distinct())


def with_findings(df: DataFrame, results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join per-document results on ``keys``. Rows with equal keys must have the same ``doc_id``.

    Heavily duplicated rows are spread over several tasks to avoid skew.
    """
    if fits_broadcast(results) or shared_ids(df) is None:
        return df.join(results, list(keys), "left")
    return lookup_join(df, results, keys, "left")
