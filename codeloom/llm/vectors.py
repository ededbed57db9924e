"""Shared helpers for the vector operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.plans.grouping import summarise

# Spark orders NaN above infinity, so one comparison rules out both.
IS_FINITE = (
    "coalesce(forall(embedding, x -> abs(double(x)) < double('Infinity')), false)"
)


def deduplicate_vectors(vectors: DataFrame, valid_condition: str) -> DataFrame:
    """Return each non-null ``vec_id`` with its minimum embedding that meets ``valid_condition``, or null if none."""
    return summarise(
        vectors.filter("vec_id IS NOT NULL"),
        ["bigint(vec_id) AS vec_id"],
        f"min(embedding) FILTER (WHERE {valid_condition}) AS embedding",
    )


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantise each component x to the integer floor(scale * x), dropping non-finite vectors."""
    return vectors.filter(IS_FINITE).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS embedding"
    )
