"""Single-pass estimates for capacity planning, using fixed-size mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from codeloom.functions.times import utc_date
from codeloom.operators.decoding import decode_envelopes
from codeloom.operators.metadata import current_documents
from codeloom.plans.grouping import summarise

# 2^15 registers give distinct counts a standard error of about 0.6%.
KEY_SKETCH_BITS = 15
# A KLL sketch of this size has a rank error of about 0.02% and stores 64-bit values without rounding.
QUANTILE_SKETCH_SIZE = 16_384
# The error in each name's count is less than 0.04% of all name occurrences.
TRACKED_NAMES = 10_000

SIZE_METRICS = ("loc", "num_ast_nodes", "num_edges")


def live_keys(messages: DataFrame) -> DataFrame:
    """Count deliveries and estimate distinct keys per topic, for each UTC day and overall (``all``)."""
    # Keys are hashed first because the sketch would ignore an empty string.
    key_hash = "if(msg_key IS NULL, NULL, xxhash64(msg_key))"
    daily_sketches = summarise(
        messages,
        ["topic", f"{utc_date('msg_time')} AS day"],
        "count(*) AS deliveries",
        f"hll_sketch_agg({key_hash}, {KEY_SKETCH_BITS}) AS sketch",
    )
    return summarise(
        daily_sketches.selectExpr(
            "*", "explode(array(string(day), 'all')) AS time_span"
        ),
        ["topic", "time_span"],
        "sum(deliveries) AS deliveries",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_keys",
    )


def size_quantiles(
    documents: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the line, node and edge counts per file."""
    files = current_documents(documents, *SIZE_METRICS)
    values = files.unpivot([], list(SIZE_METRICS), "metric", "value").filter(
        "value IS NOT NULL"
    )
    return _quantiles(values, ["metric"], "value", "files", percentiles)


def estimate_delivery_lag(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of parser-to-broker lag in microseconds, per topic and partition."""
    lags = decode_envelopes(messages).selectExpr(
        "*", "unix_micros(msg_time) - event_micros AS lag"
    )
    return _quantiles(
        lags, ["topic", "msg_partition"], "lag", "deliveries", percentiles
    )


def frequent_names(nodes: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the identifiers whose estimated share of all Name rows is at least ``min_share``."""
    top_names = nodes.filter(
        "node_type = 'Name' AND node_label IS NOT NULL"
    ).selectExpr(
        "count(*) AS total_names",
        f"approx_top_k(node_label, {min(int(2 / min_share), TRACKED_NAMES)}, {TRACKED_NAMES}) AS top",
    )
    return (
        top_names.selectExpr("total_names", "inline(top) AS (var_name, approx_uses)")
        .filter(f"approx_uses >= total_names * {min_share}")
        .selectExpr("var_name", "total_names", "approx_uses")
    )


def _quantiles(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    count_alias: str,
    percentiles: Sequence[int],
) -> DataFrame:
    ranks = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches = summarise(
        df,
        keys,
        f"count(*) AS {count_alias}",
        f"max({value_col}) AS max_{value_col}",
        f"kll_sketch_agg_bigint(bigint({value_col}), {QUANTILE_SKETCH_SIZE}) AS sketch",
    )
    quantiles = f"cast(kll_sketch_get_quantile_bigint(sketch, array({ranks})) AS array<{dict(df.dtypes)[value_col]}>)"
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), {quantiles})"
    )
    return sketches.selectExpr(
        "*", f"explode({percentile_map}) AS (pct, approx_{value_col})"
    ).selectExpr(*keys, "pct", count_alias, f"max_{value_col}", f"approx_{value_col}")
