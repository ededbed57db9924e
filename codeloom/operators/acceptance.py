"""Validate the completeness of a load for each file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.plans.grouping import (
    count_by,
    first_per_key,
    summarise,
    union_all,
    with_totals,
)
from codeloom.plans.staging import stage
from codeloom.sources.schemas import EDGE, EDGE_COUNT_COLUMNS

_EDGE_TYPE_COUNT_COLUMNS = list(EDGE_COUNT_COLUMNS.values())
_GENERATION_KEY = ["file_id", "file_hash"]

# Per-file failure conditions, in reporting order.
FAULT_CONDITIONS = {
    "no_document": "doc_id IS NULL",
    "no_graph": "nodes = 0",
    "node_count": "doc_id IS NOT NULL AND nodes != coalesce(num_ast_nodes, 0)",
    "edge_count": "doc_id IS NOT NULL AND edges != coalesce(num_edges, 0)",
    "type_count": f"doc_id IS NOT NULL AND ({' OR '.join(f'{n} != coalesce(edge_counts.{n}, 0)' for n in _EDGE_TYPE_COUNT_COLUMNS)})",
    "dangling": "missing_ends > 0",
    "stale": "lowest_hash != file_hash OR highest_hash != file_hash",
    "duplicate": "has_repeats",
}


def validate_load(
    nodes: DataFrame,
    edges: DataFrame,
    documents: DataFrame,
    manifest: DataFrame,
    parse_failures: DataFrame,
) -> DataFrame:
    """Return current ``nodes`` and ``edges`` counts, ``faults``, ``verdict`` and ``load_passed`` per manifest entry.

    A file with faults is UNPARSABLE if its ``rel_path`` is in ``parse_failures``, and otherwise FAIL. The
    load passes if no file fails and all four edge types occur among the current edges.
    """
    generation_stats = stage(_generations(nodes, edges))
    document_stats = summarise(documents, ["file_id"], "count(*) > 1 AS has_repeats")
    duplicate_edges = summarise(
        edges, ["file_id", "edge_id"], "count(*) > 1 AS has_repeats"
    ).filter("has_repeats")
    file_stats = summarise(
        union_all([generation_stats, document_stats, duplicate_edges]),
        ["file_id"],
        "min(file_hash) AS lowest_hash",
        "max(file_hash) AS highest_hash",
        "bool_or(has_repeats) AS has_repeats",
    )
    expected_counts = documents.select(
        *_GENERATION_KEY, "doc_id", "num_ast_nodes", "num_edges", "edge_counts"
    )
    faults_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in FAULT_CONDITIONS.items()
    )
    results = stage(
        manifest.selectExpr("rel_path", "file_id", "content_hash AS file_hash")
        .join(generation_stats.drop("has_repeats"), _GENERATION_KEY, "left")
        .join(
            first_per_key(expected_counts, _GENERATION_KEY, ["doc_id"]),
            _GENERATION_KEY,
            "left",
        )
        .join(file_stats, "file_id", "left")
        .join(
            parse_failures.selectExpr("rel_path", "true AS is_failing"),
            "rel_path",
            "left",
        )
        .fillna(0, ["nodes", "edges", *_EDGE_TYPE_COUNT_COLUMNS])
        .selectExpr(
            "rel_path",
            "nodes",
            "edges",
            f"array_compact(array({faults_sql})) AS faults",
            "CASE WHEN size(faults) = 0 THEN 'PASS' WHEN is_failing THEN 'UNPARSABLE' ELSE 'FAIL' END AS verdict",
            *_EDGE_TYPE_COUNT_COLUMNS,
        )
    )
    passed = " AND ".join(
        [
            "bool_and(verdict != 'FAIL')",
            *(f"bool_or({name} > 0)" for name in _EDGE_TYPE_COUNT_COLUMNS),
        ]
    )
    return with_totals(
        results.drop(*_EDGE_TYPE_COUNT_COLUMNS),
        results.selectExpr(f"{passed} AS load_passed"),
    )


def _generations(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count distinct nodes, edges and missing edge endpoints per file version, and flag duplicate nodes."""
    endpoints = edges.selectExpr(
        *_GENERATION_KEY, "explode(array(src_id, dst_id)) AS node_id"
    )
    node_counts = count_by([*_GENERATION_KEY, "node_id"], copies=nodes, ends=endpoints)
    return summarise(
        union_all([node_counts, edges.select(*EDGE).distinct()]),
        _GENERATION_KEY,
        "count_if(copies > 0) AS nodes",
        "count(edge_id) AS edges",
        *(
            f"count_if(edge_type = '{edge_type}') AS {name}"
            for edge_type, name in EDGE_COUNT_COLUMNS.items()
        ),
        "count_if(copies = 0) AS missing_ends",
        "bool_or(copies > 1) AS has_repeats",
    )
