"""Read-only views of the stored graph. Every view counts duplicate rows once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.functions.sql import quote
from codeloom.plans.grouping import count_by, summarise, union_all, with_totals
from codeloom.plans.ordering import distinct_rows_for_smallest_keys, with_rank
from codeloom.plans.sieve import split
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.sources.schemas import EDGE, EDGE_KEY, NODE

PREVIEW_TRIPLES = 100

_GENERATION_KEY = ["file_id", "file_hash"]


def edge_ends(edges: DataFrame) -> DataFrame:
    """Return each edge endpoint with its out-degree, in-degree and the minimum ``file_id`` of its edges."""
    endpoints = (
        edges.selectExpr(*EDGE_KEY, "file_id")
        .distinct()
        .selectExpr(
            "file_id", "stack(2, src_id, true, dst_id, false) AS (node_id, is_source)"
        )
    )
    return summarise(
        endpoints,
        ["node_id"],
        "count_if(is_source) AS out_edges",
        "count_if(NOT is_source) AS in_edges",
        "min(file_id) AS edge_file_id",
    )


def with_known_ends(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges, flagging whether each endpoint is a stored node or only a placeholder.

    Placeholders are identified using only ids. Only edges that may reference one are joined.
    """
    endpoint_ids = edges.selectExpr(
        "explode(array(src_id, dst_id)) AS node_id"
    ).distinct()
    placeholders = stage(endpoint_ids.join(nodes, "node_id", "left_anti"))
    candidate_edges, resolved_edges = split(
        edges, *(([key], placeholders.toDF(key)) for key in ("src_id", "dst_id"))
    )
    flagged_edges = candidate_edges
    for side in ("src", "dst"):
        missing_nodes = placeholders.selectExpr(
            f"node_id AS {side}_id", f"true AS {side}_missing"
        )
        flagged_edges = lookup_join(
            flagged_edges,
            missing_nodes,
            [f"{side}_id"],
            "left",
            keys_like=candidate_edges,
        )
    return union_all([flagged_edges, resolved_edges]).selectExpr(
        *EDGE_KEY,
        "edge_type",
        *_GENERATION_KEY,
        "src_id IS NOT NULL AND src_missing IS NULL AS src_known",
        "dst_id IS NOT NULL AND dst_missing IS NULL AS dst_known",
    )


def undescribed_ends(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edge endpoints that are ``missing`` (no node row) or ``bare`` (all properties are null)."""
    is_bare = " AND ".join(f"{name} IS NULL" for name in NODE if name != "node_id")
    stored_nodes = nodes.selectExpr("node_id", f"{is_bare} AS is_bare")
    node_states = summarise(stored_nodes, ["node_id"], "bool_and(is_bare) AS is_bare")
    unresolved = (
        edge_ends(edges)
        .join(node_states, "node_id", "left")
        .filter("is_bare IS NOT false")
    )
    return unresolved.selectExpr(
        "node_id",
        "if(is_bare, 'bare', 'missing') AS node_state",
        "out_edges",
        "in_edges",
        "edge_file_id",
    )


def node_states(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Classify each node and edge endpoint as filled, placeholder (no node row) or isolated (no edges)."""
    state_sql = """CASE
        WHEN arrived IS NULL THEN 'placeholder'
        WHEN in_edges IS NULL THEN 'isolated'
        ELSE 'filled' END"""
    joined = nodes.selectExpr("*", "true AS arrived").join(
        edge_ends(edges), "node_id", "full"
    )
    return joined.selectExpr(
        "node_id",
        f"{state_sql} AS node_state",
        "node_type",
        *_GENERATION_KEY,
        "coalesce(out_edges, 0) AS out_edges",
        "coalesce(in_edges, 0) AS in_edges",
    )


def edge_type_breakdown(edges: DataFrame) -> DataFrame:
    """Return the edge count, file count and share of edges per edge type, ranked by descending edge count."""
    type_counts = summarise(
        edges.selectExpr(*EDGE_KEY, "edge_type", "file_id").distinct(),
        ["edge_type"],
        "count(*) AS edges",
        "count(DISTINCT file_id) AS files",
    )
    ranked = with_rank(
        type_counts, "type_rank", F.desc("edges"), F.asc_nulls_last("edge_type")
    )
    return with_totals(ranked, ranked.selectExpr("sum(edges) AS all_edges")).selectExpr(
        "edge_type",
        "edges",
        "files",
        "edges / all_edges AS edge_share",
        "int(type_rank) AS type_rank",
    )


def generation_sizes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count nodes and edges per (``file_id``, ``file_hash``), treating null as a distinct key value."""
    return count_by(
        _GENERATION_KEY,
        nodes=nodes.selectExpr("node_id", *_GENERATION_KEY).distinct(),
        edges=edges.selectExpr(*EDGE_KEY, *_GENERATION_KEY).distinct(),
    )


def generations_per_file(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return generation sizes with per-file totals. A file with multiple generations needs stale-row cleanup."""
    return generation_sizes(nodes, edges).selectExpr(
        "*",
        "sum(nodes) OVER (PARTITION BY file_id) AS file_nodes",
        "sum(edges) OVER (PARTITION BY file_id) AS file_edges",
        "count(file_hash) OVER (PARTITION BY file_id) AS file_generations",
    )


def get_file_nodes(
    nodes: DataFrame, rel_path: str, file_id: str, content_hash: str
) -> DataFrame:
    """Return a file's stored nodes, matched by path or id. Both predicates are pushed down to the Parquet scan."""
    file_nodes = nodes.filter(
        f"rel_path = {quote(rel_path)} OR file_id = {quote(file_id)}"
    )
    properties = (name for name in NODE if name not in ("file_id", "rel_path"))
    return file_nodes.selectExpr(
        *properties, f"file_hash = {quote(content_hash)} AS is_current"
    ).distinct()


def triples(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each edge to its source and destination nodes, and flag whether all three share a generation."""
    node_properties = nodes.selectExpr(
        "node_id", "node_type", "node_label", "start_line", "file_hash"
    )
    joined = edges.selectExpr(*EDGE).distinct()
    for side in ("src", "dst"):
        prefixed_columns = (
            f"{side}_{name}" for name in ("id", "type", "label", "line", "hash")
        )
        endpoints = node_properties.distinct().toDF(*prefixed_columns)
        joined = lookup_join(joined, endpoints, [f"{side}_id"], "left", keys_like=edges)
    return joined.selectExpr(
        *EDGE_KEY,
        "edge_type",
        "file_id",
        *(
            f"{side}_{name}"
            for side in ("src", "dst")
            for name in ("type", "label", "line")
        ),
        "(file_hash = src_hash AND file_hash = dst_hash) IS true AS same_generation",
    )


def preview_triples(
    nodes: DataFrame, edges: DataFrame, count: int = PREVIEW_TRIPLES
) -> DataFrame:
    """Return the first ``count`` triples in key order, joining only the nodes they reference."""
    first_edges = stage(
        distinct_rows_for_smallest_keys(edges.selectExpr(*EDGE), EDGE_KEY, count)
    )
    endpoint_ids = first_edges.selectExpr("explode(array(src_id, dst_id)) AS node_id")
    return triples(
        nodes.join(endpoint_ids, "node_id", "left_semi"), first_edges
    ).orderBy(EDGE_KEY)
