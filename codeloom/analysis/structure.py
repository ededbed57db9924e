"""Structural analysis of the stored graph: node depths and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.plans.components import connected_components
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.traversal import nearest_origins
from codeloom.sources.schemas import EDGE_KEY

_FILE_LOCALITY = "file_id AS locality"


def node_depths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's nearest module root and depth along AST edges, or nulls if it is unreachable."""
    ast_edges = edges.filter("edge_type = 'AST'").selectExpr(
        "src_id AS src", "dst_id AS dst", _FILE_LOCALITY
    )
    modules = nodes.filter("node_type = 'Module'").selectExpr(
        "node_id AS vertex", "node_id AS origin", "0 AS hops", _FILE_LOCALITY
    )
    depths = nearest_origins(ast_edges, modules).toDF(
        "node_id", "root_id", "tree_depth"
    )
    return nodes.select("node_id").distinct().join(depths, "node_id", "left")


def fragments(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Summarise the graph's connected components. A well-formed file is one component with one module."""
    edge_list = edges.selectExpr("src_id AS src", "dst_id AS dst", _FILE_LOCALITY)
    vertex_attributes = union_all(
        [
            connected_components(edge_list),
            nodes.selectExpr(
                "node_id AS vertex", "node_type = 'Module' AS is_module", "file_id"
            ),
            edges.select(EDGE_KEY)
            .distinct()
            .selectExpr("src_id AS vertex", "1 AS edge"),
        ]
    )
    vertices = summarise(
        vertex_attributes,
        ["vertex"],
        "coalesce(max(component), vertex) AS component",
        "count(edge) AS edges",
        "bool_or(is_module) AS is_module",
        "max(file_id) AS file_id",
    )
    return summarise(
        vertices,
        ["component"],
        "min(vertex) AS component_id",
        "count(*) AS vertices",
        "sum(edges) AS edges",
        "count_if(is_module) AS modules",
        "count(DISTINCT file_id) AS files",
    ).drop("component")
