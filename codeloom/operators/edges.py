"""Derive AST, CFG, DFG and CALL edges and external symbols from syntax rows.

Except for :func:`ast_edges`, each function reads its input more than once, so the input should be staged.
No step groups or joins by file alone, so even a very large file is distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.functions import ids, roles
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.ordering import next_non_null, with_chunked_window
from codeloom.plans.skew import lookup_join, salted_join
from codeloom.sources.schemas import EDGE_ATTRIBUTES

# The syntax columns required for each edge type.
_COMMON_COLUMNS = ("file_id", "file_hash", "node_id")
AST_INPUT_COLUMNS = (*_COMMON_COLUMNS, "parent_id", "field_name")
CFG_INPUT_COLUMNS = (*AST_INPUT_COLUMNS, "parent_type", "sibling_index")
DFG_INPUT_COLUMNS = (
    *_COMMON_COLUMNS,
    "node_type",
    "node_label",
    "qualifier",
    "scope_id",
    "preorder",
)
CALL_INPUT_COLUMNS = (*AST_INPUT_COLUMNS, "node_type", "node_label", "preorder")
ALL_INPUT_COLUMNS = (*CFG_INPUT_COLUMNS, *DFG_INPUT_COLUMNS, *CALL_INPUT_COLUMNS)

_VARIABLE_KEY = ["scope_id", "var_name"]


def ast_edges(syntax: DataFrame) -> DataFrame:
    """Build AST edges from every node to each of its children."""
    children = syntax.filter("parent_id IS NOT NULL").selectExpr(
        "file_id", "file_hash", "parent_id AS src_id", "node_id AS dst_id", "field_name"
    )
    return _with_edge_id(children, "AST", "field_name")


def cfg_edges(syntax: DataFrame) -> DataFrame:
    """Build simplified control-flow edges: to the next statement of a block, and from a header into its body.

    Consecutive statements are joined on their position in the block, so block length is not limited.
    """
    join_keys = ["parent_id", "field_name", "sibling_index"]
    predecessors = syntax.filter(roles.IS_STATEMENT).selectExpr(
        "parent_id",
        "field_name",
        "sibling_index + 1 AS sibling_index",
        "node_id AS previous_id",
    )
    targets = syntax.filter(f"{roles.FOLLOWS_STATEMENT} OR {roles.IS_BODY_ENTRY}")
    edges = targets.join(predecessors, join_keys, "left").selectExpr(
        "file_id",
        "file_hash",
        "coalesce(previous_id, parent_id) AS src_id",
        "node_id AS dst_id",
        "if(sibling_index = 0, 'enter', 'sequential') AS flow_kind",
    )
    return _with_edge_id(edges, "CFG", "if(flow_kind = 'enter', 'enter', '')")


def dfg_edges(syntax: DataFrame) -> DataFrame:
    """Build simplified data-flow edges from every definition of a name to every use in the same scope."""
    pairs = salted_join(
        _definitions(syntax).drop("defined_at"),
        _uses(syntax).drop("used_at"),
        _VARIABLE_KEY,
    )
    return _with_edge_id(pairs.drop("scope_id"), "DFG", "var_name")


def ordered_dfg_edges(syntax: DataFrame) -> DataFrame:
    """Build data-flow edges where the use follows the definition; ``nearest`` flags the latest such definition."""
    definitions = with_chunked_window(
        _definitions(syntax),
        _VARIABLE_KEY,
        ["defined_at"],
        redefined_at=next_non_null("defined_at"),
    )
    pairs = salted_join(definitions, _uses(syntax), _VARIABLE_KEY).filter(
        "used_at > defined_at"
    )
    edges = pairs.selectExpr(
        "file_id",
        "file_hash",
        "src_id",
        "dst_id",
        "var_name",
        "coalesce(used_at < redefined_at, true) AS nearest",
    )
    return _with_edge_id(edges, "DFG", "var_name")


def call_edges(syntax: DataFrame) -> DataFrame:
    """Link each call to the first function of that name in its file, falling back to an external symbol."""
    calls = syntax.filter(roles.IS_CALLED).selectExpr(
        "file_id", "file_hash", "parent_id AS src_id", f"{roles.CALLEE} AS callee"
    )
    functions = summarise(
        syntax.filter(roles.IS_FUNCTION),
        ["file_id", "node_label AS callee"],
        "min_by(node_id, preorder) AS function_id",
    )
    edges = lookup_join(calls, functions, ["file_id", "callee"], "left").selectExpr(
        "file_id",
        "file_hash",
        "src_id",
        f"coalesce(function_id, {ids.external_symbol_id('file_id', 'callee')}) AS dst_id",
        "callee",
        "function_id IS NOT NULL AS resolved",
    )
    return _with_edge_id(edges, "CALL", "callee")


def external_symbols(syntax: DataFrame) -> DataFrame:
    """Build one node per file and called name that has no function definition in that file."""
    file_columns = [
        name for name in ("file_id", "rel_path", "file_hash") if name in syntax.columns
    ]
    symbols = summarise(
        syntax.filter(f"{roles.IS_CALLED} OR {roles.IS_FUNCTION}"),
        [
            *file_columns,
            f"if({roles.IS_FUNCTION}, node_label, {roles.CALLEE}) AS callee",
        ],
        f"bool_or({roles.IS_FUNCTION}) AS defined",
    )
    return symbols.filter("NOT defined").selectExpr(
        f"{ids.external_symbol_id('file_id', 'callee')} AS node_id",
        *file_columns,
        "'ExternalSymbol' AS node_type",
        "callee AS node_label",
        "'' AS code_line",
        "int(NULL) AS start_line",
        "int(NULL) AS end_line",
        "file_id AS scope_id",
    )


def all_edges(syntax: DataFrame) -> DataFrame:
    """Union all four edge types, with each edge populating only the attribute for its type."""
    edges = union_all(
        build_edges(syntax)
        for build_edges in (ast_edges, cfg_edges, dfg_edges, call_edges)
    )
    return edges.selectExpr(
        "edge_id",
        "edge_type",
        "src_id",
        "dst_id",
        *EDGE_ATTRIBUTES,
        "file_id",
        "file_hash",
    )


def _definitions(syntax: DataFrame) -> DataFrame:
    return syntax.filter(roles.IS_DEFINITION).selectExpr(
        "scope_id",
        "node_label AS var_name",
        "file_id",
        "file_hash",
        "node_id AS src_id",
        "preorder AS defined_at",
    )


def _uses(syntax: DataFrame) -> DataFrame:
    return syntax.filter(roles.IS_USE).selectExpr(
        "scope_id", "node_label AS var_name", "node_id AS dst_id", "preorder AS used_at"
    )


def _with_edge_id(edges: DataFrame, edge_type: str, attribute_expr: str) -> DataFrame:
    edge_id = ids.element_id(f"'{edge_type}'", "src_id", "dst_id", attribute_expr)
    return edges.selectExpr(f"{edge_id} AS edge_id", f"'{edge_type}' AS edge_type", "*")
