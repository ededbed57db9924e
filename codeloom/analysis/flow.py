"""Analyses that traverse the stored control-flow and data-flow edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from codeloom.functions.roles import IS_FUNCTION
from codeloom.functions.sql import is_one_of
from codeloom.plans.grouping import count_by, summarise, union_all
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.plans.traversal import all_origins, nearest_origins

# Calls that execute their argument as code, and the AST node types that propagate taint from a child.
TAINT_SINKS = ("eval", "exec", "system", "execute")
TAINT_PROPAGATOR_TYPES = (
    "Attribute",
    "Subscript",
    "BinOp",
    "BoolOp",
    "Call",
    "keyword",
    "Starred",
    "JoinedStr",
    "FormattedValue",
    "List",
    "Tuple",
    "Assign",
)


def unread_definitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the parameters and assigned variables that are never read in their own scope."""
    store_nodes = _ids(nodes, "node_type = 'Store'", "dst")
    store_edges = lookup_join(_links(edges, "AST"), store_nodes, ["dst"], "left_semi")
    usage = count_by(["src"], stores=store_edges, reads=_links(edges, "DFG"))
    candidates = nodes.filter("node_type IN ('arg', 'Name')").selectExpr(
        "node_id",
        "if(node_type = 'arg', 'parameter', 'variable') AS definition_kind",
        "node_label AS var_name",
        "file_id",
        "scope_id",
        "start_line",
    )
    return (
        candidates.distinct()
        .join(usage.withColumnRenamed("src", "node_id"), "node_id", "left")
        .filter(
            "(definition_kind = 'parameter' OR stores > 0) AND coalesce(reads, 0) = 0"
        )
        .drop("stores", "reads")
    )


def statement_distances(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each statement's shortest CFG distance from its function's entry, or null if unreachable."""
    cfg_edges = _links(edges, "CFG")
    endpoints = cfg_edges.selectExpr("explode(array(src, dst)) AS node_id").distinct()
    node_scopes = nodes.select("node_id", "scope_id", "node_type").distinct()
    cfg_nodes = node_scopes.join(endpoints, "node_id", "left_semi")
    functions = _ids(nodes, IS_FUNCTION, "scope_id")
    function_cfg_nodes = lookup_join(
        cfg_nodes, functions, ["scope_id"], "left_semi", keys_like=nodes
    )
    statements = stage(
        function_cfg_nodes.selectExpr("node_id", "scope_id AS function_id", "node_type")
    )
    incoming_edges = lookup_join(
        cfg_edges,
        statements.selectExpr("node_id AS dst", "function_id AS origin"),
        ["dst"],
    )
    sources = statements.selectExpr("node_id AS src", "function_id AS src_function")
    scoped_edges = stage(
        lookup_join(incoming_edges, sources, ["src"], "left", keys_like=cfg_edges)
    )
    scoped_edges = scoped_edges.drop("locality").selectExpr("*", "origin AS locality")
    reached = nearest_origins(
        scoped_edges.filter("src_function = origin"),
        scoped_edges.filter("src = origin").selectExpr(
            "dst AS vertex", "origin", "1 AS hops", "locality"
        ),
    )
    return statements.join(
        reached.selectExpr("vertex AS node_id", "hops"), "node_id", "left"
    )


def tainted_calls(
    nodes: DataFrame, edges: DataFrame, sink_names: Sequence[str] = TAINT_SINKS
) -> DataFrame:
    """Return each parameter with the calls to ``sink_names`` it can taint and the minimum number of hops.

    The traversal runs backwards from the sinks because there are far fewer sinks than parameters.
    """
    sink_callees = nodes.filter(is_one_of("node_label", sink_names)).selectExpr(
        "node_id AS dst", "node_label"
    )
    sinks = stage(
        summarise(
            lookup_join(_links(edges, "CALL"), sink_callees.distinct(), ["dst"]),
            ["src AS origin"],
            "min(node_label) AS sink_name",
        )
    )
    reversed_edges = stage(
        _taint_moves(nodes, edges).selectExpr("dst AS src", "src AS dst", "locality")
    )
    candidate_seeds = reversed_edges.selectExpr(
        "dst AS vertex", "src AS origin", "1 AS hops", "locality"
    )
    reached = all_origins(
        reversed_edges, lookup_join(candidate_seeds, sinks, ["origin"], "left_semi")
    )
    parameters = nodes.filter("node_type = 'arg'").selectExpr(
        "node_id AS vertex", "node_label", "file_id"
    )
    taint_sources = lookup_join(reached, parameters.distinct(), ["vertex"])
    return lookup_join(taint_sources, sinks, ["origin"], keys_like=reached).selectExpr(
        "vertex AS param_id",
        "origin AS sink_id",
        "node_label AS param_name",
        "file_id",
        "sink_name",
        "hops AS moves",
    )


def _taint_moves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Build taint propagation edges: data flow, child to enclosing expression, and assignment to target."""
    dfg_edges = _links(edges, "DFG")
    ast_edges = _links(edges, "AST")
    propagators = _ids(nodes, is_one_of("node_type", TAINT_PROPAGATOR_TYPES), "src")
    parent_edges = lookup_join(ast_edges, propagators, ["src"], "left_semi").selectExpr(
        "dst AS src", "src AS dst", "locality"
    )
    assignment_edges = lookup_join(
        ast_edges, _ids(nodes, "node_type = 'Assign'", "src"), ["src"], "left_semi"
    )
    definitions = dfg_edges.selectExpr("src AS dst", "locality").distinct()
    target_edges = lookup_join(
        assignment_edges, definitions, ["dst"], "left_semi", keys_like=ast_edges
    )
    return union_all([dfg_edges, parent_edges, target_edges])


def _links(edges: DataFrame, edge_type: str) -> DataFrame:
    filtered_edges = edges.filter(f"edge_type = '{edge_type}'")
    return filtered_edges.selectExpr(
        "src_id AS src", "dst_id AS dst", "file_id AS locality"
    )


def _ids(nodes: DataFrame, condition: str, alias: str) -> DataFrame:
    return nodes.filter(condition).selectExpr(f"node_id AS {alias}")
