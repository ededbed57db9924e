"""Build and analyse the function-level call graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.functions.roles import IS_FUNCTION
from codeloom.functions.sql import is_one_of
from codeloom.plans.components import cyclic_groups
from codeloom.plans.grouping import summarise
from codeloom.plans.ordering import with_rank
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.plans.traversal import all_origins

# AST node types at which control flow branches.
BRANCH_TYPES = (
    "If",
    "IfExp",
    "For",
    "AsyncFor",
    "While",
    "ExceptHandler",
    "match_case",
    "comprehension",
)


def build_call_graph(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per caller (function or module) and callee, with the number of call sites."""
    call_sites = _call_sites(nodes, edges)
    pairs = stage(
        summarise(
            call_sites.distinct(), ["caller_id", "callee_id"], "count(*) AS call_sites"
        )
    )
    node_details = nodes.select("node_id", "node_type", "node_label").distinct()
    enriched = pairs
    for role, how in (("caller", "left"), ("callee", "inner")):
        endpoints = node_details.toDF(f"{role}_id", f"{role}_type", f"{role}_name")
        enriched = lookup_join(
            enriched, endpoints, [f"{role}_id"], how, keys_like=pairs
        )
    return enriched.selectExpr(
        *pairs.columns, "caller_type", "caller_name", "callee_type", "callee_name"
    )


def function_profiles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each function's size and its parameter, branch and call counts, excluding nested functions."""
    functions = nodes.filter(IS_FUNCTION).selectExpr(
        "node_id AS function_id",
        "node_label AS function_name",
        "file_id",
        "bigint(end_line) - start_line + 1 AS line_count",
    )
    node_counts = summarise(
        nodes.select("node_id", "node_type", "scope_id").distinct(),
        ["scope_id AS function_id"],
        "count(*) AS members",
        "count_if(node_type = 'arg') AS params",
        "count_if(node_type = 'Call') AS calls_made",
        f"count_if({is_one_of('node_type', BRANCH_TYPES)}) AS branches",
    )
    incoming_call_counts = summarise(
        _calls(edges),
        ["dst_id AS function_id"],
        "count(DISTINCT src_id) AS calls_received",
    )
    return (
        functions.distinct()
        .join(node_counts, "function_id", "left")
        .join(incoming_call_counts, "function_id", "left")
        .fillna(0, ["members", "params", "calls_made", "branches", "calls_received"])
    )


def rank_external_callees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Rank external callees by number of dependent files, then by number of call sites."""
    symbols = nodes.filter(
        "node_type = 'ExternalSymbol' AND node_label IS NOT NULL"
    ).selectExpr("node_id AS dst_id", "node_label AS callee", "file_id")
    call_sites = lookup_join(
        _calls(edges), symbols.drop("file_id").distinct(), ["dst_id"]
    )
    file_counts = summarise(symbols, ["callee"], "count(DISTINCT file_id) AS files")
    call_counts = summarise(
        call_sites, ["callee"], "count(DISTINCT src_id) AS call_sites"
    )
    usage = file_counts.join(call_counts, "callee", "left").fillna(0, ["call_sites"])
    return with_rank(
        usage, "callee_rank", F.desc("files"), F.desc("call_sites"), "callee"
    )


def reachable_functions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each function's direct and transitive callees, with the minimum number of hops."""
    call_edges = stage(_function_links(nodes, edges))
    reached = all_origins(
        call_edges,
        call_edges.selectExpr(
            "dst AS vertex", "src AS origin", "1 AS hops", "locality"
        ),
    )
    return reached.selectExpr("origin AS function_id", "vertex AS reached_id", "hops")


def recursive_functions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return directly or mutually recursive functions, grouped by strongly connected component."""
    call_edges = stage(_function_links(nodes, edges))
    names = (
        nodes.filter(IS_FUNCTION)
        .selectExpr("node_id AS vertex", "node_label")
        .distinct()
    )
    self_loops = call_edges.filter("src = dst").selectExpr(
        "src AS vertex", "true AS direct"
    )
    return (
        cyclic_groups(call_edges)
        .join(names, "vertex")
        .join(self_loops, "vertex", "left")
        .selectExpr(
            "vertex AS function_id",
            "node_label AS function_name",
            "group_id",
            "group_size",
            "direct IS true AS calls_itself",
        )
    )


def _calls(edges: DataFrame) -> DataFrame:
    return edges.filter("edge_type = 'CALL'").select("src_id", "dst_id")


def _call_sites(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    node_scopes = nodes.filter("scope_id IS NOT NULL").selectExpr(
        "node_id AS src_id", "scope_id AS caller_id"
    )
    call_sites = lookup_join(_calls(edges), node_scopes.distinct(), ["src_id"])
    return call_sites.withColumnRenamed("dst_id", "callee_id")


def _function_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct call graph edges whose caller and callee are both functions."""
    pairs = stage(
        _call_sites(nodes, edges)
        .selectExpr("caller_id AS src", "callee_id AS dst")
        .distinct()
    )
    functions = (
        nodes.filter(IS_FUNCTION)
        .selectExpr("node_id AS src", "file_id AS locality")
        .distinct()
    )
    callers = lookup_join(pairs, functions, ["src"])
    return lookup_join(
        callers,
        functions.selectExpr("src AS dst"),
        ["dst"],
        "left_semi",
        keys_like=pairs,
    )
