"""Build a control-flow graph of basic blocks, covering branches, loops, jumps and exceptions.

A block is a sequence of non-branching statements plus the header of the branching statement that
terminates it. Blocks are identified by a structural path and a suffix, so a statement's edges can
be derived from its own row and a single rule table.

After a ``finally`` body runs, the control flow that entered it resumes. The body is not duplicated
for each entry. Instead, each entry has a ``resume`` edge directly to its continuation, which is
followed only if a separate traversal of the body reaches its end.
"""

from __future__ import annotations

import ast
from collections.abc import Iterable

from pyspark.sql import DataFrame

from codeloom.functions import node_paths
from codeloom.functions.sql import is_one_of
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.ordering import next_non_null, previous, with_chunked_window
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.plans.traversal import all_origins

# Exception handlers and match cases are tried in order, so they are treated as statements in their list.
_CLAUSE_TYPES = ("ExceptHandler", "match_case")
STATEMENT_TYPES = (*(cls.__name__ for cls in ast.stmt.__subclasses__()), *_CLAUSE_TYPES)

_LOOP_RULES = (
    ("entry", "head"),
    ("head", "body.start"),
    ("head", "orelse.start"),
    ("body.end", "head"),
    ("orelse.end", "after"),
    ("break", "after"),
    ("continue", "head"),
)
_WITH_RULES = (
    ("entry", "body.start"),
    ("body.end", "after"),
    ("raise", "after"),
    ("raise", "outer:raise"),
)
_TRY_RULES = (
    ("entry", "body.start"),
    ("body.end", "orelse.start"),
    ("orelse.end", "done"),
    ("handlers.end", "raise"),
)
# Each exit from a try statement, paired with its continuation after the finally body, if any.
_RESUME_RULES = (
    ("done", "after"),
    *((jump, f"outer:{jump}") for jump in ("raise", "break", "continue")),
)
_CLAUSE_RULES = (("entry", "body.start"), ("entry", "after"))

FLOW_RULES = {
    "If": (
        ("entry", "body.start"),
        ("entry", "orelse.start"),
        ("body.end", "after"),
        ("orelse.end", "after"),
    ),
    "While": _LOOP_RULES,
    "For": _LOOP_RULES,
    "AsyncFor": _LOOP_RULES,
    "With": _WITH_RULES,
    "AsyncWith": _WITH_RULES,
    "Try": _TRY_RULES,
    "TryStar": _TRY_RULES,
    "ExceptHandler": (*_CLAUSE_RULES, ("body.end", "parent:done")),
    "Match": (("entry", "cases.start"), ("cases.end", "after")),
    "match_case": (*_CLAUSE_RULES, ("body.end", "parent:after")),
    "ClassDef": (
        ("entry", "body.start"),
        ("body.end", "after", "control"),
        ("entry", "after", "data"),
    ),
    "Break": (("entry", "outer:break"),),
    "Continue": (("entry", "outer:continue"),),
    # These reach a finally body via the implicit exception edge that precedes every statement.
    "Return": (),
    "Raise": (),
}

_IN_TRY_PATTERN = r"(?:Try|TryStar)(?=/(?:body|handlers|orelse)\[)"
_JUMP_TARGET_PATTERN = rf"^.*:(?:{_IN_TRY_PATTERN}|(?:While|For|AsyncFor)(?=/body\[))"
_EXCEPTION_TARGET_PATTERN = (
    rf"^.*:(?:{_IN_TRY_PATTERN}(?:/body)?|(?:With|AsyncWith|ClassDef)(?=/body\[))"
)
_PARENT_PATH = node_paths.parent("node_path")
_PORTS = {
    "entry": "block",
    "outer:break": f"regexp_substr(node_path, r'{_JUMP_TARGET_PATTERN}') || '#break'",
    "outer:continue": f"regexp_substr(node_path, r'{_JUMP_TARGET_PATTERN}') || '#continue'",
    # A try statement's handlers only receive exceptions raised in its body.
    "outer:raise": f"""replace(regexp_substr(node_path, r'{_EXCEPTION_TARGET_PATTERN}') || '#raise',
        '/body#raise', '#handlers.start')""",
}
_LIST_END = "list end"

# Index of the scope's top-level statement that contains a node. Control only flows forward between these.
_OUTERMOST_STATEMENT_PATTERN = r"r'^(?:.*FunctionDef|Module)/(?:body\[(\d+))?'"
REGION = f"coalesce(try_cast(regexp_extract(node_path, {_OUTERMOST_STATEMENT_PATTERN}, 1) AS int), 0)"
# Number of finally bodies enclosing a node.
FINALLY_DEPTH = "regexp_count(node_path, '/finalbody')"
_LOCATION_COLUMNS = ("scope_id", f"{REGION} AS region", f"{FINALLY_DEPTH} AS depth")


def statements_in_blocks(syntax: DataFrame) -> DataFrame:
    """Assign each statement the ``block`` it starts in, and add end markers for statement lists."""
    position_columns = ("parent_id", "field_name", "sibling_index")
    columns = (
        "file_id",
        "scope_id",
        "node_id",
        "node_path",
        "node_type",
        "start_line",
        *position_columns,
    )
    statements = syntax.filter(is_one_of("node_type", STATEMENT_TYPES)).selectExpr(
        *columns
    )
    list_fields = {
        node_type: [
            f"'{port.removesuffix('.end')}'"
            for port, *_ in rules
            if port.endswith(".end")
        ]
        for node_type, rules in FLOW_RULES.items()
    }
    for node_type in ("Try", "TryStar"):
        list_fields[node_type].append("'finalbody'")
    end_markers = statements.selectExpr(
        "*", f"explode({_case_by_node_type(list_fields)}) AS list"
    ).selectExpr(
        "file_id",
        "scope_id",
        "concat(node_path, '/', list, '[end]') AS node_path",
        f"'{_LIST_END}' AS node_type",
        "node_id AS parent_id",
        "list AS field_name",
        f"{2**31 - 1} AS sibling_index",
    )
    windowed = with_chunked_window(
        union_all([statements, end_markers]),
        ["parent_id", "field_name"],
        ["sibling_index"],
        branching=previous(
            f"if({is_one_of('node_type', FLOW_RULES)}, node_path, NULL)"
        ),
        next_type=next_non_null("node_type"),
    )
    list_start = f"concat({_PARENT_PATH}, '#', field_name, '.start')"
    return windowed.selectExpr(
        *columns,
        f"coalesce(branching || '#after', {list_start}) AS block",
        f"next_type <=> '{_LIST_END}' AS ends_list",
    )


def block_links(syntax: DataFrame, statements: DataFrame) -> DataFrame:
    """Build each scope's edges from ``block`` to ``successor``, labelled by ``kind``.

    A ``step`` edge exits at the end of a block, and a ``raise`` edge at any point. A ``resume`` edge
    passes through the finally body identified by ``cleanup``. Bindings in a class body are local to
    it, so values bypass the body on a ``data`` edge and only a ``control`` edge exits it.
    """
    edge_exprs = {
        node_type: [
            _edge_expr(_port_expr(start), _port_expr(end), *kind)
            for start, end, *kind in rules
        ]
        for node_type, rules in FLOW_RULES.items()
    }
    edge_exprs[_LIST_END] = [
        _edge_expr("block", f"concat({_PARENT_PATH}, '#', field_name, '.end')")
    ]
    rule_edges = statements.join(
        _closed_exits(syntax), ["scope_id", "node_path"], "left"
    ).selectExpr(
        *_LOCATION_COLUMNS,
        "exit",
        "exit_kind",
        f"inline({_case_by_node_type(edge_exprs)})",
    )
    guarded = statements.filter(
        f"node_type != '{_LIST_END}' AND node_path RLIKE ':(Try|With|AsyncWith)'"
    )
    finally_bodies = statements.filter(
        "field_name = 'finalbody' AND sibling_index = 0"
    ).selectExpr("parent_id AS node_id", f"{_port_expr('parent:finalbody')} AS cleanup")
    try_nodes = statements.filter("node_type IN ('Try', 'TryStar')").join(
        finally_bodies, "node_id", "left"
    )
    with_finally = try_nodes.filter("cleanup IS NOT NULL")
    entry_rules = ((port, "finalbody.start") for port, _ in _RESUME_RULES)
    edge_dfs = [
        rule_edges.selectExpr(
            "* EXCEPT (exit, exit_kind, kind)",
            "if(successor = exit, exit_kind, kind) AS kind",
        ),
        guarded.selectExpr(
            *_LOCATION_COLUMNS, _links([("entry", "outer:raise")], "raise")
        ),
        try_nodes.filter("cleanup IS NULL").selectExpr(
            *_LOCATION_COLUMNS, _links(_RESUME_RULES, "step")
        ),
        with_finally.selectExpr(*_LOCATION_COLUMNS, _links(entry_rules, "step")),
        with_finally.selectExpr(
            *_LOCATION_COLUMNS, _links(_RESUME_RULES, "resume"), "cleanup"
        ),
    ]
    return (
        union_all(edge_dfs)
        .filter("successor IS NOT NULL AND kind IS NOT NULL")
        .distinct()
    )


def live_blocks(statements: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``scope_id`` and ``block`` of each block reachable from its module or function entry."""

    def vertex_expr(block: str) -> str:
        return f"concat(scope_id, ' ', {block})"

    control_edges = edges.filter("kind != 'data'").selectExpr(
        f"{vertex_expr('block')} AS src",
        f"{vertex_expr('successor')} AS dst",
        *(
            f"{vertex_expr(f"cleanup || '.{side}'")} AS cleanup_{side}"
            for side in ("start", "end")
        ),
        "depth",
        "scope_id AS locality",
    )
    seeds = statements.filter("parent_id = scope_id AND sibling_index = 0").selectExpr(
        f"{vertex_expr('block')} AS vertex",
        "scope_id AS origin",
        "0 AS depth",
        "scope_id AS locality",
    )
    return follow_links(control_edges, seeds).selectExpr(
        "origin AS scope_id", "substr(vertex, length(origin) + 2) AS block"
    )


def follow_links(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``vertex`` with every ``origin`` that reaches it, accounting for finally bodies.

    A resume edge carries the ``cleanup_start`` and ``cleanup_end`` of its finally body. These bodies
    are traversed first, from innermost to outermost. The edge is kept if the start reaches the end,
    and any other origins that reach the end propagate to the edge's destination.
    """
    resume_edges = edges.filter("cleanup_start IS NOT NULL")
    step_edges = edges.filter("cleanup_start IS NULL").select(
        "src", "dst", "depth", "locality"
    )
    seeds = seeds.select("vertex", "origin", "depth", "locality")
    for (depth,) in sorted(
        resume_edges.select("depth").distinct().collect(), reverse=True
    ):
        edges_at_depth = resume_edges.filter(f"depth = {depth}")
        finally_seeds = edges_at_depth.selectExpr(
            "cleanup_start", "cleanup_start", "depth", "locality"
        )
        inner_seeds = (
            seeds.filter(f"depth > {depth}")
            .union(finally_seeds)
            .selectExpr("*", "0 AS hops")
        )
        reached = all_origins(step_edges.filter(f"depth > {depth}"), inner_seeds)
        resumed = stage(
            edges_at_depth.join(
                reached.withColumnRenamed("vertex", "cleanup_end"), "cleanup_end"
            )
        )
        step_edges = step_edges.union(
            resumed.filter("origin = cleanup_start").select(step_edges.columns)
        )
        seeds = seeds.union(
            resumed.filter("origin != cleanup_start").select(
                "dst", "origin", "depth", "locality"
            )
        )
    return all_origins(step_edges, seeds.selectExpr("*", "0 AS hops"))


def dead_statements(syntax: DataFrame) -> DataFrame:
    """Return the unreachable statements in staged syntax rows.

    Assumes that any condition except ``while True`` can be true or false, an exception can be raised
    before any statement, and ``with`` can suppress it. A function body is treated as reachable even
    if its definition is not.
    """
    statements = stage(statements_in_blocks(syntax))
    reachable_blocks = live_blocks(statements, stage(block_links(syntax, statements)))
    ast_statements = statements.filter(
        f"NOT {is_one_of('node_type', (*_CLAUSE_TYPES, _LIST_END))}"
    )
    unreachable = lookup_join(
        ast_statements, reachable_blocks, ["scope_id", "block"], "left_anti"
    )
    return unreachable.select(
        "node_id", "file_id", "node_type", "start_line", "scope_id"
    )


def _closed_exits(syntax: DataFrame) -> DataFrame:
    """Return infinite loops and catch-all handlers and cases, each with the ``exit`` it never takes.

    The exit of ``while 1`` carries no data flow either, but the code after it is not reported as dead.
    """
    loop_tests = syntax.filter(
        "parent_type = 'While' AND node_type = 'Constant' AND node_label IN ('True', '1')"
    )
    is_header = (
        f"{is_one_of('node_type', _CLAUSE_TYPES)} OR field_name IN ('type', 'guard')"
    )
    is_alternative = r"node_path RLIKE r':match_case(/patterns?\[\d+\]:Match(As|Or)(?=/))*+/pattern[^/]*$'"
    # A capture pattern with no subpattern is irrefutable, even as one alternative of an OR pattern.
    clauses = summarise(
        syntax.filter(
            f"{is_header} OR field_name LIKE 'pattern%' AND {is_alternative}"
        ),
        [
            "scope_id",
            "regexp_substr(node_path, '^.*:(ExceptHandler|match_case)') AS clause",
        ],
        """NOT bool_or(field_name IN ('type', 'guard')) AND (bool_or(node_type = 'ExceptHandler')
            OR count_if(node_type = 'MatchAs') > count_if(parent_type = 'MatchAs')) AS matches_all""",
    )
    return loop_tests.selectExpr(
        "scope_id",
        f"{_PARENT_PATH} AS node_path",
        f"{_port_expr('parent:orelse.start')} AS exit",
        "if(node_label = '1', 'control', NULL) AS exit_kind",
    ).union(
        clauses.filter("matches_all").selectExpr(
            "scope_id", "clause", "clause || '#after'", "NULL"
        )
    )


def _port_expr(name: str) -> str:
    owner, _, suffix = name.rpartition(":")
    return (
        _PORTS.get(name)
        or f"concat({_PARENT_PATH if owner else 'node_path'}, '#{suffix}')"
    )


def _edge_expr(block: str, successor: str, kind: str = "step") -> str:
    return f"struct({block} AS block, {successor} AS successor, '{kind}' AS kind)"


def _links(ports: Iterable[tuple[str, str]], kind: str) -> str:
    return f"inline(array({', '.join(_edge_expr(_port_expr(start), _port_expr(end), kind) for start, end in ports)}))"


def _case_by_node_type(exprs_by_type: dict[str, list[str]]) -> str:
    cases = (
        f"WHEN '{name}' THEN array({', '.join(exprs)})"
        for name, exprs in exprs_by_type.items()
        if exprs
    )
    return f"CASE node_type {' '.join(cases)} END"
