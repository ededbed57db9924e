"""Reaching definitions analysis over the control-flow graph.

The stored graph's data-flow edges link every definition of a name to every use in its scope. This
analysis keeps only pairs connected by a path on which the name is not rebound or deleted.

A variable has a *state* at the entry of each block and after each of its bindings. State edges
mirror the block edges, definitions propagate along them, and each use reads the state that
precedes it. Unreachable code is excluded.

Lambda and generator bodies are evaluated lazily, so a use there also sees the definitions that can
follow their creation. Those are found by the same propagation, on a shadow variable that treats
deferred uses as definitions and the real definitions as uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.analysis.basic_blocks import (
    FINALLY_DEPTH,
    REGION,
    STATEMENT_TYPES,
    block_links,
    follow_links,
    live_blocks,
    statements_in_blocks,
)
from codeloom.functions import ids, node_paths, roles
from codeloom.functions.sql import is_one_of
from codeloom.plans import masks
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.ordering import next_non_null, previous, with_chunked_window
from codeloom.plans.skew import lookup_join, salted_join
from codeloom.plans.staging import stage

# Bucket size, in outermost statements, for the range join of variables to their scope's block edges.
REGIONS_PER_SEGMENT = 32

_COMPREHENSIONS = ("ListComp", "SetComp", "DictComp", "GeneratorExp")
_EXPRESSION_SCOPES = ("Lambda", *_COMPREHENSIONS)
# An assignment expression nested under one of these path segments may not be evaluated.
_SHORT_CIRCUIT_PATTERNS = (
    r"BoolOp/values\[[1-9]",
    r"Compare/comparators\[[1-9]",
    "IfExp/(body|orelse)",
    "match_case/guard",
    *(f"{node_type}/" for node_type in ("Assert", *_EXPRESSION_SCOPES)),
)
# Matches an if/while condition, including any enclosing unary operators.
_CONDITION_PATTERN = ":(If|While)/test[^/:]*(:UnaryOp/operand[^/:]*)*+"
# Suffix for a binding's second state, replayed in the branch where it is guaranteed to have run.
_REPLAY_MARKER = "+"
# These bind a name but are not definitions in the graph, so they only kill earlier definitions.
_OTHER_BINDING_TYPES = (
    *roles.FUNCTION_TYPES,
    "ClassDef",
    "alias",
    "ExceptHandler",
    "MatchAs",
    "MatchStar",
)
_IS_DEFERRED = r"node_path RLIKE r':Lambda/body|:GeneratorExp/(?!generators\[0\]:comprehension/iter)'"
_IS_NESTED_USE = (
    f"role = 'use' AND node_path RLIKE ':({'|'.join(_EXPRESSION_SCOPES)})/'"
)
_SHADOW_PREFIX = "later "

_VARIABLE_KEY = ["scope_id", "var_name"]


def reaching_definitions(syntax: DataFrame) -> DataFrame:
    """Return the def-use edges that are feasible on some execution path, given staged syntax rows."""
    spark = syntax.sparkSession
    statements, names = run_concurrently(
        spark,
        lambda: stage(statements_in_blocks(syntax)),
        lambda: stage(_names(syntax)),
    )
    expr_scope_edges, block_edges = run_concurrently(
        spark,
        lambda: stage(_private_flows(names)),
        lambda: stage(block_links(syntax, statements)),
    )
    resolved_uses = expr_scope_edges.selectExpr("dst_id AS node_id")
    remaining_names = _join_candidates(
        names.filter("binder IS NULL"), _IS_NESTED_USE, resolved_uses, "left_anti"
    )
    events, reachable_blocks = run_concurrently(
        spark,
        lambda: stage(
            _with_states(_events(remaining_names, statements, _full_branches(syntax)))
        ),
        lambda: stage(
            live_blocks(statements, block_edges).selectExpr(
                "scope_id", "xxhash64(block) AS block"
            )
        ),
    )
    hashed_edges = block_edges.filter("kind != 'control'").selectExpr(
        "* EXCEPT (block, successor)",
        "xxhash64(block) AS block",
        "xxhash64(successor) AS successor",
    )
    block_edges = stage(
        lookup_join(hashed_edges, reachable_blocks, ["scope_id", "block"], "left_semi")
    )
    events = _in_live_blocks(events, reachable_blocks)
    definitions = events.filter("role = 'definition'").selectExpr(
        "node_id AS vertex", "node_id AS origin", "depth", "scope_id AS locality"
    )
    reaching_defs = follow_links(stage(_state_links(events, block_edges)), definitions)
    is_shadow = f"startswith(var_name, '{_SHADOW_PREFIX}')"
    def_use_edges = salted_join(
        reaching_defs.selectExpr("vertex AS state", "origin"),
        events.filter("role = 'use'").select("state", "file_id", "node_id", "var_name"),
        ["state"],
    ).selectExpr(
        "file_id",
        f"replace(if({is_shadow}, node_id, origin), '{_REPLAY_MARKER}') AS src_id",
        f"if({is_shadow}, origin, node_id) AS dst_id",
        f"replace(var_name, '{_SHADOW_PREFIX}') AS var_name",
    )
    return union_all([def_use_edges.distinct(), expr_scope_edges]).selectExpr(
        f"""{ids.element_id("'DFG'", "src_id", "dst_id", "var_name")} AS edge_id""",
        "file_id",
        "src_id",
        "dst_id",
        "var_name",
    )


def _join_candidates(
    names: DataFrame, predicate: str, other: DataFrame, how: str
) -> DataFrame:
    """Left or anti join on ``node_id``, shuffling only the rows that satisfy ``predicate``."""
    return union_all(
        [
            names.filter(predicate).join(other, "node_id", how),
            names.filter(f"({predicate}) IS NOT true"),
        ]
    )


def _in_live_blocks(events: DataFrame, reachable: DataFrame) -> DataFrame:
    """Keep the staged events in ``reachable`` blocks, shuffling only block keys and row addresses."""
    indexed = masks.with_address(events)
    unreachable = lookup_join(
        indexed.select(*reachable.columns, *masks.ROW_ADDRESS),
        reachable,
        reachable.columns,
        "left_anti",
    )
    mask = stage(masks.build_mask(unreachable))
    return masks.drop_masked_rows(indexed, mask, mask.count()).drop(*masks.ROW_ADDRESS)


def _names(syntax: DataFrame) -> DataFrame:
    """Return all name uses and bindings. ``binder`` is the lambda or comprehension that scopes a binding."""
    role_expr = f"""CASE WHEN {roles.IS_USE} THEN 'use' WHEN {roles.IS_DEFINITION} THEN 'definition'
        ELSE 'unbinding' END"""
    binder_expr = f"""CASE
        WHEN node_type = 'arg' THEN {node_paths.nearest_ancestor("node_path", ["Lambda"], ["args"])}
        WHEN qualifier = 'Store' AND parent_type != 'NamedExpr'
            THEN {node_paths.nearest_ancestor("node_path", _COMPREHENSIONS, ["generators"])} END"""
    last_targets = summarise(
        syntax.filter("parent_type IN ('Assign', 'AnnAssign', 'AugAssign')"),
        ["parent_id"],
        "max_by(node_id, preorder) FILTER (WHERE field_name IN ('target', 'targets')) AS node_id",
        "bool_or(field_name = 'value') AS assigns",
    ).drop("parent_id")
    names = syntax.filter(
        f"{is_one_of('node_type', ('Name', 'arg', *_OTHER_BINDING_TYPES))} AND node_label != ''"
    )
    flagged_names = _join_candidates(
        names, "field_name IN ('target', 'targets')", last_targets, "left"
    )
    return flagged_names.filter("assigns IS NOT false").selectExpr(
        "file_id",
        "scope_id",
        "node_id",
        "node_path",
        "preorder",
        f"{roles.BOUND_NAME} AS var_name",
        f"{role_expr} AS role",
        f"nullif({binder_expr}, '') AS binder",
        "parent_type = 'NamedExpr' AND field_name = 'target' AS is_inline",
        "assigns IS true AS ends_statement",
    )


def _private_flows(names: DataFrame) -> DataFrame:
    """Build def-use edges for lambda parameters and comprehension variables, which hide all other bindings."""
    join_keys = [*_VARIABLE_KEY, "binder"]
    bindings = names.filter("binder IS NOT NULL").selectExpr(
        *join_keys, "node_id AS src_id"
    )
    nested_uses = names.filter(_IS_NESTED_USE)
    binders_expr = node_paths.ancestor_paths("node_path", _EXPRESSION_SCOPES)
    # Default values and the first iterable are evaluated in the enclosing scope.
    scoped_uses = nested_uses.selectExpr(
        "* EXCEPT (binder)", f"explode({binders_expr}) AS binder"
    ).filter(
        """NOT startswith(node_path, binder || '/args[')
        AND NOT startswith(node_path, binder || '/generators[0]:comprehension/iter[')"""
    )
    innermost_binders = summarise(
        lookup_join(scoped_uses, bindings, join_keys, "left_semi"),
        ["file_id", *_VARIABLE_KEY, "node_id AS dst_id"],
        "max(binder) AS binder",
    )
    return lookup_join(innermost_binders, bindings, join_keys).select(
        "file_id", "src_id", "dst_id", "var_name"
    )


def _full_branches(syntax: DataFrame) -> DataFrame:
    """For each ``statement`` with a compound condition, find the ``branch`` that requires evaluating every operand.

    This is the body for ``and`` and the else branch for ``or``; each enclosing ``not`` swaps the two.
    """
    conditions = summarise(
        syntax.filter(
            f"field_name = 'op' AND node_path RLIKE '{_CONDITION_PATTERN}:(BoolOp|UnaryOp)/[^/]*$'"
        ),
        [
            "file_id",
            f"{node_paths.nearest_ancestor('node_path', ['If', 'While'])} AS statement",
        ],
        "if(count_if(node_type != 'And') % 2 = 0, '#body.start', '#orelse.start') AS branch",
        "every(node_type IN ('And', 'Or', 'Not')) AND bool_or(node_type != 'Not') AS is_compound",
    )
    return conditions.filter("is_compound").drop("is_compound")


def _events(
    names: DataFrame, statements: DataFrame, fully_evaluated_branches: DataFrame
) -> DataFrame:
    """Assign each name occurrence to its block, ordered by ``statement_no``, ``phase`` and ``step``.

    Assignment expressions in a condition are replayed in the branch where no operand was short-circuited.
    """
    # Append a path segment so that a statement binding its own name is its own enclosing statement.
    child_path = "node_path || '/self['"
    statement_path = node_paths.nearest_ancestor(child_path, STATEMENT_TYPES)
    owner_key = f"xxhash64({statement_path}) AS owner_key"
    keyed_names = _join_candidates(
        names, "is_inline", _inline_ends(names), "left"
    ).selectExpr("*", owner_key)
    keyed_statements = statements.selectExpr(
        "file_id",
        "xxhash64(node_path) AS owner_key",
        "node_type AS owner",
        "sibling_index",
        "block",
        "ends_list",
    )
    # Parameters, loop targets and captured names are bound on entry to the body, and
    # the later items of a with statement already run inside the first context manager.
    is_body_entry = f"""({is_one_of("owner", roles.FUNCTION_TYPES)} AND part != 'self'
        OR owner IN ('For', 'AsyncFor') AND part = 'target'
        OR part = 'items' AND NOT startswith(node_path, statement || '/items[0]')
        OR owner IN ('ExceptHandler', 'match_case') AND role = 'unbinding')"""
    block_expr = f"""CASE WHEN {is_body_entry} THEN statement || '#body.start'
        WHEN owner = 'While' THEN statement || '#head'
        WHEN owner = 'ClassDef' AND part = 'self' THEN statement || '#after' ELSE block END"""
    phase_expr = f"""CASE
        WHEN is_inline THEN if({node_paths.nearest_ancestor("node_path", _COMPREHENSIONS)} = '', 1, 0)
        WHEN part IN ('target', 'targets', 'self') OR part = 'args' AND role != 'use' THEN 2
        ELSE 1 END"""
    occurrences = lookup_join(
        keyed_names, keyed_statements, ["file_id", "owner_key"]
    ).selectExpr(
        "*",
        f"{statement_path} AS statement",
        f"{node_paths.nearest_ancestor_field(child_path, STATEMENT_TYPES)} AS part",
    )
    replayed = occurrences.filter("is_inline").join(
        fully_evaluated_branches, ["file_id", "statement"]
    )
    residual_path = f"if(branch IS NULL, node_path, regexp_replace(node_path, '^.*{_CONDITION_PATTERN}:BoolOp', ''))"
    events = union_all([occurrences, replayed]).selectExpr(
        "file_id",
        *_VARIABLE_KEY,
        f"if(branch IS NULL, node_id, node_id || '{_REPLAY_MARKER}') AS node_id",
        "role",
        f"{REGION} AS region",
        f"{FINALLY_DEPTH} AS depth",
        "NOT (ends_statement AND ends_list) AS may_precede_exception",
        f"is_inline AND {residual_path} RLIKE r':({'|'.join(_SHORT_CIRCUIT_PATTERNS)})' AS is_optional",
        f"xxhash64(coalesce(statement || branch, {block_expr})) AS block",
        f"if(branch IS NOT NULL OR {is_body_entry}, -1, sibling_index) AS statement_no",
        f"{phase_expr} AS phase",
        "coalesce(value_end * 2 + 1, preorder * 2) AS step",
        f"role = 'use' AND {_IS_DEFERRED} AS is_deferred",
    )
    return _with_shadows(stage(events))


def _with_shadows(events: DataFrame) -> DataFrame:
    deferred_vars = events.filter("is_deferred").select(_VARIABLE_KEY).distinct()
    shadows = lookup_join(
        events.filter("is_deferred OR role = 'definition'"),
        deferred_vars,
        _VARIABLE_KEY,
    ).selectExpr(
        "* EXCEPT (var_name, role, is_optional)",
        f"'{_SHADOW_PREFIX}' || var_name AS var_name",
        "if(is_deferred, 'definition', 'use') AS role",
        "is_deferred AS is_optional",
    )
    return events.unionByName(shadows)


def _with_states(events: DataFrame) -> DataFrame:
    """Add the ``state`` before each event, and whether any binding follows it in its block."""
    binding_expr = "if(role = 'use', NULL, node_id)"
    windowed_events = with_chunked_window(
        events,
        [*_VARIABLE_KEY, "block"],
        ["statement_no", "phase", "step"],
        earlier=previous(binding_expr),
        later=next_non_null(binding_expr),
    )
    return windowed_events.selectExpr(
        "* EXCEPT (statement_no, phase, step, earlier, later)",
        f"coalesce(earlier, {_entry_state_expr('block')}) AS state",
        "earlier IS NULL AS sees_entry",
        "later IS NULL AS is_last",
    )


def _inline_ends(names: DataFrame) -> DataFrame:
    """Find where each assignment expression ends, since its target appears first but binds after the value."""
    group_keys = ["file_id", "assignment"]
    nested_names = names.filter("contains(node_path, ':NamedExpr/')").selectExpr(
        "*",
        f"explode({node_paths.ancestor_paths('node_path', ['NamedExpr'])}) AS assignment",
    )
    is_target = f"is_inline AND assignment = {node_paths.parent('node_path')}"
    end_positions = summarise(
        nested_names,
        group_keys,
        f"max(if({is_target}, node_id, NULL)) AS node_id",
        "max(preorder) AS value_end",
    )
    return end_positions.drop(*group_keys)


def _state_links(events: DataFrame, block_edges: DataFrame) -> DataFrame:
    """Replicate the block edges for each variable read across blocks, from its first region to its last."""
    variables = summarise(
        events,
        _VARIABLE_KEY,
        "bool_or(role = 'definition') AND bool_or(sees_entry AND (role = 'use' OR is_optional)) AS travels",
        "min(region) AS first_region",
        "max(region) AS last_region",
    )
    segments_expr = f"sequence(first_region DIV {REGIONS_PER_SEGMENT}, last_region DIV {REGIONS_PER_SEGMENT})"
    cross_block_vars = variables.filter("travels").selectExpr(
        "*", f"explode({segments_expr}) AS stretch"
    )
    segmented_edges = block_edges.selectExpr(
        "*", f"region DIV {REGIONS_PER_SEGMENT} AS stretch"
    )
    candidate_edges = salted_join(
        cross_block_vars, segmented_edges, ["scope_id", "stretch"]
    )
    variable_edges = stage(
        candidate_edges.filter("region BETWEEN first_region AND last_region")
    )
    join_keys = [*_VARIABLE_KEY, "block"]
    bindings = events.filter("role != 'use'")
    successor_exprs = (
        f"{_entry_state_expr('successor')} AS dst",
        "depth",
        "scope_id AS locality",
    )
    cleanup_exprs = (
        f"if(kind = 'resume', {_entry_state_expr(f"xxhash64(cleanup || '.{boundary}')")}, NULL) AS cleanup_{boundary}"
        for boundary in ("start", "end")
    )

    last_bindings = bindings.filter("is_last").selectExpr(*join_keys, "node_id")
    exit_edges = variable_edges.filter("kind != 'raise'").join(
        last_bindings, join_keys, "left"
    )
    exception_edges = variable_edges.filter("kind = 'raise'")
    pre_raise_bindings = bindings.filter("may_precede_exception").select(
        *join_keys, "node_id"
    )
    return union_all(
        [
            exit_edges.selectExpr(
                f"coalesce(node_id, {_entry_state_expr('block')}) AS src",
                *successor_exprs,
                *cleanup_exprs,
            ),
            exception_edges.selectExpr(
                f"{_entry_state_expr('block')} AS src", *successor_exprs
            ),
            lookup_join(pre_raise_bindings, exception_edges, join_keys).selectExpr(
                "node_id AS src", *successor_exprs
            ),
            bindings.filter("is_optional").selectExpr(
                "state AS src", "node_id AS dst", "depth", "scope_id AS locality"
            ),
        ]
    )


def _entry_state_expr(block_expr: str) -> str:
    return f"concat(scope_id, hex(xxhash64({block_expr}, var_name)))"
