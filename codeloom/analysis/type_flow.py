"""Infer the possible values of each expression in a source tree by propagating known values.

Classes, functions, imports and literals are the seed values. They propagate between *slots*:
expressions, variables and fields of ``self``. Every slot has three layers: its value, its call
result, and its items. A call or subscript is an edge from one layer to another, so inference
reduces to a single reachability search. An annotation reads the item layer of its class, which
represents an instance of that class or any subclass. The analysis is flow-insensitive (statement
order is ignored) and does not propagate arguments into parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.analysis.symbols import dotted_names
from codeloom.functions import ids, node_paths, paths, roles
from codeloom.functions.sql import is_one_of
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.plans.traversal import all_origins

# Flow from a child node to its parent, written as "source layer>destination layer".
PARENT_FLOW_RULES = {
    "IfExp.body": "same",
    "IfExp.orelse": "same",
    "BoolOp.values": "same",
    "Await.value": "same",
    "NamedExpr.value": "same",
    "List.elts": "value>item",
    "Tuple.elts": "value>item",
    "Set.elts": "value>item",
    "Dict.values": "value>item",
    "ListComp.elt": "value>item",
    "Subscript.value": "item>value",
    "Call.func": "result>value",
    "Lambda.body": "value>result",
    "Return.value": "value>result",
    "FunctionDef.returns": "item>result",
    "AsyncFunctionDef.returns": "item>result",
    "arg.annotation": "item>value",
}
# Flow from a child node to its sibling assignment targets.
TARGET_FLOW_RULES = {
    "Assign.value": "same",
    "AnnAssign.value": "same",
    "NamedExpr.value": "same",
    "withitem.context_expr": "same",
    "AnnAssign.annotation": "item>value",
    "For.iter": "item>value",
    "AsyncFor.iter": "item>value",
    "comprehension.iter": "item>value",
}
LITERAL_TYPES = {
    "JoinedStr": "str",
    "List": "list",
    "ListComp": "list",
    "Dict": "dict",
    "DictComp": "dict",
    "Set": "set",
    "SetComp": "set",
    "Tuple": "tuple",
}
BUILTIN_TYPES = ("str", "bytes", "int", "float", "list", "dict", "set", "tuple")

SLOT = "if(node_type = 'Name', concat(scope_id, '|', node_label), node_id)"
IS_NAMED_BLOCK = (
    f"(({roles.IS_FUNCTION} OR node_type = 'ClassDef') AND parent_type != 'ClassDef')"
)

_VARIABLE_SLOT = f"concat(scope_id, '|', {roles.BOUND_NAME})"
_IS_BINDING = f"({roles.IS_DEFINITION} OR {roles.IS_IMPORT} OR {IS_NAMED_BLOCK})"
_IS_STRING_LITERAL = (
    r"""node_type = 'Constant' AND left(node_label, 1) IN ('\'', '"')"""
)
_MAY_HOLD_VALUE = f"node_type NOT IN ('Constant', 'BinOp', 'UnaryOp', 'Compare') OR {_IS_STRING_LITERAL}"
_IS_TARGET = "field_name IN ('targets', 'target', 'optional_vars')"


def possible_values(syntax: DataFrame) -> DataFrame:
    """Return each ``slot`` in staged syntax rows with the ``kind`` and ``ref`` of its possible values.

    ``ref`` is a node id for the kinds ``class``, ``instance``, ``declared`` (an instance of the
    class or of a subclass), ``super`` and ``function``, and a name for ``module`` (anything
    imported) and ``builtin``. ``hops`` is the distance from the seed.
    """
    receivers = stage(_receiver_parameters(syntax))
    free_variables = stage(_free_variables(syntax))
    imported_names = stage(_imported_names(syntax, free_variables))
    slot_edges = union_all(
        [
            _local_moves(syntax),
            _assignments(syntax),
            lookup_join(imported_names, module_variables(syntax), ["name"]).selectExpr(
                "file_id", "slot AS src", "node_id AS dst", "'same' AS move"
            ),
            _field_moves(syntax, receivers),
            free_variables.selectExpr(
                "file_id", "outer_slot AS src", "slot AS dst", "'same' AS move"
            ).dropna(),
        ]
    )
    layers_expr = (
        "split(replace(move, 'same', 'value>value result>result item>item'), ' ')"
    )
    layer_edges = (
        stage(slot_edges)
        .selectExpr("*", f"explode({layers_expr}) AS layers")
        .selectExpr(
            "concat(substring_index(layers, '>', 1), ' ', src) AS src",
            "concat(substring_index(layers, '>', -1), ' ', dst) AS dst",
            "file_id AS locality",
        )
    )
    builtins = free_variables.filter(
        f"outer_slot IS NULL AND {is_one_of('name', BUILTIN_TYPES)}"
    )
    seeds = union_all(
        [
            _known_values(syntax),
            imported_names.selectExpr(
                "file_id",
                "'value ' || node_id AS vertex",
                "'module ' || name AS origin",
            ),
            builtins.selectExpr(
                "file_id",
                "explode(array('result ' || slot, 'item ' || slot)) AS vertex",
                "'builtin ' || name AS origin",
            ),
            receivers.selectExpr(
                "file_id",
                """stack(2, 'value ' || slot, 'declared ' || class_id,
                    concat('result ', scope_id, '|super'), 'super ' || class_id) AS (vertex, origin)""",
            ),
        ]
    )
    propagated_values = all_origins(
        layer_edges, seeds.selectExpr("*", "0 AS hops", "file_id AS locality")
    )
    return propagated_values.filter("startswith(vertex, 'value ')").selectExpr(
        "substr(vertex, instr(vertex, ' ') + 1) AS slot",
        "substring_index(origin, ' ', 1) AS kind",
        "substr(origin, instr(origin, ' ') + 1) AS ref",
        "hops",
    )


def module_variables(syntax: DataFrame) -> DataFrame:
    """Return the ``slot`` and fully qualified import ``name`` of every module variable."""
    variables = syntax.filter(
        f"{_IS_BINDING} AND NOT contains(node_path, 'FunctionDef/')"
    )
    return variables.selectExpr(
        f"concat({paths.module_name('rel_path')}, '.', {roles.BOUND_NAME}) AS name",
        f"{_VARIABLE_SLOT} AS slot",
    ).distinct()


def _lookup_expr(mapping: dict[str, str], key_expr: str) -> str:
    return (
        f"CASE {key_expr} "
        + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
        + " END"
    )


def _known_values(syntax: DataFrame) -> DataFrame:
    value_expr = f"""CASE
        WHEN node_type = 'ClassDef' THEN 'class ' || node_id
        WHEN {roles.IS_FUNCTION} OR node_type = 'Lambda' THEN 'function ' || node_id
        WHEN {_IS_STRING_LITERAL} THEN 'builtin str'
        ELSE 'builtin ' || {_lookup_expr(LITERAL_TYPES, "node_type")} END"""
    class_id_expr = "if(node_type = 'ClassDef', node_id, NULL)"
    layers_expr = f"""stack(3, 'value ' || node_id, {value_expr}, 'result ' || node_id, 'instance ' || {class_id_expr},
        'item ' || node_id, 'declared ' || {class_id_expr})"""
    return syntax.selectExpr("file_id", f"{layers_expr} AS (vertex, origin)").filter(
        "origin IS NOT NULL"
    )


def _local_moves(syntax: DataFrame) -> DataFrame:
    """Build the edges derivable from a single row: from a node to its parent or to the variable it binds."""
    parent_slot = "if(parent_type = 'Return', scope_id, parent_id)"
    parent_rule = _lookup_expr(
        PARENT_FLOW_RULES, "concat(parent_type, '.', field_name)"
    )
    binding_rule = f"""CASE WHEN {roles.IS_IMPORT} OR {IS_NAMED_BLOCK} THEN 'same'
        WHEN node_type = 'arg' THEN 'value>value' END"""
    edges_expr = f"stack(2, {SLOT}, {parent_slot}, {parent_rule}, node_id, {_VARIABLE_SLOT}, {binding_rule}) AS (src, dst, move)"
    return syntax.filter(_MAY_HOLD_VALUE).selectExpr("file_id", edges_expr).dropna()


def _imported_names(syntax: DataFrame, free_variables: DataFrame) -> DataFrame:
    """Resolve import aliases, and attribute chains rooted at them, to a fully qualified ``name``."""
    aliases = (
        syntax.filter(roles.IS_IMPORT)
        .selectExpr(
            "file_id",
            "node_id",
            f"{roles.IMPORTED_NAME} AS name",
            f"{_VARIABLE_SLOT} AS slot",
        )
        .dropna()
    )
    chains = dotted_names(
        syntax.filter("'Attribute' IN (node_type, parent_type)")
    ).filter("size(parts) > 1")
    chains_with_slots = lookup_join(
        stage(chains).selectExpr("*", "concat(scope_id, '|', parts[0]) AS slot"),
        free_variables.select("slot", "outer_slot"),
        ["slot"],
        "left",
    ).selectExpr("file_id", "node_id", "parts", "coalesce(outer_slot, slot) AS slot")
    members = lookup_join(
        chains_with_slots, aliases.select("slot", "name").distinct(), ["slot"]
    )
    return aliases.drop("slot").union(
        members.selectExpr(
            "file_id", "node_id", "concat_ws('.', name, slice(parts, 2, size(parts)))"
        )
    )


def _assignments(syntax: DataFrame) -> DataFrame:
    target_rule = _lookup_expr(
        TARGET_FLOW_RULES, "concat(parent_type, '.', field_name)"
    )
    sources = (
        syntax.filter(_MAY_HOLD_VALUE)
        .selectExpr("parent_id", f"{SLOT} AS src", f"{target_rule} AS move")
        .dropna()
    )
    targets = syntax.filter(_IS_TARGET).selectExpr(
        "file_id", "parent_id", f"{SLOT} AS dst"
    )
    return targets.join(sources, "parent_id").drop("parent_id")


def _receiver_parameters(syntax: DataFrame) -> DataFrame:
    """Return the first parameter of every non-static method, along with the method's class."""
    static_decorators = syntax.filter(
        "field_name = 'decorator_list' AND node_label = 'staticmethod'"
    )
    methods = syntax.filter(roles.IS_METHOD).selectExpr(
        "file_id", "node_id AS scope_id", "parent_id AS class_id"
    )
    is_positional = "node_type = 'arg' AND field_name IN ('posonlyargs', 'args')"
    first_params = summarise(
        syntax.filter(f"{is_positional} AND NOT contains(node_path, ':Lambda/')"),
        ["scope_id"],
        f"min_by({_VARIABLE_SLOT}, preorder) AS slot",
    )
    return methods.join(
        static_decorators.select("scope_id"), "scope_id", "left_anti"
    ).join(first_params, "scope_id")


def _field_moves(syntax: DataFrame, receivers: DataFrame) -> DataFrame:
    """Build edges for reads and writes of ``self.name``, a slot shared by all methods of a class."""
    base_names = syntax.filter("parent_type = 'Attribute' AND node_type = 'Name'")
    self_accesses = lookup_join(
        base_names.selectExpr(f"{SLOT} AS slot", "parent_id AS node_id"),
        receivers,
        ["slot"],
    )
    field_slot = "concat(class_id, '#', node_label)"
    attributes = syntax.filter("node_type = 'Attribute'")
    return attributes.join(
        self_accesses.select("node_id", "class_id"), "node_id"
    ).selectExpr(
        "file_id",
        f"if({_IS_TARGET}, node_id, {field_slot}) AS src",
        f"if({_IS_TARGET}, {field_slot}, node_id) AS dst",
        "'same' AS move",
    )


def _free_variables(syntax: DataFrame) -> DataFrame:
    """Resolve each scope's free variables to the ``outer_slot`` of their nearest enclosing binding."""
    variables = summarise(
        syntax.filter(f"{roles.IS_USE} OR {_IS_BINDING}"),
        ["file_id", f"{roles.BOUND_NAME} AS name", f"{_VARIABLE_SLOT} AS slot"],
        f"bool_or({_IS_BINDING}) AS is_bound",
        "min(node_path) AS node_path",
    )
    scope_paths = node_paths.ancestor_paths(
        "node_path", ("Module", *roles.FUNCTION_TYPES)
    )
    scope_id = ids.element_id("file_id", "scope_path")
    candidates = (
        variables.filter("NOT is_bound")
        .selectExpr("*", f"posexplode({scope_paths}) AS (depth, scope_path)")
        .selectExpr(
            "file_id",
            "slot",
            "name",
            "depth",
            f"concat({scope_id}, '|', name) AS outer_slot",
        )
    )
    bindings = (
        syntax.filter(_IS_BINDING)
        .selectExpr(f"{_VARIABLE_SLOT} AS outer_slot", "true AS is_bound")
        .distinct()
    )
    return summarise(
        lookup_join(candidates, bindings, ["outer_slot"], "left"),
        ["file_id", "slot", "name"],
        "max_by(outer_slot, depth) FILTER (WHERE is_bound) AS outer_slot",
    )
