"""Resolve method calls and computed calls using the receiver's inferred type.

The stored call edges match unqualified names within a file, so ``obj.close()`` binds to any
``close`` in that file and ``handlers[key]()`` is unresolved. This module resolves calls across
files, using the receiver's possible values and its class's method resolution order (MRO).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.analysis.hierarchy import methods, resolution_orders
from codeloom.analysis.type_flow import SLOT, module_variables, possible_values
from codeloom.functions import roles
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.skew import lookup_join, salted_join
from codeloom.plans.staging import stage

_REQUEST_KEY = ["slot", "member"]
_VALUE_KEY = ["kind", "ref", "member"]
# Break ties on hop count by preferring the later definition, so the result is independent of file names.
_TARGET_RANK_ORDER = "hops, lateness, ref_name"


def resolve_calls(syntax: DataFrame) -> DataFrame:
    """Return one row per method call or computed call in staged syntax rows, with its most likely target.

    ``evidence`` is the kind of value inferred for the receiver. If nothing was inferred, it is
    ``only_class`` when exactly one class in the file defines the method, and ``unknown`` otherwise.
    ``target_id`` is null if the target is unknown or outside the source tree.
    ``candidates`` counts the distinct possible targets, including subclass overrides.
    """
    calls, values = run_concurrently(
        syntax.sparkSession,
        lambda: stage(_indirect_calls(syntax)),
        lambda: stage(_named_values(syntax)),
    )
    requests, mros = run_concurrently(
        syntax.sparkSession,
        lambda: stage(
            salted_join(calls.select(_REQUEST_KEY).distinct(), values, ["slot"])
        ),
        lambda: stage(_orders(syntax, values)),
    )
    best_targets = summarise(
        _with_targets(requests, syntax, values, mros),
        _REQUEST_KEY,
        f"min(struct(target_id IS NULL, distance, {_TARGET_RANK_ORDER}, subclass_name, target_id, kind, ref)) AS best",
        "count(DISTINCT target_id) AS targets",
    )
    unique_methods = summarise(
        syntax.filter(roles.IS_METHOD),
        ["file_id", "node_label AS member"],
        "count(DISTINCT parent_id) AS owners",
        "max_by(struct(parent_id AS class_id, node_id AS method_id), preorder) AS sole",
    ).filter("owners = 1")

    typed_calls = lookup_join(calls, stage(best_targets), _REQUEST_KEY, "left")
    resolved = lookup_join(
        typed_calls, unique_methods, ["file_id", "member"], "left", keys_like=calls
    ).selectExpr(
        *calls.columns,
        "coalesce(best.kind, if(sole IS NULL, 'unknown', 'only_class')) AS evidence",
        "coalesce(best.ref, sole.class_id) AS ref",
        "if(best IS NULL, sole.method_id, best.target_id) AS target_id",
        "coalesce(targets, owners, 0) AS candidates",
    )
    classes = syntax.filter("node_type = 'ClassDef'").selectExpr(
        "node_id AS ref", "node_label"
    )
    return lookup_join(resolved, classes, ["ref"], "left").selectExpr(
        "call_id",
        "file_id",
        "start_line",
        "if(member = '', 'computed', 'method') AS call_kind",
        "nullif(member, '') AS method_name",
        "if(evidence = 'function', 'function', coalesce(node_label, ref)) AS receiver_type",
        "evidence",
        "target_id",
        "candidates",
    )


def _indirect_calls(syntax: DataFrame) -> DataFrame:
    """Return calls to a slot's ``member``, or to the slot's own value when ``member`` is empty.

    Calls to an unqualified name are included only if the name is a variable in the calling scope.
    """
    callees = syntax.filter(roles.IS_CALLED).selectExpr(
        "parent_id AS call_id",
        "file_id",
        "start_line",
        "node_id",
        "node_type",
        "node_label",
        f"{SLOT} AS slot",
    )
    is_receiver = "field_name IN ('value', 'args') AND sibling_index = 0"
    is_attr_name = (
        "field_name = 'args' AND sibling_index = 1 AND node_type = 'Constant'"
    )
    callee_parts = summarise(
        syntax.filter(r"node_path RLIKE r'/func\[0\]:(Attribute|Call)/[^/]*$'"),
        ["parent_id AS called_id"],
        f"max(if({is_receiver}, {SLOT}, NULL)) AS receiver",
        rf"""if(bool_or({roles.IS_CALLED} AND node_label = 'getattr'),
            max(if({is_attr_name}, regexp_substr(node_label, r"(?<=^')\w+(?='$)"), NULL)), NULL) AS looked_up""",
    )
    variables = syntax.filter(roles.IS_DEFINITION).selectExpr(
        "concat(scope_id, '|', node_label) AS slot"
    )
    variable_calls = lookup_join(
        callees.filter("node_type = 'Name'"),
        variables.distinct(),
        ["slot"],
        "left_semi",
    )
    expression_calls = callees.filter("node_type != 'Name'").join(
        callee_parts.withColumnRenamed("called_id", "node_id"), "node_id", "left"
    )
    member_expr = "if(node_type = 'Attribute', node_label, looked_up)"
    return union_all([variable_calls, expression_calls]).selectExpr(
        "call_id",
        "file_id",
        "start_line",
        f"if({member_expr} IS NULL, slot, receiver) AS slot",
        f"coalesce({member_expr}, '') AS member",
    )


def _named_values(syntax: DataFrame) -> DataFrame:
    definitions = syntax.filter(
        f"{roles.IS_FUNCTION} OR node_type IN ('ClassDef', 'Lambda')"
    ).selectExpr("node_id AS ref", "-preorder AS lateness", "node_label AS ref_name")
    return lookup_join(possible_values(syntax), definitions, ["ref"], "left")


def _orders(syntax: DataFrame, values: DataFrame) -> DataFrame:
    """Compute each class's MRO, resolving each base expression to its most likely class."""
    declared_bases = syntax.filter("field_name = 'bases'").selectExpr(
        f"{SLOT} AS slot",
        "if(node_type = 'Subscript', 'declared', 'class') AS kind",
        "parent_id AS class_id",
        "sibling_index AS base_no",
    )
    bases = summarise(
        lookup_join(declared_bases, values, ["slot", "kind"]).filter("ref != class_id"),
        ["class_id", "base_no"],
        f"min(struct({_TARGET_RANK_ORDER}, ref)).ref AS base_id",
    )
    classes = syntax.filter("node_type = 'ClassDef'").selectExpr(
        "node_id AS class_id", "node_label"
    )
    return resolution_orders(classes, stage(bases)).join(classes, "class_id")


def _with_targets(
    requests: DataFrame, syntax: DataFrame, values: DataFrame, mros: DataFrame
) -> DataFrame:
    """Add all candidate call targets in the source tree to each (request, possible value) pair."""
    lookups = requests.filter("member != ''").select(_VALUE_KEY).distinct()
    names = lookups.filter("kind = 'module'").selectExpr(
        "*", "concat(ref, '.', member) AS name"
    )
    callables = values.filter("kind IN ('function', 'class')").selectExpr(
        "slot", "ref AS member_id", f"struct({_TARGET_RANK_ORDER}, ref) AS likelihood"
    )
    module_members = lookup_join(
        callables, names.join(module_variables(syntax), "name"), ["slot"]
    ).selectExpr(
        *_VALUE_KEY,
        "member_id",
        "rank() OVER (PARTITION BY name ORDER BY likelihood) - 1 AS distance",
    )
    members = stage(
        union_all([_class_members(lookups, methods(syntax), mros), module_members])
    )
    matched = salted_join(requests, members, _VALUE_KEY).withColumnRenamed(
        "member_id", "target_id"
    )
    is_callable = "member = '' AND kind IN ('function', 'class')"
    return union_all(
        [
            matched,
            requests.selectExpr(
                "*", f"if({is_callable}, ref, NULL) AS target_id", "0 AS distance"
            ),
        ]
    )


def _class_members(
    lookups: DataFrame, methods: DataFrame, mros: DataFrame
) -> DataFrame:
    """Resolve each lookup to a method for every possible runtime class of its receiver.

    ``self``, an annotated name and ``super()`` may refer to any subclass, at some MRO ``distance``.
    ``super()`` searches that subclass's MRO starting after the class that contains the call.
    """
    is_polymorphic = "kind IN ('declared', 'super')"
    subclasses = mros.selectExpr(
        "ancestor_id AS ref",
        "class_id",
        "mro_position AS distance",
        "node_label AS subclass_name",
    )
    receivers = union_all(
        [
            salted_join(lookups.filter(is_polymorphic), subclasses, ["ref"]),
            lookups.filter("kind IN ('instance', 'class')").selectExpr(
                "*", "ref AS class_id", "0 AS distance"
            ),
        ]
    )
    ancestors = lookup_join(stage(receivers), mros, ["class_id"]).filter(
        "kind != 'super' OR mro_position > distance"
    )
    resolved = summarise(
        lookup_join(ancestors, methods, ["ancestor_id", "member"]),
        [*_VALUE_KEY, "class_id", "distance", "subclass_name"],
        "min_by(method_id, mro_position) AS member_id",
    )
    nearest = summarise(
        resolved,
        [*_VALUE_KEY, "member_id"],
        "min(struct(distance, subclass_name)) AS nearest",
    )
    return nearest.selectExpr(*_VALUE_KEY, "member_id", "nearest.*")
