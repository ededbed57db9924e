"""Symbol table that resolves the source tree's module-level names through their imports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.functions import paths, roles
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage, stage_measured
from codeloom.plans.traversal import nearest_origins

_MEMBER_KEY = ["module", "symbol_name"]
_TARGET_COLUMNS = ("target_kind", "target_id", "target_module")


class SymbolTable:
    """Module-level symbols and module members, built from staged syntax rows.

    ``symbols`` has one row per ``file_id`` and ``symbol_name``, using the last binding in source order.
    The ``target_kind`` is ``class``, ``function`` or ``variable`` with a ``target_id``, ``module``
    with a ``target_module``, or ``unresolved`` if the import is external to the source tree or circular.
    """

    def __init__(self, syntax: DataFrame) -> None:
        files = syntax.filter("node_type = 'Module'")
        self._owners = stage(
            summarise(
                files,
                [f"{paths.module_name('rel_path')} AS module"],
                "min(file_id) AS file_id",
            )
        )
        prefixes_expr = "transform(split(module, '[.]'), (part, n) -> substring_index(module, '.', n + 1))"
        self._modules = stage(
            self._owners.selectExpr(
                f"explode({prefixes_expr}) AS target_module"
            ).distinct()
        )
        self.symbols = self._traced(stage(_last_bindings(syntax)))

    def resolve(self, names: DataFrame) -> DataFrame:
        """Add target columns to dotted names (``file_id``, ``parts``), dropping names with no match."""
        symbols = stage(self.symbols)
        module_symbols = symbols.join(self._owners, "file_id").select(
            *_MEMBER_KEY, *_TARGET_COLUMNS
        )
        submodules = self._modules.filter("contains(target_module, '.')").selectExpr(
            r"regexp_replace(target_module, r'\.[^.]*\z', '') AS module",
            "substring_index(target_module, '.', -1) AS symbol_name",
            "'module' AS target_kind",
            "NULL AS target_id",
            "target_module",
        )
        members = stage(
            module_symbols.unionByName(
                submodules.join(module_symbols, _MEMBER_KEY, "left_anti")
            )
        )

        resolved, pending, depth = [], names, 0
        while True:
            lookup, join_keys = (
                (members, _MEMBER_KEY)
                if depth
                else (symbols, ["file_id", "symbol_name"])
            )
            matches = lookup_join(
                pending.selectExpr("*", f"parts[{depth}] AS symbol_name"),
                lookup,
                join_keys,
            )
            depth += 1
            has_next = f"size(parts) > {depth} AND target_kind = 'module'"
            level = stage_measured(
                matches.select(*names.columns, *_TARGET_COLUMNS),
                f"count_if({has_next}) AS waiting",
            )
            resolved.append(level.rows.filter(f"size(parts) = {depth}"))
            if not level.metrics["waiting"]:
                return union_all(resolved)
            pending = level.rows.filter(has_next).selectExpr(
                *names.columns, "target_module AS module"
            )

    def _traced(self, bindings: DataFrame) -> DataFrame:
        """Resolve imported symbols transitively across files. All other bindings resolve directly."""
        exports = bindings.join(self._owners, "file_id").selectExpr(
            "module AS from_module", "symbol_name AS member", "vertex AS src"
        )
        joined_bindings = lookup_join(
            bindings, exports, ["from_module", "member"], "left"
        )
        modules = self._modules.selectExpr(
            "target_module AS imported", "'module ' || target_module AS as_module"
        )
        joined_bindings = stage(
            lookup_join(
                joined_bindings, modules, ["imported"], "left", keys_like=bindings
            )
        )
        seeds = joined_bindings.filter("(src != vertex) IS NOT true").selectExpr(
            "vertex", "coalesce(defined, as_module) AS origin", "0 AS hops", "locality"
        )
        import_edges = joined_bindings.filter("src != vertex").selectExpr(
            "src", "vertex AS dst", "locality"
        )
        kind_expr = "substring_index(origin, ' ', 1)"
        target_expr = "substr(origin, instr(origin, ' ') + 1)"
        return bindings.join(
            nearest_origins(import_edges, seeds.dropna()), "vertex", "left"
        ).selectExpr(
            "file_id",
            "symbol_name",
            f"coalesce({kind_expr}, 'unresolved') AS target_kind",
            f"if({kind_expr} = 'module', NULL, {target_expr}) AS target_id",
            f"if({kind_expr} = 'module', {target_expr}, NULL) AS target_module",
        )


def dotted_names(syntax: DataFrame) -> DataFrame:
    """Return Name nodes and the Attribute nodes rooted at a Name, each with its dotted-name ``parts``."""
    outermost_path = r"regexp_replace(node_path, r'(?<=:Attribute)(/value\[0\]:(Attribute|Name)\b)++$', '')"
    chains = summarise(
        syntax.filter("node_type IN ('Name', 'Attribute')"),
        ["file_id", "scope_id", f"{outermost_path} AS chain"],
        "sort_array(collect_list(struct(preorder, node_id, node_label)), false) AS nodes",
        "bool_or(node_type = 'Name') AS has_name",
    )
    return (
        chains.filter("has_name")
        .selectExpr("*", "posexplode(nodes.node_id) AS (place, node_id)")
        .selectExpr(
            "file_id",
            "scope_id",
            "node_id",
            "slice(nodes.node_label, 1, place + 1) AS parts",
        )
    )


def _last_bindings(syntax: DataFrame) -> DataFrame:
    top_level = syntax.filter("NOT node_path RLIKE '(Function|Class)Def/'")
    value_nodes = top_level.filter(
        "parent_type IN ('Assign', 'AnnAssign') AND field_name = 'value'"
    )
    assignments = top_level.filter(roles.IS_DEFINITION).join(
        value_nodes.select("parent_id"), "parent_id", "left_semi"
    )
    declarations = top_level.filter(
        f"{roles.IS_FUNCTION} OR node_type = 'ClassDef' OR {roles.IS_IMPORT} AND node_label != '*'"
    )
    kind_expr = f"""CASE WHEN node_type = 'ClassDef' THEN 'class ' WHEN {roles.IS_FUNCTION} THEN 'function '
        WHEN node_type = 'Name' THEN 'variable ' END"""
    binding_expr = f"""struct({kind_expr} || node_id AS defined, node_label AS member,
        if({roles.IS_IMPORT}, {roles.IMPORTED_FROM}, NULL) AS from_module,
        if({roles.IS_IMPORT}, {roles.IMPORTED_NAME}, NULL) AS imported)"""
    last_bindings = summarise(
        declarations.unionByName(assignments),
        [
            "file_id",
            f"{roles.BOUND_NAME} AS symbol_name",
            f"{paths.top_directory('rel_path')} AS locality",
        ],
        f"max_by({binding_expr}, preorder) AS binding",
    )
    return last_bindings.selectExpr(
        "* EXCEPT (binding)", "binding.*", "concat(file_id, ' ', symbol_name) AS vertex"
    )
