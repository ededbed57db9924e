"""Test the symbol table against a reference import resolver, and class hierarchies against Python's MRO."""

import ast
from contextlib import suppress
from itertools import accumulate

import pytest

from codeloom.queries.analysis import class_hierarchy, module_symbols
from tests.support.plain_graph import FUNCTION_TYPES, build_graphs, load_included_files
from tests.support.tables import assert_same_rows, collect_rows

UNRESOLVED = ("unresolved", None, None)


class ReferenceSymbolResolver:
    def __init__(self, files):
        self.graphs = [
            graph for graph in build_graphs(files).values() if graph.document
        ]
        self.rows = {
            row["node_id"]: row for graph in self.graphs for row in graph.syntax
        }
        self.owners, self.bindings = {}, {}
        for graph in sorted(self.graphs, key=lambda graph: graph.stamp["file_id"]):
            module = (
                graph.stamp["rel_path"]
                .removesuffix(".py")
                .replace("/", ".")
                .removesuffix(".__init__")
            )
            self.owners.setdefault(module, graph.stamp["file_id"])
            for row in graph.syntax:
                if "Def/" not in row["node_path"] and (name := self._bound_name(row)):
                    self.bindings[row["file_id"], name] = row
        self.modules = {
            prefix
            for name in self.owners
            for prefix in accumulate(name.split("."), "{}.{}".format)
        }

    def _bound_name(self, row):
        match row["ast"], self.rows.get(row["parent_id"], {}).get("ast"):
            case ast.ClassDef() | ast.FunctionDef() | ast.AsyncFunctionDef(), _:
                return row["node_label"]
            case ast.alias(name=name, asname=alias), _ if name != "*":
                return alias or name.split(".")[0]
            case ast.Name(ctx=ast.Store()), ast.Assign() | ast.AnnAssign(
                value=ast.expr()
            ):
                return row["node_label"]

    def module(self, name):
        return ("module", None, name) if name in self.modules else UNRESOLVED

    def member(self, module, name, visited=()):
        key = (self.owners.get(module), name)
        is_symbol = key in self.bindings and (key,) != visited[-1:]
        return (
            self.meaning(key, visited) if is_symbol else self.module(f"{module}.{name}")
        )

    def meaning(self, key, visited=()):
        if key in visited or not (row := self.bindings.get(key)):
            return UNRESOLVED
        if row["node_type"] != "alias":
            return (
                {"ClassDef": "class", "Name": "variable"}.get(
                    row["node_type"], "function"
                ),
                row["node_id"],
                None,
            )
        statement = self.rows[row["parent_id"]]["ast"]
        path_parts = row["rel_path"].split("/")
        if isinstance(statement, ast.Import):
            return self.module(row["node_label"] if row["ast"].asname else key[1])
        if statement.level >= len(path_parts):
            return UNRESOLVED
        package_parts = path_parts[: -statement.level] if statement.level else []
        return self.member(
            ".".join([*package_parts, *filter(None, [statement.module])]),
            row["node_label"],
            (*visited, key),
        )

    def expression(self, file_id, node):
        if isinstance(node, ast.Attribute) and (
            module := self.expression(file_id, node.value)[2]
        ):
            return self.member(module, node.attr)
        return (
            self.meaning((file_id, node.id))
            if isinstance(node, ast.Name)
            else UNRESOLVED
        )

    def real_class(self, class_id, class_cache):
        """Build a Python class with the same resolved bases, or return None if the hierarchy is invalid."""
        if class_id not in class_cache:
            class_cache[class_id], row, bases = None, self.rows[class_id], []
            for base in row["ast"].bases:
                while isinstance(base, ast.Subscript):
                    base = base.value
                kind, target_id, _ = self.expression(row["file_id"], base)
                bases += (
                    [self.real_class(target_id, class_cache)] if kind == "class" else []
                )
            methods = {
                f"m {node.name}": class_id
                for node in row["ast"].body
                if type(node).__name__ in FUNCTION_TYPES
            }
            with suppress(TypeError):
                class_cache[class_id] = type(class_id, tuple(bases), methods)
        return class_cache[class_id]


@pytest.fixture(scope="module")
def tree(data_dir):
    return ReferenceSymbolResolver(
        load_included_files(data_dir) | load_included_files(data_dir, "library_files")
    )


def test_symbols_match_reference_resolver(spark, data_dir, tree):
    columns = ("file_id", "symbol_name", "target_kind", "target_id", "target_module")
    actual = collect_rows(module_symbols(spark, data_dir))
    assert_same_rows(
        actual,
        [dict(zip(columns, (*key, *tree.meaning(key)))) for key in tree.bindings],
    )
    assert {row["target_kind"] for row in actual} == {
        "class",
        "function",
        "variable",
        "module",
        "unresolved",
    }


def test_class_hierarchy_matches_python_mro(spark, data_dir, tree):
    expected, class_cache = [], {}
    for row in (row for row in tree.rows.values() if row["node_type"] == "ClassDef"):
        runtime_class = tree.real_class(row["node_id"], class_cache)
        for position, ancestor in enumerate(
            [cls.__name__ for cls in runtime_class.__mro__[:-1]]
            if runtime_class
            else [row["node_id"]]
        ):
            declared_methods = {
                node.name
                for node in tree.rows[ancestor]["ast"].body
                if type(node).__name__ in FUNCTION_TYPES
            }
            expected.append(
                {
                    "class_id": row["node_id"],
                    "ancestor_id": ancestor,
                    "file_id": row["file_id"],
                    "mro_position": position,
                    "consistent": bool(runtime_class),
                    "supplied_methods": sorted(
                        name
                        for name in declared_methods
                        if getattr(runtime_class, f"m {name}", ancestor) == ancestor
                    ),
                }
            )
    assert_same_rows(class_hierarchy(spark, data_dir), expected)
