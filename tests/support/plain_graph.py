"""Slow, straightforward reference implementation of the per-file graph, used to verify the Spark jobs."""

import ast
import sys
import warnings
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from functools import cache
from hashlib import sha1, sha256
from io import StringIO
from itertools import product

from codeloom.functions.paths import EXCLUDED_DIRECTORIES, EXCLUDED_NAME_PATTERNS
from tests.support.tables import load_rows

sys.setrecursionlimit(20_000)

FUNCTION_TYPES = {"FunctionDef", "AsyncFunctionDef"}
TRAVERSED_BLOCK_TYPES = FUNCTION_TYPES | {"If", "For", "While", "With", "Try"}


def short_hash(*parts: str, length: int = 24) -> str:
    return sha1("|".join(parts).encode()).hexdigest()[:length]


def is_kept(rel_path: str) -> bool:
    *directories, name = rel_path.split("/")
    excluded = set(directories) & set(EXCLUDED_DIRECTORIES) or any(
        fnmatchcase(name, pattern) for pattern in EXCLUDED_NAME_PATTERNS
    )
    return name.endswith(".py") and not excluded


def load_included_files(data_dir, table: str = "source_files") -> dict[str, bytes]:
    return {
        row["rel_path"]: row["file_bytes"]
        for row in load_rows(data_dir, table)
        if is_kept(row["rel_path"])
    }


def build_graphs(files: dict[str, bytes]) -> dict[str, "FileGraph"]:
    return {path: graph_of(path, content) for path, content in files.items()}


@dataclass
class FileGraph:
    """Graph for one file version. ``document`` is None if the file failed to parse or does not exist."""

    stamp: dict = field(default_factory=dict)
    error_type: str | None = None
    syntax: list[dict] = field(default_factory=list)
    symbols: list[dict] = field(default_factory=list)
    edges: list[dict] = field(default_factory=list)
    document: dict | None = None

    @property
    def nodes(self) -> list[dict]:
        return self.syntax + self.symbols

    def ids(self, kind: str) -> set[str]:
        return {
            row[f"{kind}_id"] for row in (self.nodes if kind == "node" else self.edges)
        }


@cache
def graph_of(rel_path: str, content: bytes) -> FileGraph:
    file_id = short_hash(rel_path, length=16)
    graph = FileGraph(
        {
            "rel_path": rel_path,
            "file_id": file_id,
            "file_hash": sha256(content).hexdigest(),
        }
    )
    lines = StringIO(content.decode(errors="replace"), newline=None).readlines()
    try:
        with warnings.catch_warnings(action="ignore"):
            module = ast.parse("".join(lines))
    except SyntaxError as error:
        graph.error_type = type(error).__name__
        return graph

    nodes_by_path = {}
    for preorder, (path, node) in enumerate(_walk_ast(module, ("Module",))):
        nodes_by_path[path] = (
            graph.stamp
            | _build_node_record(node, path, lines, file_id)
            | {"preorder": preorder}
        )
    graph.syntax = list(nodes_by_path.values())
    for edge_type, src_id, dst_id, discriminator, properties in _links(
        nodes_by_path, file_id
    ):
        edge_key = {"edge_type": edge_type, "src_id": src_id, "dst_id": dst_id}
        graph.edges.append(
            graph.stamp
            | edge_key
            | properties
            | {"edge_id": short_hash(*edge_key.values(), discriminator)}
        )
    unresolved = {
        edge["dst_id"]: edge["callee"]
        for edge in graph.edges
        if edge.get("resolved") is False
    }
    symbol_defaults = graph.stamp | {
        "node_type": "ExternalSymbol",
        "code_line": "",
        "scope_id": file_id,
    }
    graph.symbols = [
        symbol_defaults | {"node_id": node_id, "node_label": name}
        for node_id, name in unresolved.items()
    ]
    graph.document = _build_document(graph, len(lines))
    return graph


def _walk_ast(node, path):
    yield path, node
    for name in node._fields:
        value = getattr(node, name)
        for index, child in enumerate(value if isinstance(value, list) else [value]):
            if isinstance(child, ast.AST):
                yield from _walk_ast(
                    child, (*path, f"{name}[{index}]:{type(child).__name__}")
                )


def _build_node_record(node, path, lines, file_id):
    def get_node_id(segments):
        return short_hash(file_id, "/".join(segments)) if segments else None

    scope_depths = [
        depth + 1
        for depth, segment in enumerate(path[:-1])
        if segment.rpartition(":")[2] in FUNCTION_TYPES
    ]
    labels = [
        label
        for key in ("name", "id", "arg", "attr")
        if isinstance(label := vars(node).get(key), str)
    ]
    start_line = vars(node).get("lineno")
    field_name, _, sibling_index = path[-1].partition("]")[0].partition("[")
    return {
        "ast": node,
        "node_id": get_node_id(path),
        "node_path": "/".join(path),
        "parent_id": get_node_id(path[:-1]),
        "field_name": field_name if sibling_index else None,
        "sibling_index": int(sibling_index) if sibling_index else None,
        "scope_id": get_node_id(path[: max(scope_depths, default=1)]),
        "node_type": type(node).__name__,
        "node_label": (
            repr(node.value)[:40]
            if isinstance(node, ast.Constant)
            else "".join(labels[:1])
        ),
        "code_line": lines[start_line - 1].strip()[:120] if start_line else "",
        "start_line": start_line,
        "end_line": vars(node).get("end_lineno"),
    }


def _links(nodes_by_path, file_id):
    rows = list(nodes_by_path.values())
    ids_by_position = {
        (row["parent_id"], row["field_name"], row["sibling_index"]): row["node_id"]
        for row in rows
    }
    functions = {
        row["node_label"]: row["node_id"]
        for row in reversed(rows)
        if row["node_type"] in FUNCTION_TYPES
    }
    references = defaultdict(lambda: defaultdict(list))
    for path, row in list(nodes_by_path.items())[1:]:
        node = row["ast"]
        node_id = row["node_id"]
        parent_id = row["parent_id"]
        field_name = row["field_name"]
        yield "AST", parent_id, node_id, field_name, {"field_name": field_name}
        if isinstance(node, ast.stmt) and row["sibling_index"]:
            yield "CFG", ids_by_position[
                parent_id, field_name, row["sibling_index"] - 1
            ], node_id, "", {"flow_kind": "sequential"}
        elif (
            field_name == "body"
            and nodes_by_path[path[:-1]]["node_type"] in TRAVERSED_BLOCK_TYPES
        ):
            yield "CFG", parent_id, node_id, "enter", {"flow_kind": "enter"}
        match node:
            case ast.Name(ctx=context):
                references[row["scope_id"], node.id][type(context)].append(row)
            case ast.arg():
                references[row["scope_id"], node.arg][ast.Store].append(row)
            case ast.Call(func=callee):
                name = vars(callee).get("id") or vars(callee).get("attr") or "<dynamic>"
                target_id = functions.get(name) or short_hash(
                    file_id, f"__external__/{name}"
                )
                yield "CALL", node_id, target_id, name, {
                    "callee": name,
                    "resolved": name in functions,
                }
    for (_, name), rows_by_context in references.items():
        for definition, use in product(
            rows_by_context[ast.Store], rows_by_context[ast.Load]
        ):
            properties = {
                "var_name": name,
                "distance": use["preorder"] - definition["preorder"],
            }
            yield "DFG", definition["node_id"], use["node_id"], name, properties


def _build_document(graph, line_count):
    node_counts = Counter(row["node_type"] for row in graph.syntax)
    edge_counts = Counter(edge["edge_type"] for edge in graph.edges)
    imports = {
        (
            alias.name
            if row["node_type"] == "Import"
            else f"{row['ast'].module or ''}.{alias.name}"
        )
        for row in graph.syntax
        if row["node_type"].startswith("Import")
        for alias in row["ast"].names
    }
    return graph.stamp | {
        "loc": line_count,
        "num_ast_nodes": len(graph.nodes),
        "num_edges": len(graph.edges),
        **{
            f"n_{edge_type.lower()}": edge_counts.get(edge_type)
            for edge_type in ("AST", "CFG", "DFG", "CALL")
        },
        "num_functions": sum(node_counts[name] for name in FUNCTION_TYPES),
        "num_classes": node_counts["ClassDef"],
        "imports": sorted(imports)[:100],
    }
