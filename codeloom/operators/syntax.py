"""Parse source files into one row per AST node.

This is the only step of graph building that runs Python: the standard library parses each
file and the tree is flattened into Arrow batches. Everything else is derived from these rows
with joins and aggregations.
"""

from __future__ import annotations

import ast
import gc
import warnings
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from functools import cache, lru_cache, partial
from hashlib import sha1
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from codeloom.functions.ids import ELEMENT_ID_LENGTH
from codeloom.plans.sizing import expansion_task_count
from codeloom.sources.schemas import Schema, to_ddl

LABEL_FIELDS = ("name", "id", "arg", "attr")
MAX_CONSTANT_LABEL = 40
MAX_CODE_LINE = 120
MAX_ERROR_MESSAGE = 500
ROWS_PER_BATCH = 20_000
GC_THRESHOLD = 200_000

FILE_COLUMNS: Schema = {
    "rel_path": "string",
    "file_id": "string",
    "file_hash": "string",
    "loc": "int",
    "error_type": "string",
    "error_message": "string",
}

# ``qualifier`` is a Name's context (Load, Store or Del), or the module an alias is imported from.
# ``import_alias`` is the name after ``as``.
NODE_COLUMNS: Schema = {
    "node_id": "string",
    "node_path": "string",
    "parent_id": "string",
    "parent_type": "string",
    "field_name": "string",
    "sibling_index": "int",
    "preorder": "bigint",
    "scope_id": "string",
    "node_type": "string",
    "node_label": "string",
    "qualifier": "string",
    "import_alias": "string",
    "code_line": "string",
    "start_line": "int",
    "end_line": "int",
}

_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
_NULL_NODE_ROW = (None,) * len(NODE_COLUMNS)
_EMPTY_DESCRIPTION = ("", None, None)
_TEXT_FIELDS = ("id", "arg", "attr", "kind", "type_comment")


def parse(files: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse ``files``, as returned by :func:`codeloom.operators.discovery.kept_files`.

    Returns only the requested ``columns`` from ``FILE_COLUMNS`` and ``NODE_COLUMNS``, because Spark
    cannot prune columns inside Python. A file that fails to parse produces a single row with its
    error and null node columns. If no node column is requested, every file produces a single row.
    """
    schema = {name: (FILE_COLUMNS | NODE_COLUMNS)[name] for name in columns}
    sources = files.selectExpr("rel_path", "file_id", "content_hash", "file_bytes")
    # Source text is much smaller than its syntax rows, so it is cheaper to repartition before parsing.
    repartitioned = sources.repartition(
        expansion_task_count(sources), "file_id", "content_hash"
    )
    return repartitioned.sortWithinPartitions("file_id").mapInArrow(
        partial(_parse_batches, schema), to_ddl(schema)
    )


def syntax_rows(files: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the requested columns for every AST node in the files that parse successfully."""
    return (
        parse(files, [*columns, "error_type"])
        .filter("error_type IS NULL")
        .drop("error_type")
    )


def parse_failures(files: DataFrame) -> DataFrame:
    """Return the files that fail to parse, with their errors. No syntax rows are built."""
    return parse(files, FILE_COLUMNS).filter("error_type IS NOT NULL").drop("loc")


def _parse_batches(
    schema: Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with _rare_collections():
        yield from _syntax_batches(schema, batches)


@contextmanager
def _rare_collections() -> Iterator[None]:
    """Temporarily raise the GC threshold, since ASTs and rows have no reference cycles to collect."""
    original_thresholds = gc.get_threshold()
    gc.set_threshold(GC_THRESHOLD)
    try:
        yield
    finally:
        gc.set_threshold(*original_thresholds)


def _syntax_batches(
    schema: Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    include_nodes = not NODE_COLUMNS.keys().isdisjoint(schema)
    file_rows, file_indices, node_rows = [], [], []
    for batch in batches:
        for rel_path, file_id, file_hash, content in zip(*batch.to_pydict().values()):
            text = (
                content.decode("utf-8", "replace")
                .replace("\r\n", "\n")
                .replace("\r", "\n")
            )
            lines = text.removesuffix("\n").split("\n") if text else []
            tree, error_type, error_message = _try_parse(text)
            nodes = (
                _flatten_ast(tree, file_id, lines)
                if tree and include_nodes
                else [_NULL_NODE_ROW]
            )
            for node_chunk in batched(nodes, ROWS_PER_BATCH):
                node_rows += node_chunk
                file_indices += [len(file_rows)] * len(node_chunk)
                file_rows.append(
                    (
                        rel_path,
                        file_id,
                        file_hash,
                        len(lines),
                        error_type,
                        error_message,
                    )
                )
                if len(node_rows) >= ROWS_PER_BATCH:
                    yield _to_arrow(schema, file_rows, file_indices, node_rows)
                    file_rows, file_indices, node_rows = [], [], []
    if node_rows:
        yield _to_arrow(schema, file_rows, file_indices, node_rows)


def _try_parse(text: str) -> tuple[ast.Module | None, str | None, str | None]:
    try:
        with warnings.catch_warnings(action="ignore"):
            return ast.parse(text, "<source>"), None, None
    except (SyntaxError, ValueError, RecursionError, MemoryError) as error:
        # The parser raises MemoryError at its nesting limit. A real out-of-memory error is not a parse failure.
        if isinstance(error, MemoryError) and "too complex" not in str(error):
            raise
        error_type = type(error).__name__
        message = str(error).encode("utf-8", "replace").decode() or error_type
        return None, error_type, message[:MAX_ERROR_MESSAGE]


def _flatten_ast(tree: ast.Module, file_id: str, lines: list[str]) -> Iterator[tuple]:
    """Yield ``NODE_COLUMNS`` rows in preorder, using an explicit stack to avoid the recursion limit."""
    code_lines = [line.strip()[:MAX_CODE_LINE] for line in lines]
    preorder = -1
    stack = [(tree, "Module", None, None, None, None, None, None)]
    while stack:
        node, path, parent, parent_id, parent_type, field, index, scope_id = stack.pop()
        node_id = sha1(f"{file_id}|{path}".encode()).hexdigest()[:ELEMENT_ID_LENGTH]
        node_type, is_labelled, fields = _get_node_type_info(type(node))
        attrs = node.__dict__
        preorder += 1
        position = (
            node_id,
            path,
            parent_id,
            parent_type,
            field,
            index,
            preorder,
            scope_id or node_id,
            node_type,
        )
        description = (
            _describe_node(node_type, attrs, parent)
            if is_labelled
            else _EMPTY_DESCRIPTION
        )
        lineno = attrs.get("lineno")
        yield position + description + (
            (code_lines[lineno - 1], lineno, attrs["end_lineno"])
            if lineno
            else _EMPTY_DESCRIPTION
        )

        if node_type in {"Module", "FunctionDef", "AsyncFunctionDef"}:
            scope_id = node_id
        for field in fields:
            field_value = attrs[field]
            if type(field_value) is list:
                index = len(field_value)
                for child in reversed(field_value):
                    index -= 1
                    if segment := _child_path_segment(field, index, type(child)):
                        stack.append(
                            (
                                child,
                                path + segment,
                                node,
                                node_id,
                                node_type,
                                field,
                                index,
                                scope_id,
                            )
                        )
            elif segment := _child_path_segment(field, 0, type(field_value)):
                stack.append(
                    (
                        field_value,
                        path + segment,
                        node,
                        node_id,
                        node_type,
                        field,
                        0,
                        scope_id,
                    )
                )


@cache
def _get_node_type_info(kind: type[ast.AST]) -> tuple[str, bool, list[str]]:
    """Return a node type's name, whether it can have a label, and its possible child fields in reverse order."""
    is_labelled = kind is ast.Constant or any(
        field in LABEL_FIELDS for field in kind._fields
    )
    return (
        kind.__name__,
        is_labelled,
        [field for field in reversed(kind._fields) if field not in _TEXT_FIELDS],
    )


@lru_cache(maxsize=4096)
def _child_path_segment(field: str, index: int, kind: type) -> str | None:
    """Return the segment a child appends to its parent's path, or None if ``kind`` is not an AST node type."""
    return f"/{field}[{index}]:{kind.__name__}" if issubclass(kind, ast.AST) else None


def _describe_node(
    node_type: str, attrs: dict, parent: ast.AST | None
) -> tuple[str | None, ...]:
    """Return a node's label, qualifier and import alias."""
    if node_type == "Name":
        return attrs["id"], type(attrs["ctx"]).__name__, None
    if node_type == "Constant":
        value = attrs["value"]
        # Decimal can format integers that exceed the digit limit of repr().
        text = str(Decimal(value)) if type(value) is int else repr(value)
        return text[:MAX_CONSTANT_LABEL], None, None
    if node_type == "alias":
        is_from_import = type(parent) is ast.ImportFrom
        module = "." * parent.level + (parent.module or "") if is_from_import else None
        return attrs["name"], module, attrs["asname"]
    for field in LABEL_FIELDS:
        if type(attrs.get(field)) is str:
            return attrs[field], None, None
    return "", None, None


def _to_arrow(
    schema: Schema,
    file_rows: list[tuple],
    file_indices: list[int],
    node_rows: list[tuple],
) -> pa.RecordBatch:
    def build_arrays(row_schema: Schema, rows: list[tuple]) -> dict[str, pa.Array]:
        selected = (
            (name, index) for index, name in enumerate(row_schema) if name in schema
        )
        return {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[schema[name]])
            for name, index in selected
        }

    take_indices = pa.array(file_indices)
    columns = {
        name: values.take(take_indices)
        for name, values in build_arrays(FILE_COLUMNS, file_rows).items()
    }
    columns |= build_arrays(NODE_COLUMNS, node_rows)
    return pa.record_batch({name: columns[name] for name in schema})
