"""Queries that build a source tree's graph directly from its source code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.functions import roles
from codeloom.operators import edges, metadata
from codeloom.operators.discovery import kept_files
from codeloom.operators.syntax import parse_failures, syntax_rows
from codeloom.plans.staging import stage
from codeloom.sources.tables import read_table

_EDGE_COLUMNS = ("edge_id", "file_id", "src_id", "dst_id")
_IS_DEFINITION_OR_USE = f"{roles.IS_DEFINITION} OR {roles.IS_USE}"


def syntax_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every AST node with its structural path, stable id and position in the tree."""
    position_columns = (
        "node_path",
        "parent_id",
        "field_name",
        "sibling_index",
        "preorder",
    )
    return syntax_rows(
        _files(spark, data_dir), ("node_id", "file_id", *position_columns)
    )


def syntax_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every AST node with its type, label, source line, line range and scope."""
    property_columns = (
        "node_type",
        "node_label",
        "code_line",
        "start_line",
        "end_line",
        "scope_id",
    )
    return syntax_rows(
        _files(spark, data_dir), ("node_id", "file_id", *property_columns)
    )


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every included file that fails to parse, with its error."""
    return parse_failures(_files(spark, data_dir)).drop("file_hash")


def ast_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the containment edges from each AST node to its children."""
    syntax = syntax_rows(_files(spark, data_dir), edges.AST_INPUT_COLUMNS)
    return edges.ast_edges(syntax).selectExpr(*_EDGE_COLUMNS, "field_name")


def cfg_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build simplified control-flow edges: statement to next statement, and header to body."""
    syntax = syntax_rows(_files(spark, data_dir), edges.CFG_INPUT_COLUMNS)
    return edges.cfg_edges(stage(syntax.filter(roles.IS_STATEMENT))).selectExpr(
        *_EDGE_COLUMNS, "flow_kind"
    )


def dfg_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build simplified data-flow edges from each definition of a name to each use in the same scope."""
    syntax = syntax_rows(_files(spark, data_dir), edges.DFG_INPUT_COLUMNS)
    return edges.dfg_edges(stage(syntax.filter(_IS_DEFINITION_OR_USE))).selectExpr(
        *_EDGE_COLUMNS, "var_name"
    )


def dfg_edges_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build data-flow edges to later uses only, flagging each use's nearest definition."""
    defs_and_uses = stage(
        syntax_rows(_files(spark, data_dir), edges.DFG_INPUT_COLUMNS).filter(
            _IS_DEFINITION_OR_USE
        )
    )
    return edges.ordered_dfg_edges(defs_and_uses).selectExpr(
        *_EDGE_COLUMNS, "var_name", "nearest"
    )


def call_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each call site to the function of that name in the same file, or to an external symbol."""
    syntax = syntax_rows(_files(spark, data_dir), edges.CALL_INPUT_COLUMNS)
    calls = stage(syntax.filter(f"{roles.IS_CALLED} OR {roles.IS_FUNCTION}"))
    return edges.call_edges(calls).selectExpr(*_EDGE_COLUMNS, "callee", "resolved")


def external_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one node per file for each name the file calls but does not define as a function."""
    columns = ("file_id", "field_name", "node_type", "node_label")
    return edges.external_symbols(syntax_rows(_files(spark, data_dir), columns))


def all_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree's complete edge table, tagging each edge with its file's version."""
    return edges.all_edges(
        stage(syntax_rows(_files(spark, data_dir), edges.ALL_INPUT_COLUMNS))
    )


def file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line, node and edge counts, functions, classes and imports of each file that parses."""
    return metadata.file_metadata(
        stage(syntax_rows(_files(spark, data_dir), metadata.INPUT_COLUMNS))
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_files(read_table(spark, data_dir, "source_files"))
