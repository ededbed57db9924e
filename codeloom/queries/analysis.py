"""Static analysis queries: calls, imports, control and data flow, and structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.analysis import calls, flow, structure
from codeloom.analysis.basic_blocks import dead_statements
from codeloom.analysis.dispatch import resolve_calls
from codeloom.analysis.hierarchy import ancestors_and_methods
from codeloom.analysis.imports import ImportGraph
from codeloom.analysis.reaching_definitions import reaching_definitions
from codeloom.analysis.symbols import SymbolTable
from codeloom.operators.discovery import kept_files, merge_trees
from codeloom.operators.syntax import NODE_COLUMNS, syntax_rows
from codeloom.plans.staging import stage
from codeloom.sources.tables import read_table, read_tables


def function_call_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls from each function or module to each function or external symbol."""
    return calls.build_call_graph(*_read_graph(spark, data_dir))


def function_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each function's size and its parameter, branch, outgoing and incoming call counts."""
    return calls.function_profiles(*_read_graph(spark, data_dir))


def external_call_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the external symbols that the source tree calls by usage."""
    return calls.rank_external_callees(*_read_graph(spark, data_dir))


def call_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the call graph, with the minimum hop count per pair."""
    return calls.reachable_functions(*_read_graph(spark, data_dir))


def recursive_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of directly or mutually recursive functions."""
    return calls.recursive_functions(*_read_graph(spark, data_dir))


def unused_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parameters and assigned variables that are never read in their scope."""
    return flow.unread_definitions(*_read_graph(spark, data_dir))


def cfg_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each statement's reachability and distance from its function's entry in the stored CFG."""
    return flow.statement_distances(*_read_graph(spark, data_dir))


def parameter_taint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parameters whose value can reach a call that executes code."""
    return flow.tainted_calls(*_read_graph(spark, data_dir))


def syntax_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored node's depth in its module's AST."""
    return structure.node_depths(*_read_graph(spark, data_dir))


def graph_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored graph's connected components, exposing orphans and incorrectly linked files."""
    return structure.fragments(*_read_graph(spark, data_dir))


def import_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the import dependencies between files in the source tree."""
    return _imports(spark, data_dir).resolved_imports()


def cross_file_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve external symbols to functions in other files using the caller's imports."""
    return _imports(spark, data_dir).resolve_symbols(
        read_table(spark, data_dir, "graph_nodes")
    )


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and transitive dependents of files modified or deleted since they were stored."""
    return _imports(spark, data_dir).impacted_files(
        read_table(spark, data_dir, "manifest_entries")
    )


def import_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of files with circular imports."""
    return _imports(spark, data_dir).cycles()


def module_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's centrality in the import graph."""
    return _imports(spark, data_dir).ranks()


def path_sensitive_dataflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source tree's data-flow edges whose definition can reach the use."""
    return reaching_definitions(
        _stage_syntax(read_table(spark, data_dir, "source_files"))
    )


def dynamic_call_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source tree's method calls and computed calls by their receiver's likely type."""
    return resolve_calls(_stage_syntax(read_table(spark, data_dir, "source_files")))


def unreachable_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dead code in the tree and its libraries, accounting for jumps, loops and exceptions."""
    return dead_statements(_stage_syntax(_with_libraries(spark, data_dir)))


def module_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every module-level name in the tree and its libraries through imports to its definition."""
    return SymbolTable(_stage_syntax(_with_libraries(spark, data_dir))).symbols


def class_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every class's ancestors in method resolution order, with the methods each one provides."""
    return ancestors_and_methods(_stage_syntax(_with_libraries(spark, data_dir)))


def _with_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_trees(*read_tables(spark, data_dir, "source_files", "library_files"))


def _stage_syntax(tree: DataFrame) -> DataFrame:
    columns = (name for name in NODE_COLUMNS if name not in ("code_line", "end_line"))
    syntax = syntax_rows(kept_files(tree), ("rel_path", "file_id", *columns))
    is_unused_node = "field_name IN ('ctx', 'op', 'ops') AND parent_type NOT IN ('BoolOp', 'UnaryOp')"
    return stage(syntax.filter(f"({is_unused_node}) IS NOT true"))


def _read_graph(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "graph_nodes", "graph_edges")


def _imports(spark: SparkSession, data_dir: str) -> ImportGraph:
    return ImportGraph(read_table(spark, data_dir, "file_documents"))
