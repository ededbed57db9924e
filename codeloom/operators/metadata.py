"""Build and aggregate per-file metadata documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.functions import roles
from codeloom.operators.edges import external_symbols
from codeloom.plans.grouping import first_per_key, summarise, union_all
from codeloom.sources.schemas import EDGE_COUNT_COLUMNS

MAX_IMPORTS = 100

# Maps each total column to the document field it sums.
SIZE_TOTALS = {
    "loc": "loc",
    "nodes": "num_ast_nodes",
    "edges": "num_edges",
    "function_count": "num_functions",
    "class_count": "num_classes",
}

_FILE_KEY = ["rel_path", "file_id", "file_hash"]
_POSITION_COLUMNS = ["scope_id", "parent_type", "field_name", "sibling_index"]

# The syntax columns that the metadata is derived from.
INPUT_COLUMNS = (
    *_FILE_KEY,
    *_POSITION_COLUMNS,
    "loc",
    "node_type",
    "node_label",
    "qualifier",
)


def file_metadata(syntax: DataFrame) -> DataFrame:
    """Cast :func:`file_counts` to the 32-bit integers used in documents. Overflow raises an error naming the file."""

    def checked_int_cast(name: str) -> str:
        error_message = f"concat(rel_path, ': {name} is ', {name}, ', more than a document can hold')"
        return f"if({name} > {2**31 - 1}, raise_error({error_message}), int({name})) AS {name}"

    counts = file_counts(syntax)
    return counts.selectExpr(
        *(
            checked_int_cast(name) if dtype == "bigint" else name
            for name, dtype in counts.dtypes
        )
    )


def file_counts(syntax: DataFrame) -> DataFrame:
    """Return the line, node, edge, function and class counts and the imports of each parsed file.

    Edges are counted without being materialised. For example, a variable's data-flow edge count
    is its number of definitions multiplied by its number of uses.
    """
    syntax_counts = summarise(
        syntax,
        _FILE_KEY,
        "max(loc) AS loc",
        "count(*) AS nodes",
        "count(*) - 1 AS n_ast",
        f"count_if({roles.FOLLOWS_STATEMENT} OR {roles.IS_BODY_ENTRY}) AS n_cfg",
        f"count_if({roles.IS_CALLED}) AS n_call",
        f"count_if({roles.IS_FUNCTION}) AS functions",
        "count_if(node_type = 'ClassDef') AS classes",
    )
    variable_flows = summarise(
        syntax.filter(f"{roles.IS_DEFINITION} OR {roles.IS_USE}"),
        ["file_id", "scope_id", "node_label"],
        f"count_if({roles.IS_DEFINITION}) * count_if({roles.IS_USE}) AS flows",
    )
    symbols = external_symbols(syntax.drop("rel_path", "file_hash")).selectExpr(
        "file_id", "1 AS symbol"
    )
    identifier_stats = summarise(
        union_all(
            [variable_flows.select("file_id", "flows"), symbols, _first_imports(syntax)]
        ),
        ["file_id"],
        "sum(flows) AS n_dfg",
        "count(symbol) AS symbols",
        "sort_array(collect_list(import_name)) AS imports",
    )
    edge_count_columns = EDGE_COUNT_COLUMNS.values()
    return (
        syntax_counts.join(identifier_stats, "file_id", "left")
        .fillna(0, ["n_dfg", "symbols"])
        .selectExpr(
            *_FILE_KEY,
            "loc",
            "nodes + symbols AS num_ast_nodes",
            f"{' + '.join(edge_count_columns)} AS num_edges",
            *(f"nullif({column}, 0) AS {column}" for column in edge_count_columns),
            "functions AS num_functions",
            "classes AS num_classes",
            "coalesce(imports, array()) AS imports",
        )
    )


def current_documents(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from each file's document with the smallest id, which is the one upserts update."""
    projected = documents.selectExpr("file_id", "doc_id", *columns)
    return first_per_key(projected, ["file_id"], ["doc_id"]).drop("doc_id")


def generation_documents(documents: DataFrame) -> DataFrame:
    """Count documents per file version, with the node and edge counts from the one with the smallest id."""
    return summarise(
        documents,
        ["file_id", "file_hash"],
        "count(*) AS documents",
        "min_by(num_ast_nodes, doc_id) AS doc_nodes",
        "min_by(num_edges, doc_id) AS doc_edges",
    )


def tree_totals(documents: DataFrame) -> DataFrame:
    """Aggregate the current documents of all files into a single row of totals."""
    metrics = SIZE_TOTALS | {
        column: f"edge_counts.{column}" for column in EDGE_COUNT_COLUMNS.values()
    }
    files = current_documents(
        documents, *(f"{field} AS {name}" for name, field in metrics.items())
    )
    return files.selectExpr(
        "count(*) AS files",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics),
    )


def _first_imports(syntax: DataFrame) -> DataFrame:
    """Return each file's first ``MAX_IMPORTS`` distinct import names in sort order.

    Spark applies the limit before it shuffles by file.
    """
    import_names = syntax.filter(roles.IS_IMPORT).selectExpr(
        "file_id", f"{roles.IMPORT_NAME} AS import_name"
    )
    row_number_sql = "row_number() OVER (PARTITION BY file_id ORDER BY import_name)"
    ranked = import_names.distinct().selectExpr("*", f"{row_number_sql} AS import_no")
    return ranked.filter(f"import_no <= {MAX_IMPORTS}").drop("import_no")
