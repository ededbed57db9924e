"""Explicit table schemas. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]

EDGE_TYPES = ("AST", "CFG", "DFG", "CALL")
EDGE_COUNT_COLUMNS = {edge_type: f"n_{edge_type.lower()}" for edge_type in EDGE_TYPES}
EDGE_KEY = ["edge_id", "src_id", "dst_id"]

SOURCE_FILE: Schema = {"rel_path": "string", "file_bytes": "binary"}

FILE_SAVE: Schema = {
    "save_id": "bigint",
    "rel_path": "string",
    "saved_at": "timestamp",
    "file_bytes": "binary",
}

MANIFEST_ENTRY: Schema = {
    "rel_path": "string",
    "file_id": "string",
    "size_bytes": "bigint",
    "content_hash": "string",
}

NODE: Schema = {
    "node_id": "string",
    "node_type": "string",
    "node_label": "string",
    "code_line": "string",
    "start_line": "int",
    "end_line": "int",
    "scope_id": "string",
    "file_id": "string",
    "rel_path": "string",
    "file_hash": "string",
}

EDGE: Schema = {
    "edge_id": "string",
    "edge_type": "string",
    "src_id": "string",
    "dst_id": "string",
    "file_id": "string",
    "file_hash": "string",
}

# Each edge type populates exactly one of these columns, listed in EDGE_TYPES order.
EDGE_ATTRIBUTES: Schema = {
    "field_name": "string",
    "flow_kind": "string",
    "var_name": "string",
    "callee": "string",
}

DOCUMENT: Schema = {
    "doc_id": "string",
    "schema_version": "string",
    "event_type": "string",
    "event_time": "string",
    "file_id": "string",
    "rel_path": "string",
    "file_hash": "string",
    "loc": "int",
    "num_ast_nodes": "int",
    "num_edges": "int",
    "edge_counts": "struct<n_ast: int, n_cfg: int, n_dfg: int, n_call: int>",
    "num_functions": "int",
    "num_classes": "int",
    "imports": "array<string>",
}

# Uniquely identifies a message within its topic and defines message ordering.
POSITION: Schema = {"msg_offset": "bigint", "msg_partition": "int"}

MESSAGE: Schema = {
    **POSITION,
    "msg_time": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

LOG_LINE: Schema = {"log_id": "bigint", "line_no": "bigint", "log_line": "string"}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from query plans."""
    return conform_to_schema(spark.range(0).filter("false"), schema)
