"""Decode JSON messages into rows, for both batch and streaming DataFrames.

Parsing is lenient so that one malformed field does not fail a whole message: a missing field is
null, a string field reads any non-string value as its JSON text, and any other type mismatch is null.
For duplicate fields, the last occurrence with a valid type is used.
Only the top-level value is validated strictly: it must be exactly one JSON object.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from codeloom.functions.sql import quote, struct_of
from codeloom.functions.times import rfc3339_micros
from codeloom.plans.sizing import estimated_bytes, use_all_cores
from codeloom.sources import message_formats as formats
from codeloom.sources.message_formats import Field
from codeloom.sources.schemas import EDGE_COUNT_COLUMNS

_LENIENT_TYPES = {
    "string": "string",
    "date-time": "string",
    "integer": "int",
    "strings": "array<string>",
}

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'flaw')"""

# Generated randomly per application, so that a message cannot spoof the frame that wraps it.
_FRAME_NONCE = secrets.randbits(48)
_FRAME_FIELD = f"frame{_FRAME_NONCE}"


def build_json_schema(
    fields: Iterable[Field], types: Mapping[str, str] = _LENIENT_TYPES
) -> str:
    """Build the DDL schema for ``fields``. Kinds missing from ``types`` become structs."""
    return ", ".join(
        f"`{field.name}` {types.get(field.kind) or f'struct<{build_json_schema(field.children, types)}>'}"
        for field in fields
    )


def with_parsed_body(messages: DataFrame, body_schema: str) -> DataFrame:
    """Add ``body``: the value parsed with ``body_schema``, or null if it is not exactly one JSON object.

    Spark's JSON reader ignores trailing content after the first object. To detect it, the
    value is wrapped in an array that ends with a sentinel, which is the second and last element
    only if the value ended cleanly. Records flagged as corrupt, possibly just for a type mismatch,
    get a second, syntax-only pass. All others are parsed once.
    """
    if not messages.isStreaming:
        messages = use_all_cores(messages, estimated_bytes(messages))
    framed = f"""concat('{{"{_FRAME_FIELD}":[', msg_value, ',{{"_seal":{_FRAME_NONCE}}}]}}')"""
    schema = quote(
        f"{_FRAME_FIELD} array<struct<{body_schema}, _seal bigint>>, flaw string"
    )
    syntax_check = f"from_json(flaw, '{_FRAME_FIELD} array<string>, flaw string', {_STRICT_JSON_OPTIONS})"
    body = f"""CASE WHEN size({_FRAME_FIELD}) = 2 AND get({_FRAME_FIELD}, 1)._seal = {_FRAME_NONCE}
        AND (flaw IS NULL OR {syntax_check}.flaw IS NULL) THEN get({_FRAME_FIELD}, 0) END"""
    # The generator keeps the optimizer from duplicating from_json into every downstream filter.
    parsed = messages.selectExpr(
        "*", f"inline(array(from_json({framed}, {schema}, {_STRICT_JSON_OPTIONS})))"
    )
    return parsed.selectExpr(*messages.columns, f"{body} AS body")


def decode_nodes(messages: DataFrame) -> DataFrame:
    """Add the node columns and a rejection ``reason``, which is null for valid messages."""
    return _decode(
        messages,
        formats.NODES.fields,
        "body.node.id AS node_id",
        "body.node.type AS node_type",
        "body.node.label AS node_label",
        "body.node.code AS code_line",
        "body.node.start_line",
        "body.node.end_line",
        "body.node.scope_id",
        "body.file_id",
        "body.rel_path",
        "body.file_hash",
        _rejection_reason_sql("body.node.id"),
    )


def decode_edges(messages: DataFrame) -> DataFrame:
    """Add the edge columns and a rejection ``reason``, which is null for valid messages."""
    return _decode(
        messages,
        formats.EDGES.fields,
        "body.edge.id AS edge_id",
        "body.edge.type AS edge_type",
        "body.edge.src_id",
        "body.edge.dst_id",
        "body.edge.field AS field_name",
        "body.edge.kind AS flow_kind",
        "body.edge.var AS var_name",
        "body.edge.callee",
        "body.file_id",
        "body.file_hash",
        _rejection_reason_sql("body.edge.id", "body.edge.src_id", "body.edge.dst_id"),
    )


def decode_metadata(messages: DataFrame) -> DataFrame:
    """Add the document columns and a rejection ``reason``, which is null for valid messages."""
    fields = formats.METADATA.fields
    counts = struct_of(
        f"body.edge_counts.`{t}` AS {name}" for t, name in EDGE_COUNT_COLUMNS.items()
    )
    return _decode(
        messages,
        fields,
        *(f"body.{field.name}" for field in fields if field.name != "edge_counts"),
        f"if(body.edge_counts IS NULL, NULL, {counts}) AS edge_counts",
        _rejection_reason_sql("body.file_id"),
    )


def decode_errors(messages: DataFrame) -> DataFrame:
    """Add the parse error columns and a rejection ``reason``, which is null for valid messages."""
    return _decode(
        messages,
        formats.ERRORS.fields,
        "body.file_id",
        "body.rel_path",
        "body.error_type",
        "body.message AS error_message",
        _rejection_reason_sql("body.file_id"),
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``event_micros`` and ``file_id`` to messages of any topic, dropping those without a valid event time."""
    decoded = _decode(
        messages,
        [formats.EVENT_TIME, formats.FILE_ID],
        "body.file_id",
        "body.event_time",
    )
    timestamped = decoded.selectExpr(
        "*", f"explode(array({rfc3339_micros('event_time')})) AS event_micros"
    )
    return timestamped.filter("event_micros IS NOT NULL")


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that have all required ids, and so no rejection ``reason``."""
    return decoded.filter("reason IS NULL")


def _decode(messages: DataFrame, fields: Iterable[Field], *columns: str) -> DataFrame:
    return with_parsed_body(messages, build_json_schema(fields)).selectExpr(
        *messages.columns, *columns
    )


def _rejection_reason_sql(*id_fields: str) -> str:
    return f"""CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN body IS NULL THEN 'not_object'
        WHEN {" OR ".join(f"{field} IS NULL" for field in id_fields)} THEN 'missing_id'
        END AS reason"""
