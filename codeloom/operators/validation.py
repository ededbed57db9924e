"""Strict validation of messages against their topic's declared schema."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from codeloom.functions.sql import is_one_of
from codeloom.functions.times import rfc3339_micros
from codeloom.operators.decoding import build_json_schema, with_parsed_body
from codeloom.plans.grouping import count_by
from codeloom.sources.message_formats import EVENT_TIME, Field, Topic

_MESSAGE_ID_COLUMNS = ["topic", "msg_partition", "msg_offset"]

# A variant preserves a value's JSON type and distinguishes an explicit null from a missing field.
_VARIANT_TYPES = dict.fromkeys(
    ("string", "date-time", "integer", "strings", "counts"), "variant"
)


def violations(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return one row per invalid field in each ``topic`` message, with the first rule it violates."""
    checks_sql = ", ".join(
        f"concat('{path} ', {violation})" for path, violation in _checks(topic.fields)
    )
    violations_sql = (
        f"if(body IS NULL, ' not_object', nullif(concat_ws(',', {checks_sql}), ''))"
    )
    # Building a single string per message keeps the checks in codegen and avoids exploding valid messages.
    return (
        with_parsed_body(messages, build_json_schema(topic.fields, _VARIANT_TYPES))
        .selectExpr("*", f"string(body.{EVENT_TIME.name}) AS stated_time")
        .selectExpr(*_MESSAGE_ID_COLUMNS, f"{violations_sql} AS findings")
        .selectExpr(*_MESSAGE_ID_COLUMNS, "explode(split(findings, ',')) AS finding")
        .selectExpr(
            *_MESSAGE_ID_COLUMNS,
            "split_part(finding, ' ', 1) AS field_path",
            "split_part(finding, ' ', 2) AS violation",
        )
        .distinct()
    )


def validity_counts(messages: DataFrame, violations: DataFrame) -> DataFrame:
    """Count valid and invalid messages per topic, given the ``violations`` from :func:`violations`."""
    counts = count_by(
        ["topic"],
        messages=messages.select(_MESSAGE_ID_COLUMNS).distinct(),
        invalid=violations.select(_MESSAGE_ID_COLUMNS).distinct(),
    )
    return counts.selectExpr("topic", "messages - invalid AS valid", "invalid")


def _checks(fields: tuple[Field, ...]) -> Iterator[tuple[str, str]]:
    """Yield each field's dotted path and a SQL expression that returns its violation, or null if it is valid."""
    for field in fields:
        column = f"body.{field.name}"
        if field.kind != "object":
            yield field.name, _violation_sql(field, column)
            continue
        is_present = f"array_contains(json_object_keys(msg_value), '{field.name}')"
        yield field.name, f"if({column} IS NULL, if({is_present}, 'type', {_missing_field_sql(field)}), NULL)"
        for child in field.children:
            child_check = _violation_sql(child, f"{column}.{child.name}")
            yield f"{field.name}.{child.name}", f"if({column} IS NULL, NULL, {child_check})"


def _violation_sql(field: Field, column: str) -> str:
    string_sql = f"string({column})"
    rules = {f"{column} IS NULL": _missing_field_sql(field)}
    if field.choices:
        is_allowed = f"coalesce({is_one_of(string_sql, field.choices)}, false)"
        rules[f"NOT {is_allowed}"] = "'const'" if len(field.choices) == 1 else "'enum'"
    else:
        rules[f"is_variant_null({column})"] = "NULL" if field.nullable else "'type'"
        rules[f"NOT ({_type_check_sql(column, field.kind)})"] = "'type'"
    if field.kind == "date-time":
        rules[f"{rfc3339_micros('stated_time')} IS NULL"] = "'format'"
    return f"CASE {' '.join(f'WHEN {condition} THEN {violation}' for condition, violation in rules.items())} END"


def _missing_field_sql(field: Field) -> str:
    return "'required'" if field.required else "NULL"


def _type_check_sql(column: str, expected_type: str) -> str:
    json_type = f"schema_of_variant({column})"
    if expected_type == "integer":
        # Variants drop trailing zeros, so 2.0 is a decimal of scale 0.
        is_integral_double = (
            f"{json_type} = 'DOUBLE' AND try_cast({column} AS double) % 1 = 0"
        )
        return f"{json_type} = 'BIGINT' OR {json_type} LIKE 'DECIMAL(%,0)' OR {is_integral_double}"
    if expected_type == "strings":
        items = f"try_cast({column} AS array<variant>)"
        return f"coalesce(forall({items}, item -> schema_of_variant(item) <=> 'STRING'), false)"
    if expected_type == "counts":
        return f"{json_type} LIKE 'OBJECT%'"
    return f"{json_type} = 'STRING'"
