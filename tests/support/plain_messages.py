"""Pure-Python reference implementation of message schema validation."""

import json
import re
from datetime import datetime


def json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def moment(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)",
        text.upper(),
        re.ASCII,
    ):
        return None
    try:
        return datetime.fromisoformat(text.upper())
    except ValueError:
        return None


def matches_type(value, kind):
    if kind == "integer":
        return type(value) in (int, float) and value == int(value)
    if kind == "strings":
        return isinstance(value, list) and all(isinstance(item, str) for item in value)
    return isinstance(value, dict if kind in ("object", "counts") else str)


def faults(body, fields, prefix=""):
    for field in fields:
        value = body.get(field.name)
        path = prefix + field.name
        if field.name not in body:
            yield from [(path, "required")] * field.required
        elif field.choices and value not in field.choices:
            yield path, "const" if field.name == "event_type" else "enum"
        elif not matches_type(value, field.kind):
            yield from [(path, "type")] * (value is not None or not field.nullable)
        elif field.kind == "date-time" and not moment(value):
            yield path, "format"
        elif field.kind == "object":
            yield from faults(value, field.children, f"{path}.")
