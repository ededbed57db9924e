"""Tests for lenient decoding and strict schema validation of messages."""

import json
import random
from datetime import UTC, datetime

import pytest
from codeloom.jobs.upkeep import validate_topics
from codeloom.operators import decoding, validation
from codeloom.operators.discovery import kept_files
from codeloom.sources.message_formats import EDGES, METADATA, NODES, TOPICS
from codeloom.sources.outputs import Output
from codeloom.sources.topics import ExportedTopics
from tests.support.plain_messages import faults, json_object, moment
from tests.support.tables import assert_same_rows, create_df, load_rows, collect_rows

SENT_AT = datetime(2025, 3, 3, 12, tzinfo=UTC)


def test_validation_matches_reference_validator(spark, data_dir, tmp_path):
    expected_violations, counts = [], []
    for topic in TOPICS:
        rows = load_rows(data_dir, topic.table)
        bodies = {
            (row["msg_partition"], row["msg_offset"]): json_object(row["msg_value"])
            for row in rows
        }
        violations = [
            (topic.name, *position, *violation)
            for position, body in bodies.items()
            for violation in (
                [("", "not_object")] if body is None else faults(body, topic.fields)
            )
        ]
        invalid_count = len({violation[1:3] for violation in violations})
        counts.append(
            {
                "topic": topic.name,
                "valid": len(bodies) - invalid_count,
                "invalid": invalid_count,
            }
        )
        expected_violations += violations
    result_df = validate_topics(ExportedTopics(spark, data_dir), str(tmp_path))
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, violation)) for violation in expected_violations],
    )
    assert_same_rows(
        spark.read.json(Output(spark, f"{tmp_path}/counts").current_path()), counts
    )


def test_body_is_parsed_only_from_a_single_valid_json_object(spark):
    # Fuzz the parser with synthetic payloads, deliberately corrupted by randomly mutating one valid value.
    valid_json = '{"file_id": "a\\n", "loc": 12, "x": [1, {"y": null}], "node": {"id": "b"}, "imports": ["c"]}'
    insertions = [
        *"{}[]\",:\\' \n\t0-.eN",
        "",
        "",
        "true",
        "NaN",
        ',"loc":',
        "]}",
        '],"z":[',
        "/**/",
    ]
    rng = random.Random(3)
    payloads = {valid_json, "{}", '{"loc": 1, "loc": 2}', "\ufeff{}"}
    while len(payloads) < 20_000:
        payload = valid_json
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(payload) + 1)
            payload = (
                payload[:index]
                + rng.choice(insertions)
                + payload[index + rng.choice([0, 1, 1, 6]) :]
            )
        payloads.add(payload)
    schema = "file_id string, loc int, node struct<id string>, imports array<string>"
    messages_df = create_df(
        spark, [(payload,) for payload in payloads], "msg_value string"
    )
    for row in collect_rows(decoding.with_parsed_body(messages_df, schema)):
        expected_body = json_object(row["msg_value"])
        assert (row["body"] is None) == (expected_body is None), row["msg_value"]
        if expected_body is not None:
            fields = json.loads(row["msg_value"], object_pairs_hook=tuple)
            field_types = {"loc": int, "node": tuple, "imports": list}
            expected = {
                name: value
                for name, value in fields
                if value is None or type(value) is field_types.get(name)
            }
            assert row["body"]["loc"] == expected.get("loc")
            assert (row["body"]["node"] is None) == (expected.get("node") is None)
            assert (row["body"]["imports"] is None) == (expected.get("imports") is None)
