"""JSON Lines message files, partitioned by topic. The parser writes these when there is no broker."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.staging import observe_metrics
from codeloom.sources.message_formats import Topic
from codeloom.sources.outputs import Output

# Cap the file size: gzip is not splittable, so each file is read by a single task.
LINES_PER_FILE = 500_000


def write_event_files(messages: Mapping[Topic, DataFrame], path: str) -> dict[str, int]:
    """Replace the output at ``path`` with gzipped ``{"key": ..., "value": {...}}`` lines.

    Keys are hexadecimal IDs and values are already JSON, so neither needs escaping. Returns the
    number of messages per topic.
    """
    spark = next(iter(messages.values())).sparkSession
    with Output(spark, path).new_version() as version:
        writers = (
            partial(_write_lines, df, f"{version.path}/topic={topic.name}")
            for topic, df in messages.items()
        )
        counts = run_concurrently(spark, *writers)
    return {topic.name: count for topic, count in zip(messages, counts)}


def read_event_files(
    spark: SparkSession, path: str, value_type: str = "string"
) -> DataFrame:
    """Read the latest version of the event files as ``topic``, ``msg_key`` and ``msg_value`` columns.

    The value is returned as a JSON string, or parsed in the same pass if ``value_type`` is a struct.
    """
    reader = spark.read.schema(f"key string, value {value_type}, topic string")
    events = reader.json(Output(spark, path).current_path())
    return events.selectExpr("topic", "key AS msg_key", "value AS msg_value")


def _write_lines(messages: DataFrame, folder: str) -> int:
    line_expr = """concat('{"key":"', msg_key, '","value":', msg_value, '}') AS line"""
    lines, observation = observe_metrics(
        messages.selectExpr(line_expr), "count(*) AS lines"
    )
    lines.write.option("maxRecordsPerFile", LINES_PER_FILE).text(
        folder, compression="gzip"
    )
    return observation.get["lines"]
