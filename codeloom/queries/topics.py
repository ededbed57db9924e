"""Maintenance and audit queries for the four topics and their streaming consumer's logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from codeloom.jobs.upkeep import validate_topics
from codeloom.operators import history, stream_logs, topic_upkeep
from codeloom.operators.decoding import decode_errors
from codeloom.plans.staging import scratch_folder
from codeloom.sources.message_formats import COMPACTED_TOPICS, ERRORS, METADATA, TOPICS
from codeloom.sources.outputs import write_table
from codeloom.sources.tables import read_table, read_tables
from codeloom.sources.topics import ExportedTopics


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message schema violation, by message and field."""
    return validate_topics(
        ExportedTopics(spark, data_dir), scratch_folder(spark, "validation")
    )


def compact_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the node, edge and metadata topics with only the latest message per key."""
    compacted = topic_upkeep.compact(
        ExportedTopics(spark, data_dir).read(*COMPACTED_TOPICS)
    )
    return write_table(
        compacted, scratch_folder(spark, "compacted"), folder_per="topic"
    )


def error_retention(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Write the error topic without its expired messages, and return the errors that remain."""
    errors = ExportedTopics(spark, data_dir).read(ERRORS)
    retained = topic_upkeep.retain(errors, ERRORS.retention, now)
    return decode_errors(
        write_table(retained, scratch_folder(spark, "retained"))
    ).selectExpr(
        "msg_partition",
        "msg_offset",
        "msg_time",
        "msg_key",
        "file_id",
        "rel_path",
        "error_type",
        "error_message",
    )


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, redeliveries, offset gaps, keys and bytes per topic and partition."""
    return topic_upkeep.partition_stats(ExportedTopics(spark, data_dir).read(*TOPICS))


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose messages span multiple partitions, which breaks ordering and compaction."""
    return topic_upkeep.keys_in_several_partitions(
        ExportedTopics(spark, data_dir).read(*TOPICS)
    )


def topic_head(spark: SparkSession, data_dir: str, count: int = 2) -> DataFrame:
    """Return a sample of each topic's first messages."""
    return topic_upkeep.head(ExportedTopics(spark, data_dir).read(*TOPICS), count)


def generation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each file's version history from the metadata topic, including growth and reverts."""
    return history.build_version_history(ExportedTopics(spark, data_dir).read(METADATA))


def replay_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file's current version as stored, in flight, failing or pending replay."""
    tables = (
        "manifest_entries",
        "file_documents",
        "metadata_messages",
        "error_messages",
    )
    return history.classify_backlog(*read_tables(spark, data_dir, *tables))


def batch_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every batch report in the captured logs, flagging missing and duplicate batches."""
    return stream_logs.batch_reports(read_table(spark, data_dir, "stream_log"))


def restart_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run in the captured logs and whether it resumed from its checkpoint."""
    return stream_logs.runs(read_table(spark, data_dir, "stream_log"))
