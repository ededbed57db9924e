"""What the topics say about each file: its past versions, and where its current one is."""

from __future__ import annotations

from pyspark.sql import DataFrame

from codeloom.operators.decoding import (
    decode_errors,
    decode_metadata,
    filter_valid_messages,
)
from codeloom.operators.metadata import current_documents
from codeloom.plans.grouping import summarise
from codeloom.plans.ordering import (
    next_non_null,
    group_sum,
    previous,
    running_sum,
    with_chunked_window,
)
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.sources.schemas import POSITION


def build_version_history(metadata_messages: DataFrame) -> DataFrame:
    """One row per run of a file's consecutive metadata messages with the same hash."""
    messages = stage(
        filter_valid_messages(decode_metadata(metadata_messages))
        .filter("file_hash IS NOT NULL")
        .selectExpr(
            *POSITION, "file_id", "file_hash", "msg_time", "num_ast_nodes AS nodes"
        )
        .distinct()
    )
    numbered = with_chunked_window(
        messages,
        ["file_id"],
        list(POSITION),
        previous_hash=previous("file_hash"),
        message_no=running_sum("1"),
        file_messages=group_sum("1"),
    )
    starts = stage(numbered.filter("NOT file_hash <=> previous_hash"))
    first_seen = summarise(
        starts, ["file_id", "file_hash"], "min(message_no) AS first_seen"
    )
    versions = with_chunked_window(
        starts,
        ["file_id"],
        ["message_no"],
        version_no=running_sum("1"),
        earlier=previous("struct(nodes)"),
        later=next_non_null("struct(message_no, msg_time)"),
    )
    return lookup_join(
        versions, first_seen, ["file_id", "file_hash"], keys_like=starts
    ).selectExpr(
        "file_id",
        "version_no",
        "file_hash",
        "coalesce(later.message_no, file_messages + 1) - message_no AS messages",
        "msg_time AS valid_from",
        "later.msg_time AS valid_to",
        "nodes",
        "bigint(nodes) - earlier.nodes AS node_growth",
        "message_no > first_seen AS is_revert",
    )


def classify_backlog(
    entries: DataFrame,
    documents: DataFrame,
    metadata_messages: DataFrame,
    error_messages: DataFrame,
) -> DataFrame:
    """Whether each entry's version is stored, in flight, failing to parse, or needs a replay."""
    stored = current_documents(documents, "file_hash AS doc_hash")
    sent = summarise(
        filter_valid_messages(decode_metadata(metadata_messages)),
        ["file_id"],
        "max_by(file_hash, (msg_offset, msg_partition)) AS sent_hash",
        "max_by(msg_time, (msg_offset, msg_partition)) AS sent_at",
    )
    failed = summarise(
        filter_valid_messages(decode_errors(error_messages)),
        ["file_id"],
        "max(msg_time) AS error_at",
    )
    state = """CASE
        WHEN doc_hash = content_hash AND (sent_hash = content_hash OR sent_at IS NULL) THEN 'stored'
        WHEN sent_hash = content_hash THEN 'in_flight'
        WHEN error_at IS NOT NULL AND (sent_at IS NULL OR sent_at < error_at) THEN 'failing'
        ELSE 'needs_replay' END"""
    for facts in (stored, sent, failed):
        entries = entries.join(facts, "file_id", "left")
    return entries.selectExpr(
        "rel_path",
        "file_id",
        "doc_hash",
        "sent_hash",
        "sent_at",
        "error_at",
        f"{state} AS file_state",
    )
