"""Stream the node, edge and metadata topics into the stores.

The message with the highest position is kept for each key, so the result is independent of
redeliveries, batch boundaries, restarts and the order in which the topics are read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from codeloom.operators.decoding import (
    decode_edges,
    decode_metadata,
    decode_nodes,
    filter_valid_messages,
)
from codeloom.operators.stream_logs import BATCH_REPORT, RUN_MARKER
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import latest_per_key, summarise
from codeloom.plans.staging import StagedTable, stage, stage_measured
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.message_formats import EDGES, METADATA, NODES
from codeloom.sources.schemas import POSITION, Schema
from codeloom.sources.stores import DEAD_LETTER, Stores, merge_messages
from codeloom.sources.topics import TopicReader
from codeloom.streaming.job import StreamJob

RECEIPT: Schema = {
    "batch_id": "bigint",
    **POSITION,
    "file_id": "string",
    "run_no": "int",
}

_BATCH_AGGREGATES = (
    "count_if(reason IS NULL) AS usable",
    "count(reason) AS unusable",
    "min(msg_offset) AS first_offset",
)

_log = logging.getLogger(__name__)


class GraphIngest(StreamJob):
    """Merge valid decoded messages into a graph table and route invalid ones to the dead-letter table.

    If provided, ``forward`` is called with the rows upserted by each batch.
    """

    def __init__(
        self,
        decoded: DataFrame,
        table: KeyedTable,
        dead_letters: KeyedTable,
        checkpoint: str,
        forward: Callable[[DataFrame], int] | None = None,
    ) -> None:
        # Keep the raw key and value only for invalid messages, which may need to be inspected.
        columns = (
            name for name in decoded.columns if name not in ("msg_key", "msg_value")
        )
        raw_exprs = (
            f"if(reason IS NULL, NULL, {name}) AS {name}"
            for name in ("msg_key", "msg_value")
        )
        super().__init__(decoded.selectExpr(*columns, *raw_exprs), checkpoint)
        self.table = table
        self.forward = forward
        self.dead_letters = dead_letters

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        staged = stage_measured(batch_df, *_BATCH_AGGREGATES)
        metrics, writes = staged.metrics, []
        if metrics["usable"]:
            writes.append(
                partial(
                    merge_messages,
                    self.table,
                    filter_valid_messages(staged.rows),
                    metrics["first_offset"],
                )
            )
        if metrics["unusable"]:
            writes.append(
                partial(
                    self.dead_letters.upsert,
                    _select_dead_letters(staged.rows).distinct(),
                )
            )
        write_results = run_concurrently(self.spark, *writes)
        if self.forward:
            metrics["forwarded"] = (
                self.forward(write_results[0]) if metrics["usable"] else 0
            )
        return metrics


class DeadLetterRouter(StreamJob):
    """Route invalid decoded messages to the dead-letter table without merging the valid ones."""

    def __init__(
        self, decoded: DataFrame, dead_letters: KeyedTable, checkpoint: str
    ) -> None:
        super().__init__(_select_dead_letters(decoded), checkpoint)
        self.dead_letters = dead_letters

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        self.dead_letters.upsert(batch_df.distinct())
        return {}


class MetadataIngest(StreamJob):
    """Upsert each file's latest document and record every valid message in the ``receipts`` audit table."""

    def __init__(self, messages: DataFrame, stores: Stores, checkpoint: str) -> None:
        super().__init__(
            decode_metadata(messages).drop("msg_key", "msg_value"), checkpoint
        )
        self.stores = stores
        self.receipts = KeyedTable(
            self.spark, f"{checkpoint}/receipts", RECEIPT, ["batch_id", *POSITION]
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        _log.info(RUN_MARKER.format("start" if self.receipts.is_blank() else "restart"))
        return super().start(interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        messages = stage(batch_df)
        # A position identifies a message, so redeliveries can be deduplicated without shuffling the documents.
        staged = stage_measured(
            messages.select(*POSITION, "file_id", "reason").distinct(),
            *_BATCH_AGGREGATES,
        )
        if staged.metrics["usable"]:
            receipts = filter_valid_messages(staged.rows).selectExpr(
                "*", f"{batch_id} AS batch_id", f"{self.run_no} AS run_no"
            )
            run_concurrently(
                self.spark,
                partial(
                    self.stores.upsert_documents,
                    latest_per_key(
                        filter_valid_messages(messages), ["file_id"], POSITION
                    ),
                ),
                partial(self.receipts.upsert, receipts),
            )
        if self.stores.mirror:
            upserted = _get_upserted_rows(staged, self.stores.documents)
            staged.metrics["forwarded"] = self.stores.mirror.merge_documents(upserted)
        _log.info(BATCH_REPORT.format(batch_id, staged.metrics["usable"]))
        return staged.metrics

    def document_runs(self) -> DataFrame:
        """Return each document's consumed message count and the runs that inserted and last updated it."""
        messages = summarise(
            self.receipts.read(), ["file_id", *POSITION], "min(run_no) AS run_no"
        )
        runs = summarise(
            messages,
            ["file_id"],
            "min(run_no) AS first_run",
            "max_by(run_no, (msg_offset, msg_partition)) AS last_run",
            "count(*) AS messages",
        )
        return (
            self.stores.documents.read()
            .select("file_id", "file_hash", "loc")
            .join(runs, "file_id")
        )


def node_ingest(topics: TopicReader, stores: Stores) -> GraphIngest:
    """Create the job that upserts node messages by node id."""
    decoded = decode_nodes(topics.stream(NODES))
    forward = stores.mirror.merge_nodes if stores.mirror else None
    return GraphIngest(
        decoded,
        stores.nodes,
        stores.dead_letters(NODES),
        stores.checkpoint(NODES),
        forward,
    )


def edge_ingest(topics: TopicReader, stores: Stores) -> GraphIngest:
    """Create the job that upserts edge messages, whether or not their nodes have arrived."""
    decoded = decode_edges(topics.stream(EDGES))
    forward = stores.mirror.merge_edges if stores.mirror else None
    return GraphIngest(
        decoded,
        stores.edges,
        stores.dead_letters(EDGES),
        stores.checkpoint(EDGES),
        forward,
    )


def metadata_ingest(topics: TopicReader, stores: Stores) -> MetadataIngest:
    """Create the job that upserts metadata messages by file id."""
    return MetadataIngest(topics.stream(METADATA), stores, stores.checkpoint(METADATA))


def _get_upserted_rows(staged: StagedTable, table: KeyedTable) -> DataFrame:
    """Return the stored rows that came from the staged batch. Reapplying it gives the same rows."""
    recent = table.read().filter(f"msg_offset >= {staged.metrics['first_offset'] or 0}")
    return recent.join(
        filter_valid_messages(staged.rows).select(*POSITION).distinct(),
        list(POSITION),
        "left_semi",
    )


def _select_dead_letters(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NOT NULL").selectExpr(*DEAD_LETTER)
