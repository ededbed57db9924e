"""Streaming jobs for file save events. Each event holds the full file content, or null for a deletion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from codeloom.functions import ids
from codeloom.functions.times import MICROS_PER_MINUTE, floor_micros
from codeloom.operators.code_graph import CodeGraph
from codeloom.operators.discovery import kept_files
from codeloom.operators.encoding import as_documents
from codeloom.operators.metadata import current_documents
from codeloom.operators.sweep import superseded_elements
from codeloom.operators.syntax import parse_failures
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import summarise, with_counts
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage, stage_measured
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.schemas import Schema
from codeloom.sources.stores import Stores
from codeloom.streaming.job import StreamJob
from codeloom.streaming.rollup import Rollup, without_copies

SESSION_GAP_MICROS = 5 * MICROS_PER_MINUTE

SAVE_RECORD: Schema = {
    "save_id": "bigint",
    "rel_path": "string",
    "file_id": "string",
    "content_hash": "string",
    "error_type": "string",
    "error_message": "string",
}


class SaveReplay(StreamJob):
    """Apply save events to the stores as if they were processed sequentially in ``save_id`` order.

    Only two saves matter per file. The latest determines its graph. The latest without a parse
    error determines its document, since invalid code leaves the document unchanged. Both are
    looked up in a journal of all saves, so late or duplicate events are handled safely, and a
    file's graph is built once per batch regardless of how many times the file was saved.
    """

    def __init__(self, saves: DataFrame, stores: Stores, path: str) -> None:
        super().__init__(kept_files(saves), f"{path}/checkpoint")
        self.stores = stores
        self.journal = KeyedTable(
            self.spark, f"{path}/journal", SAVE_RECORD, ["save_id"], "file_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        staged = stage_measured(batch_df.distinct(), "count(*) AS usable")
        if not staged.metrics["usable"]:
            return staged.metrics
        saves = staged.rows
        self.stores.set_ahead_of_topics(True)
        run_concurrently(
            self.spark, partial(self._record, saves), partial(self.stores.unload, saves)
        )
        history_df = lookup_join(
            self.journal.read(), saves.select("file_id").distinct(), ["file_id"]
        )
        latest_saves_df = stage(_deciding_saves(history_df))
        latest_valid_df = saves.join(
            latest_saves_df.selectExpr("sound.save_id"), "save_id", "left_semi"
        )
        graph = CodeGraph(latest_valid_df.filter("file_bytes IS NOT NULL"))
        run_concurrently(
            self.spark,
            partial(self._write_graph, graph, latest_saves_df),
            partial(
                self._write_documents,
                graph,
                latest_valid_df.filter("file_bytes IS NULL"),
            ),
        )
        return staged.metrics

    def file_states(self, entries_df: DataFrame, errors_df: DataFrame) -> DataFrame:
        """Return the stored state of every saved file and every file in the initial load (``entries_df``).

        ``errors_df`` holds the ``file_id`` of each file that failed to parse in that load.
        """
        loaded_df = entries_df.select("rel_path", "file_id")
        files_df = _deciding_saves(self.journal.read()).join(
            loaded_df, ["rel_path", "file_id"], "full"
        )
        counts_df = with_counts(
            files_df,
            "file_id",
            nodes=self.stores.nodes.read(),
            edges=self.stores.edges.read(),
            errors=errors_df,
        )
        documents_df = current_documents(
            self.stores.documents.read(),
            "file_hash AS doc_hash",
            "num_ast_nodes AS doc_nodes",
        )
        state_expr = """CASE
            WHEN last.error_type IS NOT NULL OR saves IS NULL AND errors > 0 THEN 'broken'
            WHEN last.content_hash IS NULL AND saves > 0 THEN 'deleted'
            ELSE 'parsed' END"""
        return counts_df.join(documents_df, "file_id", "left").selectExpr(
            "rel_path",
            "coalesce(saves, 0) AS saves",
            f"{state_expr} AS file_state",
            "nodes",
            "edges",
            "doc_hash",
            "doc_nodes",
        )

    def _record(self, saves: DataFrame) -> None:
        version_key = ["file_id", "content_hash"]
        versions_df = saves.filter("file_bytes IS NOT NULL").dropDuplicates(version_key)
        failures_df = parse_failures(versions_df).selectExpr(
            "file_id", "file_hash AS content_hash", "error_type", "error_message"
        )
        self.journal.upsert(
            lookup_join(saves.drop("file_bytes"), failures_df, version_key, "left")
        )

    def _write_graph(self, graph: CodeGraph, latest_saves_df: DataFrame) -> None:
        """Upsert nodes and edges, then delete the superseded ones.

        No element matches the hash of an unparsable or deleted file, so all its elements are deleted.
        """
        nodes = self.stores.nodes
        edges = self.stores.edges
        new_nodes_df, new_edges_df = run_concurrently(
            self.spark,
            lambda: nodes.upsert(graph.nodes),
            lambda: edges.upsert(graph.edges),
        )
        self.stores.mirror.merge_nodes(new_nodes_df)
        self.stores.mirror.merge_edges(new_edges_df)
        current_hashes_df = latest_saves_df.selectExpr(
            "file_id", "coalesce(last.content_hash, '') AS content_hash"
        )
        self.stores.delete_elements(
            superseded_elements(nodes.read(), edges.read(), current_hashes_df),
            are_unloaded=True,
        )

    def _write_documents(self, graph: CodeGraph, deletions_df: DataFrame) -> None:
        documents_df = as_documents(graph.metadata)
        self.stores.upsert_documents(documents_df)
        self.stores.mirror.merge_documents(documents_df)
        self.stores.delete_documents(
            self.stores.documents.read().join(deletions_df, "file_id", "left_semi")
        )


class SaveBursts(Rollup):
    """Sessionize each path's saves with a maximum gap of five minutes and pick the save to replay.

    Saves are pre-aggregated into five-minute slots, since all saves in a slot share a session.
    Sessions are then built from the slots, of which even the busiest path has at most 288 per day.
    """

    group = ("rel_path",)
    detail_key = ("rel_path", "slot")
    result_key = ("rel_path", "burst_start")
    result_schema = {
        "rel_path": "string",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
        "saves": "bigint",
        "replay_save_id": "bigint",
        "content_hash": "string",
    }
    retracts = True

    def __init__(self, saves: DataFrame, path: str) -> None:
        events_df = saves.selectExpr(
            "rel_path",
            f"{floor_micros('unix_micros(saved_at)', SESSION_GAP_MICROS)} AS slot",
            "saved_at AS burst_start",
            "saved_at AS burst_end",
            "1 AS saves",
            "save_id AS replay_save_id",
            f"{ids.content_hash('file_bytes')} AS content_hash",
        )
        super().__init__(
            _merge_bursts(without_copies(events_df, ["replay_save_id"]), "slot"), path
        )

    def summarise(self, details_df: DataFrame) -> DataFrame:
        window_spec = "OVER (PARTITION BY rel_path ORDER BY slot)"
        gap_expr = (
            f"unix_micros(burst_start) - unix_micros(lag(burst_end) {window_spec})"
        )
        sessionized_df = details_df.selectExpr(
            "*", f"{gap_expr} > {SESSION_GAP_MICROS} AS starts_burst"
        ).selectExpr("*", f"count_if(starts_burst) {window_spec} AS burst_no")
        return _merge_bursts(sessionized_df, "burst_no").drop("burst_no")


def _deciding_saves(journal_df: DataFrame) -> DataFrame:
    return summarise(
        journal_df,
        ["rel_path", "file_id"],
        "count(*) AS saves",
        "max(struct(save_id, content_hash, error_type)) AS last",
        "max(struct(save_id)) FILTER (WHERE error_type IS NULL) AS sound",
    )


def _merge_bursts(partial_sessions_df: DataFrame, key: str) -> DataFrame:
    return summarise(
        partial_sessions_df,
        ["rel_path", key],
        "min(burst_start) AS burst_start",
        "max(burst_end) AS burst_end",
        "sum(saves) AS saves",
        "max(replay_save_id) AS replay_save_id",
        "max_by(content_hash, replay_save_id) AS content_hash",
    )
