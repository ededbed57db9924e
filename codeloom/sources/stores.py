"""The graph store and the document store, backed by keyed tables under one root directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.functions import ids
from codeloom.functions.sql import struct_of
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import count_by, first_per_key, latest_per_key
from codeloom.plans.masks import distinct_rows, should_mask
from codeloom.plans.sizing import estimated_bytes
from codeloom.plans.staging import stage_measured, temporary_staging
from codeloom.sources import filesystem, schemas
from codeloom.sources.keyed_table import REWRITE_SHARE, KeyedTable
from codeloom.sources.message_formats import EDGES, NODES, Topic
from codeloom.sources.mirror import Mirror
from codeloom.sources.outputs import Output, read_summary, write_summary
from codeloom.sources.schemas import EDGE_KEY, POSITION, Schema

DEAD_LETTER: Schema = {"topic": "string", **schemas.MESSAGE, "reason": "string"}

_POSITION_STRUCT = struct_of(POSITION)


class Stores:
    """Node, edge and document tables, with each row's latest message position (offset, partition).

    Storing the position makes merges independent of arrival order and batch boundaries.
    Rows that did not come from a topic have no position, so any message overwrites them.

    ``loaded`` tracks the file versions known to be fully stored, which a replay may skip.
    Any operation that deletes a file's elements also removes the file from that table.

    Jobs replicate their changes to ``mirror``. Deletes are sent before they are applied locally and
    upserts before their batch commits, which gives at-least-once delivery after an interruption.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mirror: Mirror = Mirror(),
        checkpoints: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.mirror = mirror
        self.checkpoints = checkpoints or f"{root}/checkpoints"
        edge_schema = schemas.EDGE | schemas.EDGE_ATTRIBUTES
        self.nodes = self._table("nodes", schemas.NODE | POSITION, ["node_id"])
        self.edges = self._table("edges", edge_schema | POSITION, EDGE_KEY)
        self.documents = self._table(
            "documents", schemas.DOCUMENT | POSITION, ["doc_id"]
        )
        self.loaded = self._table("loaded", schemas.MANIFEST_ENTRY, ["file_id"])

    def read(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the current nodes, edges and documents."""
        return self.nodes.read(), self.edges.read(), self.documents.read()

    def nodes_and_placeholders(self) -> DataFrame:
        """Return all nodes, plus an id-only placeholder for each edge endpoint with no stored node.

        Placeholders are derived at read time, so removing one needs no extra write when its
        node arrives or its edge is deleted.
        """
        nodes = self.nodes.read()
        endpoints = self.edges.read().selectExpr(
            "explode(array(src_id, dst_id)) AS node_id"
        )
        missing = count_by(["node_id"], ends=endpoints, stored=nodes).filter(
            "stored = 0"
        )
        return nodes.unionByName(missing.select("node_id"), allowMissingColumns=True)

    def dead_letters(self, topic: Topic) -> KeyedTable:
        """Return the dead-letter table for messages from ``topic`` that could not be applied."""
        path = f"{self.root}/dead_letters/{topic.name}"
        return KeyedTable(self.spark, path, DEAD_LETTER, list(POSITION))

    def checkpoint(self, topic: Topic) -> str:
        """Return the checkpoint path for the stream that ingests ``topic``, creating it if needed."""
        checkpoints = self._progress(topic)
        if not any(checkpoints.versions()):
            self.forget_progress(topic)
        return checkpoints.current_path()

    def is_unused(self) -> bool:
        """Return True if no load has ever completed and no stream has ever started."""
        return self.loaded.is_blank() and not filesystem.exists(
            self.spark, self.checkpoints
        )

    def forget_progress(self, *topics: Topic) -> None:
        """Create empty checkpoints so that the topics are reprocessed from the earliest offset."""
        for topic in topics:
            with self._progress(topic).new_version() as version:
                filesystem.make_folder(self.spark, version.path)

    def is_ahead_of_topics(self) -> bool:
        """Return whether the stores contain rows that replaying the topics could not restore."""
        path = f"{self.root}/standing"
        return (
            any(Output(self.spark, path).versions())
            and read_summary(self.spark, path)["ahead_of_topics"]
        )

    def set_ahead_of_topics(self, is_ahead: bool) -> None:
        """Set this flag before a write that bypasses the topics; clear it once those rows are published."""
        if is_ahead != self.is_ahead_of_topics():
            write_summary(
                self.spark, {"ahead_of_topics": is_ahead}, f"{self.root}/standing"
            )

    def superseded_paths(self) -> list[str]:
        """List the directories that new readers no longer need, for retention cleanup."""
        tables = (
            self.nodes,
            self.edges,
            self.documents,
            self.loaded,
            *map(self.dead_letters, (NODES, EDGES)),
        )
        return [path for table in tables for path in table.superseded_paths()]

    def copy_to_mirror(self, again: bool = False) -> None:
        """Backfill each mirror database, skipping those already backfilled unless ``again`` is set."""
        for name, database in vars(self.mirror).items():
            marker = f"{self.root}/mirrored/{name}"
            if database is None or filesystem.exists(self.spark, marker) and not again:
                continue
            if name == "graph":
                self.mirror.merge_nodes(self.nodes.read())
                self.mirror.merge_edges(self.edges.read())
            else:
                self.mirror.merge_documents(
                    first_per_key(self.documents.read(), ["file_id"], ["doc_id"])
                )
            filesystem.touch(self.spark, marker)

    def restore(
        self,
        nodes: DataFrame | None = None,
        edges: DataFrame | None = None,
        documents: DataFrame | None = None,
    ) -> Stores:
        """Deduplicate the given exports and overwrite the corresponding tables with them."""

        def restore_table(table: KeyedTable, rows: DataFrame) -> None:
            with temporary_staging(self.spark):
                table.replace(distinct_rows(rows))

        exports = {self.nodes: nodes, self.edges: edges, self.documents: documents}
        writes = [
            partial(restore_table, table, rows)
            for table, rows in exports.items()
            if rows is not None
        ]
        run_concurrently(self.spark, *writes)
        return self

    def upsert_documents(self, documents: DataFrame) -> None:
        """Upsert one document per file, unless the stored document came from a later message.

        If a file has multiple stored documents, the one with the smallest id is updated.
        """
        incoming = schemas.conform_to_schema(documents, self.documents.schema).drop(
            "doc_id"
        )
        doc_id_expr = ids.element_id("'document'", "file_id")
        if self.documents.is_blank():
            self.documents.replace(incoming.selectExpr("*", f"{doc_id_expr} AS doc_id"))
            return
        stored = (
            self.documents.read()
            .join(incoming.select("file_id"), "file_id", "left_semi")
            .groupBy("file_id")
            .agg(
                F.expr(f"min(struct(doc_id, {_POSITION_STRUCT} AS position)) AS stored")
            )
        )
        self.documents.upsert(
            incoming.join(stored, "file_id", "left")
            .filter(
                f"msg_offset IS NULL OR stored IS NULL OR {_POSITION_STRUCT} >= stored.position"
            )
            .selectExpr("*", f"coalesce(stored.doc_id, {doc_id_expr}) AS doc_id")
        )

    def delete_documents(self, documents: DataFrame) -> None:
        """Delete stored documents. All documents for a file must be deleted together."""
        self.mirror.delete_documents(documents)
        self.documents.delete(documents)

    def unload(self, files: DataFrame) -> None:
        """Remove files from ``loaded`` so that the next replay that includes them republishes them."""
        if not self.loaded.is_blank():
            self.loaded.delete(files.select("file_id").dropna().distinct())

    def delete_elements(
        self, elements: DataFrame, are_unloaded: bool = False
    ) -> DataFrame:
        """Delete and return the elements selected by a :mod:`codeloom.operators.sweep` operator.

        Edges are deleted first. If the job stops in between, a rerun still finds the remaining nodes.
        """
        staged = stage_measured(
            elements,
            "count_if(element_kind = 'edge') AS edges",
            "count_if(element_kind = 'node') AS nodes",
        )
        if not are_unloaded and any(staged.metrics.values()):
            self.unload(staged.rows)
        self.mirror.delete_elements(staged.rows)
        for kind, table in (("edge", self.edges), ("node", self.nodes)):
            if staged.metrics[f"{kind}s"]:
                keys = staged.rows.filter(f"element_kind = '{kind}'")
                table.delete(keys.withColumnRenamed("element_id", f"{kind}_id"))
        return staged.rows

    def _progress(self, topic: Topic) -> Output:
        return Output(self.spark, f"{self.checkpoints}/{topic.name}")

    def _table(self, name: str, schema: Schema, key_cols: list[str]) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key_cols, sort_by="file_id"
        )


def merge_messages(table: KeyedTable, rows: DataFrame, first_offset: int) -> DataFrame:
    """Upsert the latest of the staged ``rows`` per key, unless the table holds a later message.

    ``first_offset`` is the minimum offset in ``rows``. Only stored rows at or after it can be
    newer, so when a topic is consumed in order, Parquet statistics prune nearly the whole table.
    If the table is small and the batch is of comparable size, the table is fully rewritten.
    For large batches, only keys and positions are shuffled.

    Returns the subset of ``rows`` that is now stored. Merging the batch again returns the same rows.
    """
    if should_mask(rows):
        return table.merge(rows, POSITION)
    rows = schemas.conform_to_schema(rows, table.schema)
    if estimated_bytes(rows) >= REWRITE_SHARE * table.size_in_bytes():
        merged = table.replace(
            latest_per_key(rows.unionByName(table.read()), table.key, POSITION)
        )
        return merged.filter(f"msg_offset >= {first_offset}").join(
            rows.select(*POSITION), list(POSITION), "left_semi"
        )
    recent = table.read().filter(f"msg_offset >= {first_offset}")
    stored_positions = recent.selectExpr(*table.key, f"{_POSITION_STRUCT} AS stored")
    latest = latest_per_key(rows, table.key, POSITION).join(
        stored_positions, table.key, "left"
    )
    return table.upsert(
        latest.filter(f"stored IS NULL OR {_POSITION_STRUCT} >= stored")
    )
