"""Replicate changes from the stores to the serving databases."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from codeloom.plans.staging import stage_measured
from codeloom.sources.databases import (
    DocumentDatabase,
    GraphDatabase,
    document_records,
    edge_records,
    node_records,
)


@dataclass(frozen=True)
class Mirror:
    """Replicates store rows to optional graph and document databases. Each write returns the number of records sent.

    Nodes and edges are not staged before writing, so they should come from a store or a staged table.
    """

    graph: GraphDatabase | None = None
    documents: DocumentDatabase | None = None

    def __bool__(self) -> bool:
        return bool(self.graph or self.documents)

    def merge_nodes(self, nodes: DataFrame) -> int:
        """Upsert nodes."""
        return (
            _write_records(self.graph.merge_nodes, node_records(nodes))
            if self.graph
            else 0
        )

    def merge_edges(self, edges: DataFrame) -> int:
        """Upsert edges."""
        return (
            _write_records(self.graph.merge_edges, edge_records(edges))
            if self.graph
            else 0
        )

    def merge_documents(self, documents: DataFrame) -> int:
        """Upsert documents. The input must have one row per file."""
        return (
            _stage_and_write(
                self.documents.merge_documents, document_records(documents)
            )
            if self.documents
            else 0
        )

    def delete_elements(self, elements: DataFrame) -> int:
        """Delete the graph elements identified by a sweep, edges before nodes."""
        if not self.graph:
            return 0
        edge_keys = elements.filter("element_kind = 'edge'").selectExpr(
            "element_id AS id", "src_id", "dst_id"
        )
        node_keys = elements.filter("element_kind = 'node'").selectExpr(
            "element_id AS id"
        )
        return _write_records(self.graph.delete_edges, edge_keys) + _write_records(
            self.graph.delete_nodes, node_keys
        )

    def delete_documents(self, documents: DataFrame) -> int:
        """Delete documents by ``file_id``."""
        file_ids = documents.select("file_id").distinct()
        return (
            _stage_and_write(self.documents.delete_documents, file_ids)
            if self.documents
            else 0
        )


def _write_records(write_fn: Callable[[DataFrame], None], records: DataFrame) -> int:
    if count := records.count():
        write_fn(records)
    return count


def _stage_and_write(write_fn: Callable[[DataFrame], None], records: DataFrame) -> int:
    """Stage, count and write records. Staging lets tasks retry rejected writes without recomputing the input."""
    staged = stage_measured(records, "count(*) AS records")
    if staged.metrics["records"]:
        write_fn(staged.rows)
    staged.discard()
    return staged.metrics["records"]
