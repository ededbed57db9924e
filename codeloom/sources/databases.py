"""Serving databases for the graph and the documents, and their record schemas.

All writes are keyed and therefore idempotent. MongoDB and Neo4j require their vendors' Spark
connectors on the classpath. The file-backed implementations behave the same way and need no server.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from codeloom.plans.grouping import union_all
from codeloom.plans.sieve import bloom_filter_by_keys
from codeloom.plans.sizing import fits_broadcast
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.schemas import DOCUMENT, EDGE, EDGE_COUNT_COLUMNS, NODE, Schema

NODE_LABEL = "CpgNode"
EDGE_LABEL = "CPG_EDGE"
COLLECTION = "file_metadata"

_PROPERTY_NAMES = {
    "node_id": "id",
    "node_type": "type",
    "node_label": "label",
    "code_line": "code",
    "edge_id": "id",
    "edge_type": "type",
}
NODE_RECORD: Schema = {
    _PROPERTY_NAMES.get(name, name): data_type for name, data_type in NODE.items()
}
EDGE_RECORD: Schema = {
    _PROPERTY_NAMES.get(name, name): data_type for name, data_type in EDGE.items()
}
DOCUMENT_RECORD: Schema = {
    name: data_type for name, data_type in DOCUMENT.items() if name != "doc_id"
}
DOCUMENT_RECORD["edge_counts"] = "map<string, int>"


def node_records(nodes: DataFrame) -> DataFrame:
    """Convert stored nodes to the ``NODE_RECORD`` schema."""
    return nodes.select(*NODE).toDF(*NODE_RECORD)


def edge_records(edges: DataFrame) -> DataFrame:
    """Convert stored edges to the ``EDGE_RECORD`` schema; ``src_id`` and ``dst_id`` are endpoints, not properties."""
    return edges.select(*EDGE).toDF(*EDGE_RECORD)


def document_records(documents: DataFrame) -> DataFrame:
    """Convert stored documents to the ``DOCUMENT_RECORD`` schema, omitting null counts from ``edge_counts``."""
    entries = ", ".join(
        f"'{edge_type}', edge_counts.{column}"
        for edge_type, column in EDGE_COUNT_COLUMNS.items()
    )
    counts_expr = f"if(edge_counts IS NULL, NULL, map_filter(map({entries}), (kind, n) -> n IS NOT NULL))"
    return documents.selectExpr(
        *(f"{counts_expr} AS {c}" if c == "edge_counts" else c for c in DOCUMENT_RECORD)
    )


class GraphDatabase(Protocol):
    """Write interface for a property graph database."""

    def merge_nodes(self, records: DataFrame) -> None:
        """Upsert nodes by ID, replacing the properties of existing nodes."""

    def merge_edges(self, records: DataFrame) -> None:
        """Upsert edges by ID and endpoints. A missing endpoint is created as a node with only an ID."""

    def delete_edges(self, keys: DataFrame) -> None:
        """Delete edges by ``id``, ``src_id`` and ``dst_id``."""

    def delete_nodes(self, keys: DataFrame) -> None:
        """Delete nodes by ``id``."""


class DocumentDatabase(Protocol):
    """Write interface for a collection with one document per file."""

    def merge_documents(self, records: DataFrame) -> None:
        """Upsert documents by ``file_id``, replacing existing documents in full."""

    def delete_documents(self, keys: DataFrame) -> None:
        """Delete documents by ``file_id``."""


@dataclass(frozen=True)
class Neo4j:
    """Neo4j sink. Credentials come from the session's ``neo4j.authentication.*`` settings."""

    url: str

    def merge_nodes(self, records: DataFrame) -> None:
        self._write(
            records,
            {
                "labels": f":{NODE_LABEL}",
                "node.keys": "id",
                "schema.optimization.node.keys": "UNIQUE",
            },
        )

    def merge_edges(self, records: DataFrame) -> None:
        options = {
            "relationship": EDGE_LABEL,
            "relationship.save.strategy": "keys",
            "relationship.keys": "id",
            "relationship.properties": "type,file_id,file_hash",
        }
        for side, column in (("source", "src_id"), ("target", "dst_id")):
            options[f"relationship.{side}.labels"] = f":{NODE_LABEL}"
            options[f"relationship.{side}.node.keys"] = f"{column}:id"
            options[f"relationship.{side}.save.mode"] = "Overwrite"
        self._write(records, options)

    def delete_edges(self, keys: DataFrame) -> None:
        source, target = (
            f"(:{NODE_LABEL} {{id: event.{column}}})" for column in ("src_id", "dst_id")
        )
        self._write(
            keys,
            {
                "query": f"MATCH {source}-[edge:{EDGE_LABEL} {{id: event.id}}]->{target} DELETE edge"
            },
        )

    def delete_nodes(self, keys: DataFrame) -> None:
        self._write(
            keys,
            {"query": f"MATCH (node:{NODE_LABEL} {{id: event.id}}) DETACH DELETE node"},
        )

    def _write(self, df: DataFrame, options: dict[str, str]) -> None:
        # This connector treats the "overwrite" save mode as MERGE; no existing data is dropped.
        df.write.save(
            format="org.neo4j.spark.DataSource",
            mode="overwrite",
            url=self.url,
            **options,
        )


@dataclass(frozen=True)
class MongoDB:
    """MongoDB sink. The connector cannot delete, so deletes replace the document with a ``deleted`` tombstone."""

    uri: str
    database: str = "cpg"

    def merge_documents(self, records: DataFrame) -> None:
        options = {
            "connection.uri": self.uri,
            "idFieldList": "file_id",
            "operationType": "replace",
        }
        records.write.save(
            format="mongodb",
            mode="append",
            database=self.database,
            collection=COLLECTION,
            **options,
        )

    def delete_documents(self, keys: DataFrame) -> None:
        self.merge_documents(keys.selectExpr("file_id", "true AS deleted"))


class FolderGraph:
    """A graph database backed by keyed tables under a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._nodes = KeyedTable(spark, f"{path}/nodes", NODE_RECORD, ["id"])
        self._edges = KeyedTable(
            spark, f"{path}/edges", EDGE_RECORD, ["id", "src_id", "dst_id"]
        )
        # Endpoints that arrive before their node use a separate table, so node and edge upserts can run concurrently.
        self._ends = KeyedTable(spark, f"{path}/ends", {"id": "string"}, ["id"])

    def merge_nodes(self, records: DataFrame) -> None:
        self._nodes.apply(records)

    def merge_edges(self, records: DataFrame) -> None:
        endpoints = records.selectExpr(
            "explode(array(src_id, dst_id)) AS id"
        ).distinct()
        nodes = self._nodes.read()
        if fits_broadcast(records):
            nodes = nodes.join(endpoints, "id", "left_semi")
        self._ends.upsert(endpoints.join(nodes, "id", "left_anti"))
        self._edges.apply(records)

    def delete_edges(self, keys: DataFrame) -> None:
        self._edges.apply(keys, deleted=True)

    def delete_nodes(self, keys: DataFrame) -> None:
        self._ends.apply(keys, deleted=True)
        self._nodes.apply(keys, deleted=True)

    def records(self) -> DataFrame:
        """Return all nodes and edges, with their non-null properties as sorted ``name=value`` strings."""
        nodes = self._nodes.read()
        stubs = self._ends.read()
        endpoint_cols = ("src_id", "dst_id")
        nodes = union_all(
            [
                nodes,
                stubs.join(
                    bloom_filter_by_keys(nodes.select("id"), stubs), "id", "left_anti"
                ),
            ]
        )
        edge_properties = [name for name in EDGE_RECORD if name not in endpoint_cols]
        edges = _to_record_listing(
            self._edges.read(),
            EDGE_LABEL,
            ["id", *endpoint_cols],
            _texts(edge_properties),
        )
        return _to_record_listing(
            nodes, NODE_LABEL, ["id", "''", "''"], _texts(list(NODE_RECORD))
        ).union(edges)


class FolderDocuments:
    """A document database backed by a keyed table in a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._documents = KeyedTable(spark, path, DOCUMENT_RECORD, ["file_id"])

    def merge_documents(self, records: DataFrame) -> None:
        self._documents.upsert(records)

    def delete_documents(self, keys: DataFrame) -> None:
        self._documents.delete(keys)

    def records(self) -> DataFrame:
        """Return all documents in the format of :meth:`FolderGraph.records`; nested fields use dot notation."""
        scalars_expr = _texts(
            [name for name in DOCUMENT_RECORD if name not in ("edge_counts", "imports")]
        )
        counts_expr = "transform(map_entries(edge_counts), n -> concat('edge_counts.', n.key, '=', n.value))"
        imports_expr = (
            "transform(imports, (name, place) -> concat('imports.', place, '=', name))"
        )
        properties_expr = f"flatten(array_compact(array({scalars_expr}, {counts_expr}, {imports_expr})))"
        return _to_record_listing(
            self._documents.read(), COLLECTION, ["file_id", "''", "''"], properties_expr
        )


def _texts(columns: list[str]) -> str:
    return f"""array({", ".join(f"concat('{name}=', {name})" for name in columns)})"""


def _to_record_listing(
    df: DataFrame, record_kind: str, key_exprs: list[str], properties_expr: str
) -> DataFrame:
    listing = df.selectExpr(
        f"'{record_kind}'", *key_exprs, f"sort_array(array_compact({properties_expr}))"
    )
    return listing.toDF("record_kind", "record_id", "src_id", "dst_id", "properties")
