"""Run streaming jobs until the exported topics are drained, and return the tables they maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.jobs import recovery, upkeep
from codeloom.operators import inspection
from codeloom.plans.grouping import union_all
from codeloom.plans.staging import scratch_folder
from codeloom.sources import schemas
from codeloom.sources.databases import FolderDocuments, FolderGraph
from codeloom.sources.message_formats import COMPACTED_TOPICS, TOPICS
from codeloom.sources.mirror import Mirror
from codeloom.sources.stores import Stores
from codeloom.sources.tables import read_table, read_tables, stream_table
from codeloom.sources.topics import ExportedTopics, FolderTopics
from codeloom.streaming import ingest, monitors
from codeloom.streaming.saves import SaveBursts

_GRAPH_TABLES = ("graph_nodes", "graph_edges")
_STORE_TABLES = (*_GRAPH_TABLES, "file_documents")


def node_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the node topic into the store and return the resulting nodes."""
    stores = _new_stores(spark).restore(
        nodes=read_table(spark, data_dir, "graph_nodes")
    )
    ingest.node_ingest(ExportedTopics(spark, data_dir), stores).drain()
    return stores.nodes.read().selectExpr(*schemas.NODE)


def edge_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the edge topic into the store and return the edges with their endpoint status."""
    nodes, edges = read_tables(spark, data_dir, *_GRAPH_TABLES)
    stores = _new_stores(spark).restore(nodes, edges)
    ingest.edge_ingest(ExportedTopics(spark, data_dir), stores).drain()
    return inspection.with_known_ends(stores.nodes.read(), stores.edges.read())


def metadata_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metadata topic and return the documents; inserts have an empty ``stored_doc_id``."""
    exported_docs = read_table(spark, data_dir, "file_documents")
    stores = _new_stores(spark).restore(documents=exported_docs)
    ingest.metadata_ingest(ExportedTopics(spark, data_dir), stores).drain()
    existing_ids = exported_docs.selectExpr("doc_id", "doc_id AS exported_id")
    fields = (name for name in schemas.DOCUMENT if name not in ("doc_id", "file_id"))
    return (
        stores.documents.read()
        .join(existing_ids, "doc_id", "left")
        .selectExpr(
            "file_id",
            "coalesce(exported_id, '') AS stored_doc_id",
            *("edge_counts.*" if name == "edge_counts" else name for name in fields),
        )
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route node and edge messages that cannot be applied to the dead-letter tables and return them."""
    rejected_messages = upkeep.route_dead_letters(
        ExportedTopics(spark, data_dir), _new_stores(spark)
    )
    return rejected_messages.selectExpr(
        "topic",
        "msg_partition",
        "msg_offset",
        "reason",
        "msg_time",
        "msg_key",
        "msg_value",
    )


def graph_stream_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph by ingesting all edges before any nodes, and return each node's state."""
    topics = ExportedTopics(spark, data_dir)
    stores = _new_stores(spark)
    ingest.edge_ingest(topics, stores).drain()
    ingest.node_ingest(topics, stores).drain()
    return inspection.node_states(stores.nodes.read(), stores.edges.read())


def rebuild_graph_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the graph from its topics; return each file's graph size before and after."""
    stores = _new_stores(spark).restore(*read_tables(spark, data_dir, *_GRAPH_TABLES))
    return upkeep.rebuild_graph(ExportedTopics(spark, data_dir), stores)


def idempotent_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics twice and report the changes per store; the second pass should be a no-op."""
    topics = ExportedTopics(spark, data_dir)
    stores = _new_stores(spark).restore(*read_tables(spark, data_dir, *_STORE_TABLES))
    return union_all(
        upkeep.replay_topics(topics, stores).selectExpr(
            "store_name", f"{pass_no} AS pass_no", "* EXCEPT (store_name)"
        )
        for pass_no in (1, 2)
    )


def drain_and_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topics, delete stale elements and validate each file against its document."""
    stores = _new_stores(spark).restore(*read_tables(spark, data_dir, *_STORE_TABLES))
    entries = read_table(spark, data_dir, "manifest_entries")
    return upkeep.run_maintenance_cycle(
        ExportedTopics(spark, data_dir), stores, entries
    )


def sync_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror a maintenance cycle to a graph and a document database, and return all their records."""
    folder = scratch_folder(spark, "databases")
    graph = FolderGraph(spark, f"{folder}/graph")
    documents = FolderDocuments(spark, f"{folder}/documents")
    stores = Stores(
        spark, f"{folder}/stores", Mirror(graph, documents), f"{folder}/checkpoints"
    )
    stores.restore(*read_tables(spark, data_dir, *_STORE_TABLES))
    upkeep.synchronise(
        ExportedTopics(spark, data_dir),
        stores,
        read_table(spark, data_dir, "manifest_entries"),
    )
    return graph.records().union(documents.records())


def compact_and_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact copies of the topics and report whether a rebuild still recovers each element."""
    folder = scratch_folder(spark, "recovery")
    topics = FolderTopics(spark, f"{folder}/topics").copy_from(
        ExportedTopics(spark, data_dir), *TOPICS
    )
    return recovery.compact_and_verify_recovery(topics, folder)


def reseed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill copies of the topics from the stores, and return the store contents rebuilt from them."""
    folder = scratch_folder(spark, "reseed")
    topics = FolderTopics(spark, f"{folder}/topics").copy_from(
        ExportedTopics(spark, data_dir), *COMPACTED_TOPICS
    )
    return recovery.reseed(
        topics,
        _new_stores(spark).restore(*read_tables(spark, data_dir, *_STORE_TABLES)),
        folder,
    )


def stream_topic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, files, bytes and late arrivals per topic and hourly event-time window."""
    topics = ExportedTopics(spark, data_dir)
    return monitors.TopicRates(topics, scratch_folder(spark, "rates")).catch_up()


def stream_repo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per top-level directory from each file's latest metadata."""
    topics = ExportedTopics(spark, data_dir)
    return monitors.DirectoryTotals(topics, scratch_folder(spark, "totals")).catch_up()


def stream_broken_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that have failed to parse and whether they have since been fixed."""
    topics = ExportedTopics(spark, data_dir)
    return monitors.BrokenFiles(topics, scratch_folder(spark, "broken")).catch_up()


def stream_generation_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all expected elements arrived, for each file version with at least one received."""
    topics = ExportedTopics(spark, data_dir)
    versions = monitors.GenerationArrivals(
        topics, scratch_folder(spark, "arrivals")
    ).catch_up()
    return versions.filter("nodes_seen + edges_seen > 0")


def stream_early_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between each edge message and the arrival of both its endpoint nodes."""
    topics = ExportedTopics(spark, data_dir)
    return monitors.EdgeWaits(topics, scratch_folder(spark, "waits")).catch_up()


def stream_save_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each path's saves into sessions and identify the one save per session to replay."""
    saves = stream_table(spark, data_dir, "file_saves")
    return SaveBursts(saves, scratch_folder(spark, "bursts")).catch_up()


def _new_stores(spark: SparkSession) -> Stores:
    return Stores(spark, scratch_folder(spark, "stores"))
