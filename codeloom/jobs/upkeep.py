"""Maintenance jobs for topics and stores: validation, compaction, ingestion, cleanup, rebuild and replay."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from codeloom.operators import audit, sweep, validation
from codeloom.operators.decoding import decode_edges, decode_nodes
from codeloom.operators.encoding import stored_messages
from codeloom.operators.metadata import current_documents
from codeloom.operators.topic_upkeep import cut
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import count_by, union_all, with_counts
from codeloom.plans.staging import stage_measured
from codeloom.sources import schemas
from codeloom.sources.message_formats import EDGES, METADATA, NODES, TOPICS, Topic
from codeloom.sources.outputs import write_table
from codeloom.sources.stores import Stores
from codeloom.sources.topics import TopicReader, Topics
from codeloom.streaming.ingest import (
    DeadLetterRouter,
    edge_ingest,
    metadata_ingest,
    node_ingest,
)

_COMPARED_FIELDS = {
    "nodes": list(schemas.NODE),
    "edges": list(schemas.EDGE),
    "documents": [
        *(name for name in schemas.DOCUMENT if name != "edge_counts"),
        *(f"edge_counts.{name}" for name in schemas.EDGE_COUNT_COLUMNS.values()),
    ],
}


def validate_topics(topics: TopicReader, path: str) -> DataFrame:
    """Write the schema violations in all four topics, and valid and invalid message counts per topic."""
    violations = union_all(
        validation.violations(topics.read(topic), topic) for topic in TOPICS
    )
    saved_violations = write_table(violations, f"{path}/violations")
    write_table(
        validation.validity_counts(topics.read(*TOPICS), saved_violations),
        f"{path}/counts",
        "json",
    )
    return saved_violations


def tidy_topics(
    topics: TopicReader, path: str, now: datetime | None = None
) -> dict[Topic, DataFrame]:
    """Write a copy of each topic with its cleanup policy applied: log compaction or time-based retention."""
    return {
        topic: write_table(cut(topics.read(topic), topic, now), f"{path}/{topic.name}")
        for topic in TOPICS
    }


def route_dead_letters(topics: TopicReader, stores: Stores) -> DataFrame:
    """Update the dead-letter tables from the node and edge topics, and return all dead-letter rows."""

    def route_topic(
        topic: Topic, decode: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        checkpoint = f"{stores.checkpoints}/dead_letters/{topic.name}"
        DeadLetterRouter(
            decode(topics.stream(topic)), stores.dead_letters(topic), checkpoint
        ).drain()
        return stores.dead_letters(topic).read()

    tasks = (
        partial(route_topic, NODES, decode_nodes),
        partial(route_topic, EDGES, decode_edges),
    )
    return union_all(run_concurrently(stores.spark, *tasks))


def drain_into_stores(topics: TopicReader, stores: Stores) -> None:
    """Upsert all pending node, edge and metadata messages, processing the three topics concurrently."""
    run_concurrently(
        stores.spark,
        lambda: node_ingest(topics, stores).drain(),
        lambda: edge_ingest(topics, stores).drain(),
        lambda: metadata_ingest(topics, stores).drain(),
    )


def synchronise(topics: TopicReader, stores: Stores, entries: DataFrame) -> DataFrame:
    """Ingest pending messages, then delete and return the elements of old file versions.

    The mirror databases receive one initial full load, then only the incremental changes
    from each batch and the deletes of stale elements.
    """
    stores.copy_to_mirror()
    drain_into_stores(topics, stores)
    stale = sweep.stale_elements(
        stores.nodes.read(), stores.edges.read(), entries, may_repeat=False
    )
    return stores.delete_elements(stale)


def run_maintenance_cycle(
    topics: TopicReader, stores: Stores, entries: DataFrame
) -> DataFrame:
    """Ingest pending messages, delete stale elements, then reconcile each file against its document."""
    deleted = synchronise(topics, stores, entries)
    documents = stores.documents.read()
    file_stats = with_counts(
        entries.select("rel_path", "file_id", "content_hash"),
        "file_id",
        nodes_swept=deleted.filter("element_kind = 'node'"),
        edges_swept=deleted.filter("element_kind = 'edge'"),
        nodes=stores.nodes.read(),
        edges=stores.edges.read(),
    )
    expected = current_documents(
        documents,
        "file_hash AS doc_hash",
        "num_ast_nodes AS doc_nodes",
        "num_edges AS doc_edges",
    )
    return file_stats.join(expected, "file_id", "left").selectExpr(
        "rel_path",
        "* EXCEPT (rel_path, content_hash)",
        "(doc_hash = content_hash AND doc_nodes = nodes AND doc_edges = edges) IS true AS in_sync",
    )


def rebuild_graph(topics: TopicReader, stores: Stores) -> DataFrame:
    """Truncate the graph, reload it from the earliest offsets of its topics, and return per-file counts.

    Rows that bypassed the topics (written by a backfill or from file save events) are published first.
    """
    if stores.is_ahead_of_topics():
        if not isinstance(topics, Topics):
            raise ValueError(
                "the stores hold rows that these read-only topics lack; a rebuild would lose them"
            )
        # Ingest pending messages first: they are newer than those rows and must not be overwritten by them.
        drain_into_stores(topics, stores)
        topics.publish(
            stored_messages(*(df.filter("msg_offset IS NULL") for df in stores.read()))
        )
        stores.set_ahead_of_topics(False)
    nodes_before, edges_before, _ = stores.read()
    stores.forget_progress(NODES, EDGES)
    for table in (stores.loaded, stores.edges, stores.nodes):
        table.clear()
    run_concurrently(
        stores.spark,
        lambda: node_ingest(topics, stores).drain(),
        lambda: edge_ingest(topics, stores).drain(),
    )
    return count_by(
        ["file_id"],
        nodes_before=nodes_before,
        edges_before=edges_before,
        nodes_after=stores.nodes_and_placeholders(),
        edges_after=stores.edges.read(),
    )


def replay_topics(topics: TopicReader, stores: Stores) -> DataFrame:
    """Replay every message from the earliest offsets and return a summary of the changes per store.

    Raises ``RuntimeError`` if any store contains duplicate keys afterwards.
    """
    before = stores.read()
    stores.forget_progress(NODES, EDGES, METADATA)
    drain_into_stores(topics, stores)
    merge_stats = union_all(
        audit.merge_effect(old, new, table.key, fields).selectExpr(
            f"'{name}' AS store_name", "*"
        )
        for (name, fields), table, old, new in zip(
            _COMPARED_FIELDS.items(),
            (stores.nodes, stores.edges, stores.documents),
            before,
            stores.read(),
        )
    )
    staged = stage_measured(merge_stats, "sum(repeated_keys) AS repeated_keys")
    if staged.metrics["repeated_keys"]:
        raise RuntimeError(
            f"{staged.metrics['repeated_keys']} keys are stored more than once"
        )
    return staged.rows.drop("repeated_keys")
