"""Compact and reseed the topics so that they stay small and the stores can be rebuilt from them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from codeloom.jobs.upkeep import drain_into_stores
from codeloom.operators.decoding import (
    decode_edges,
    decode_metadata,
    decode_nodes,
    filter_valid_messages,
)
from codeloom.operators.encoding import stored_messages
from codeloom.operators.topic_upkeep import cut
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import first_per_key, summarise, union_all
from codeloom.plans.staging import stage
from codeloom.sources import filesystem
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.message_formats import COMPACTED_TOPICS, TOPICS
from codeloom.sources.outputs import (
    Output,
    read_summary,
    write_parquet,
    write_summary,
    write_table,
)
from codeloom.sources.schemas import EDGE_KEY, NODE, POSITION
from codeloom.sources.stores import Stores
from codeloom.sources.topics import FolderTopics, TopicReader, Topics

ELEMENT_KEY = ["element_kind", "element_id", "src_id", "dst_id"]

_TABLE_KEYS = (["node_id"], EDGE_KEY, ["file_id"])
_ELEMENT_PROJECTIONS = (
    ("'node'", "node_id", "''", "''", "node_type", "rel_path"),
    ("'edge'", *EDGE_KEY, "edge_type", "NULL"),
    ("'document'", "file_id", "''", "''", "NULL", "rel_path"),
)


def cut_topics(topics: FolderTopics, now: datetime | None = None) -> None:
    """Compact the topics and expire old errors. Subsequent readers and publishers use the compacted topics."""
    retained = {topic: cut(topics.read(topic), topic, now) for topic in TOPICS}
    run_concurrently(
        topics.spark, *(partial(topics.switch_to, *item) for item in retained.items())
    )


def compact_and_verify_recovery(
    topics: FolderTopics, path: str, now: datetime | None = None
) -> DataFrame:
    """Compact the topics, rebuild scratch stores under ``path``, and return each element's recovery outcome.

    The ``outcome`` is ``same`` if the latest message is retained, ``older`` if only earlier ones are, and
    ``lost`` otherwise. The summary lists each topic's size before and after, and the directories that
    are safe to delete. An interrupted run resumes from its pre-compaction snapshot.
    """
    spark = topics.spark
    snapshot = Output(topics.spark, f"{path}/uncut")
    if not any(snapshot.versions()) or filesystem.exists(
        spark, f"{snapshot.current_path()}/_REPORTED"
    ):
        with snapshot.new_version() as version:
            write_parquet(
                _count_messages_per_element(topics, "messages_before"),
                f"{version.path}/elements",
            )
            filesystem.write_json(spark, f"{version.path}/summary.json", _sizes(topics))
    cut_topics(topics, now)
    stores = _rebuild_stores(topics, f"{path}/stores")

    before = spark.read.parquet(f"{snapshot.current_path()}/elements")
    counts = before.join(
        _count_messages_per_element(topics, "messages_after").drop("winner"),
        ELEMENT_KEY,
        "left",
    )
    elements = counts.join(_elements(stores.read()), ELEMENT_KEY, "left").selectExpr(
        *ELEMENT_KEY,
        "messages_before",
        "coalesce(messages_after, 0) AS messages_after",
        "CASE WHEN position IS NULL THEN 'lost' WHEN position = winner THEN 'same' ELSE 'older' END AS outcome",
        "file_id",
        "file_hash",
    )
    outcomes = write_table(elements, f"{path}/elements")
    summary = {
        "before": read_summary(spark, snapshot.path),
        "after": _sizes(topics),
        "superseded": [*topics.superseded_paths(), *stores.superseded_paths()],
    }
    write_summary(spark, summary, f"{path}/summary")
    filesystem.touch(spark, f"{snapshot.current_path()}/_REPORTED")
    return outcomes


def reseed(topics: Topics, stores: Stores, path: str) -> DataFrame:
    """Publish every stored element that has no valid message, and rebuild scratch stores under ``path``.

    Returns the rebuilt elements with a ``reseeded`` flag. Placeholder nodes are skipped and documents
    are deduplicated by file. The job is idempotent: a rerun appends no messages.
    """
    nodes, edges, documents = stores.read()
    stored = (
        nodes.dropna("all", subset=list(NODE)[1:]),
        edges,
        first_per_key(documents, ["file_id"], ["doc_id"]),
    )
    published_keys = (
        df.select(key).distinct()
        for df, key in zip(_read_valid_messages(topics), _TABLE_KEYS)
    )
    unpublished = (
        df.join(keys, keys.columns, "left_anti")
        for df, keys in zip(stored, published_keys)
    )
    to_publish = run_concurrently(
        topics.spark, *(partial(stage, df) for df in unpublished)
    )
    reseed_log = KeyedTable(
        topics.spark,
        f"{path}/reseeded",
        dict.fromkeys(ELEMENT_KEY, "string"),
        ELEMENT_KEY,
    )
    reseed_log.upsert(_elements(to_publish))
    write_summary(
        topics.spark,
        {"appended": topics.publish(stored_messages(*to_publish))},
        f"{path}/summary",
    )

    rebuilt = _elements(_rebuild_stores(topics, f"{path}/stores").read())
    return rebuilt.join(
        reseed_log.read().selectExpr("*", "true AS is_listed"), ELEMENT_KEY, "left"
    ).selectExpr(
        *ELEMENT_KEY,
        "is_listed IS true AS reseeded",
        "element_type",
        "file_id",
        "rel_path",
        "file_hash",
    )


def _read_valid_messages(topics: TopicReader) -> list[DataFrame]:
    decoders = (decode_nodes, decode_edges, decode_metadata)
    return [
        filter_valid_messages(decode(topics.read(topic)))
        for decode, topic in zip(decoders, COMPACTED_TOPICS)
    ]


def _elements(tables: Iterable[DataFrame]) -> DataFrame:
    """Project stored or decoded nodes, edges and documents to a common schema and union them."""
    return union_all(
        df.selectExpr(
            *projection, "file_id", "file_hash", f"struct({', '.join(POSITION)})"
        ).toDF(
            *ELEMENT_KEY, "element_type", "rel_path", "file_id", "file_hash", "position"
        )
        for df, projection in zip(tables, _ELEMENT_PROJECTIONS)
    )


def _count_messages_per_element(topics: TopicReader, count_col: str) -> DataFrame:
    messages = _elements(_read_valid_messages(topics))
    return summarise(
        messages,
        ELEMENT_KEY,
        f"count(DISTINCT position) AS {count_col}",
        "max(position) AS winner",
    )


def _sizes(topics: TopicReader) -> dict[str, dict[str, int]]:
    messages = (
        topics.read(*TOPICS)
        .selectExpr("topic", *POSITION, "octet_length(msg_value) AS size")
        .distinct()
    )
    sizes = summarise(
        messages, ["topic"], "count(*) AS messages", "coalesce(sum(size), 0) AS bytes"
    ).collect()
    defaults = {topic.name: {"messages": 0, "bytes": 0} for topic in TOPICS}
    return defaults | {
        row.topic: {"messages": row.messages, "bytes": row.bytes} for row in sizes
    }


def _rebuild_stores(topics: Topics, root: str) -> Stores:
    stores = Stores(topics.spark, root)
    stores.forget_progress(*COMPACTED_TOPICS)
    for table in (stores.nodes, stores.edges, stores.documents):
        table.clear()
    drain_into_stores(topics, stores)
    return stores
