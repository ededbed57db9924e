"""Check that jobs restarted after a failure produce the same results as an uninterrupted run."""

import json
import logging
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from codeloom.jobs import recovery, sweeps, upkeep
from codeloom.operators import stream_logs
from codeloom.plans.staging import stage
from codeloom.queries import sql
from codeloom.sources.databases import FolderGraph
from codeloom.sources.message_formats import NODES, TOPICS
from codeloom.sources.outputs import read_summary
from codeloom.sources.stores import Stores
from codeloom.sources.tables import read_tables
from codeloom.sources.topics import ExportedTopics, FolderTopics
from codeloom.streaming import ingest
from tests.support.awkward_rows import START
from tests.support.tables import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    save_rows,
)

OLD_FILES = {
    "a.py": b"x = f(1)\ny = x\n",
    "b.py": b"def g(): pass\n",
    "c.py": b"def (\n",
}
NEW_FILES = OLD_FILES | {"a.py": b"import os\n", "c.py": b"mended = True\n"}


@contextmanager
def stopped_at(target: str, error: type[Exception]):
    def inject_failure(*_):
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        error, match="stopped on purpose"
    ) as exc_info:
        patch.setattr(target, inject_failure)
        yield exc_info


def message(offset: int, value) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "msg_time": START,
        "msg_value": json.dumps(value),
    }


def test_compaction_never_reuses_offsets_and_streams_resume(spark, tmp_path):
    def publish(*nodes):
        messages = [
            (key, node_type and json.dumps({"node": {"id": key, "type": node_type}}))
            for key, node_type in nodes
        ]
        topics.publish(
            {NODES: create_df(spark, messages, "msg_key string, msg_value string")}
        )
        return {row.msg_offset for row in topics.read(NODES).collect()}

    topics = FolderTopics(spark, f"{tmp_path}/topics")
    stores = Stores(spark, f"{tmp_path}/stores")
    used_offsets = publish(("a", "Name"), ("a", "Call"), ("b", "Name"), ("b", None))
    ingest.node_ingest(topics, stores).drain()
    with stopped_at("codeloom.jobs.recovery.drain_into_stores", OSError):
        recovery.compact_and_verify_recovery(topics, f"{tmp_path}/report")
    elements_df = recovery.compact_and_verify_recovery(topics, f"{tmp_path}/report")
    outcomes_df = elements_df.select(
        "element_id", "messages_before", "messages_after", "outcome"
    )
    assert sorted(map(tuple, outcomes_df.collect())) == [
        ("a", 2, 1, "same"),
        ("b", 1, 0, "lost"),
    ]
    summary = read_summary(spark, f"{tmp_path}/report/summary")
    assert [
        summary[phase]["cpg.nodes"]["messages"] for phase in ("before", "after")
    ] == [4, 1]
    assert f"{tmp_path}/topics/cpg.nodes" in summary["superseded"]
    assert not any(
        path in file
        for path in summary["superseded"]
        for file in topics.read(*TOPICS).inputFiles()
    )

    assert max(publish(("a", "Load"))) > max(used_offsets)
    ingest.node_ingest(topics, stores).drain()
    assert dict(stores.nodes.read().select("node_id", "node_type").collect()) == {
        "a": "Load",
        "b": "Name",
    }


def test_reseed_restores_all_fields_and_is_idempotent(spark, data_dir, tmp_path):
    nodes_df, edges_df, documents_df = read_tables(
        spark, data_dir, "graph_nodes", "graph_edges", "file_documents"
    )
    stores = Stores(spark, f"{tmp_path}/original").restore(
        nodes_df, edges_df, documents_df
    )
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    with stopped_at("codeloom.jobs.recovery.drain_into_stores", OSError):
        recovery.reseed(topics, stores, str(tmp_path))
    assert (
        recovery.reseed(topics, stores, str(tmp_path)).filter("NOT reseeded").isEmpty()
    )
    assert not any(read_summary(spark, f"{tmp_path}/summary")["appended"].values())
    rebuilt_dfs = Stores(spark, f"{tmp_path}/stores").read()
    assert_same_rows(
        rebuilt_dfs[0].select(nodes_df.columns), nodes_df.distinct().dropna(thresh=2)
    )
    assert_same_rows(rebuilt_dfs[1].select(edges_df.columns), edges_df.distinct())
    first_documents_sql = "SELECT * EXCLUDE (doc_id) FROM file_documents QUALIFY doc_id = min(doc_id) OVER (PARTITION BY file_id)"
    assert_same_rows(
        rebuilt_dfs[2].select(documents_df.columns[1:]),
        run_sql(data_dir, first_documents_sql),
    )


def test_backlog_drains_in_bounded_batches_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("codeloom.sources.tables.BATCH_BYTES_PER_TASK", 1)
    save_rows(
        tmp_path,
        "node_messages",
        [message(n, {"node": {"id": str(n)}}) for n in range(3)],
        files=3,
    )
    topics = ExportedTopics(spark, str(tmp_path))
    stores = Stores(spark, f"{tmp_path}/stores")
    failing_job = ingest.node_ingest(topics, stores)
    original_apply = failing_job.apply
    failing_job.apply = lambda batch_df, batch_id: (
        1 / 0 if batch_id else original_apply(batch_df, batch_id)
    )
    with pytest.raises(StreamingQueryException):
        failing_job.drain()
    ingest.node_ingest(topics, stores).drain()
    assert sorted(row[:3] for row in failing_job.batches().collect()) == [
        (0, 1, 1),
        (1, 2, 1),
        (2, 2, 1),
    ]


def test_sweep_interrupted_after_edge_deletion_completes_on_retry(
    spark, data_dir, tmp_path, monkeypatch
):
    nodes_df, edges_df, manifest_df = read_tables(
        spark, data_dir, "graph_nodes", "graph_edges", "manifest_entries"
    )
    stores = Stores(spark, f"{tmp_path}/stores").restore(nodes_df, edges_df)
    dry_run_report = sweeps.sweep_generations(
        stores, manifest_df, f"{tmp_path}/report", dry_run=True
    )
    assert dry_run_report.leftovers["stale_nodes"] and not dry_run_report.passed
    assert all(
        row["edges_after"] == row["edges_before"]
        for row in collect_rows(dry_run_report.files)
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stores.nodes, "delete", lambda _: 1 / 0)
        sweeps.sweep_generations(stores, manifest_df, f"{tmp_path}/report")
    report = sweeps.sweep_generations(stores, manifest_df, f"{tmp_path}/report")
    expected_sql = f"SELECT rel_path, nodes_after, edges_after FROM ({sql.build_query_sql('generation_sweep')})"
    assert_same_rows(
        report.files.select("rel_path", "nodes_after", "edges_after"),
        run_sql(data_dir, expected_sql),
    )
    assert report.leftovers["stale_nodes"] == report.leftovers["stale_edges"] == 0


def test_metadata_stream_resumes_and_applies_batches_exactly_once(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "codeloom.streaming")
    topics = ExportedTopics(spark, str(tmp_path))
    stores = Stores(spark, f"{tmp_path}/stores")
    save_rows(
        tmp_path,
        "metadata_messages",
        [message(5, {"file_id": "f", "loc": 5}), message(6, "noise")],
    )
    with stopped_at(
        "codeloom.streaming.job.filesystem.write_json", StreamingQueryException
    ):
        ingest.metadata_ingest(topics, stores).drain()

    failing_job = ingest.metadata_ingest(topics, stores)
    original_apply_once = failing_job._apply_once
    failing_job._apply_once = lambda *args: original_apply_once(*args) or 1 / 0
    with pytest.raises(StreamingQueryException):
        failing_job.drain()

    save_rows(
        tmp_path,
        "metadata_messages",
        [message(4, {"file_id": "f", "loc": 4}), message(7, {"file_id": "g"})],
    )
    job = ingest.metadata_ingest(topics, stores)
    job.drain()
    ingest.metadata_ingest(topics, stores).drain()

    assert sorted(map(tuple, job.batches().collect())) == [
        (0, 2, 1, 1, None),
        (1, 3, 2, 0, None),
    ]
    documents_df = job.document_runs().select("file_id", "loc", "messages")
    assert sorted(map(tuple, documents_df.collect())) == [("f", 5, 2), ("g", None, 1)]
    log_lines = [
        (1, n, r.message)
        for n, r in enumerate(caplog.records)
        if r.name.startswith("codeloom")
    ]
    runs_df = stream_logs.runs(
        create_df(spark, log_lines, "log_id bigint, line_no bigint, log_line string")
    )
    assert [row.resume_kind for row in runs_df.orderBy("run_no").collect()] == [
        "initial",
        "repeated",
        "resumed",
        "idle",
    ]


def test_running_stream_processes_new_messages(spark, tmp_path):
    stores = Stores(spark, f"{tmp_path}/stores")
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    query = ingest.node_ingest(topics, stores).start("1 second")
    try:
        for node_type in ("Name", "Call"):
            value = json.dumps({"node": {"id": "a", "type": node_type}})
            topics.publish(
                {
                    NODES: create_df(
                        spark, [("a", value)], "msg_key string, msg_value string"
                    )
                }
            )
            # Wait twice: the first call can return early if the topic was polled just before the publish.
            query.processAllAvailable()
            query.processAllAvailable()
            assert [row["node_type"] for row in collect_rows(stores.nodes.read())] == [
                node_type
            ]
    finally:
        query.stop()


def test_placeholders_are_resolved_and_dead_letters_are_deduplicated(spark, tmp_path):
    def read_node_types():
        return {
            row.node_id: row.node_type
            for row in stores.nodes_and_placeholders().collect()
        }

    topics = ExportedTopics(spark, str(tmp_path))
    stores = Stores(spark, f"{tmp_path}/stores")
    save_rows(
        tmp_path,
        "edge_messages",
        [message(0, {"edge": {"id": "e", "src_id": "a", "dst_id": "b"}})],
    )
    ingest.edge_ingest(topics, stores).drain()
    assert read_node_types() == {"a": None, "b": None}
    for _ in range(2):
        save_rows(
            tmp_path,
            "node_messages",
            [message(0, {"node": {"id": "a", "type": "Call"}}), message(1, [])],
        )
        ingest.node_ingest(topics, stores).drain()
    upkeep.rebuild_graph(topics, stores)
    assert read_node_types() == {"a": "Call", "b": None}
    assert [
        row["reason"] for row in collect_rows(stores.dead_letters(NODES).read())
    ] == ["not_object"]
