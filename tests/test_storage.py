"""Test versioned outputs, keyed tables and topics."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from codeloom.sources import databases, keyed_table
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.message_formats import ERRORS, NODES
from codeloom.sources.outputs import Output, write_table
from codeloom.sources.schemas import MESSAGE, conform_to_schema
from codeloom.sources.topics import FolderTopics, KafkaTopics
from codeloom.streaming.rollup import HashClusteredTable
from tests.support.tables import create_df, collect_rows


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="on purpose"):
        write_table(
            spark.range(3).selectExpr("bigint(raise_error('on purpose')) AS id"),
            str(tmp_path),
        )
    current_df = spark.read.parquet(Output(spark, str(tmp_path)).current_path())
    assert write_table(current_df.filter("id > 0"), str(tmp_path)).count() == 2


@pytest.mark.parametrize("limits", [{"MAX_CHANGE_SETS": 2}, {"REWRITE_MIN_BYTES": 0}])
def test_keyed_table_matches_dict_semantics(spark, tmp_path, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(keyed_table, name, value)
    table = KeyedTable(spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"])
    rng, expected_state, snapshots = random.Random(1), {}, []
    for step, action in enumerate(
        "delete upsert upsert delete upsert clear upsert delete upsert upsert".split()
    ):
        changes = {key: rng.choice([step, None]) for key in rng.sample(range(8), 3)}
        df = create_df(spark, list(changes.items()), "key int, value int")
        if action == "upsert":
            table.upsert(df)
            expected_state = expected_state | changes
        elif action == "delete":
            table.delete(df)
            expected_state = {
                key: value
                for key, value in expected_state.items()
                if key not in changes
            }
        else:
            table.clear()
            expected_state = {}
        snapshots.append((table.read(), expected_state))
    for df, expected in snapshots:
        assert sorted((row["key"], row["value"]) for row in collect_rows(df)) == sorted(
            expected.items()
        )
    active_paths = {
        str(Path(file.removeprefix("file://")).parent)
        for file in table.read().inputFiles()
    }
    assert table.superseded_paths() and active_paths.isdisjoint(
        table.superseded_paths()
    )


@pytest.mark.parametrize("history", [50_000, 500_000])
def test_group_lookup_scan_is_bounded_regardless_of_table_size(
    spark, tmp_path, history
):
    table = HashClusteredTable(
        spark, str(tmp_path), {"id": "bigint", "owner": "bigint"}, ["id"], ["owner"]
    )
    table.replace(
        spark.range(history, numPartitions=1).selectExpr("id", "id DIV 4 AS owner")
    )
    result_df = table.of_groups(spark.range(20).toDF("owner"))
    assert sorted(row.id for row in result_df.collect()) == list(range(80))
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 8000


def test_offsets_increase_after_empty_and_interrupted_runs(
    spark, tmp_path, monkeypatch
):
    def publish(run_id, count):
        messages_df = spark.range(count).selectExpr(
            "string(id) AS msg_key", f"'{run_id}' AS msg_value"
        )
        return topics.publish({NODES: messages_df})

    topics = FolderTopics(spark, str(tmp_path))
    assert topics.read(NODES, ERRORS).isEmpty()
    assert [publish(1, 20), publish(2, 0)] == [{"cpg.nodes": 20}, {"cpg.nodes": 0}]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("codeloom.sources.filesystem.make_folder", lambda *_: 1 / 0)
        publish(3, 20)
    topics = FolderTopics(spark, str(tmp_path))
    publish(4, 20)

    messages = sorted(
        collect_rows(topics.read(NODES)), key=lambda row: row["msg_offset"]
    )
    assert [row["msg_value"] for row in messages] == ["1"] * 20 + ["3"] * 20 + [
        "4"
    ] * 20
    assert len({row["msg_offset"] for row in messages}) == 60
    assert len({(row["msg_key"], row["msg_partition"]) for row in messages}) == 20


def test_publish_does_not_commit_files_from_killed_run(spark, tmp_path):
    topics = FolderTopics(spark, str(tmp_path))
    messages_df = spark.range(5).selectExpr(
        "string(id) AS msg_key", "'sent' AS msg_value"
    )
    uncommitted_path = f"{tmp_path}/{NODES.name}/from-{0:019d}/_temporary/0/task_1_m_0"
    conform_to_schema(
        messages_df.selectExpr("0 AS msg_offset", "'killed' AS msg_value"), MESSAGE
    ).write.parquet(uncommitted_path)
    topics.publish({NODES: messages_df})
    assert [row["msg_value"] for row in collect_rows(topics.read(NODES))] == [
        "sent"
    ] * 5


@pytest.fixture
def connector_writes(monkeypatch, tmp_path):
    """Stub connectors that are not installed, recording the options and rows of each write."""
    writes = []

    def fake_save(writer, **options):
        output_dir = tmp_path / str(len(writes))
        writer.json(str(output_dir))
        lines = (
            line
            for part_file in output_dir.glob("part-*")
            for line in part_file.read_bytes().splitlines()
        )
        writes.append((options, list(map(json.loads, lines))))

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    return writes


def test_kafka_topics_use_connector_schema_and_options(
    spark, monkeypatch, connector_writes
):
    records_df = spark.range(1).selectExpr(
        "binary('k') AS key",
        "binary('{}') AS value",
        "2 AS partition",
        "7L AS offset",
        "now() AS timestamp",
    )
    read_options = []
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, **options: read_options.append(options) or records_df,
    )
    topics = KafkaTopics(spark, "broker.invalid:9092")
    messages_df = topics.read(NODES)
    assert dict(messages_df.dtypes) == {"topic": "string", **MESSAGE}
    assert (
        read_options[0].items()
        >= {"subscribe": "cpg.nodes", "startingOffsets": "earliest"}.items()
    )

    assert topics.publish({NODES: messages_df}) == {"cpg.nodes": 1}
    ((options, written_rows),) = connector_writes
    assert (
        options.items()
        >= {"format": "kafka", "topic": "cpg.nodes", "kafka.acks": "all"}.items()
    )
    assert written_rows == [{"key": "k", "value": "{}"}]
