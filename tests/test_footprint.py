"""Tests that large jobs avoid shuffling wide rows and keep disk usage low."""

import gc
import gzip
import json
import random
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from codeloom.analysis import hierarchy
from codeloom.analysis.reaching_definitions import reaching_definitions
from codeloom.operators import inspection, syntax
from codeloom.operators.discovery import kept_files
from codeloom.plans import masks, sizing, skew, traversal
from codeloom.plans.grouping import summarise
from codeloom.plans.staging import stage
from codeloom.queries import sql, streams
from codeloom.sources import databases, event_files, message_formats, schemas
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.mirror import Mirror
from codeloom.sources.stores import Stores, merge_messages
from codeloom.streaming import ingest
from tests.support.tables import (
    assert_same_rows,
    create_df,
    collect_rows,
    create_source_files_df,
)


def plan_of(rows):
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def get_operator_input_columns(operator_name, *plans):
    """Return the input columns of each physical plan operator with the given name."""
    inputs = re.findall(
        rf"^\(\d+\) {operator_name}\b.*\nInput \[\d+\]: (.*)",
        "\n".join(plans),
        re.MULTILINE,
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_shuffled_columns(*plans):
    return set().union(*get_operator_input_columns("Exchange", *plans))


@pytest.fixture
def plans(spark, monkeypatch):
    """Treat every table as too large to broadcast and capture the query plan of each Parquet write."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        captured_plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr("codeloom.plans.masks.MIN_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield captured_plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_staged_ids_compress_to_under_16_bytes_each(spark):
    ids_df = stage(spark.range(20_000).selectExpr("left(sha1(string(id)), 24) AS id"))
    assert (
        sum(
            Path(file.removeprefix("file://")).stat().st_size
            for file in ids_df.inputFiles()
        )
        < 16 * 20_000
    )


def test_large_batch_merge_does_not_shuffle_full_rows(
    spark, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 500)
    node_table = Stores(spark, str(tmp_path)).nodes
    rng = random.Random(1)
    latest_offsets = {}
    for offsets, keys in (
        (range(0, 9000, 3), [*range(2000), *[0] * 1000]),
        (range(1, 9000, 60), range(3000)),
    ):
        messages = [
            (str(rng.choice(keys)), f"line {offset}", offset, 0) for offset in offsets
        ]
        batch_df = create_df(
            spark,
            messages,
            "node_id string, code_line string, msg_offset bigint, msg_partition int",
        )
        merge_messages(node_table, stage(batch_df.coalesce(1)), offsets[0])
        for key, _, offset, _ in messages:
            latest_offsets[key] = max(offset, latest_offsets.get(key, 0))
    expected = [
        {"node_id": key, "code_line": f"line {offset}"}
        for key, offset in latest_offsets.items()
    ]
    assert_same_rows(node_table.read().select("node_id", "code_line"), expected)
    assert get_shuffled_columns(*plans) and get_shuffled_columns(*plans).isdisjoint(
        {"node_id", "code_line"}
    )


def test_read_after_large_upserts_and_deletes_does_not_shuffle(spark, tmp_path, plans):
    table, state, snapshots = (
        KeyedTable(spark, str(tmp_path), {"key": "int", "value": "int"}, ["key"]),
        {},
        [],
    )
    for step, keys in enumerate(
        [range(3000), range(0, 3000, 7), range(2500, 3500), range(2800), range(200)]
    ):
        df = create_df(spark, [(key, step) for key in keys], "key int, value int")
        if step % 2:
            table.delete(df)
            state = {key: value for key, value in state.items() if key not in keys}
        else:
            table.upsert(df)
            state = state | dict.fromkeys(keys, step)
        snapshots.append((table.read(), state))
    for df, expected in snapshots:
        assert not get_shuffled_columns(plan_of(df))
        assert_same_rows(
            df, [{"key": key, "value": value} for key, value in expected.items()]
        )
    assert not any(
        path in file
        for path in table.superseded_paths()
        for file in table.read().inputFiles()
    )


def test_event_files_are_gzipped_jsonl_with_bounded_line_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(event_files, "LINES_PER_FILE", 40)
    df = spark.range(100, numPartitions=1).selectExpr(
        "string(id) AS msg_key", "to_json(struct(id)) AS msg_value"
    )
    messages = {
        message_formats.NODES: df,
        message_formats.ERRORS: df.filter("msg_key = ''"),
    }
    assert event_files.write_event_files(messages, str(tmp_path)) == {
        "cpg.nodes": 100,
        "cpg.errors": 0,
    }
    parts = [
        gzip.decompress(part.read_bytes()).splitlines()
        for part in tmp_path.glob("*/topic=cpg.nodes/part-*")
    ]
    assert sorted(map(len, parts)) == [20, 40, 40]
    assert sorted(
        json.loads(line)["value"]["id"] for part in parts for line in part
    ) == list(range(100))
    assert_same_rows(
        event_files.read_event_files(spark, str(tmp_path)).drop("topic"), df
    )


def test_cluster_by_makes_rows_with_same_key_contiguous(spark):
    keys = [
        row.key
        for row in skew.cluster_by(
            spark.range(400).selectExpr("id % 40 AS key"), ["key"]
        ).collect()
    ]
    assert (
        len(keys) == 400
        and sum(left != right for left, right in zip(keys, keys[1:])) == 39
    )


def test_reaching_definitions_does_not_shuffle_live_events(spark, plans):
    files_df = kept_files(
        create_source_files_df(
            spark,
            {"a.py": b"def f(a):\n    b = (c := a)\n    return b, c\n    print(a)\n"},
        )
    )
    flows_df = reaching_definitions(
        stage(syntax.syntax_rows(files_df, ["file_id", *syntax.NODE_COLUMNS]))
    )
    assert sorted(row["var_name"] for row in collect_rows(flows_df)) == ["a", "b", "c"]
    assert get_shuffled_columns(*plans).isdisjoint({"sees_entry", "is_last"})


def test_intra_file_traversal_never_splits_a_file_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("codeloom.plans.blocks.ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(
        traversal, "_keep_best", lambda *_: pytest.fail("a file was cut in two")
    )
    edges = spark.range(1800).selectExpr(
        "string(id) AS src", "string(id + 300) AS dst", "id % 300 AS locality"
    )
    seeds = spark.range(300).selectExpr(
        "string(id) AS vertex", "string(id) AS origin", "0 AS hops", "id AS locality"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    try:
        actual = collect_rows(traversal.all_origins(edges, seeds))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(
        actual,
        [
            {"vertex": str(n), "origin": str(n % 300), "hops": n // 300}
            for n in range(2100)
        ],
    )


def test_restore_from_export_does_not_shuffle_full_rows(spark, tmp_path, plans):
    schema = "node_id string, node_label string, code_line string"
    rows = [("a", "x", None), ("a", None, "x"), ("b", None, None), ("b", "", None)]
    stores = Stores(spark, str(tmp_path)).restore(
        nodes=create_df(spark, rows * 3, schema)
    )
    assert_same_rows(
        stores.nodes.read().select("node_id", "node_label", "code_line"),
        create_df(spark, rows, schema),
    )
    assert "code_line" not in get_shuffled_columns(*plans)


def test_folder_graph_read_does_not_shuffle_edges(spark, tmp_path, plans):
    graph = databases.FolderGraph(spark, str(tmp_path))
    edges_df = spark.range(20).selectExpr(
        "string(id) AS id", "'a' AS src_id", "'b' AS dst_id", "'AST' AS type"
    )
    graph.merge_edges(edges_df)
    graph.delete_edges(edges_df.filter("length(id) = 2"))
    assert "src_id" not in get_shuffled_columns(plan_of(graph.records()))
    assert sorted(row["record_id"] for row in collect_rows(graph.records())) == list(
        "0123456789ab"
    )


def test_parser_rarely_triggers_garbage_collection():
    batch = pa.record_batch(
        {"path": ["a.py"], "id": ["a"], "hash": ["h"], "bytes": [b"x = f(1)\n" * 3000]}
    )
    gc.collect()
    threshold = gc.get_threshold()
    collections_before = gc.get_stats()[0]["collections"]
    assert (
        sum(map(len, syntax._parse_batches({"node_id": "string"}, iter([batch]))))
        == 21_001
    )
    assert (
        gc.get_stats()[0]["collections"] - collections_before <= 2
        and gc.get_threshold() == threshold
    )


def test_mirror_writes_edges_once_and_stores_only_missing_endpoints(
    spark, tmp_path, plans
):
    def create_edges(start, end, edge_type):
        columns = (
            "id AS edge_id",
            "id AS src_id",
            "id + 1 AS dst_id",
            f"'{edge_type}' AS edge_type",
        )
        return stage(
            schemas.conform_to_schema(
                spark.range(start, end).selectExpr(*columns), schemas.EDGE
            )
        )

    def read_written_ids(table_name):
        return spark.read.schema("id string").parquet(f"{tmp_path}/{table_name}/v*")

    graph = databases.FolderGraph(spark, str(tmp_path))
    ast_df = create_edges(0, 40, "AST")
    cfg_df = create_edges(35, 45, "CFG")
    mirror = Mirror(graph)
    mirror.merge_nodes(
        schemas.conform_to_schema(spark.range(44).toDF("node_id"), schemas.NODE)
    )
    assert [mirror.merge_edges(ast_df), mirror.merge_edges(cfg_df)] == [40, 10]
    assert [
        read_written_ids("edges").count(),
        read_written_ids("ends").distinct().count(),
    ] == [50, 2]
    assert sorted(row["properties"] for row in collect_rows(graph.records())) == sorted(
        [[f"id={n}"] for n in range(46)]
        + [[f"id={n}", "type=AST" if n < 35 else "type=CFG"] for n in range(45)]
    )


def test_ingest_forwards_latest_records_without_shuffle(spark, tmp_path, plans):
    schema = schemas.NODE | {"topic": "string", **schemas.MESSAGE, "reason": "string"}
    stores = Stores(spark, str(tmp_path))
    forwarded_dfs = []
    dead_letters = stores.dead_letters(message_formats.NODES)
    for messages in (
        [("a", 5, 0), ("b", 1, 0)],
        *[[("a", 2, 0), ("b", 3, 0), ("b", 4, 0), ("b", 4, 0)]] * 2,
    ):
        batch_df = schemas.conform_to_schema(
            create_df(
                spark, messages, "node_id string, msg_offset bigint, msg_partition int"
            ),
            schema,
        )
        ingest.GraphIngest(
            batch_df, stores.nodes, dead_letters, str(tmp_path), forwarded_dfs.append
        ).apply(batch_df, 0)
    latest_records = [
        sorted(map(tuple, df.select("node_id", "msg_offset").collect()))
        for df in forwarded_dfs
    ]
    assert latest_records == [[("a", 5), ("b", 1)], [("b", 4)], [("b", 4)]]
    assert not get_shuffled_columns(*map(plan_of, forwarded_dfs))


def test_high_fan_out_block_emits_paths_in_bounded_batches():
    vertices = [f"{i:024}" for i in range(300)]
    columns = [
        vertices + vertices[1:] + vertices[:1],
        [None] * 300 + vertices,
        vertices + [None] * 300,
        [0] * 300 + [1] * 300,
    ]
    cycle_graph = pa.record_batch(columns, ["vertex", "via", "origin", "hops"])
    batches = list(traversal._search_block(1, True, cycle_graph))
    assert max(map(len, batches)) <= 10_000
    paths = [row for batch in batches for row in batch.to_pylist() if row["origin"]]
    actual = sorted(
        (int(row["origin"]), int(row["vertex"]), row["hops"]) for row in paths
    )
    assert actual == [
        (origin, vertex, (vertex - origin) % 300)
        for origin in range(300)
        for vertex in range(300)
    ]


def test_deep_class_hierarchies_are_linearized_in_bounded_batches():
    names = [str(i) for i in range(400)]
    bases = [(name, names[:i][-1:]) for i, name in enumerate(names)]
    hierarchies = pa.array(
        [bases[: i + 1] for i in range(400)],
        pa.map_(pa.string(), pa.list_(pa.string())),
    )
    batches = list(
        hierarchy._linearise(
            iter([pa.record_batch({"class_id": names, "family": hierarchies})])
        )
    )
    assert max(len(batch["classes"].flatten()) for batch in batches) < 21_000
    actual = [row for batch in batches for row in batch.to_pylist()]
    assert actual == [
        {"class_id": name, "classes": names[i::-1]} for i, name in enumerate(names)
    ]


def test_endpoint_status_joins_only_edges_with_missing_endpoints(
    spark, plans, monkeypatch
):
    def lookup_join_spy(rows, *args, **kwargs):
        join_row_counts.append(rows.count())
        return skew.lookup_join(rows, *args, **kwargs)

    join_row_counts = []
    nodes_df = spark.range(1, 1000).selectExpr("string(id) AS node_id")
    edges_df = spark.range(1000).selectExpr(
        "id AS edge_id", "id AS src_id", "id + 1 AS dst_id"
    )
    monkeypatch.setattr(inspection, "lookup_join", lookup_join_spy)
    flagged_df = inspection.with_known_ends(
        nodes_df, schemas.conform_to_schema(edges_df, schemas.EDGE)
    )
    expected = [
        {"edge_id": str(n), "src_known": n > 0, "dst_known": n < 999}
        for n in range(1000)
    ]
    assert_same_rows(flagged_df.select("edge_id", "src_known", "dst_known"), expected)
    assert join_row_counts == [2, 2]


def test_deduplication_stages_full_export_only_above_duplicate_threshold(
    spark, plans, monkeypatch
):
    # Spark's hash function skips nulls, so the first two rows have the same hash.
    rows = [("a", "x", None), ("a", None, "x"), ("b", "", ""), ("c", "y", "z")]
    schema = "id string, label string, code string"
    export_df, expected_df = (
        create_df(spark, data, schema) for data in (rows + rows[1:3], rows)
    )
    staged_dfs = []
    monkeypatch.setattr(
        masks, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    assert_same_rows(masks.distinct_rows(export_df), expected_df)
    assert staged_dfs[0].count() == 5
    monkeypatch.setattr(masks, "MAX_REPEATED_ROWS", 4)
    assert_same_rows(masks.distinct_rows(export_df), expected_df)
    assert staged_dfs[2].count() == 6


def test_maintenance_does_not_repartition_by_deleted_elements_or_full_documents(
    spark, data_dir, plans
):
    streams.drain_and_sweep(spark, data_dir)
    keys = re.findall(r"hashpartitioning\((.*)\)", "\n".join(plans))
    assert keys and not any(
        "element_id" in key or ("imports" in key and "msg_offset" in key)
        for key in keys
    )


def test_sorted_table_write_limits_split_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_SORTED_SPLIT_BYTES", 64 << 10, raising=False)
    df = stage(spark.range(160, numPartitions=16))
    original_max_bytes = spark._jconf.filesMaxPartitionBytes()
    written_df = KeyedTable(
        spark, str(tmp_path), {"id": "bigint"}, ["id"], sort_by="id"
    ).replace(df)
    assert_same_rows(written_df, df)
    assert (
        len(written_df.inputFiles()) == 16
        and spark._jconf.filesMaxPartitionBytes() == original_max_bytes
    )
