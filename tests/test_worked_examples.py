"""Small test cases with hand-written expected rows that share no constants with the library."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from codeloom.operators import syntax
from codeloom.queries.catalog import all_queries
from codeloom.sources.tables import TABLE_SCHEMAS
from tests.support.plain_graph import graph_of
from tests.support.tables import collect_rows, save_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Run a query on the given rows, leaving all other tables empty, and return the selected columns."""

    def run_query(query_name, columns, **tables):
        data_dir = tmp_path_factory.mktemp("example")
        for name in TABLE_SCHEMAS:
            save_rows(data_dir, name, tables.get(name, []))
        rows = collect_rows(all_queries()[query_name](spark, str(data_dir)))
        return sorted(
            (tuple(row[name] for name in columns.split()) for row in rows), key=repr
        )

    return run_query


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def messages(*values, time=NOON):
    rows = ((offset, 0, time, json.dumps(value)) for offset, value in enumerate(values))
    return table("msg_offset msg_partition msg_time msg_value", *rows)


def build_messages(*rows):
    """Build message rows from (partition, offset, key, value) tuples without serializing the values."""
    return table(
        "msg_partition msg_offset msg_key msg_value msg_time",
        *((*row, NOON) for row in rows),
    )


def test_path_exclusions_match_each_rule_and_ignore_near_misses(answer):
    dir_cases = {
        f"pkg/{name}/build/a.py": (name, None)
        for name in "tests test .git __pycache__ build dist".split()
    }
    pattern_cases = {
        "test_a_test.py": "test_*.py",
        "_test.py": "*_test.py",
        "conftest.py": "conftest.py",
        "a/setup.py": "setup.py",
        "_version.py": "_version.py",
        "a_pb2.py": "*_pb2.py",
        "a_pb2_grpc.py": "*_pb2_grpc.py",
    } | dict.fromkeys(
        ["Tests/a.py", "testX.py", "build.py", "aversion.py", "distro/a.py"]
    )
    cases = dir_cases | {
        path: (None, pattern) for path, pattern in pattern_cases.items()
    }
    files = table("rel_path file_bytes", *((path, b"") for path in [*cases, "a.pyi"]))
    actual = answer(
        "path_exclusions", "rel_path excluded_dir excluded_pattern", source_files=files
    )
    assert {row[0]: row[1:] for row in actual} == cases


def test_external_call_ranking_handles_zero_counts_and_ties(answer):
    symbols = [
        *zip(
            "123456",
            ["lonely", "b", "B", "a", "c", None],
            [None, "f", "f", "f", None, "f"],
        )
    ]
    nodes = table(
        "node_id node_label file_id node_type",
        *((*row, "ExternalSymbol") for row in symbols * 2),
    )
    calls = [
        ("e", "s", "2", "CALL"),
        ("f", "s", "2", "CALL"),
        ("g", "s", "5", "CALL"),
        ("h", "s", "4", "call"),
    ]
    edges = table("edge_id src_id dst_id edge_type", *calls)
    actual = answer(
        "external_call_ranking",
        "callee_rank callee files call_sites",
        graph_nodes=nodes,
        graph_edges=edges,
    )
    assert actual == [
        (1, "b", 1, 1),
        (2, "B", 1, 0),
        (3, "a", 1, 0),
        (4, "c", 0, 1),
        (5, "lonely", 0, 0),
    ]


def test_delivery_lag_keeps_microsecond_precision_over_two_thousand_years(answer):
    input_messages = messages(
        {"event_time": "0001-01-01T00:00:00Z"}, time=NOON.replace(microsecond=123_457)
    )
    assert (
        answer("approx_delivery_lag", "approx_lag", node_messages=input_messages)
        == [(63_876_600_000_123_457,)] * 3
    )


def test_counts_above_int32_sum_correctly_or_raise_descriptive_error(answer):
    files = table("rel_path file_bytes", ("wide.py", b"x = x\n" * 46_400))
    summary = dict(answer("revision_summary", "metric baseline", source_files=files))
    assert (
        summary["DFG"]
        == 2_152_960_000
        == summary["edges"] - summary["AST"] - summary["CFG"]
    )
    with pytest.raises(SparkRuntimeException, match="wide.py: num_edges is 2153238399"):
        answer("file_metadata", "num_edges", source_files=files)


def test_memory_error_is_parse_error_only_when_caused_by_parser_limit(monkeypatch):
    def raise_memory_error(*_):
        raise MemoryError

    assert syntax._try_parse("-" * 100_000 + "x")[1] == "MemoryError"
    with monkeypatch.context() as patch, pytest.raises(MemoryError):
        patch.setattr("ast.parse", raise_memory_error)
        syntax._try_parse("x = 1")


def test_store_validation_passes_valid_stores_and_reports_each_fault(answer):
    edge_types = ("AST", "CFG", "DFG", "CALL")
    counts = {"n_ast": 1, "n_cfg": 1, "n_dfg": 1, "n_call": 1}
    valid_stores = {
        "manifest_entries": table("rel_path file_id content_hash", ("a.py", "f", "h")),
        "graph_nodes": table("node_id file_id file_hash", ("n", "f", "h")),
        "graph_edges": table(
            "edge_id edge_type src_id dst_id file_id file_hash",
            *((t, t, *"nnfh") for t in edge_types),
        ),
        "file_documents": table(
            "doc_id file_id file_hash num_ast_nodes num_edges edge_counts",
            (*"dfh", 1, 4, counts),
        ),
    }
    assert answer("verify_stores", "verdict", **valid_stores) == [("PASS",)]
    assert answer("accept_load", "faults verdict load_passed", **valid_stores) == [
        ([], "PASS", True)
    ]
    stale_nodes = table("node_id file_id file_hash", ("n", "f", "old"))
    invalid_stores = valid_stores | {
        "graph_nodes": stale_nodes,
        "graph_edges": valid_stores["graph_edges"][1:] * 2,
    }
    faults = [
        "no_graph",
        "node_count",
        "edge_count",
        "type_count",
        "dangling",
        "stale",
        "duplicate",
    ]
    assert answer("verify_stores", "verdict", **invalid_stores) == [("FAIL",)]
    assert answer("accept_load", "faults verdict load_passed", **invalid_stores) == [
        (faults, "FAIL", False)
    ]


def test_taint_propagates_only_through_supported_expressions(answer):
    calls = "eval(a.x); exec(b[0]); os.system(c + 1); db.execute(d or 1); "
    calls += "eval(str(e), k=f, *g); eval(f'{h}', [i], (j,))"
    source = f"def run(a, b, c, d, e, f, g, h, i, j, k, x, y, z):\n  {calls}\n  v = k\n  eval(v, -x, {{y}})\n  print(z)"
    graph = graph_of("a.py", source.encode())
    actual = answer(
        "parameter_taint",
        "param_name sink_name",
        graph_nodes=graph.nodes,
        graph_edges=graph.edges,
    )
    assert dict(actual) == dict.fromkeys("aefghijk", "eval") | {
        "b": "exec",
        "c": "system",
        "d": "execute",
    }


def test_message_validation_reports_required_type_and_enum_violations(answer):
    actual = answer(
        "validate_messages",
        "topic field_path violation",
        node_messages=messages({"node": {"start_line": None, "end_line": "2"}}),
        edge_messages=messages({"edge": {"type": "ast"}}),
        metadata_messages=messages({"loc": None}),
        error_messages=messages({}),
    )
    required = {
        "cpg.nodes": "file_hash node.id node.type",
        "cpg.edges": "file_hash edge.id edge.src_id edge.dst_id",
        "cpg.metadata": "rel_path file_hash",
        "cpg.errors": "rel_path error_type message",
    }
    envelope = "schema_version event_type event_time file_id"
    missing = {
        (topic, name, "required")
        for topic, fields in required.items()
        for name in f"{envelope} {fields}".split()
    }
    type_violations = {
        ("cpg.nodes", "node.end_line", "type"),
        ("cpg.metadata", "loc", "type"),
    }
    assert set(actual) == missing | type_violations | {
        ("cpg.edges", "edge.type", "enum")
    }


def test_top_directories_break_ties_by_code_point_and_count_excluded_files(answer):
    files = {
        "a/x.py": b"1",
        "a/setup.py": b"22",
        "B/x.py": b"333",
        "tests/x.py": b"4",
        "z.py": b"",
        "c/x.txt": b"5",
    }
    columns = "dir_rank top_dir found excluded included included_bytes"
    assert answer(
        "files_by_top_dir",
        columns,
        source_files=table("rel_path file_bytes", *files.items()),
    ) == [
        (1, "B", 1, 0, 1, 3),
        (2, "a", 2, 1, 1, 1),
        (3, "z.py", 1, 0, 1, 0),
        (4, "tests", 1, 1, 0, 0),
    ]


def test_manifest_diff_treats_move_as_remove_and_add_and_detects_line_ending_changes(
    answer,
):
    old = table(
        "rel_path file_bytes", ("ends.py", b"x\n"), ("from.py", b"y"), ("same.py", b"")
    )
    new = table(
        "rel_path file_bytes",
        ("ends.py", b"x\r\n"),
        ("to.py", b"y"),
        ("same.py", b""),
        ("setup.py", b""),
    )
    assert answer(
        "manifest_diff",
        "rel_path change_kind needs_replay",
        source_files=old,
        revised_files=new,
    ) == [
        ("ends.py", "changed", True),
        ("from.py", "removed", False),
        ("same.py", "unchanged", False),
        ("to.py", "added", True),
    ]


def test_compaction_is_per_partition_and_deletes_key_only_if_latest_is_tombstone(
    answer,
):
    live = build_messages(
        (0, 1, "a", "{}"),
        (0, 2, "a", "{cut"),
        (1, 1, "a", "{}"),
        (0, 3, "back", None),
        (0, 4, "back", ""),
    )
    dropped = build_messages(
        (0, 5, "gone", "{}"), (0, 6, "gone", None), (0, 7, None, "{}")
    )
    actual = answer(
        "compact_topics",
        "msg_key msg_partition msg_value superseded",
        node_messages=live * 2 + dropped,
    )
    assert actual == [("a", 0, "{cut", 1), ("a", 1, "{}", 0), ("back", 0, "", 1)]


def test_error_retention_seven_day_boundary_is_inclusive(answer):
    week_ago = NOON - timedelta(days=7)
    rows = [
        (0, NOON, "[]"),
        (1, week_ago, '{"message": 5}'),
        (2, week_ago - timedelta(microseconds=1), "{}"),
    ]
    errors = table(
        "msg_offset msg_time msg_value msg_partition", *((*row, 0) for row in rows * 2)
    )
    assert answer(
        "error_retention", "msg_offset error_message", error_messages=errors
    ) == [(0, None), (1, "5")]


def test_partition_stats_count_each_redelivery_and_offset_gap_once(answer):
    input_messages = build_messages(
        (0, 3, "a", "é"),
        (0, 3, "a", "é"),
        (0, 4, "A", None),
        (0, 9, None, "abc"),
        (1, 5, None, None),
    )
    columns = "msg_partition messages redelivered first_offset last_offset gaps distinct_keys null_keys value_bytes"
    actual = answer("topic_partition_stats", columns, edge_messages=input_messages)
    assert actual == [(0, 3, 1, 3, 9, 1, 2, 1, 5), (1, 1, 0, 5, 5, 0, 0, 1, 0)]


def test_split_keys_compare_latest_values_with_null_safe_equality(answer):
    partition_0 = build_messages(
        (0, 0, "agree", "old"),
        (0, 1, "agree", None),
        (0, 2, "differ", None),
        (0, 3, None, "x"),
    )
    partition_2 = build_messages(
        (2, 0, "agree", None),
        (2, 1, "differ", ""),
        (2, 2, None, "y"),
        (2, 3, "whole", "z"),
    )
    tables = {
        "node_messages": partition_0 + partition_2 * 2,
        "edge_messages": build_messages((0, 0, "whole", "z")),
    }
    actual = answer(
        "split_keys", "msg_key partition_list messages conflicting", **tables
    )
    assert actual == [("agree", [0, 2], 3, False), ("differ", [0, 2], 2, True)]


def test_topic_head_deduplicates_before_applying_limit(answer):
    nodes = build_messages(
        *[(4, 0, None, None)] * 500, (3, 1, "late", ""), (2, 1, "next", "")
    )
    actual = answer(
        "topic_head",
        "topic message_no msg_key",
        node_messages=nodes,
        error_messages=build_messages((0, 7, "e", "")),
    )
    assert actual == [
        ("cpg.errors", 1, "e"),
        ("cpg.nodes", 1, None),
        ("cpg.nodes", 2, "next"),
    ]


def test_duplicate_ids_distinguish_exact_duplicates_from_conflicts(answer):
    actual = answer(
        "duplicate_ids",
        "store_name element_id copies variants",
        graph_nodes=table("node_id file_hash", ("n", None), ("n", None), ("N", "h")),
        graph_edges=table("edge_id src_id dst_id", "eab", "eab", "eba"),
        file_documents=table("doc_id file_id file_hash", "1fh", ("2", "f", None)),
    )
    assert actual == [
        ("documents", "f", 2, 2),
        ("edges", "e", 3, 2),
        ("nodes", "n", 2, 1),
    ]


def test_edge_types_break_ties_by_code_point_with_nulls_last(answer):
    rows = [
        (*"1ab", "cfg", "f"),
        (*"2ab", "CFG", None),
        (*"3ab", None, "f"),
        (*"4ab", "x", "f"),
        (*"4ba", "x", "g"),
    ]
    edges = table("edge_id src_id dst_id edge_type file_id", *rows, rows[0])
    actual = answer(
        "edges_by_type", "type_rank edge_type edges files edge_share", graph_edges=edges
    )
    assert actual == [
        (1, "x", 2, 2, 0.4),
        (2, "CFG", 1, 0, 0.2),
        (3, "cfg", 1, 1, 0.2),
        (4, None, 1, 1, 0.2),
    ]


def test_placeholders_exclude_nodes_with_any_property_and_count_self_loops_in_and_out(
    answer,
):
    nodes = table(
        "node_id end_line", ("bare", None), ("unlinked", None), ("described", 0)
    )
    self_loop = ("1", "bare", "bare", None)
    dangling_edge = ("2", "described", "absent", "g")
    edges = table(
        "edge_id src_id dst_id file_id",
        self_loop,
        dangling_edge,
        dangling_edge,
        ("3", "described", "absent", "f"),
    )
    columns = "node_id node_state out_edges in_edges edge_file_id"
    actual = answer(
        "placeholder_endpoints", columns, graph_nodes=nodes, graph_edges=edges
    )
    assert actual == [("absent", "missing", 0, 2, "f"), ("bare", "bare", 1, 1, None)]


def test_repo_totals_use_first_document_per_file_without_int32_overflow(answer):
    rows = [
        ("10", "f", 2_000_000_000, {"n_ast": 3}),
        ("9", "f", 1, {"n_cfg": 1}),
        ("2", "g", 2_000_000_000, None),
    ]
    documents = table("doc_id file_id loc edge_counts", *rows)
    assert answer(
        "repo_totals", "files loc edges n_ast n_cfg", file_documents=documents
    ) == [(2, 4 * 10**9, 0, 3, 0)]


def test_generation_counts_group_null_keys_but_do_not_count_null_hash_as_generation(
    answer,
):
    nodes = table(
        "node_id file_id file_hash", "afh", "afh", ("b", "f", None), ("c", None, None)
    )
    edges = table(
        "edge_id src_id dst_id file_id file_hash", "eabfi", "ebafi", (*"xab", None, "h")
    )
    columns = "file_id file_hash nodes edges file_nodes file_edges file_generations"
    assert answer(
        "generation_counts", columns, graph_nodes=nodes, graph_edges=edges
    ) == [
        ("f", "h", 1, 0, 2, 2, 2),
        ("f", "i", 0, 2, 2, 2, 2),
        ("f", None, 1, 0, 2, 2, 2),
        (None, "h", 0, 1, 1, 1, 1),
        (None, None, 1, 0, 1, 1, 1),
    ]


def test_sweep_retains_null_hashes_and_unlisted_files_except_detached_edges(answer):
    edge_rows = ["1aafo", "2ubgo", (*"3baf", None), "4anfh", "5bbfo"]
    stores = {
        "manifest_entries": table("rel_path file_id content_hash", ("f.py", "f", "h")),
        "graph_nodes": table(
            "node_id file_id file_hash", "afh", "bfo", "bfo", ("n", "f", None), "ugo"
        ),
        "graph_edges": table("edge_id src_id dst_id file_id file_hash", *edge_rows * 2),
    }
    assert answer("sweep_dry_run", "element_id reason current_hash", **stores) == [
        ("1", "stale", "h"),
        ("2", "detached", None),
        ("3", "detached", "h"),
        ("5", "stale", "h"),
        ("b", "stale", "h"),
    ]
    columns = "nodes_before edges_before stale_nodes stale_edges detached_edges nodes_after edges_after"
    assert answer("generation_sweep", columns, **stores) == [(3, 4, 1, 2, 1, 2, 1)]


def test_upsert_uses_latest_valid_message_and_dead_letters_report_first_failure(answer):
    older = '{"node": {"id": "n", "type": "Old", "label": "x"}}'
    newer = '{"node": {"id": "n", "type": 7}}'
    invalid_values = [None, "", f"{older} {older}", '{"node": {"id": null}}']
    input_messages = build_messages(
        (0, 1, "n", older),
        (1, 1, None, newer),
        *((0, 2 + i, "n", value) for i, value in enumerate(invalid_values)),
    )
    existing_nodes = table(
        "node_id node_type node_label", ("n", "Stored", "y"), ("other", "Stored", "z")
    )
    actual = answer(
        "node_stream_upsert",
        "node_id node_type node_label",
        node_messages=input_messages * 2,
        graph_nodes=existing_nodes,
    )
    assert actual == [("n", "7", None), ("other", "Stored", "z")]
    actual = answer(
        "dead_letters", "msg_offset reason", node_messages=input_messages * 2
    )
    assert actual == [
        (2, "no_value"),
        (3, "not_object"),
        (4, "not_object"),
        (5, "missing_id"),
    ]


def test_topic_rates_use_hourly_utc_windows_and_ten_minute_lag_is_not_late(answer):
    times = ["11:50:00Z", "11:49:59.999999Z", "17:30:00+05:30", "12:00:00"]
    input_messages = messages(*({"event_time": f"2025-03-03T{time}"} for time in times))
    actual = answer(
        "stream_topic_rates",
        "messages files late_messages hour_start",
        error_messages=input_messages * 2,
    )
    assert actual == [(1, 0, 0, NOON), (2, 0, 1, NOON - timedelta(hours=1))]


def test_save_burst_includes_exact_five_minute_gap_and_replays_last_arrival(answer):
    session_gap = timedelta(minutes=5)
    microsecond = timedelta(microseconds=1)
    rows = [
        (9, NOON, None),
        (2, NOON + session_gap, b"x"),
        (3, NOON + 2 * session_gap + microsecond, None),
    ]
    saves = table(
        "save_id saved_at file_bytes rel_path", *((*row, "a.txt") for row in rows * 2)
    )
    actual = answer(
        "stream_save_bursts",
        "saves replay_save_id content_hash burst_end",
        file_saves=saves,
    )
    assert actual == [
        (1, 3, None, NOON + 2 * session_gap + microsecond),
        (2, 9, None, NOON + session_gap),
    ]
