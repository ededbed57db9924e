"""Check that Spark parsing queries match the reference graphs built per file in plain Python."""

from collections import defaultdict

import pytest
from codeloom.operators.discovery import kept_files
from codeloom.queries import parsing
from tests.support.plain_graph import build_graphs, load_included_files
from tests.support.tables import (
    assert_same_rows,
    select_columns,
    collect_rows,
    save_rows,
)


@pytest.fixture(scope="module")
def graphs(data_dir):
    return list(build_graphs(load_included_files(data_dir)).values())


def filter_edges_by_type(graphs, *edge_types):
    return [
        edge
        for graph in graphs
        for edge in graph.edges
        if edge["edge_type"] in edge_types
    ]


def assert_matches(result_df, expected):
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))


@pytest.mark.parametrize("query", [parsing.syntax_paths, parsing.syntax_nodes])
def test_syntax_rows(spark, data_dir, graphs, query):
    assert_matches(
        query(spark, data_dir), [row for graph in graphs for row in graph.syntax]
    )


@pytest.mark.parametrize(
    ("query", "types"),
    [
        (parsing.ast_edges, ["AST"]),
        (parsing.cfg_edges, ["CFG"]),
        (parsing.dfg_edges, ["DFG"]),
        (parsing.call_edges, ["CALL"]),
        (parsing.all_edges, ["AST", "CFG", "DFG", "CALL"]),
    ],
)
def test_edges(spark, data_dir, graphs, query, types):
    assert_matches(query(spark, data_dir), filter_edges_by_type(graphs, *types))


def test_edges_match_reference_with_skew_handling(spark, data_dir, graphs, as_if_huge):
    assert_matches(
        parsing.all_edges(spark, data_dir),
        filter_edges_by_type(graphs, "AST", "CFG", "DFG", "CALL"),
    )


def test_ordered_data_flow(spark, data_dir, graphs, as_if_huge):
    forward_edges = [
        edge for edge in filter_edges_by_type(graphs, "DFG") if edge["distance"] > 0
    ]
    distances_by_use = defaultdict(list)
    for edge in forward_edges:
        distances_by_use[edge["dst_id"]].append(edge["distance"])
    min_distances = {
        use_id: min(distances) for use_id, distances in distances_by_use.items()
    }
    expected = [
        edge | {"nearest": edge["distance"] == min_distances[edge["dst_id"]]}
        for edge in forward_edges
    ]
    assert_matches(parsing.dfg_edges_ordered(spark, data_dir), expected)


def test_external_symbols(spark, data_dir, graphs):
    assert_matches(
        parsing.external_symbols(spark, data_dir),
        [row for g in graphs for row in g.symbols],
    )


def test_file_metadata(spark, data_dir, graphs):
    assert_same_rows(
        parsing.file_metadata(spark, data_dir),
        [g.document for g in graphs if g.document],
    )


def test_parse_errors(spark, data_dir, graphs):
    errors_df = parsing.parse_errors(spark, data_dir)
    expected = [
        graph.stamp | {"error_type": graph.error_type}
        for graph in graphs
        if graph.error_type
    ]
    assert_matches(errors_df.drop("error_message"), expected)
    assert all(1 <= len(row["error_message"]) <= 500 for row in collect_rows(errors_df))


EDGE_COLUMNS = "edge_id file_id src_id dst_id"
NODE_COLUMNS = (
    "node_id file_id node_type node_label code_line start_line end_line scope_id"
)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            parsing.syntax_paths,
            "node_id file_id node_path parent_id field_name sibling_index preorder",
        ),
        (parsing.syntax_nodes, NODE_COLUMNS),
        (parsing.external_symbols, NODE_COLUMNS),
        (parsing.ast_edges, f"{EDGE_COLUMNS} field_name"),
        (parsing.cfg_edges, f"{EDGE_COLUMNS} flow_kind"),
        (parsing.dfg_edges, f"{EDGE_COLUMNS} var_name"),
        (parsing.dfg_edges_ordered, f"{EDGE_COLUMNS} var_name nearest"),
        (parsing.call_edges, f"{EDGE_COLUMNS} callee resolved"),
        (
            parsing.all_edges,
            f"{EDGE_COLUMNS} edge_type field_name flow_kind var_name callee file_hash",
        ),
        (parsing.parse_errors, "rel_path file_id error_type error_message"),
    ],
)
def test_returns_expected_columns(spark, tmp_path, query, columns):
    save_rows(tmp_path, "source_files", [])
    assert sorted(query(spark, str(tmp_path)).columns) == sorted(columns.split())
