"""Tests that iterative analyses of the stored graph match reference implementations such as BFS."""

from collections import Counter, defaultdict

import pytest

from codeloom.analysis.flow import TAINT_SINKS, TAINT_PROPAGATOR_TYPES
from codeloom.queries import analysis, sql
from tests.support import plain_search
from tests.support.plain_graph import FUNCTION_TYPES
from tests.support.plain_search import distances, successors
from tests.support.tables import assert_same_rows, load_rows, collect_rows, run_sql


class StoredGraph:
    def __init__(self, data_dir):
        self.nodes = {row["node_id"]: row for row in load_rows(data_dir, "graph_nodes")}
        self.edges = {
            (row["edge_id"], row["src_id"], row["dst_id"]): row
            for row in load_rows(data_dir, "graph_edges")
        }
        documents = sorted(
            load_rows(data_dir, "file_documents"),
            key=lambda row: row["doc_id"],
            reverse=True,
        )
        self.files = {row["file_id"]: row for row in documents}
        self.imports = [
            (r["src_file_id"], r["dst_file_id"])
            for r in run_sql(data_dir, sql.build_query_sql("import_graph"))
        ]
        self.calls = {
            (row["caller_id"], row["callee_id"])
            for row in run_sql(data_dir, sql.build_query_sql("function_call_graph"))
            if {row["caller_type"], row["callee_type"]} <= FUNCTION_TYPES
        }

    def links(self, edge_type):
        return [
            key[1:] for key, row in self.edges.items() if row["edge_type"] == edge_type
        ]

    def typed(self, *node_types):
        return {
            node_id
            for node_id, row in self.nodes.items()
            if row["node_type"] in node_types
        }


@pytest.fixture(scope="module")
def graph(data_dir):
    return StoredGraph(data_dir)


def assert_result_rows(result_df, expected):
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


def test_call_reachability(spark, data_dir, graph):
    adjacency = successors(graph.calls)
    expected = [
        (start, *reached)
        for start in adjacency
        for reached in distances(adjacency, start).items()
    ]
    assert_result_rows(analysis.call_reachability(spark, data_dir), expected)


def test_recursive_groups(spark, data_dir, graph):
    expected = [
        (
            member,
            graph.nodes[member]["node_label"],
            min(group),
            len(group),
            (member, member) in graph.calls,
        )
        for member, group in plain_search.cycles(graph.calls).items()
    ]
    assert_result_rows(analysis.recursive_groups(spark, data_dir), expected)


def test_syntax_depths(spark, data_dir, graph):
    nearest_roots = plain_search.find_nearest_origins(
        graph.links("AST"), graph.typed("Module")
    )
    expected = [
        (node_id, *reversed(nearest_roots.get(node_id, (None, None))))
        for node_id in graph.nodes
    ]
    assert_result_rows(analysis.syntax_depths(spark, data_dir), expected)


def test_cfg_reachability(spark, data_dir, graph):
    adjacency = successors(graph.links("CFG"))
    statements_by_scope = defaultdict(set)
    for endpoint in {
        endpoint for edge in graph.links("CFG") for endpoint in edge
    } & graph.nodes.keys():
        statements_by_scope[graph.nodes[endpoint]["scope_id"]].add(endpoint)
    expected = []
    for func_id in graph.typed(*FUNCTION_TYPES):
        stmt_ids = statements_by_scope[func_id]
        hops = distances(
            {vertex: adjacency[vertex] & stmt_ids for vertex in {func_id, *stmt_ids}},
            func_id,
        )
        expected += [
            (node_id, func_id, graph.nodes[node_id]["node_type"], hops.get(node_id))
            for node_id in stmt_ids
        ]
    assert_result_rows(analysis.cfg_reachability(spark, data_dir), expected)


def test_parameter_taint(spark, data_dir, graph):
    propagators = graph.typed(*TAINT_PROPAGATOR_TYPES)
    assignments = graph.typed("Assign")
    taint_edges = graph.links("DFG")
    definitions = {source for source, _ in taint_edges}
    for parent, child in graph.links("AST"):
        taint_edges += [(child, parent)] if parent in propagators else []
        taint_edges += (
            [(parent, child)] if parent in assignments and child in definitions else []
        )
    sinks = successors(
        (call, label)
        for call, callee in graph.links("CALL")
        if (label := graph.nodes.get(callee, {}).get("node_label")) in TAINT_SINKS
    )
    adjacency = successors(taint_edges)
    expected = [
        (
            start,
            end,
            graph.nodes[start]["node_label"],
            graph.nodes[start]["file_id"],
            min(sinks[end]),
            hops,
        )
        for start in graph.typed("arg")
        for end, hops in distances(adjacency, start).items()
        if end in sinks
    ]
    assert_result_rows(analysis.parameter_taint(spark, data_dir), expected)


def test_graph_fragments(spark, data_dir, graph):
    components = plain_search.components(graph.nodes, [key[1:] for key in graph.edges])
    edge_counts = Counter(components[key[1]] for key in graph.edges)
    modules = graph.typed("Module")
    expected = []
    for label, members in successors(
        (label, vertex) for vertex, label in components.items()
    ).items():
        file_ids = {
            graph.nodes[member]["file_id"]
            for member in members
            if member in graph.nodes
        } - {None}
        expected.append(
            (
                label,
                len(members),
                edge_counts[label],
                len(members & modules),
                len(file_ids),
            )
        )
    assert_result_rows(analysis.graph_fragments(spark, data_dir), expected)


def test_change_impact(spark, data_dir, graph):
    hashes = {
        row["file_id"]: row["content_hash"]
        for row in load_rows(data_dir, "manifest_entries")
    }
    changed_ids = [
        f
        for f, row in graph.files.items()
        if f not in hashes or row["file_hash"] not in (None, hashes[f])
    ]
    impacted = plain_search.find_nearest_origins(
        [(imported, importer) for importer, imported in graph.imports], changed_ids
    )
    expected = [
        (file_id, graph.files[file_id]["rel_path"], *nearest)
        for file_id, nearest in impacted.items()
    ]
    assert_result_rows(analysis.change_impact(spark, data_dir), expected)


def test_import_cycles(spark, data_dir, graph):
    adjacency = successors(graph.imports)
    expected = [
        (
            member,
            graph.files[member]["rel_path"],
            min(group),
            len(group),
            len(adjacency[member] & group),
        )
        for member, group in plain_search.cycles(graph.imports).items()
    ]
    assert_result_rows(analysis.import_cycles(spark, data_dir), expected)


def test_module_rank(spark, data_dir, graph):
    adjacency = successors(graph.imports)
    file_count = len(graph.files)
    scores = dict.fromkeys(graph.files, 1 / file_count)
    for _ in range(20):
        contributions = Counter()
        for file_id, score in scores.items():
            targets = adjacency[file_id] or graph.files
            contributions.update(dict.fromkeys(targets, score / len(targets)))
        scores = {
            file_id: 0.15 / file_count + 0.85 * contributions[file_id]
            for file_id in scores
        }
    ranks = collect_rows(analysis.module_rank(spark, data_dir))
    in_degrees = Counter(imported for _, imported in graph.imports)
    assert {row["file_id"]: row["score"] for row in ranks} == pytest.approx(
        scores, rel=1e-10
    )
    assert sorted(
        (row["file_id"], row["importers"], row["imported"]) for row in ranks
    ) == sorted(
        (file_id, in_degrees[file_id], len(adjacency[file_id]))
        for file_id in graph.files
    )
