"""Check that revision diffs match set operations on the reference graphs."""

from collections import Counter
from hashlib import sha256

import pytest
from codeloom.queries import revisions
from codeloom.sources.tables import read_table
from tests.support.plain_graph import build_graphs, load_included_files
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def old(data_dir):
    return build_graphs(load_included_files(data_dir))


@pytest.fixture(scope="module")
def new(data_dir):
    return build_graphs(load_included_files(data_dir, "revised_files"))


def classify_change(old_row, new_row):
    if not old_row or not new_row:
        return "stale" if old_row else "new"
    if old_row.get("node_label") != new_row.get("node_label"):
        return "relabelled"
    return (
        "moved"
        if any(
            old_row.get(column) != new_row.get(column)
            for column in ("start_line", "end_line")
        )
        else "survived"
    )


def test_classifies_element_changes(spark, data_dir, old, new):
    expected = []
    for path in (
        path for path in old.keys() & new.keys() if old[path].stamp != new[path].stamp
    ):
        for kind in ("node", "edge"):
            old_by_id, new_by_id = (
                {row[f"{kind}_id"]: row for row in getattr(graphs[path], f"{kind}s")}
                for graphs in (old, new)
            )
            expected += [
                {
                    "element_kind": kind,
                    "element_id": element_id,
                    "element_type": row[f"{kind}_type"],
                    "file_id": row["file_id"],
                    "change_kind": classify_change(
                        old_by_id.get(element_id), new_by_id.get(element_id)
                    ),
                }
                for element_id, row in (old_by_id | new_by_id).items()
            ]
    assert_same_rows(revisions.element_id_changes(spark, data_dir), expected)


def test_revision_summary(spark, data_dir, old, new):
    def compute_totals(graphs):
        counts = Counter(errors=sum(not graph.document for graph in graphs.values()))
        for graph in (graph for graph in graphs.values() if graph.document):
            counts.update(edge["edge_type"] for edge in graph.edges)
            counts.update(
                files=1,
                loc=graph.document["loc"],
                nodes=len(graph.nodes),
                edges=len(graph.edges),
            )
            counts.update(
                functions=graph.document["num_functions"],
                classes=graph.document["num_classes"],
            )
        return counts

    before = compute_totals(old)
    after = compute_totals(new)
    expected = [
        {
            "metric": metric,
            "baseline": before[metric],
            "revised": after[metric],
            "difference": after[metric] - before[metric],
        }
        for metric in before
    ]
    assert_same_rows(revisions.revision_summary(spark, data_dir), expected)
