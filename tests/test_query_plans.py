"""Check physical plans for properties needed at scale, such as column pruning and predicate pushdown."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from codeloom.plans.staging import stage
from codeloom.queries.catalog import all_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        all_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("path_exclusions", "file_bytes"),
        ("approx_live_keys", "msg_value"),
        ("verify_stores", "code_line"),
        ("repo_totals", "imports"),
    ],
)
def test_wide_columns_are_pruned(plan_of, name, column):
    scans = re.findall(r"ReadSchema: .*", plan_of(name))
    assert scans and not any(column in scan for scan in scans)


def test_file_lookup_uses_predicate_pushdown(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(rel_path.*EqualTo\(file_id", plan_of("file_lookup")
    )


@pytest.mark.parametrize("name", ["syntax_nodes", "ast_edges"])
def test_only_source_text_is_shuffled_and_parsing_runs_once(plan_of, name):
    operators = re.findall(
        r"^\(\d+\) (Exchange|MapInArrow)", plan_of(name), re.MULTILINE
    )
    assert operators == ["Exchange", "MapInArrow"]


def test_messages_are_decoded_once_in_jvm(plan_of):
    plan = plan_of("approx_delivery_lag")
    assert plan.count('"_seal"') == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["all_edges", "verify_stores", "manifest_first_files", "graph_triples"]
)
def test_no_cross_joins(plan_of, as_if_huge, name):
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_of(name))


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including staging writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_graph_preview_pushes_down_edge_filter(spark, data_dir, written_plans):
    all_queries()["graph_preview"](spark, data_dir)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(edge_id", written_plans[0])


def test_manifest_first_files_filters_before_hashing(plan_of):
    operators = plan_of("manifest_first_files").split("\n\n")[1:]
    join_indices, hash_indices = (
        [i for i, op in enumerate(operators) if token in op]
        for token in ("LeftSemi", "sha2(")
    )
    assert max(join_indices) < min(hash_indices)


def test_topic_head_applies_limit_before_shuffle(plan_of):
    assert (
        re.search(r"^\(\d+\) (Exchange|WindowGroupLimit)", plan_of("topic_head"), re.M)[
            1
        ]
        == "WindowGroupLimit"
    )
