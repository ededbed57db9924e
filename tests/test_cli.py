"""End-to-end CLI tests covering the lifecycle of a source tree."""

import json

import pytest

from codeloom.cli import main
from codeloom.sources.databases import FolderGraph
from tests.support.tables import write_files, save_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv, exit_code=0):
        assert main(list(map(str, argv))) == exit_code
        return json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_stages_run_individually(run, tmp_path):
    source_dir = write_files(
        tmp_path / "source", {"pkg/__init__.py": b'X = "1"\n', "setup.py": b""}
    )
    source_table, manifest, workspace = (
        tmp_path / name for name in ("tree.parquet", "manifest", "workspace")
    )
    expected_counts = {
        "cpg.nodes": 5,
        "cpg.edges": 4,
        "cpg.metadata": 1,
        "cpg.errors": 0,
    }
    assert run("scan", source_dir, source_table)["files"] == 2
    assert run("discover", source_table, manifest)["included_count"] == 1
    assert run("parse", manifest, source_table, tmp_path / "events") == expected_counts
    assert (
        run("publish", manifest, source_table, workspace, "--only", "pkg/__init__.py")
        == expected_counts
    )
    assert run("ingest", workspace) == {"batches": 3}
    assert run("watch", "totals", workspace) == {"batches": 1}
    assert run("tidy", workspace, tmp_path / "tidied") == expected_counts
    assert run("validate", workspace)["violations"] == 0
    compaction = run("compact", workspace)
    assert compaction["same"] == 10 and set(
        run("superseded", workspace)["superseded"]
    ) <= set(compaction["superseded"])
    assert run("rebuild", workspace) == {
        "nodes_before": 5,
        "edges_before": 4,
        "nodes_after": 5,
        "edges_after": 4,
    }


def test_load_drill_and_cleanup(run, tmp_path):
    first_dir = write_files(tmp_path / "first", {"version.py": b'X = "1"\n'})
    second_dir = write_files(tmp_path / "second", {"empty.py": b""})
    workspace = tmp_path / "workspace"
    assert (
        run("load", first_dir, workspace).items()
        >= {"nodes": 5, "edges": 4, "status": "PASS"}.items()
    )
    assert run("drill", first_dir, workspace) == {
        "status": "PASS",
        "files": 1,
        "failed": 0,
    }
    counts_after_edit = {
        "nodes": 19,
        "ast_edges": 18,
        "cfg_edges": 3,
        "dfg_edges": 2,
        "call_edges": 0,
        "documents": 1,
    }
    assert run("verify", workspace).items() >= counts_after_edit.items()
    assert run("replay", second_dir, workspace)["swept"] == 0
    assert run("purge", workspace) == {"files": 1}
    assert run("sweep", workspace)["status"] == "PASS"
    assert (
        run("verify", workspace).items()
        >= {"nodes": 1, "edges": 0, "documents": 1}.items()
    )
    assert run("replay", first_dir, workspace)["messages"]["cpg.nodes"] == 5


def test_replay_republishes_purged_or_saved_files(run, tmp_path):
    full_dir = write_files(tmp_path / "both", {"a.py": b"import b\n", "b.py": b""})
    subset_dir = write_files(tmp_path / "one", {"b.py": b""})
    workspace = tmp_path / "workspace"
    assert run("backfill", full_dir, workspace)["status"] == "PASS"
    assert run("settle", workspace) == {"complete": 2}
    # Every file passes, but acceptance fails because this small source tree lacks three of the four edge types.
    assert run("accept", workspace, exit_code=1) == {
        "status": "FAIL",
        "files": 2,
        "failed": 0,
        "unparsable": 0,
    }
    assert not any(run("replay", subset_dir, workspace)["messages"].values())
    assert run("purge", workspace) == {"files": 1}
    save_rows(
        tmp_path,
        "file_saves",
        [{"save_id": 1, "rel_path": "b.py", "file_bytes": b"x = 1\n"}],
    )
    assert run("follow", tmp_path / "file_saves.parquet", workspace) == {"batches": 1}

    assert run("replay", full_dir, workspace)["messages"]["cpg.metadata"] == 2
    assert run("export", workspace, "--tables", tmp_path / "tables") == {
        "exported": ["tables"]
    }
    assert (
        run("query", "import_graph", tmp_path / "tables", tmp_path / "result")["rows"]
        == 1
    )


def test_folder_databases_stay_in_sync_after_single_file_replay(spark, run, tmp_path):
    first_dir = write_files(
        tmp_path / "first",
        {"a.py": b"x = 1\nf(x)\n", "b.py": b"import a\n", "c.py": b"def ("},
    )
    second_dir = write_files(tmp_path / "second", {"b.py": b""})
    workspace = tmp_path / "workspace"
    run("backfill", first_dir, workspace, "--databases", tmp_path)
    assert (
        run("replay", second_dir, workspace, "--only", "b.py", "--databases", tmp_path)[
            "swept"
        ]
        == 4
    )
    assert run("sync", workspace, "--databases", tmp_path) == {"swept": 0}
    assert run("accept", workspace) == {
        "status": "PASS",
        "files": 3,
        "failed": 0,
        "unparsable": 1,
    }
    totals = run("verify", workspace)
    records_df = FolderGraph(spark, f"{tmp_path}/graph").records()
    assert dict(records_df.groupBy("record_kind").count().collect()) == {
        "CpgNode": totals["nodes"],
        "CPG_EDGE": totals["edges"],
    }
