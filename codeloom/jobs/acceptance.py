"""Run acceptance checks on a load and report which files to replay."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from codeloom.operators.acceptance import validate_load
from codeloom.operators.history import classify_backlog
from codeloom.plans.staging import observe_metrics
from codeloom.sources.message_formats import ERRORS, METADATA
from codeloom.sources.outputs import write_summary, write_table
from codeloom.sources.topics import TopicReader


@dataclass(frozen=True)
class AcceptanceReport:
    """Per-file verdicts, and a summary with their counts and the overall load ``status``."""

    files: DataFrame
    summary: dict[str, Any]


def run_acceptance_checks(
    nodes: DataFrame,
    edges: DataFrame,
    documents: DataFrame,
    entries: DataFrame,
    topics: TopicReader,
    path: str,
) -> AcceptanceReport:
    """Validate a load and write the verdicts, the files to replay and a summary. The stores are not modified.

    Files that the topics report as unparsable do not count as failures. An empty manifest fails the load.
    """
    file_states = classify_backlog(
        entries, documents, topics.read(METADATA), topics.read(ERRORS)
    )
    results, observation = observe_metrics(
        validate_load(
            nodes,
            edges,
            documents,
            entries,
            file_states.filter("file_state = 'failing'"),
        ),
        "if(bool_and(load_passed), 'PASS', 'FAIL') AS status",
        "count(*) AS files",
        "count_if(verdict = 'FAIL') AS failed",
        "count_if(verdict = 'UNPARSABLE') AS unparsable",
    )
    verdicts = write_table(results, f"{path}/files")
    write_table(
        verdicts.filter("verdict = 'FAIL'").select("rel_path", "faults"),
        f"{path}/to_replay",
        "json",
    )
    write_summary(nodes.sparkSession, observation.get, f"{path}/summary")
    return AcceptanceReport(verdicts, observation.get)
