"""Delete stale data from the stores and report what was deleted.

Every sweep is idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from codeloom.functions.sql import quote
from codeloom.jobs.discovery import only_entry
from codeloom.operators import audit, sweep
from codeloom.plans.concurrency import run_concurrently
from codeloom.plans.grouping import (
    count_by,
    summarise,
    union_all,
    with_counts,
    with_totals,
)
from codeloom.plans.staging import stage
from codeloom.sources.outputs import write_summary, write_table
from codeloom.sources.stores import Stores

_NODE = "element_kind = 'node'"
_EDGE = "element_kind = 'edge'"


@dataclass(frozen=True)
class SweepReport:
    """Per-file counts, and totals of the stale elements and duplicate ids remaining after a sweep."""

    files: DataFrame
    leftovers: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether the sweep left no stale elements or duplicate ids."""
        return not any(self.leftovers.values())


def sweep_generations(
    stores: Stores,
    entries: DataFrame,
    report_path: str,
    only_path: str | None = None,
    dry_run: bool = False,
) -> SweepReport:
    """Delete elements from old versions of every file in the manifest, or of ``only_path`` if given."""
    entries = only_entry(entries, only_path)
    # A literal allows predicate pushdown to the Parquet scans. Only the detached edge lookup reads other files.
    file_filter = (
        "true" if only_path is None else f"file_id = {quote(entries.first().file_id)}"
    )
    nodes, edges, _ = stores.read()
    before = stage(
        sweep.generation_rows(nodes.filter(file_filter), edges.filter(file_filter))
    )
    stale = sweep.elements_of_generations(
        nodes.filter(file_filter), edges, sweep.stale_generations(before, entries)
    )
    deletions = stage(stale) if dry_run else stores.delete_elements(stale)

    nodes_after, edges_after, documents = (
        df.filter(file_filter) for df in stores.read()
    )
    after = (
        before if dry_run else stage(sweep.generation_rows(nodes_after, edges_after))
    )
    counts = union_all(
        [
            before.selectExpr(
                "file_id", "nodes AS nodes_before", "edges AS edges_before"
            ),
            deletions.selectExpr(
                "file_id",
                f"int({_NODE}) AS stale_nodes",
                f"int({_EDGE} AND reason = 'stale') AS stale_edges",
                "int(reason = 'detached') AS detached_edges",
            ),
            after.selectExpr("file_id", "nodes AS nodes_after", "edges AS edges_after"),
        ]
    )
    file_totals = summarise(
        counts, ["file_id"], *(f"sum({name}) AS {name}" for name in counts.columns[1:])
    )
    file_stats = (
        entries.join(file_totals, "file_id", "left")
        .select("rel_path", *counts.columns)
        .fillna(0)
    )

    def count_stale_and_duplicates() -> dict[str, int]:
        stale_counts = sweep.stale_generations(after, entries).selectExpr(
            "coalesce(sum(nodes), 0) AS stale_nodes",
            "coalesce(sum(edges), 0) AS stale_edges",
        )
        totals = audit.store_totals(nodes_after, edges_after, documents)
        duplicate_counts = totals.select("duplicate_nodes", "duplicate_edges")
        return with_totals(stale_counts, duplicate_counts).first().asDict()

    report = SweepReport(
        *run_concurrently(
            stores.spark,
            lambda: write_table(file_stats, f"{report_path}/files", "json"),
            count_stale_and_duplicates,
        )
    )
    status = {"status": "PASS" if report.passed else "FAIL", "dry_run": dry_run}
    write_summary(stores.spark, status | report.leftovers, f"{report_path}/summary")
    return report


def sweep_complete_generations(
    stores: Stores, entries: DataFrame, pending_path: str
) -> DataFrame:
    """Delete stale elements of files whose current version is fully stored, and report the rest as pending."""
    nodes, edges, documents = stores.read()
    file_states = stage(sweep.sweep_gates(nodes, edges, documents, entries))
    complete_files = file_states.filter("gate = 'complete'")
    deleted, _ = run_concurrently(
        stores.spark,
        lambda: stores.delete_elements(
            sweep.stale_elements(nodes, edges, complete_files)
        ),
        lambda: write_table(
            file_states.filter("gate != 'complete'"), pending_path, "json"
        ),
    )
    return with_counts(
        file_states.drop("content_hash"),
        "file_id",
        nodes_deleted=deleted.filter(_NODE),
        edges_deleted=deleted.filter(_EDGE),
        nodes_after=stores.nodes.read(),
        edges_after=stores.edges.read(),
    )


def purge_removed_files(stores: Stores, entries: DataFrame) -> DataFrame:
    """Delete all stored data for files no longer in the manifest, and return per-file counts.

    Documents are deleted last, so a file is still detected as removed until all its other data is deleted.
    """
    nodes, edges, documents = stores.read()
    removed = stage(sweep.removed_files(entries, nodes, edges, documents))
    stores.unload(removed)
    deleted_elements = stores.delete_elements(
        sweep.elements_of_files(nodes, edges, removed)
    )
    deleted_documents = documents.join(removed, "file_id", "left_semi")
    stores.delete_documents(deleted_documents)

    nodes_after, edges_after, documents_after = stores.read()
    counts = count_by(
        ["file_id"],
        removed=removed,
        nodes_deleted=deleted_elements.filter(_NODE),
        edges_deleted=deleted_elements.filter(_EDGE),
        docs_deleted=deleted_documents,
        nodes_left=nodes_after,
        edges_left=edges_after,
        docs_left=documents_after,
    )
    return counts.selectExpr(
        "file_id", "removed > 0 AS removed", "* EXCEPT (file_id, removed)"
    )


def delete_by_prefix(stores: Stores, prefix: str) -> DataFrame:
    """Delete the nodes whose id starts with ``prefix`` and their edges, and return the deleted elements."""
    if not prefix:
        raise ValueError("an empty prefix would delete the whole graph")
    nodes, edges, _ = stores.read()
    return stores.delete_elements(sweep.elements_with_prefix(nodes, edges, prefix))
