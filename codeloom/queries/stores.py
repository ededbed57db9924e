"""Inspect, audit and clean up the graph store and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.jobs import sweeps
from codeloom.jobs.acceptance import run_acceptance_checks
from codeloom.jobs.discovery import only_entry
from codeloom.jobs.proofs import write_evidence
from codeloom.operators import audit, inspection, metadata, sweep
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import scratch_folder, stage
from codeloom.sources.stores import Stores
from codeloom.sources.tables import read_table, read_tables
from codeloom.sources.topics import ExportedTopics

_GRAPH_TABLES = ("graph_nodes", "graph_edges")
_STORE_TABLES = (*_GRAPH_TABLES, "file_documents")


def verify_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load validation checks and return their results."""
    return audit.closing_checks(
        *read_tables(spark, data_dir, *_STORE_TABLES, "manifest_entries")
    )


def accept_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manifest file's stored graph and document; report violations and file and load status."""
    tables = read_tables(spark, data_dir, *_STORE_TABLES, "manifest_entries")
    return run_acceptance_checks(
        *tables, ExportedTopics(spark, data_dir), scratch_folder(spark, "acceptance")
    ).files


def evidence_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-file counts needed to validate a replay."""
    tables = read_tables(spark, data_dir, *_STORE_TABLES, "manifest_entries")
    return write_evidence(*tables, scratch_folder(spark, "evidence"))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate node ids, edge ids and files in the stores."""
    return audit.repeated_ids(*read_tables(spark, data_dir, *_STORE_TABLES))


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the graph store with the document store, per file version."""
    return audit.reconcile(*read_tables(spark, data_dir, *_STORE_TABLES))


def repo_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the file documents into totals for the whole tree."""
    return metadata.tree_totals(read_table(spark, data_dir, "file_documents"))


def edges_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored edges by type, in descending order of count."""
    return inspection.edge_type_breakdown(read_table(spark, data_dir, "graph_edges"))


def generation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored nodes and edges per file and version."""
    return inspection.generations_per_file(
        *read_tables(spark, data_dir, *_GRAPH_TABLES)
    )


def placeholder_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edge endpoints whose node was never ingested."""
    return inspection.undescribed_ends(*read_tables(spark, data_dir, *_GRAPH_TABLES))


def graph_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored graph as (node, edge, node) triples."""
    return inspection.triples(*read_tables(spark, data_dir, *_GRAPH_TABLES))


def graph_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 triples in key order, as a cheap preview of a graph of any size."""
    return inspection.preview_triples(*read_tables(spark, data_dir, *_GRAPH_TABLES))


def file_lookup(
    spark: SparkSession, data_dir: str, rel_path: str | None = None
) -> DataFrame:
    """Return the stored nodes of one file, by default the largest in the manifest."""
    nodes, entries = read_tables(spark, data_dir, "graph_nodes", "manifest_entries")
    entry = (
        only_entry(entries, rel_path).orderBy(F.desc("size_bytes"), "rel_path").first()
    )
    if entry is None:
        return inspection.get_file_nodes(nodes.filter("false"), "", "", "")
    return inspection.get_file_nodes(
        nodes, entry.rel_path, entry.file_id, entry.content_hash
    )


def sweep_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stale element that :func:`generation_sweep` would delete, with the reason."""
    nodes, edges, entries = read_tables(
        spark, data_dir, *_GRAPH_TABLES, "manifest_entries"
    )
    current_hashes = entries.selectExpr("file_id", "content_hash AS current_hash")
    stale = stage(sweep.stale_elements(nodes, edges, entries))
    stale_with_hashes = lookup_join(stale, current_hashes, ["file_id"], "left")
    return stale_with_hashes.selectExpr(
        *stale.drop("reason").columns, "current_hash", "reason"
    )


def generation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the stale elements of old file versions and report the deletions per file."""
    stores, entries = _copy_stores(spark, data_dir, *_GRAPH_TABLES)
    return sweeps.sweep_generations(stores, entries, f"{stores.root}/report").files


def gated_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete stale elements only for files whose current version is fully stored."""
    stores, entries = _copy_stores(spark, data_dir, *_STORE_TABLES)
    return sweeps.sweep_complete_generations(stores, entries, f"{stores.root}/waiting")


def sweep_removed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the files that the manifest no longer lists from all three stores."""
    return sweeps.purge_removed_files(*_copy_stores(spark, data_dir, *_STORE_TABLES))


def delete_probe_nodes(
    spark: SparkSession, data_dir: str, prefix: str = "TESTNODE"
) -> DataFrame:
    """Delete the test nodes left by sink probes, along with their edges."""
    stores, _ = _copy_stores(spark, data_dir, *_GRAPH_TABLES)
    return sweeps.delete_by_prefix(stores, prefix).drop("file_hash", "reason")


def _copy_stores(
    spark: SparkSession, data_dir: str, *exports: str
) -> tuple[Stores, DataFrame]:
    stores = Stores(spark, scratch_folder(spark, "stores"))
    stores.restore(*read_tables(spark, data_dir, *exports))
    return stores, read_table(spark, data_dir, "manifest_entries")
