"""Queries that compare a source tree's graph across parses and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.jobs import proofs
from codeloom.operators import revisions
from codeloom.operators.discovery import edited_paths, listed_files
from codeloom.plans.staging import scratch_folder, stage
from codeloom.sources.outputs import write_table
from codeloom.sources.tables import read_table, read_tables

_TREE_TABLES = ("source_files", "revised_files")


def deterministic_reparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's graph fingerprint and whether a second parse reproduces it."""
    tree = read_table(spark, data_dir, "source_files")
    return proofs.prove_repeatable(tree, scratch_folder(spark, "proof"))


def edit_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's ids that are stable across a revision; unmodified files must retain all ids."""
    return proofs.prove_isolation(
        *read_tables(spark, data_dir, *_TREE_TABLES), scratch_folder(spark, "proof")
    )


def element_id_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change status of every node and edge in the files that a revision modified."""
    trees = read_tables(spark, data_dir, *_TREE_TABLES)
    modified_paths = stage(edited_paths(*trees))
    return revisions.element_changes(
        *proofs.parse_both(
            *(listed_files(t, modified_paths) for t in trees), with_lines=True
        )
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write whole-tree totals before and after a revision as JSON."""
    summary = revisions.summarise_revision(*read_tables(spark, data_dir, *_TREE_TABLES))
    return write_table(summary, scratch_folder(spark, "summary"), "json")
