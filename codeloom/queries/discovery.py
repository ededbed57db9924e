"""Queries that discover the files to parse, and edit and compare source trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.jobs.discovery import discover
from codeloom.operators import discovery, markers
from codeloom.plans.staging import scratch_folder
from codeloom.sources.outputs import write_table
from codeloom.sources.tables import read_table, read_tables


def discover_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the manifest of the tree's Python files, excluding tests and generated files."""
    tree = read_table(spark, data_dir, "source_files")
    return discover(spark, tree, scratch_folder(spark, "manifest")).entries


def path_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each Python file with the directory or name rule that excludes it, if any."""
    return discovery.classify_paths(read_table(spark, data_dir, "source_files"))


def files_by_top_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discovery totals per top-level directory, ranked by included file count."""
    tree = read_table(spark, data_dir, "source_files")
    return discovery.rank_directories(discovery.directory_totals(tree))


def manifest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all included files, ordered by their path components."""
    files = discovery.kept_files(read_table(spark, data_dir, "source_files"))
    return discovery.number_files(files.select("rel_path", "file_id"))


def manifest_first_files(
    spark: SparkSession, data_dir: str, limit: int = 15
) -> DataFrame:
    """Return the first ``limit`` included files, with totals for the whole tree."""
    return discovery.first_files(read_table(spark, data_dir, "source_files"), limit)


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each included file's change between two revisions and flag those that need a replay."""
    trees = read_tables(spark, data_dir, "source_files", "revised_files")
    return discovery.diff_manifests(*map(discovery.manifest_entries, trees))


def reset_marker_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tree with earlier replay-test markers removed; return one outcome per included file."""
    files = discovery.kept_files(read_table(spark, data_dir, "source_files"))
    return _write_edited_tree(markers.reset_marker(files))


def apply_marker_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tree with the replay-test marker in every file; return one outcome per included file."""
    files = discovery.kept_files(read_table(spark, data_dir, "source_files"))
    return _write_edited_tree(markers.apply_marker(files))


def _write_edited_tree(tree: DataFrame) -> DataFrame:
    written_tree = write_table(tree, scratch_folder(tree.sparkSession, "tree"))
    files = discovery.kept_files(written_tree, exclude=False)
    return files.select("rel_path", "outcome", "size_bytes", "content_hash")
