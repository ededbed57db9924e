"""Discover the files to parse in a source tree. A tree is a DataFrame of ``rel_path`` and ``file_bytes``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.functions import ids, paths
from codeloom.plans.grouping import summarise, with_totals
from codeloom.plans.ordering import with_rank

_PATH_ORDER = paths.path_sort_key("rel_path")


def python_files(tree: DataFrame) -> DataFrame:
    """Return all Python files, before applying exclusion rules."""
    return tree.filter(paths.is_python("rel_path"))


def merge_trees(tree: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the files of ``updates`` into ``tree`` by ``rel_path``."""
    return updates.unionByName(
        tree.join(updates.select("rel_path"), "rel_path", "left_anti")
    )


def classify_paths(tree: DataFrame) -> DataFrame:
    """Report whether each Python file is included, or which rules exclude it."""
    return python_files(tree).selectExpr(
        "rel_path",
        f"{paths.is_included('rel_path')} AS included",
        f"{paths.excluded_directory('rel_path')} AS excluded_dir",
        f"{paths.excluded_pattern('rel_path')} AS excluded_pattern",
    )


def kept_files(tree: DataFrame, exclude: bool = True) -> DataFrame:
    """Return the Python files to parse, adding ``file_id``, ``size_bytes`` and ``content_hash``."""
    return tree.filter(paths.is_included("rel_path", exclude)).selectExpr(
        "*",
        f"{ids.file_id('rel_path')} AS file_id",
        "bigint(octet_length(file_bytes)) AS size_bytes",
        f"{ids.content_hash('file_bytes')} AS content_hash",
    )


def listed_files(tree: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the files of ``tree`` listed in ``manifest``, with the schema of :func:`kept_files`."""
    return kept_files(
        tree.join(manifest.select("rel_path"), "rel_path", "left_semi"), exclude=False
    )


def manifest_entries(
    tree: DataFrame, exclude: bool = True, limit: int | None = None
) -> DataFrame:
    """Return one entry per included file, without its content. With a ``limit``, only the first files are hashed."""
    if limit is not None:
        first_paths = sort_by_path(kept_files(tree, exclude).select("rel_path")).limit(
            limit
        )
        tree = tree.join(first_paths, "rel_path", "left_semi")
    return kept_files(tree, exclude).selectExpr(
        "rel_path", "file_id", "size_bytes", "content_hash"
    )


def sort_by_path(entries: DataFrame) -> DataFrame:
    """Sort by path components."""
    return entries.orderBy(F.expr(_PATH_ORDER))


def number_files(entries: DataFrame) -> DataFrame:
    """Add ``file_no``, each file's position in manifest order."""
    return with_rank(entries, "file_no", F.expr(_PATH_ORDER))


def directory_totals(tree: DataFrame, exclude: bool = True) -> DataFrame:
    """Count found, excluded and included Python files per top-level directory."""
    files = python_files(tree).selectExpr(
        "*", f"{paths.is_included('rel_path', exclude)} AS kept"
    )
    return summarise(
        files,
        [f"{paths.top_directory('rel_path')} AS top_dir"],
        "count(*) AS found",
        "count_if(NOT kept) AS excluded",
        "count_if(kept) AS included",
        "sum(if(kept, octet_length(file_bytes), 0)) AS included_bytes",
    )


def rank_directories(totals: DataFrame) -> DataFrame:
    """Add ``dir_rank`` to :func:`directory_totals`, ranking by included file count in descending order."""
    return with_rank(totals, "dir_rank", F.desc("included"), "top_dir")


def run_totals(
    tree: DataFrame, exclude: bool = True, limit: int | None = None
) -> DataFrame:
    """Return one row of counts for a discovery run. ``limit`` caps only the included count."""
    included_count = f"count_if({paths.is_included('rel_path', exclude)})"
    return python_files(tree).selectExpr(
        "count(*) AS total_py_found",
        f"count(*) - {included_count} AS excluded_count",
        f"{included_count if limit is None else f'least({included_count}, {limit})'} AS included_count",
    )


def first_files(tree: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` included files, numbered and joined with the totals for the whole tree."""
    first_entries = manifest_entries(tree, limit=limit).selectExpr(
        "rel_path",
        f"bigint(row_number() OVER (ORDER BY {_PATH_ORDER})) AS file_no",
        "file_id",
        "size_bytes",
        "content_hash",
    )
    return with_totals(first_entries, run_totals(tree, limit=limit))


def diff_manifests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify every path of either manifest as added, removed, changed or unchanged."""
    change_kind = """CASE
        WHEN old_hash IS NULL THEN 'added'
        WHEN new_hash IS NULL THEN 'removed'
        WHEN old_hash != new_hash THEN 'changed'
        ELSE 'unchanged' END"""
    joined = old.selectExpr("rel_path", "content_hash AS old_hash").join(
        new.selectExpr("rel_path", "content_hash AS new_hash"), "rel_path", "full"
    )
    return joined.selectExpr(
        "rel_path",
        f"{ids.file_id('rel_path')} AS file_id",
        "old_hash",
        "new_hash",
        f"{change_kind} AS change_kind",
        "new_hash IS NOT NULL AND NOT old_hash <=> new_hash AS needs_replay",
    )


def edited_paths(old_tree: DataFrame, new_tree: DataFrame) -> DataFrame:
    """Return the included paths that exist in both trees with different content."""
    changes = diff_manifests(manifest_entries(old_tree), manifest_entries(new_tree))
    return changes.filter("old_hash != new_hash").select("rel_path")
