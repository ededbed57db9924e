"""Compare code graphs from two revisions, or from two parses of the same source tree."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from codeloom.functions import ids
from codeloom.operators import metadata
from codeloom.operators.code_graph import CodeGraph
from codeloom.operators.discovery import kept_files
from codeloom.operators.edges import ALL_INPUT_COLUMNS, all_edges, external_symbols
from codeloom.operators.syntax import syntax_rows
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.masks import KEY_DIGEST, key_digest
from codeloom.plans.sieve import bloom_filter_by_keys
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.sources.schemas import EDGE_COUNT_COLUMNS, Schema, to_ddl

IDS_PER_RUN = 1_000
# Files whose node and edge counts are both within this limit (a few MB of ids) are not split into sorted runs.
MAX_UNSPLIT_IDS = 100_000
DIGESTS_PER_BATCH = 10_000

_DIGEST_SCHEMA: Schema = {
    "file_id": "string",
    "file_hash": "string",
    "kind": "string",
    "ids": "bigint",
    "digest": "string",
}
_ELEMENT_KEY = ["element_kind", "element_id", "element_type", "file_id"]
_KIND_CONDITIONS = {"nodes": "is_node", "edges": "NOT is_node"}
_STATUS_CONDITIONS = {
    "survived": "in_old AND in_new",
    "stale": "NOT in_new",
    "new": "NOT in_old",
}
_SUMMARY_METRICS = {
    "files": "int(loc IS NOT NULL)",
    "errors": "int(loc IS NULL)",
    "loc": "loc",
    "nodes": "num_ast_nodes",
    "edges": "num_edges",
    "functions": "num_functions",
    "classes": "num_classes",
    **EDGE_COUNT_COLUMNS,
}


def element_changes(old: CodeGraph, new: CodeGraph) -> DataFrame:
    """Classify each element id in either graph as stale, new, relabelled, moved or survived."""

    def select_state(graph: CodeGraph, alias: str) -> DataFrame:
        state_sql = "struct(node_label AS label, struct(start_line, end_line) AS lines)"
        return graph.elements.selectExpr(*_ELEMENT_KEY, f"{state_sql} AS {alias}")

    change_kind_sql = """CASE
        WHEN new IS NULL THEN 'stale'
        WHEN old IS NULL THEN 'new'
        WHEN old.label != new.label THEN 'relabelled'
        WHEN old.lines != new.lines THEN 'moved'
        ELSE 'survived' END"""
    joined = select_state(old, "old").join(
        select_state(new, "new"), _ELEMENT_KEY, "full"
    )
    return joined.selectExpr(*_ELEMENT_KEY, f"{change_kind_sql} AS change_kind")


def count_id_changes(
    manifest_changes: DataFrame, old: CodeGraph, new: CodeGraph
) -> DataFrame:
    """Count the surviving, stale and new node and edge ids for each path in a manifest diff.

    The ids of both graphs are aggregated map-side into a 128-bit digest per file. Only files
    whose digests differ have their ids shuffled and compared individually.
    """
    digest_counts = stage(_tally_ids(_union_element_ids(old.syntax, new.syntax)))
    files_to_diff = stage(digest_counts.filter("NOT is_settled").select("file_id"))
    candidate_syntax = (
        stage(
            bloom_filter_by_keys(
                graph.syntax.select(*dict.fromkeys(ALL_INPUT_COLUMNS)), files_to_diff
            )
        )
        for graph in (old, new)
    )
    diff_counts = _match_ids(_union_element_ids(*candidate_syntax))
    counts = diff_counts.join(files_to_diff, "file_id", "left_semi").unionByName(
        digest_counts.filter("is_settled").drop("is_settled")
    )
    return (
        manifest_changes.join(counts, "file_id", "left")
        .fillna(0)
        .selectExpr(
            "rel_path",
            "change_kind != 'unchanged' AS hash_changed",
            *(f"nodes_{status}" for status in _STATUS_CONDITIONS),
            "nodes_stale + nodes_new AS nodes_delta",
            *(f"edges_{status}" for status in _STATUS_CONDITIONS),
        )
    )


def summarise_revision(old_tree: DataFrame, new_tree: DataFrame) -> DataFrame:
    """Return one row per tree-level metric, with its value in each tree and the difference.

    Files that are identical in both trees are parsed only once.
    """
    all_files = (
        kept_files(old_tree)
        .selectExpr("*", "true AS is_old")
        .union(kept_files(new_tree).selectExpr("*", "false"))
    )
    # Element ids are not returned, so each file version can safely use its own synthetic file_id.
    versions = stage(
        summarise(
            all_files,
            [
                "rel_path",
                "content_hash",
                f"{ids.element_id('rel_path', 'content_hash')} AS file_id",
            ],
            "first(file_bytes) AS file_bytes",
            "bool_or(is_old) AS in_old",
            "bool_or(NOT is_old) AS in_new",
        )
    )
    documents = metadata.file_counts(
        stage(syntax_rows(versions, metadata.INPUT_COLUMNS))
    )
    metrics_sql = ", ".join(
        f"""struct('{metric}' AS metric,
            coalesce(sum({expr}) FILTER (WHERE in_old), 0) AS baseline,
            coalesce(sum({expr}) FILTER (WHERE in_new), 0) AS revised)"""
        for metric, expr in _SUMMARY_METRICS.items()
    )
    totals = versions.join(documents, "file_id", "left").selectExpr(
        f"inline(array({metrics_sql}))"
    )
    return totals.selectExpr("*", "revised - baseline AS difference")


def compare_parses(first: CodeGraph, second: CodeGraph) -> DataFrame:
    """Return each file's fingerprint from the first parse, and whether the second parse matches it."""
    size_sql = "greatest(num_ast_nodes, num_edges)"
    prefix_length_sql = f"if({size_sql} > {MAX_UNSPLIT_IDS}, int(ceil(log(16, greatest({size_sql} / {IDS_PER_RUN}, 1)))), 0)"
    files = stage(
        metadata.file_counts(first.syntax).selectExpr(
            "rel_path", "file_id", f"{prefix_length_sql} AS digits"
        )
    )
    large_files = files.filter("digits > 0").drop("rel_path")
    second_fingerprints = _fingerprints(second, large_files).selectExpr(
        "file_id", "struct(*) AS again"
    )
    joined = files.join(_fingerprints(first, large_files), "file_id").join(
        second_fingerprints, "file_id", "left"
    )
    return joined.selectExpr(
        "rel_path",
        "nodes",
        "edges",
        "node_digest",
        "edge_digest",
        "node_digest <=> again.node_digest AS same_nodes",
        "edge_digest <=> again.edge_digest AS same_edges",
        "file_hash <=> again.file_hash AS same_hash",
    )


def _union_element_ids(old_syntax: DataFrame, new_syntax: DataFrame) -> DataFrame:
    """Union the node and edge ids of two parses.

    Ids are unique per file and parse, unless the file is duplicated in the input.
    """
    return union_all(
        df.selectExpr(
            "file_id",
            f"{kind}_id AS element_id",
            f"{kind == 'node'} AS is_node",
            f"{is_root} AS is_root",
            f"{is_new} AS is_new",
        )
        for syntax, is_new in ((old_syntax, False), (new_syntax, True))
        for df, kind, is_root in (
            (syntax, "node", "parent_type IS NULL"),
            (external_symbols(syntax.drop("rel_path", "file_hash")), "node", "false"),
            (all_edges(syntax), "edge", "false"),
        )
    )


def _tally_ids(elements: DataFrame) -> DataFrame:
    """Count ids per file and change status using XOR digests.

    The counts are valid only where ``is_settled`` is true: the file has the same ids in both
    parses, or appears in only one.
    """
    totals = summarise(
        elements.selectExpr("*", *key_digest(["is_node", "element_id"])),
        ["file_id"],
        "count_if(is_node) AS nodes",
        "count_if(NOT is_node) AS edges",
        "count_if(is_root AND NOT is_new) AS old_roots",
        "count_if(is_root AND is_new) AS new_roots",
        " AND ".join(f"bit_xor({digest_column}) = 0" for digest_column in KEY_DIGEST)
        + " AS cancels_out",
    )
    return totals.selectExpr(
        "*", "old_roots > 0 AS in_old", "new_roots > 0 AS in_new"
    ).selectExpr(
        "file_id",
        "old_roots + new_roots = 1 OR old_roots = 1 AND new_roots = 1 AND cancels_out AS is_settled",
        *(
            f"if({status_condition}, {kind} DIV (old_roots + new_roots), 0) AS {kind}_{status}"
            for kind in _KIND_CONDITIONS
            for status, status_condition in _STATUS_CONDITIONS.items()
        ),
    )


def _match_ids(elements: DataFrame) -> DataFrame:
    """Count ids per file and change status by comparing individual ids."""
    keys = ["element_id", "is_node", "file_id"]
    # An id's old and new rows come from different tasks, so map-side aggregation would not reduce the shuffle.
    presence = summarise(
        elements.repartition(*keys),
        keys,
        "bool_or(NOT is_new) AS in_old",
        "bool_or(is_new) AS in_new",
    )
    return summarise(
        presence,
        ["file_id"],
        *(
            f"count_if({kind_condition} AND {status_condition}) AS {kind}_{status}"
            for kind, kind_condition in _KIND_CONDITIONS.items()
            for status, status_condition in _STATUS_CONDITIONS.items()
        ),
    )


def _fingerprints(graph: CodeGraph, large_files: DataFrame) -> DataFrame:
    """Compute the count and SHA-256 digest of each file's sorted node ids and edge ids.

    Ids are hashes, so a prefix of length ``digits`` splits a large file into evenly sized runs that
    are sorted and concatenated in parallel. Only SHA-256, which is sequential, then streams over the
    runs. A file with a single run is hashed in the task that sorts it, so its ids are shuffled only once.
    """
    elements = lookup_join(
        graph.elements, large_files, ["file_id"], "left", keys_like=graph.syntax
    )
    runs = summarise(
        elements,
        [
            "file_id",
            "file_hash",
            "element_kind AS kind",
            "left(element_id, coalesce(digits, 0)) AS run",
        ],
        "sort_array(collect_set(element_id)) AS ids",
    )
    text_sql = (
        "if(run = '', sha2(array_join(ids, ','), 256), array_join(ids, ',')) AS text"
    )
    runs = stage(
        runs.selectExpr(
            "file_id", "file_hash", "kind", "run", "size(ids) AS id_count", text_sql
        )
    )
    large_file_digests = (
        runs.filter("run != ''")
        .repartition("file_id", "kind")
        .sortWithinPartitions("file_id", "kind", "run")
        .mapInArrow(_digest_runs, to_ddl(_DIGEST_SCHEMA))
    )
    return summarise(
        large_file_digests.union(runs.filter("run = ''").drop("run")),
        ["file_id", "file_hash"],
        *(f"sum(if(kind = '{kind}', ids, 0)) AS {kind}s" for kind in ("node", "edge")),
        *(
            f"coalesce(max(digest) FILTER (WHERE kind = '{kind}'), sha2('', 256)) AS {kind}_digest"
            for kind in ("node", "edge")
        ),
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        runs = (run for batch in batches for run in zip(*batch.to_pydict().values()))
        for group_key, group_runs in groupby(runs, itemgetter(0, 1, 2)):
            digest, total_ids = sha256(), 0
            for *_, id_count, joined_ids in group_runs:
                digest.update((f",{joined_ids}" if total_ids else joined_ids).encode())
                total_ids += id_count
            yield dict(zip(_DIGEST_SCHEMA, (*group_key, total_ids, digest.hexdigest())))

    return map(pa.RecordBatch.from_pylist, batched(iter_digests(), DIGESTS_PER_BATCH))
