"""Build the file dependency graph from the import names in each file's document."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from codeloom.functions import paths
from codeloom.functions.roles import IS_FUNCTION
from codeloom.operators.metadata import current_documents
from codeloom.plans.components import cyclic_groups
from codeloom.plans.grouping import summarise, with_counts
from codeloom.plans.pagerank import page_rank
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.plans.traversal import nearest_origins

# Most imports stay within a top-level package.
_PACKAGE_LOCALITY = f"{paths.top_directory('rel_path')} AS locality"


class ImportGraph:
    """File-level import graph built from each file's current document in the document store."""

    def __init__(self, documents: DataFrame) -> None:
        self.files = stage(
            current_documents(
                documents, "rel_path", "file_hash", "imports", _PACKAGE_LOCALITY
            )
        )

    def resolved_imports(self) -> DataFrame:
        """Return one row per (importing file, imported file), resolving names by longest module prefix."""
        longest_matches = summarise(
            self._readings().filter("NOT startswith(import_name, '.')"),
            ["src_file_id", "import_name"],
            "max_by(struct(dst_file_id, dst_module), length(dst_module)) AS target",
        )
        return summarise(
            longest_matches.filter("src_file_id != target.dst_file_id").selectExpr(
                "src_file_id", "target.*"
            ),
            ["src_file_id", "dst_file_id", "dst_module"],
            "count(*) AS import_names",
        )

    def resolve_symbols(self, nodes: DataFrame) -> DataFrame:
        """Resolve each external symbol to the first function that its file imports under that name."""
        imported_names = stage(
            self._readings()
            .filter("src_file_id != dst_file_id AND import_name != dst_module")
            .selectExpr(
                "src_file_id",
                "dst_file_id",
                "substr(import_name, length(dst_module) + 2) AS callee",
            )
        )
        functions = summarise(
            nodes.filter(IS_FUNCTION)
            .select("node_id", "file_id", "node_label", "start_line")
            .distinct(),
            ["file_id AS dst_file_id", "node_label AS callee"],
            "count(*) AS candidates",
            "min(struct(start_line IS NULL, start_line, node_id, file_id)) AS first",
        )
        targets = summarise(
            lookup_join(imported_names, functions, ["dst_file_id", "callee"]),
            ["src_file_id", "callee"],
            "sum(candidates) AS candidates",
            "min(first) AS first",
        )
        symbols = nodes.filter("node_type = 'ExternalSymbol'").selectExpr(
            "node_id AS symbol_id", "file_id AS src_file_id", "node_label AS callee"
        )
        return (
            symbols.distinct()
            .join(targets, ["src_file_id", "callee"])
            .selectExpr(
                *symbols.columns,
                "candidates",
                "first.node_id AS function_id",
                "first.file_id AS dst_file_id",
            )
        )

    def impacted_files(self, entries: DataFrame) -> DataFrame:
        """Return files modified or deleted according to the manifest, plus their transitive dependents."""
        files_with_hashes = self.files.join(
            entries.select("file_id", "content_hash"), "file_id", "left"
        )
        changed_files = files_with_hashes.filter(
            "content_hash IS NULL OR content_hash != file_hash"
        ).selectExpr("file_id AS vertex", "file_id AS origin", "0 AS hops", "locality")
        impacted = nearest_origins(
            self._links.selectExpr("dst AS src", "src AS dst", "locality"),
            changed_files,
        )
        return self.files.join(
            impacted.withColumnRenamed("vertex", "file_id"), "file_id"
        ).selectExpr("file_id", "rel_path", "hops", "origin AS trigger_id")

    def cycles(self) -> DataFrame:
        """Return the files in import cycles, with each file's count of outgoing edges within its cycle."""
        members = stage(cyclic_groups(self._links))
        src_members = members.selectExpr("vertex AS src", "group_id", "group_size")
        dst_members = members.selectExpr("vertex AS dst", "group_id AS dst_group")
        outgoing_edges = lookup_join(self._links, src_members, ["src"])
        cycle_edge_counts = summarise(
            lookup_join(outgoing_edges, dst_members, ["dst"], keys_like=self._links),
            ["src AS file_id", "group_id AS cycle_id", "group_size AS cycle_size"],
            "count_if(group_id = dst_group) AS links_in_cycle",
        )
        return self.files.select("file_id", "rel_path").join(
            cycle_edge_counts, "file_id"
        )

    def ranks(self) -> DataFrame:
        """Return each file's PageRank, in-degree and out-degree in the import graph."""
        scores = page_rank(self.files.selectExpr("file_id AS vertex"), self._links)
        return with_counts(
            scores,
            "vertex",
            importers=self._links.selectExpr("dst AS vertex"),
            imported=self._links.selectExpr("src AS vertex"),
        ).selectExpr("vertex AS file_id", "importers", "imported", "score")

    @cached_property
    def _links(self) -> DataFrame:
        edges = self.resolved_imports().selectExpr(
            "src_file_id AS src", "dst_file_id AS dst"
        )
        return stage(
            edges.join(self.files.selectExpr("file_id AS src", "locality"), "src")
        )

    def _readings(self) -> DataFrame:
        """Match each import name and all its dotted prefixes against the modules in the source tree."""
        module_files = summarise(
            self.files,
            [f"{paths.module_name('rel_path')} AS dst_module"],
            "min(file_id) AS dst_file_id",
        )
        prefixes_expr = """transform(sequence(1, size(split(import_name, '[.]'))),
            parts -> substring_index(import_name, '.', parts))"""
        prefixes = self.files.selectExpr(
            "file_id AS src_file_id",
            "explode(array_distinct(array_compact(imports))) AS import_name",
        ).selectExpr("*", f"explode({prefixes_expr}) AS dst_module")
        return lookup_join(prefixes, module_files, ["dst_module"])
