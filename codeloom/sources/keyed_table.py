"""Merge-on-read upserts and deletes on plain Parquet.

A table consists of a base and the change sets written after it. A small change needs only a small
write regardless of table size, and reads anti-join the base with the changed keys. Once there are too
many keys to broadcast, the changes are compacted into the base: their rows are appended along with a
deletion mask of the rows they supersede. Reads therefore never shuffle the base. The base is
rewritten when most of its rows are superseded.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from codeloom.plans import masks
from codeloom.plans.masks import ROW_ADDRESS, KEY_DIGEST
from codeloom.plans.sieve import bloom_filter_by_keys
from codeloom.plans.sizing import fits_broadcast, sortable_splits
from codeloom.plans.staging import stage_measured, temporary_staging
from codeloom.sources import filesystem
from codeloom.sources.outputs import FULL, Output, OutputVersion, write_parquet
from codeloom.sources.schemas import Schema, conform_to_schema, to_ddl, create_empty_df

MAX_CHANGE_SETS = 16
REWRITE_SHARE = 0.25
REWRITE_MIN_BYTES = 32 << 20
MAX_MASKED_RATIO = 0.5
# Prefilter the base with a Bloom filter when the ratio of changed rows to base rows is below this threshold.
BLOOM_FILTER_RATIO = 0.25

_EMPTY = "empty"
_ADDED = "added"
_CHANGES = "changes"
_ALL_CHANGES = "merged"
_CHANGE_COLUMNS: Schema = {"deleted": "boolean", "version": "bigint"}
_MASK_SCHEMA: Schema = {
    "mask_file": "bigint",
    "chunk_no": "bigint",
    "words": "array<bigint>",
}


class KeyedTable:
    """A table with one row per key. Key columns are never null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        sort_by: str | None = None,
    ) -> None:
        """If ``sort_by`` is set, each file is sorted by that column so filters on it skip most Parquet pages."""
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._sort_by = sort_by
        self._output = Output(spark, path)

    def is_blank(self) -> bool:
        """Return whether the table has had no writes since it was created or cleared."""
        return self._live_versions() == ([], [])

    def size_in_bytes(self) -> int:
        """Return the total size of the files in the current snapshot."""
        return sum(map(self._size_of, self._live_versions()))

    def read(self, keys: str = "true") -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        ``keys`` is a SQL predicate that depends only on the key. It is pushed down to every file scan.
        """
        base_versions, change_sets = self._live_versions()
        base_rows = self._base_rows(base_versions).drop(*ROW_ADDRESS)
        if not change_sets:
            return base_rows.filter(keys)
        changed_keys = (
            self._scan(change_sets, self.schema).filter(keys).select(self.key)
        )
        upserts = (
            self._net_changes(change_sets).filter("NOT deleted").drop(*_CHANGE_COLUMNS)
        )
        return upserts.unionByName(
            base_rows.join(changed_keys, self.key, "left_anti")
        ).filter(keys)

    def replace(self, rows: DataFrame, is_sorted: bool = False) -> DataFrame:
        """Overwrite the table with ``rows``, which must have unique keys, and return the written rows.

        Set ``is_sorted`` to skip the sort when the input already consists of long sorted runs.
        """
        with self._output.new_version(FULL) as version:
            if is_sorted:
                write_parquet(conform_to_schema(rows, self.schema), version.path)
            else:
                self._write(conform_to_schema(rows, self.schema), version)
        return self._scan([version], self.schema)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must have unique keys, and return the written rows."""
        if self.is_blank():
            return self.replace(rows)
        return self.change(rows.selectExpr("*", "false AS deleted"))

    def merge(self, rows: DataFrame, order: Iterable[str]) -> DataFrame:
        """Merge a large batch of staged ``rows`` into the table, keeping the row with the highest ``order`` per key.

        Incoming rows take precedence on ties. Returns the incoming rows that were kept; the result is
        valid only as long as the staged data exists.
        """
        self._settle_changes()
        return self._add_to_base(
            masks.with_address(rows).selectExpr("*", "false AS deleted"), list(order)
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``."""
        self.change(keys.selectExpr(*self.key, "true AS deleted"))

    def change(self, changes: DataFrame) -> DataFrame:
        """Apply upserts and deletes in a single commit; the ``deleted`` column flags the deletes."""
        version = self._write_changes(changes, _CHANGES)
        self._fold_changes_if_due()
        return self._scan([version], self.schema)

    def apply(self, rows: DataFrame, deleted: bool = False) -> None:
        """Upsert or delete ``rows``, which must have unique keys and be file-backed to allow repeated scans.

        Large batches are merged directly into the base without writing a change set first.
        """
        changes = rows.selectExpr("*", f"{deleted} AS deleted")
        if self.is_blank() and not deleted:
            self.replace(rows)
        elif masks.should_mask(rows):
            self._settle_changes()
            with temporary_staging(self.spark):
                self._add_to_base(changes, [])
        else:
            self.change(changes)

    def clear(self) -> None:
        """Truncate the table."""
        with self._output.new_version(_EMPTY) as version:
            filesystem.make_folder(self.spark, version.path)

    def superseded_paths(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention policy to remove."""
        base_versions, change_sets = self._live_versions()
        older_versions = list(self._output.versions())[1:]
        live_versions = {*base_versions, *change_sets}
        return [
            version.path
            for version in older_versions
            if version not in live_versions and version.kind != _EMPTY
        ]

    def _live_versions(self) -> tuple[list[OutputVersion], list[OutputVersion]]:
        """Return the base versions and the change sets written after them, both newest first."""
        base_versions: list[OutputVersion] = []
        change_sets: list[OutputVersion] = []
        for version in self._output.versions():
            if version.kind in (FULL, _ADDED):
                base_versions.append(version)
            if version.kind in (FULL, _EMPTY):
                break
            if not base_versions and (
                not change_sets or change_sets[-1].kind != _ALL_CHANGES
            ):
                change_sets.append(version)
        return base_versions, change_sets

    def _size_of(self, versions: Sequence[OutputVersion]) -> int:
        return sum(
            filesystem.size_in_bytes(self.spark, version.path) for version in versions
        )

    def _scan(self, versions: Sequence[OutputVersion], schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *(version.path for version in versions)
        )

    def _base_rows(self, base_versions: Sequence[OutputVersion]) -> DataFrame:
        if not base_versions:
            return create_empty_df(self.spark, self.schema | ROW_ADDRESS)
        rows = masks.with_address(self._scan(base_versions, self.schema))
        chunk_count = self._mask_size(base_versions)["chunks"]
        return (
            masks.drop_masked_rows(rows, self._mask(base_versions), chunk_count)
            if chunk_count
            else rows
        )

    def _mask(self, base_versions: Sequence[OutputVersion]) -> DataFrame:
        return self.spark.read.schema(to_ddl(_MASK_SCHEMA)).parquet(
            f"{base_versions[0].path}/_superseded/mask"
        )

    def _mask_size(self, base_versions: Sequence[OutputVersion]) -> dict[str, int]:
        if not base_versions or base_versions[0].kind == FULL:
            return {"chunks": 0, "rows": 0}
        return filesystem.read_json(
            self.spark, f"{base_versions[0].path}/_superseded/size.json"
        )

    def _net_changes(self, change_sets: Sequence[OutputVersion]) -> DataFrame:
        changes = self._scan(change_sets, self.schema | _CHANGE_COLUMNS)
        if len(change_sets) == 1:
            return changes
        # Each key has at most one row per change set, so the window partitions stay small.
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY version DESC)"
        return (
            changes.selectExpr("*", f"{row_number_expr} AS age")
            .filter("age = 1")
            .drop("age")
        )

    def _write_changes(self, changes: DataFrame, kind: str) -> OutputVersion:
        with self._output.new_version(kind) as version:
            versioned_changes = changes.selectExpr("*", f"{version.number} AS version")
            self._write(
                conform_to_schema(versioned_changes, self.schema | _CHANGE_COLUMNS),
                version,
            )
        return version

    def _write(self, rows: DataFrame, version: OutputVersion) -> None:
        if self._sort_by:
            with sortable_splits(rows.sparkSession):
                write_parquet(
                    rows.sortWithinPartitions(self._sort_by), version.path, "append"
                )
        else:
            write_parquet(rows, version.path, "append")

    def _fold_changes_if_due(self) -> None:
        base_versions, change_sets = self._live_versions()
        base_bytes = self._size_of(base_versions)
        changed_bytes = self._size_of(change_sets)
        is_large = base_bytes + changed_bytes > masks.MIN_BYTES
        if is_large and not fits_broadcast(
            self._scan(change_sets, self.schema).select(self.key)
        ):
            self._settle_changes()
        elif changed_bytes > max(REWRITE_MIN_BYTES, REWRITE_SHARE * base_bytes):
            self.replace(self.read())
        elif len(change_sets) > MAX_CHANGE_SETS:
            self._write_changes(
                self._net_changes(change_sets).drop("version"), _ALL_CHANGES
            )

    def _settle_changes(self) -> None:
        _, change_sets = self._live_versions()
        if change_sets:
            changes = masks.with_address(
                self._scan(change_sets, self.schema | _CHANGE_COLUMNS)
            )
            with temporary_staging(self.spark):
                self._add_to_base(changes, ["version"])

    def _add_to_base(self, changes: DataFrame, order: list[str]) -> DataFrame:
        """Merge ``changes`` into the base, keeping the highest ``order`` per key, and return the added rows.

        Changes that may be superseded by a base row or another change must include the ``ROW_ADDRESS`` columns.
        """
        base, _ = self._live_versions()
        schema = self.schema | _CHANGE_COLUMNS | ROW_ADDRESS
        base_rows, changes = conform_to_schema(
            self._base_rows(base), schema
        ), conform_to_schema(changes, schema)
        base_row_count = self._scan(base, self.schema).count() if base else 0
        old_mask_size = self._mask_size(base)
        base_keys, incoming_keys = (
            rows.selectExpr(
                *masks.key_digest(self.key), *order, f"{is_new} AS is_new", *ROW_ADDRESS
            )
            for rows, is_new in ((base_rows, False), (changes, True))
        )
        if base and changes.count() < BLOOM_FILTER_RATIO * base_row_count:
            base_keys = bloom_filter_by_keys(
                base_keys, incoming_keys.select(KEY_DIGEST)
            )
        superseded = stage_measured(
            masks.build_mask(
                masks.find_superseded_rows(
                    incoming_keys.unionByName(base_keys), [*order, "is_new"]
                ),
                "is_new",
            ),
            "count_if(is_new) AS new_chunks",
            "count_if(NOT is_new) AS chunks",
            "coalesce(sum(if(is_new, 0, masked)), 0) AS rows",
        )
        added_rows = masks.drop_masked_rows(
            changes, superseded.rows.filter("is_new"), superseded.metrics["new_chunks"]
        )
        added_rows = added_rows.filter("NOT deleted")
        mask = superseded.rows.filter("NOT is_new").select(*_MASK_SCHEMA)
        mask_size = {
            name: count + superseded.metrics[name]
            for name, count in old_mask_size.items()
        }
        if (
            len(base) > MAX_CHANGE_SETS
            or mask_size["rows"] >= MAX_MASKED_RATIO * base_row_count
        ):
            self.replace(
                added_rows.union(
                    masks.drop_masked_rows(
                        base_rows, mask, superseded.metrics["chunks"]
                    )
                )
            )
            return added_rows.select(*self.schema)
        with self._output.new_version(_ADDED) as version:
            # Write the rows last: Spark then creates the _SUCCESS marker, which commits the version.
            combined_mask = (
                mask.union(self._mask(base)) if old_mask_size["chunks"] else mask
            )
            write_parquet(combined_mask, f"{version.path}/_superseded/mask")
            filesystem.write_json(
                self.spark, f"{version.path}/_superseded/size.json", mask_size
            )
            self._write(conform_to_schema(added_rows, self.schema), version)
        return added_rows.select(*self.schema)
