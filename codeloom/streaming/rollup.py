"""Materialized streaming aggregates that stay exact regardless of how late data arrives."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.functions.sql import quote
from codeloom.plans.grouping import summarise, union_all
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage
from codeloom.sources.keyed_table import KeyedTable
from codeloom.sources.outputs import OutputVersion
from codeloom.sources.schemas import Schema
from codeloom.streaming.job import StreamJob

ROWS_PER_PAGE = 256
# A batch that touches more groups than this uses a full table scan instead of point lookups.
MAX_SEEKS = 1024


class HashClusteredTable(KeyedTable):
    """A keyed table whose files are sorted by a hash of the ``group`` columns and use small pages.

    Parquet's page index makes the cost of looking up a few groups independent of the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        group_cols: Sequence[str],
    ) -> None:
        super().__init__(spark, path, schema | {"group_hash": "bigint"}, key)
        self._group = list(group_cols)

    def of_groups(self, df: DataFrame) -> DataFrame:
        """Return all stored rows for the groups present in ``df``."""
        if self.is_blank():
            return self.read()
        groups_df = df.select(self._group).distinct()
        hashes = [
            row[0]
            for row in groups_df.select(F.xxhash64(*self._group)).take(MAX_SEEKS + 1)
        ]
        if len(hashes) <= MAX_SEEKS:
            return self.read(_build_hash_predicate(hashes))
        return lookup_join(self.read(), stage(groups_df), self._group, "left_semi")

    def add(self, increments_df: DataFrame, batch_id: int) -> None:
        """Add ``increments_df`` (one row per key) to the stored sums, skipping keys this batch already updated."""
        sum_cols = [name for name in increments_df.columns if name not in self.key]
        stored_df = self.of_groups(increments_df).selectExpr(
            *self.key, "struct(*) AS stored"
        )
        pending_df = increments_df.join(stored_df, self.key, "left").filter(
            f"NOT stored.batch_id <=> {batch_id}"
        )
        total_exprs = (
            f"coalesce({name}, 0) + coalesce(stored.{name}, 0) AS {name}"
            for name in sum_cols
        )
        self.upsert(
            pending_df.selectExpr(*self.key, *total_exprs, f"{batch_id} AS batch_id")
        )

    def _write(self, df: DataFrame, version: OutputVersion) -> None:
        hashed_df = df.withColumn(
            "group_hash", F.xxhash64(*self._group)
        ).sortWithinPartitions("group_hash")
        hashed_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(
            version.path, "append"
        )


class SeenMessages:
    """Tracks the message offsets a job has processed in a bitmap, with 64 offsets per word."""

    _WORD: Schema = {"topic": "string", "msg_partition": "int", "word_no": "bigint"}
    _BIT = (
        "shiftright(msg_offset, 6) AS word_no",
        "shiftleft(1L, int(msg_offset & 63)) AS bit",
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._words = KeyedTable(
            spark, path, self._WORD | {"bits": "bigint"}, list(self._WORD), "word_no"
        )

    def unseen(self, messages_df: DataFrame) -> DataFrame:
        """Return the staged messages not yet marked as processed, each with its bitmap word's current ``bits``."""
        indexed_df = messages_df.selectExpr("*", *self._BIT)
        if self._words.is_blank():
            return indexed_df.selectExpr("*", "0L AS bits")
        ranges = summarise(
            indexed_df, ["topic"], "min(word_no)", "max(word_no)"
        ).collect()
        predicates = (
            f"topic = {quote(topic)} AND word_no BETWEEN {first} AND {last}"
            for topic, first, last in ranges
        )
        bitmap_df = self._words.read(" OR ".join(["false", *predicates]))
        return (
            indexed_df.join(bitmap_df, self._words.key, "left")
            .fillna(0, ["bits"])
            .filter("bits & bit = 0")
        )

    def mark(self, unseen_df: DataFrame) -> None:
        """Mark the messages returned by :meth:`unseen` as processed."""
        self._words.upsert(
            summarise(unseen_df, self._words.key, "bit_or(bits | bit) AS bits")
        )


class Monitor(StreamJob):
    """A streaming job that maintains a materialized ``results`` table."""

    results: KeyedTable
    result_schema: Schema

    def current(self) -> DataFrame:
        """Return the current results."""
        return self.results.read().select(*self.result_schema)

    def catch_up(self) -> DataFrame:
        """Process all pending input and return the results."""
        self.drain()
        return self.current()


class Rollup(Monitor):
    """Two levels of aggregation, which Spark cannot chain without a watermark that drops late data.

    The first level is a streaming query that emits the fine-grained *detail* rows changed by each
    micro-batch. These are upserted into a table, and only the affected *groups* are read and
    re-aggregated. Subclasses define the schema, the keys and both aggregation levels.
    """

    detail_key: Sequence[str]
    group: Sequence[str]
    result_key: Sequence[str]
    # Whether new detail rows can retract a result row, e.g. when two sessions merge.
    retracts = False

    def __init__(self, details_df: DataFrame, path: str) -> None:
        super().__init__(details_df, f"{path}/checkpoint")
        self.details = self.detail_table(f"{path}/details", dict(details_df.dtypes))
        table_args = (
            self.spark,
            f"{path}/results",
            self.result_schema,
            self.result_key,
        )
        self.results = (
            HashClusteredTable(*table_args, self.group)
            if self.retracts
            else KeyedTable(*table_args)
        )

    @abstractmethod
    def summarise(self, details_df: DataFrame) -> DataFrame:
        """Aggregate ``details_df`` into result rows. The input holds every detail row of its groups."""

    def detail_table(self, path: str, schema: Schema) -> KeyedTable:
        """Create the table that stores the detail rows."""
        return HashClusteredTable(self.spark, path, schema, self.detail_key, self.group)

    def details_around(self, changed_df: DataFrame) -> DataFrame:
        """Return the detail rows needed to recompute the results affected by ``changed_df``."""
        return self.details.of_groups(changed_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        self.refresh(self.details.upsert(batch_df))
        return {}

    def refresh(self, changed_df: DataFrame) -> None:
        """Update the results table to reflect the newly upserted detail rows in ``changed_df``."""
        if self.results.is_blank():
            self.results.replace(self.summarise(self.details.read()))
            return
        updated_df = self.summarise(stage(self.details_around(changed_df)))
        if not self.retracts:
            self.results.upsert(updated_df)
            return
        updated_df = stage(updated_df)
        retracted_df = self.results.of_groups(changed_df).join(
            updated_df, list(self.result_key), "left_anti"
        )
        self.results.change(
            union_all(
                [
                    updated_df.selectExpr("*", "false AS deleted"),
                    retracted_df.selectExpr("*", "true AS deleted"),
                ]
            )
        )


def without_copies(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key`` across all micro-batches.

    Spark's streaming deduplication has no map-side step, so each task deduplicates locally first.
    Otherwise every copy of a heavily duplicated row would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key)
    )


def _build_hash_predicate(hashes: Sequence[int]) -> str:
    """Build a balanced OR tree of equalities. With an IN list, the page index would use only the min and max."""
    if len(hashes) < 2:
        return f"group_hash = {hashes[0]}L" if hashes else "false"
    middle = len(hashes) // 2
    return f"({_build_hash_predicate(hashes[:middle])} OR {_build_hash_predicate(hashes[middle:])})"
