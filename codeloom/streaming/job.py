"""Shared query lifecycle and run and batch tracking for streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from codeloom.plans.staging import temporary_staging
from codeloom.session import task_count
from codeloom.sources import filesystem

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_BATCH_RECORD_DDL = (
    "batch_id long, run_no int, usable long, unusable long, forwarded long"
)
_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches to tables.

    After a crash Spark replays the last batch. If it has a commit record it is skipped;
    otherwise it is reapplied, which is safe because all writes are keyed and thus idempotent.
    """

    def __init__(self, stream_df: DataFrame, checkpoint: str) -> None:
        self.spark = stream_df.sparkSession
        self.checkpoint = checkpoint
        self.run_no = 0
        self._stream = stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> dict[str, int]:
        """Write one batch, and return any ``usable``, ``unusable`` and ``forwarded`` counts to record."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if none is given."""
        runs_dir = f"{self.checkpoint}/runs"
        self.run_no = (
            int(next(filesystem.list_names_descending(self.spark, runs_dir), 0)) + 1
        )
        filesystem.touch(self.spark, f"{runs_dir}/{self.run_no:08d}")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._stream.writeStream.foreachBatch(self._apply_once).trigger(
            **trigger
        )
        with _start_lock, _override_state_partitions(self.spark):
            return writer.start(
                outputMode="update", checkpointLocation=f"{self.checkpoint}/stream"
            )

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    def batches(self) -> DataFrame:
        """Return the batch commit records for this checkpoint, across all runs."""
        batches_dir = f"{self.checkpoint}/batches"
        filesystem.make_folder(self.spark, batches_dir)
        return self.spark.read.json(batches_dir, _BATCH_RECORD_DDL)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_path = f"{self.checkpoint}/batches/{batch_id}.json"
        if filesystem.exists(self.spark, commit_path):
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.save(format="noop", mode="append")
            return
        with temporary_staging(self.spark):
            metrics = self.apply(batch_df, batch_id)
        filesystem.write_json(
            self.spark,
            commit_path,
            {"batch_id": batch_id, "run_no": self.run_no, **metrics},
        )


@contextmanager
def _override_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily set shuffle partitions to the task count, unless explicitly configured.

    A checkpoint fixes the number of state partitions and would otherwise lock in Spark's default of 200.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS, task_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS)
