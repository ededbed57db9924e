"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A staged table is computed once, truncates the lineage and survives executor loss. It also
gives downstream steps column pruning and accurate size statistics for join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from codeloom.functions.sql import exprs
from codeloom.sources import filesystem
from codeloom.sources.outputs import write_parquet

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


@dataclass(frozen=True)
class StagedTable:
    """A staged table and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the table's files; ``rows`` must not be used afterwards."""
        _remove_scratch(self.rows.sparkSession, self._path)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="codeloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, fully qualified path in the checkpoint directory. It is deleted when the application exits."""
    parent = _block_folder.get() or _run_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged within this context on exit. Streaming jobs need this for each micro-batch."""
    folder = scratch_folder(spark, "temporary")
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        _remove_scratch(spark, folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, have Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise, cleanup waits for garbage collection and shuffle files accumulate across staged steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads them back."""
    return stage_measured(rows).rows


def stage_measured(rows: DataFrame, *metrics: str) -> StagedTable:
    """Materialize ``rows`` like :func:`stage`, computing the named aggregate ``metrics`` in the same pass."""
    spark = rows.sparkSession
    path = scratch_folder(spark, "staged")
    observed_df, observation = (
        observe_metrics(rows, *metrics) if metrics else (rows, None)
    )
    write_parquet(observed_df, path)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    return StagedTable(staged_df, observation.get if observation else {}, path)


def observe_metrics(rows: DataFrame, *metrics: str) -> tuple[DataFrame, Observation]:
    """Attach named aggregate ``metrics`` to ``rows``; they are available once ``rows`` has been written."""
    observation = Observation()
    return rows.observe(observation, *exprs(*metrics)), observation


def _run_folder(spark: SparkSession) -> str:
    checkpoint_dir = shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        file_system, path = filesystem.resolve(
            spark, f"{checkpoint_dir}/codeloom-{uuid.uuid4().hex}"
        )
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _run_folders[run_key] = file_system.makeQualified(path).toString()
    return _run_folders[run_key]


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, path = filesystem.resolve(spark, folder)
    file_system.delete(path, True)
