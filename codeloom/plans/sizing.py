"""Size-based heuristics for broadcast joins, parallelism and input splits."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from codeloom.session import task_count

MIN_BYTES_PER_TASK = 256 << 10
# Spark's minimum target size for file splits.
MIN_SPLIT_BYTES = 4 << 20
# In memory, rows take up to twenty times their compressed size.
MAX_SORTED_SPLIT_BYTES = 16 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_split_size_lock = threading.Lock()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is accurate for scans but overestimates joins."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def expansion_task_count(rows: DataFrame) -> int:
    """Return the task count for a step whose output is many times larger than ``rows``."""
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    max_tasks = task_count(spark)
    return (
        max_tasks
        if max_tasks == num_cores
        else max(num_cores, min(max_tasks, estimated_bytes(rows) // MIN_BYTES_PER_TASK))
    )


def use_all_cores(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a small input before expensive per-row work if its splits would leave most cores idle.

    Large inputs already have enough splits and are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < MIN_SPLIT_BYTES * num_cores / 2
        else rows
    )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the file split size so that tasks can sort without spilling, regardless of table size."""
    with _split_size_lock:
        previous_value = spark._jconf.filesMaxPartitionBytes()
        if is_overridden := previous_value > MAX_SORTED_SPLIT_BYTES:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, MAX_SORTED_SPLIT_BYTES)
    try:
        yield
    finally:
        if is_overridden:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, previous_value)
