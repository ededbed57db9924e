"""Versioned job outputs that a rerun replaces without overwriting any files.

Each write goes to a new numbered subdirectory and is committed by its ``_SUCCESS`` marker.
Readers use the latest committed version, so they never see a partial write, a failed run
leaves the previous result in place, and a job can read the output it is replacing.
Each output supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from codeloom.sources import filesystem

FULL = "full"

_VERSION_NAME = re.compile(r"v(\d{8})-([a-z]+)")


@dataclass(frozen=True)
class OutputVersion:
    """A version of an output, produced by a single write."""

    number: int
    kind: str
    path: str


class Output:
    """An output directory containing numbered versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def versions(self) -> Iterator[OutputVersion]:
        """Yield the committed versions, newest first."""
        for version in self._started():
            if filesystem.exists(self.spark, f"{version.path}/_SUCCESS"):
                yield version

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.versions():
            return version.path
        raise FileNotFoundError(f"nothing has been written to {self.path}")

    @contextmanager
    def new_version(self, kind: str = FULL) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = next((existing.number for existing in self._started()), 0) + 1
        version = OutputVersion(number, kind, f"{self.path}/v{number:08d}-{kind}")
        yield version
        filesystem.touch(self.spark, f"{version.path}/_SUCCESS")

    def _started(self) -> Iterator[OutputVersion]:
        matches = map(
            _VERSION_NAME.fullmatch,
            filesystem.list_names_descending(self.spark, self.path),
        )
        return (
            OutputVersion(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
        )


def write_parquet(df: DataFrame, path: str, mode: str | None = None) -> None:
    """Write Parquet with Zstandard, which halves the size of hex IDs that Spark's default codec cannot compress."""
    df.write.parquet(path, mode, compression="zstd")


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    folder_per: str | None = None,
) -> DataFrame:
    """Replace the output at ``path`` with ``df``, partitioned by ``folder_per`` if set, and return the written rows."""
    spark = df.sparkSession
    with Output(spark, path).new_version() as version:
        df.write.save(version.path, file_format, partitionBy=folder_per)
    written_df = spark.read.load(version.path, file_format, df.schema)
    return written_df.select(df.columns) if folder_per else written_df


def write_summary(spark: SparkSession, summary: Mapping[str, Any], path: str) -> None:
    """Replace the output at ``path`` with a small JSON summary."""
    with Output(spark, path).new_version() as version:
        filesystem.write_json(spark, f"{version.path}/summary.json", summary)


def read_summary(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the latest summary written by :func:`write_summary`."""
    return filesystem.read_json(
        spark, f"{Output(spark, path).current_path()}/summary.json"
    )
