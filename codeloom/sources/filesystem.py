"""File and metadata helpers for any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.createNewFile(hadoop_path)


def list_names_descending(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield a directory's entry names in descending order, or nothing if it does not exist."""
    fs, pattern = resolve(spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) + "/*")
    # Unlike a directory listing, glob results are sorted on every file system.
    statuses = fs.globStatus(pattern) or ()
    for index in reversed(range(len(statuses))):
        yield statuses[index].getPath().getName()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, document: Mapping[str, Any]) -> None:
    """Atomically write a small JSON object to a new file."""
    fs, hadoop_path = resolve(spark, path)
    _, temp_path = resolve(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(f"{json.dumps(document)}\n".encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON object written by :func:`write_json`."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
