"""Readers for exported tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.session import task_count
from codeloom.sources import filesystem, schemas
from codeloom.sources.schemas import Schema, to_ddl

# Cap the micro-batch size per task so that little progress on a backlog is lost if the job stops.
BATCH_BYTES_PER_TASK = 64 << 20

TABLE_SCHEMAS: dict[str, Schema] = {
    "source_files": schemas.SOURCE_FILE,
    "revised_files": schemas.SOURCE_FILE,
    "library_files": schemas.SOURCE_FILE,
    "file_saves": schemas.FILE_SAVE,
    "manifest_entries": schemas.MANIFEST_ENTRY,
    "graph_nodes": schemas.NODE,
    "graph_edges": schemas.EDGE,
    "file_documents": schemas.DOCUMENT,
    "node_messages": schemas.MESSAGE,
    "edge_messages": schemas.MESSAGE,
    "metadata_messages": schemas.MESSAGE,
    "error_messages": schemas.MESSAGE,
    "stream_log": schemas.LOG_LINE,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple exported tables and return them in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an exported table as a stream, starting from the beginning."""
    return stream_parquet(
        spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or all existing and new Parquet files under a directory, in bounded batches."""
    reader = spark.readStream.schema(to_ddl(schema)).option(
        "recursiveFileLookup", "true"
    )
    # By default Spark ignores files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * task_count(spark)
        )
    if filesystem.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the file name to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)
