"""Sketches and models for estimating topic size, latency and parser workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from codeloom.analysis import estimates
from codeloom.analysis.clustering import cluster_files
from codeloom.analysis.size_model import learn_graph_sizes
from codeloom.plans.staging import scratch_folder
from codeloom.sources.message_formats import TOPICS
from codeloom.sources.tables import read_table, read_tables
from codeloom.sources.topics import ExportedTopics


def approx_live_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's distinct key count (its size after compaction), by day and overall."""
    return estimates.live_keys(ExportedTopics(spark, data_dir).read(*TOPICS))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of parser-to-broker message latency."""
    return estimates.estimate_delivery_lag(
        ExportedTopics(spark, data_dir).read(*TOPICS)
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the line, node and edge counts per file."""
    return estimates.size_quantiles(read_table(spark, data_dir, "file_documents"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the most frequent identifiers, which produce most data-flow edges."""
    return estimates.frequent_names(read_table(spark, data_dir, "graph_nodes"))


def predict_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each manifest entry's graph size from the file's size and path."""
    tables = read_tables(spark, data_dir, "manifest_entries", "file_documents")
    return learn_graph_sizes(*tables, scratch_folder(spark, "sizes"))


def cluster_files_by_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files by their distribution of AST node types."""
    nodes = read_table(spark, data_dir, "graph_nodes")
    return cluster_files(nodes, scratch_folder(spark, "clusters"))
