"""Cluster files by AST node type distribution to identify generated, import-only and data-like files."""

from __future__ import annotations

from math import isqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from codeloom.plans.grouping import summarise
from codeloom.plans.ordering import with_rank
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import StagedTable, scratch_folder, stage, stage_measured
from codeloom.sources.outputs import write_table

MAX_FILES_PER_PARTITION = 100_000
SEED = 7


def cluster_files(
    nodes: DataFrame, clusters_path: str, num_clusters: int = 8
) -> DataFrame:
    """Assign each file to a k-means cluster, and write each cluster's size and centroid.

    A file's feature vector holds the share of each node type among its nodes. ``centre_distance``
    is the Euclidean distance, over all node types, from that vector to its cluster's centroid.
    """
    shares = _type_shares(nodes)
    assignments = _assign_clusters(shares, num_clusters)
    members = shares.rows.join(assignments, "file_id")

    cluster_sizes = summarise(assignments, ["cluster_no"], "count(*) AS files")
    share_totals = summarise(
        members, ["cluster_no", "node_type"], "sum(share) AS total"
    )
    centroids = write_table(
        share_totals.join(F.broadcast(cluster_sizes), "cluster_no").selectExpr(
            "cluster_no", "files", "node_type", "total / files AS mean_share"
        ),
        clusters_path,
    )

    centroid_stats = summarise(
        centroids,
        ["cluster_no"],
        "count(*) AS all_types",
        "sum(pow(mean_share, 2)) AS norm",
    )
    distance_terms = summarise(
        lookup_join(members, centroids, ["cluster_no", "node_type"]),
        ["file_id", "nodes", "cluster_no"],
        "count(*) AS own_types",
        "sum(pow(share - mean_share, 2)) AS on_own_types",
        "sum(pow(mean_share, 2)) AS covered",
    )
    missing_types_term = "if(own_types = all_types, 0, greatest(norm - covered, 0))"
    return distance_terms.join(F.broadcast(centroid_stats), "cluster_no").selectExpr(
        "file_id",
        "nodes",
        "cluster_no",
        f"sqrt(on_own_types + {missing_types_term}) AS centre_distance",
    )


def _type_shares(nodes: DataFrame) -> StagedTable:
    typed_nodes = nodes.select("node_id", "file_id", "node_type").dropna().distinct()
    shares = summarise(
        typed_nodes, ["file_id", "node_type"], "count(*) AS uses"
    ).selectExpr(
        "file_id",
        "node_type",
        "sum(uses) OVER (PARTITION BY file_id) AS nodes",
        "uses / sum(uses) OVER (PARTITION BY file_id) AS share",
    )
    return stage_measured(shares, "bigint(coalesce(sum(share), 0) + 0.5) AS files")


def _assign_clusters(shares: StagedTable, num_clusters: int) -> DataFrame:
    num_files = shares.metrics["files"]
    if not num_files:
        return shares.rows.selectExpr("file_id", "0 AS cluster_no")
    # K-means samples per partition, so the layout must depend only on the data for reproducible results.
    num_partitions = (
        max(isqrt(num_files) // 8, num_files // MAX_FILES_PER_PARTITION) + 2
    )
    features = (
        _profiles(shares.rows)
        .repartition(num_partitions, "file_id")
        .sortWithinPartitions("file_id")
        .persist()
    )
    try:
        # Unlike the block solver, the row solver handles having fewer distinct vectors than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=SEED,
            maxIter=40,
            solver="row",
            predictionCol="cluster_no",
        )
        return stage(k_means.fit(features).transform(features).drop("features"))
    finally:
        features.unpersist()


def _profiles(shares: DataFrame) -> DataFrame:
    """Convert each file's shares to a sparse vector with one dimension per node type."""
    spark = shares.sparkSession
    types = with_rank(shares.select("node_type").distinct(), "type_no", "node_type")
    entries = summarise(
        lookup_join(shares, types, ["node_type"]),
        ["file_id"],
        "sort_array(collect_list((int(type_no - 1) AS dimension, share))) AS entries",
    )
    vector_expr = f"struct(0Y AS type, {types.count()} AS size, entries.dimension AS indices, entries.share AS values)"
    # The struct matches VectorUDT's Parquet schema, so a round trip converts it without a Python UDF.
    path = scratch_folder(spark, "profiles")
    entries.selectExpr("file_id", f"{vector_expr} AS features").write.parquet(path)
    return spark.read.schema(
        StructType().add("file_id", "string").add("features", VectorUDT())
    ).parquet(path)
