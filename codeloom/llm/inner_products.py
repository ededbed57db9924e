"""Exact top-k inner product search over candidates bucketed by L2 norm.

A range sort assigns candidates to equal-size buckets (the ``shelf`` column) by descending norm. All
queries search a small first bucket, which gives each a score threshold (``floor``): its k-th best
score so far. A query then probes only buckets whose norms are large enough to reach its threshold.
Each task searches one bucket for one bounded block of queries (see ``norm_buckets``) and returns
only the hits that beat their thresholds.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from codeloom.llm import norm_buckets
from codeloom.llm.arrays import as_matrix
from codeloom.llm.norm_buckets import NO_THRESHOLD, NO_ID, Vectors
from codeloom.llm.vectors import IS_FINITE, deduplicate_vectors
from codeloom.plans.grouping import summarise
from codeloom.plans.ordering import with_rank
from codeloom.plans.staging import stage, stage_measured
from codeloom.session import task_count

FIRST_SHELF_VECTORS = 1024
# Buckets and blocks are sized in vector components, so task memory does not depend on the dimension.
SHELF_COMPONENTS = 1 << 21
BLOCK_COMPONENTS = 1 << 20
# Buckets are pruned in at most this many sections, which bounds the statistics collected to the driver.
MAX_SECTIONS = 1024
QUERY_BATCH_SIZE = 1024

_SIZE_AGGREGATES = (
    "count(*) AS vectors",
    "coalesce(max(size(embedding)), 0) AS dimensions",
)
_L2_NORM = (
    "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS length"
)


def top_inner_products(
    query_df: DataFrame, candidate_df: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product (all of them, if there are fewer).

    Both inputs have ``vec_id`` and an integer ``embedding``, as produced by ``vectors.quantise``.
    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id.
    If ``skip_own`` is set, the candidate with the query's own id is excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Rows
    are deduplicated by id, keeping the smallest vector. Scores that overflow 64 bits are
    clamped. If either input is empty, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        stage_measured(_prepare_vectors(df), *_SIZE_AGGREGATES)
        for df in (query_df, candidate_df)
    )
    dimensions = max(queries.metrics["dimensions"], candidates.metrics["dimensions"], 1)
    bucket_size, block_size = (
        math.ceil(size / max(dimensions, 16))
        for size in (SHELF_COMPONENTS, BLOCK_COMPONENTS)
    )
    search = partial(_search_tiles, dimensions=dimensions, k=k, skip_own=skip_own)
    ranked_df = with_rank(candidates.rows, "place", F.desc("length"), "vec_id")

    initial_probes = queries.rows.selectExpr(
        "*", f"{NO_THRESHOLD}L AS floor", f"{NO_ID}L AS floor_id", "0L AS shelf"
    )
    first_bucket = ranked_df.filter(f"place <= {FIRST_SHELF_VECTORS}").selectExpr(
        "*", "0L AS shelf"
    )
    hits = search(
        initial_probes,
        first_bucket,
        F.lit(queries.metrics["vectors"] // block_size + 1),
    )
    num_buckets = math.ceil(
        (candidates.metrics["vectors"] - FIRST_SHELF_VECTORS) / bucket_size
    )
    if num_buckets > 0:
        hits = stage(hits)
        thresholds = (
            _top_k_per_query(hits, k)
            .filter(f"rank = {k}")
            .selectExpr("query_id", "score AS floor", "vec_id AS floor_id")
        )
        queries_with_thresholds = queries.rows.join(
            thresholds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
        ).withColumns(
            {
                "floor": F.coalesce("floor", F.lit(NO_THRESHOLD)),
                "floor_id": F.coalesce("floor_id", F.lit(NO_ID)),
            }
        )
        bucketed_df = ranked_df.filter(f"place > {FIRST_SHELF_VECTORS}").selectExpr(
            "*", f"(place - {FIRST_SHELF_VECTORS + 1}) DIV {bucket_size} AS shelf"
        )
        hits = hits.union(
            search(
                *_visits(queries_with_thresholds, bucketed_df, num_buckets, block_size)
            )
        )
    return _top_k_per_query(hits, k)


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    if not dict(vectors.select("embedding").dtypes)["embedding"].endswith("int>"):
        raise TypeError("embedding must be an array of integers; see vectors.quantise")
    return deduplicate_vectors(vectors.filter(IS_FINITE), "true").selectExpr(
        "vec_id", "cast(embedding AS array<bigint>) AS embedding", _L2_NORM
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` hits per query. Spark also applies this limit within each task before the shuffle."""
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _visits(
    queries: DataFrame, shelved: DataFrame, num_buckets: int, block_size: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the (query, bucket) probes, the candidates in those buckets, and the query block count per bucket."""
    section_size = math.ceil(num_buckets / MAX_SECTIONS)
    section_expr = f"int(shelf DIV {section_size})"
    max_norms = np.sort(
        summarise(shelved, [section_expr], "max(length) AS length")
        .toArrow()["length"]
        .to_numpy()
    )

    @F.arrow_udf("bigint")
    def count_sections_to_probe(thresholds: pa.Array, norms: pa.Array) -> pa.Array:
        required_norms = norm_buckets.needed_lengths(
            thresholds.to_numpy(), norms.to_numpy()
        )
        return pa.array(len(max_norms) - np.searchsorted(max_norms, required_norms))

    queries = stage(
        queries.withColumn("sections", count_sections_to_probe("floor", "length"))
    ).filter("sections > 0")
    queries_per_section = np.zeros(len(max_norms), np.int64)
    for num_sections, count in queries.groupBy("sections").count().collect():
        queries_per_section[:num_sections] += count
    num_blocks = F.get(
        F.lit((-(-queries_per_section // block_size)).tolist()), F.expr(section_expr)
    )
    probes = queries.selectExpr(
        "*",
        f"explode(sequence(0, least(sections * {section_size}, {num_buckets}) - 1)) AS shelf",
    )
    return probes, shelved.filter(num_blocks > 0), num_blocks


def _search_tiles(
    visits: DataFrame,
    shelved: DataFrame,
    blocks: Column,
    dimensions: int,
    k: int,
    skip_own: bool,
) -> DataFrame:
    def to_vectors(table: pa.Table) -> Vectors:
        values = as_matrix(table["embedding"].combine_chunks(), dimensions)
        return Vectors(table["vec_id"].to_numpy(), values, table["length"].to_numpy())

    def search_tile(query_block: pa.Table, bucket: pa.Table) -> pa.Table:
        candidates = to_vectors(
            bucket.sort_by([("length", "descending"), ("vec_id", "ascending")])
        )
        hits = [np.zeros((0, 3), np.int64)]
        for start in range(0, query_block.num_rows, QUERY_BATCH_SIZE):
            batch = query_block.slice(start, QUERY_BATCH_SIZE)
            queries = to_vectors(batch)
            thresholds = (batch[name].to_numpy() for name in ("floor", "floor_id"))
            hits.append(
                norm_buckets.search(queries, *thresholds, candidates, k, skip_own)
            )
            hits[-1][:, 0] = queries.ids[hits[-1][:, 0]]
        return pa.table(list(np.concatenate(hits).T), ["query_id", "vec_id", "score"])

    def group_by_tile(df: DataFrame, block: Column, *extra_columns: str) -> GroupedData:
        """Group by tile with a fixed partition count. Tiles are small but expensive, so AQE must not coalesce them."""
        columns = (
            F.col(name).alias(name)
            for name in ("shelf", "vec_id", "embedding", "length", *extra_columns)
        )
        tiled_df = df.select(*columns, block.alias("block"))
        return tiled_df.repartition(
            task_count(df.sparkSession), "shelf", "block"
        ).groupBy("shelf", "block")

    query_tiles = group_by_tile(
        visits, F.pmod(F.xxhash64("vec_id"), blocks), "floor", "floor_id"
    )
    bucket_tiles = group_by_tile(
        shelved, F.explode(F.sequence(F.lit(0), blocks.cast("long") - 1))
    )
    return query_tiles.cogroup(bucket_tiles).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
