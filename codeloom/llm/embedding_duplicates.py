"""Find near-duplicate embeddings with random-hyperplane LSH, exact cosine similarity and connected components.

Identical vectors are deduplicated and counted before hashing. For each hash table, only a short
sign sketch per vector is shuffled at first, regardless of dimension. The full vector is shuffled
only to buckets that contain another similar sketch. Each bucket's similarities are computed as one
matrix product, split into bounded tiles if the bucket is large. A pair is counted only in the first
table in which it collides. Tiles return link counts and a spanning forest, so pairs are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from codeloom.llm.arrays import as_lists, as_matrix, flat_bytes
from codeloom.llm.groups import (
    TILE_KEY,
    GroupMapFunc,
    into_tiles,
    linked_classes,
    map_groups,
)
from codeloom.llm.vectors import IS_FINITE, deduplicate_vectors
from codeloom.plans.blocks import find_component_roots
from codeloom.plans.grouping import summarise
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import stage, stage_measured

BUCKET_VECTORS = 256
TILE_VECTORS = 1024
MIN_BITS = 6
SKETCH_BITS = 256
# How many standard deviations the sketch Hamming distance may exceed its expected value at the threshold.
SKETCH_TOLERANCE = 6

_BUCKET_KEY = ["table_no", "bucket"]


@dataclass(frozen=True)
class Hyperplanes:
    """Multi-table random-hyperplane LSH. The hyperplanes are regenerated from the seed on demand."""

    dimensions: int
    bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, vectors: int, dimensions: int, threshold: float, recall: float, seed: int
    ) -> Hyperplanes:
        """Choose enough bits to keep buckets small and enough tables to reach ``recall`` at any input size."""
        bits = max(MIN_BITS, (vectors // BUCKET_VECTORS).bit_length())
        miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            dimensions,
            bits,
            math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1,
            seed,
        )

    def normals(self) -> np.ndarray:
        """Return the normal vectors, one column per hyperplane."""
        return np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, self.tables * self.bits)
        )

    def buckets(self, vectors: np.ndarray, normals: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each hash table."""
        signs = (vectors @ normals > 0).reshape(len(vectors), self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits))

    def sketches(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's sign bits for ``SKETCH_BITS`` hyperplanes independent of the hash tables."""
        normals = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.dimensions, SKETCH_BITS)
        )
        return pa.array(
            map(bytes, np.packbits(vectors @ normals > 0, axis=1)), pa.binary()
        )


def embedding_components(
    vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Pairs at the threshold are found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below it are never linked. Returns ``vec_id``, ``n_links``, ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether ``vec_id`` is that id).

    Vectors that are null, empty or zero, or contain null or non-finite elements, are never
    linked. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest
    valid vector. Rows with a null id are dropped, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    deduped_df = stage(
        deduplicate_vectors(vectors, f"{IS_FINITE} AND exists(embedding, x -> x != 0)")
    )
    valid_df = deduped_df.filter("embedding IS NOT NULL")
    distinct = stage_measured(
        summarise(
            valid_df, ["embedding"], "min(vec_id) AS original", "count(*) AS copies"
        ),
        "count(*) AS vectors",
        "coalesce(max(size(embedding)), 0) AS dimensions",
    )
    lsh = Hyperplanes.sized_for(
        **distinct.metrics, threshold=threshold, recall=recall, seed=seed
    )
    matches = stage(_compare_buckets(distinct.rows, lsh, threshold))
    components = linked_classes(
        matches.filter("original != root")
        .selectExpr("original AS src", "root AS dst")
        .distinct()
    )
    link_counts = summarise(matches, ["original"], "sum(partners) AS partners").join(
        components.withColumnRenamed("id", "original"), "original"
    )
    assignments = distinct.rows.join(link_counts, "original", "left").selectExpr(
        "embedding",
        "copies - 1 + coalesce(partners, 0) AS n_links",
        "coalesce(class_id, original) AS class_id",
    )
    members = lookup_join(
        valid_df, stage(assignments.filter("n_links > 0")), ["embedding"], "left"
    )
    return members.unionByName(
        deduped_df.filter("embedding IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_id, vec_id) AS component_id",
        "coalesce(class_id, vec_id) = vec_id AS kept",
    )


def _compare_buckets(
    distinct_df: DataFrame, planes: Hyperplanes, threshold: float
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals = planes.normals()
        for batch in (
            batch.slice(i, TILE_VECTORS)
            for batch in batches
            for i in range(0, len(batch), TILE_VECTORS)
        ):
            vectors = _scale_embeddings(batch["embedding"], planes.dimensions)
            buckets = as_lists(
                planes.buckets(vectors, normals).ravel(),
                np.arange(len(vectors) + 1) * planes.tables,
            )
            yield pa.record_batch(
                {
                    "original": batch["original"],
                    "sketch": planes.sketches(vectors),
                    "buckets": buckets,
                }
            )

    hashed_df = stage(
        distinct_df.mapInArrow(
            hash_vectors, "original bigint, sketch binary, buckets array<bigint>"
        )
    )
    entries = hashed_df.selectExpr(
        "original", "sketch", "posexplode(buckets) AS (table_no, bucket)"
    )
    sketch_hits = _map_tiles(
        entries,
        partial(_screen_tiles, threshold),
        "original bigint, table_no int, bucket bigint",
    )
    hit_buckets = summarise(
        sketch_hits, ["original"], "collect_set(struct(table_no, bucket)) AS buckets"
    )
    candidates = stage(distinct_df.join(hit_buckets, "original")).selectExpr(
        *distinct_df.columns, "inline(buckets)"
    )
    compare = partial(_compare_tiles, planes, threshold)
    return _map_tiles(
        candidates, compare, "original bigint, root bigint, partners bigint"
    )


def _map_tiles(entries: DataFrame, func: GroupMapFunc, schema: str) -> DataFrame:
    """Split buckets into tiles and apply ``func``. Each pair in a bucket is assigned to exactly one tile."""
    large_buckets = summarise(
        entries, _BUCKET_KEY, f"ceil(count(*) / {TILE_VECTORS}) AS blocks"
    ).filter("blocks > 1")
    salted_df = lookup_join(
        entries, stage(large_buckets), _BUCKET_KEY, "left"
    ).selectExpr("*", "pmod(xxhash64(original), coalesce(blocks, 1)) AS block")
    return map_groups(
        into_tiles(salted_df, "coalesce(blocks, 1)").drop("blocks"),
        [*_BUCKET_KEY, *TILE_KEY],
        func,
        schema,
    )


def _sides(
    batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's low and high blocks, and a mask of the pairs to compare."""
    blocks, low_blocks, high_blocks = (
        batch[name].to_numpy() for name in ("block", *TILE_KEY)
    )
    for start, end in pairwise(tiles):
        low, high = (
            start + np.flatnonzero(blocks[start:end] == side[start])
            for side in (low_blocks, high_blocks)
        )
        yield low, high, (low[:, None] < high) | (
            low_blocks[start] != high_blocks[start]
        )


def _screen_tiles(
    threshold: float, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Keep entries whose sketch is within the Hamming distance limit of another in the same tile."""
    flip_prob = math.acos(threshold) / math.pi
    limit = SKETCH_BITS * flip_prob + SKETCH_TOLERANCE * math.sqrt(
        SKETCH_BITS * flip_prob * (1 - flip_prob) + 1
    )
    words = flat_bytes(batch["sketch"])[0].view(np.uint64).reshape(len(batch), -1).T
    is_candidate = np.zeros(len(batch), bool)
    for low, high, is_pair in _sides(batch, tiles):
        is_pair &= sum(
            (np.bitwise_count(word[low, None] ^ word[high]) for word in words),
            np.int16(),
        ) <= int(limit)
        is_candidate[low[is_pair.any(axis=1)]] = is_candidate[
            high[is_pair.any(axis=0)]
        ] = True
    yield batch.select(["original", *_BUCKET_KEY]).filter(is_candidate)


def _scale_embeddings(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert to doubles and scale each vector by a power of two, preventing overflow without changing cosines."""
    matrix = as_matrix(embeddings, dimensions).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compare_tiles(
    planes: Hyperplanes, threshold: float, batch: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and tile-local component root of each entry with new links."""
    vectors = _scale_embeddings(batch["embedding"], planes.dimensions)
    normals = planes.normals()
    norms = np.linalg.norm(vectors, axis=1)
    ids, copies, tables = (
        batch[name].to_numpy() for name in ("original", "copies", "table_no")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(batch), np.int64)
    for low, high, is_link in _sides(batch, tiles):
        is_link &= (
            vectors[low] @ vectors[high].T / np.outer(norms[low], norms[high])
            >= threshold
        )
        if not is_link.any():
            continue
        earlier_buckets = (
            planes.buckets(vectors[side], normals)[:, : tables[low[0]]].T
            for side in (low, high)
        )
        for low_buckets, high_buckets in zip(*earlier_buckets):
            is_link &= low_buckets[:, None] != high_buckets
            if not is_link.any():
                break
        else:
            link_counts[low] += is_link @ copies[high]
            link_counts[high] += copies[low] @ is_link
            (left, right), rows = np.nonzero(is_link), np.union1d(low, high)
            roots[rows] = ids[
                rows[
                    find_component_roots(
                        low[left] - rows[0], high[right] - rows[0], len(rows)
                    )
                ]
            ]
    yield pa.record_batch(
        {"original": ids, "root": roots, "partners": link_counts}
    ).filter(link_counts > 0)
