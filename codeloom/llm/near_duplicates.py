"""Near-duplicate clustering with ProbMinHash, LSH banding, exact verification and connected components.

Exact duplicates are removed before bucketing. Each bucket is identified by its smallest document id,
the *leader*, and all buckets with the same leader are verified together. A text is therefore shuffled
once per leader rather than once per band or pair, and pairs are only generated within a task.

Leaders with very many members are first verified in bounded blocks, which connects most of a large
group of near duplicates at linear cost. Only the members outside the leader's largest cluster are
then compared with all other blocks, in tiles. A candidate pair is skipped only if both documents
are already known to be in the same cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.llm import probminhash
from codeloom.llm.arrays import as_lists, cut_rows, flat_bytes
from codeloom.llm.groups import TILE_KEY, into_tiles, linked_classes, map_groups
from codeloom.llm.probminhash import Shingles
from codeloom.llm.shared_ids import distinct_rows, merge_shared_ids
from codeloom.llm.texts import (
    SLICE_BYTES,
    doc_id,
    text_rows,
    text_slices,
    sanitized_text,
)
from codeloom.plans.grouping import first_per_key, summarise
from codeloom.plans.sieve import bloom_filter_any
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import short_lived_shuffles, stage, stage_measured

BLOCK_BYTES = 2 << 20
# Each member counts as at least this many bytes, which bounds the number of pairs per block.
MEMBER_BYTES = 4 << 10
# Prevents rounding errors from dropping pairs that are exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Near-duplicate detection settings. The default false negative rate at the threshold is 6 in 100,000."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6


def near_duplicate_classes(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with its cluster's smallest id as ``class_id`` and a ``kept`` flag.

    Two documents share an edge if the probability Jaccard similarity of their weighted shingles is at
    least the threshold; clusters are the connected components. Case and spacing are ignored, and
    texts of any length are compared in full. Null, empty and blank texts form one cluster. Rows
    with the same id are treated as one document, which can match on any of its texts. Rows with a
    null id are excluded, and empty input returns no rows.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    texts = text_rows(docs).selectExpr(
        "*", "unhex(left(sha2(text, 256), 32)) AS digest"
    )
    schema = "doc_id bigint, digest binary, size bigint, keys array<bigint>"
    sketches = stage(texts.mapInArrow(partial(_compute_sketches, rule), schema))
    canonical_ids = summarise(
        sketches, ["digest"], "min(doc_id) AS dst", "count(*) AS copies"
    ).filter("copies > 1")
    with short_lived_shuffles(docs.sparkSession):
        labeled_sketches = stage(
            lookup_join(sketches, stage(canonical_ids), ["digest"], "left").drop(
                "digest"
            )
        )
        members = stage(
            _members(labeled_sketches.filter("dst IS NULL OR dst = doc_id"))
        )
        candidate_texts = bloom_filter_any(
            distinct_rows(docs.select(doc_id(), sanitized_text())),
            (["doc_id"], members),
        )
        edges = _near_links(stage(members.join(candidate_texts, "doc_id")), rule)
        clusters = linked_classes(
            edges.union(
                labeled_sketches.filter("dst != doc_id").select("doc_id", "dst")
            )
        )
    assignments = (
        sketches.selectExpr("doc_id AS id").distinct().join(clusters, "id", "left")
    )
    return assignments.selectExpr(
        "id AS doc_id",
        "coalesce(class_id, id) AS class_id",
        "coalesce(class_id, id) = id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id in each near-duplicate cluster.

    If several rows have that id, one with the smallest text is kept. Rows with a null id are not clustered
    and are all kept. The corpus is shuffled only if there are too many dropped ids to broadcast.
    """
    dropped_ids = stage(
        near_duplicate_classes(docs, rule).filter("NOT kept").select("doc_id")
    )
    keyed_docs = docs.select(doc_id(), F.struct("*").alias("doc"))
    deduplicated_docs = merge_shared_ids(
        keyed_docs, partial(first_per_key, keys=["doc_id"], order=["doc.text"])
    )
    return lookup_join(
        deduplicated_docs, dropped_ids, ["doc_id"], "left_anti", keys_like=keyed_docs
    ).select("doc.*")


def _compute_sketches(
    rule: NearDuplicateConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        shingles = probminhash.build_shingles(batch["text"], rule.shingle_words)
        signatures = probminhash.signatures(shingles, rule.bands * rule.band_registers)
        keys = probminhash.band_keys(signatures, rule.bands)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "size": np.maximum(np.diff(flat_bytes(batch["text"])[1]), MEMBER_BYTES),
                "keys": as_lists(keys.ravel(), np.arange(len(keys) + 1) * rule.bands),
            }
        )


def _members(sketches: DataFrame) -> DataFrame:
    """Return one row per document and leader, with a bitmask of the bands where it is in that leader's bucket."""
    band_keys = sketches.selectExpr("doc_id", "size", "posexplode(keys) AS (band, key)")
    buckets = summarise(
        band_keys, ["key"], "min(doc_id) AS leader", "max(doc_id) AS last"
    )
    shared_buckets = stage(buckets.filter("leader < last").drop("last"))
    return summarise(
        lookup_join(
            bloom_filter_any(band_keys, (["key"], shared_buckets)),
            shared_buckets,
            ["key"],
        ),
        ["doc_id", "leader"],
        "bit_or(shiftleft(1L, band % 64)) AS bands",
        "max(size) AS size",
    )


def _near_links(members: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return verified edges with the same connected components as all candidate pairs that meet the threshold."""
    block_counts = summarise(
        members, ["leader"], f"ceil(sum(size) / {BLOCK_BYTES}) AS blocks"
    )
    large_groups = stage_measured(
        block_counts.filter("blocks > 1"), "count(*) AS leaders"
    )
    members_with_blocks = lookup_join(
        members, large_groups.rows, ["leader"], "left"
    ).selectExpr(
        "*",
        "doc_id AS class_id",
        "pmod(xxhash64(leader, doc_id), coalesce(blocks, 1)) AS block",
    )
    edges = _verify_candidates(
        members_with_blocks.withColumns(dict.fromkeys(TILE_KEY, F.col("block"))), rule
    )
    if not large_groups.metrics["leaders"]:
        return edges
    edges = stage(edges)
    clusters = linked_classes(edges).withColumnRenamed("id", "doc_id")
    clustered_members = lookup_join(
        members, large_groups.rows, ["leader"], "left_semi"
    ).join(clusters, "doc_id", "left")
    clustered_members = stage(
        clustered_members.withColumn("class_id", F.coalesce("class_id", "doc_id"))
    )
    return edges.union(_verify_candidates(_stray_tiles(clustered_members), rule))


def _stray_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair the members outside a leader's largest cluster with all of that leader's members."""
    cluster_sizes = summarise(members, ["leader", "class_id"], "sum(size) AS size")
    layouts = summarise(
        cluster_sizes,
        ["leader"],
        "max(struct(size, class_id)).class_id AS core",
        f"ceil((sum(size) - max(size)) / {BLOCK_BYTES}) AS stray_blocks",
        f"ceil(max(size) / {BLOCK_BYTES}) AS core_blocks",
    )
    members_with_blocks = lookup_join(
        members, stage(layouts.filter("stray_blocks > 0")), ["leader"]
    ).selectExpr(
        "*",
        """if(class_id = core, stray_blocks + pmod(xxhash64(doc_id), core_blocks),
            pmod(xxhash64(doc_id), stray_blocks)) AS block""",
    )
    return into_tiles(
        members_with_blocks, "stray_blocks + if(class_id = core, 0, core_blocks)"
    )


def _verify_candidates(tiles: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    def verify_batch(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for first, last in cut_rows(flat_bytes(batch["text"])[1][offsets], SLICE_BYTES):
            batch_slice = batch[offsets[first] : offsets[last]]
            hashes, weights, text_offsets = probminhash.build_shingles(
                batch_slice["text"], rule.shingle_words
            )
            edges = []
            for start, end in pairwise(offsets[first : last + 1] - offsets[first]):
                tile_slice = slice(text_offsets[start], text_offsets[end])
                shingles = Shingles(
                    hashes[tile_slice],
                    weights[tile_slice],
                    text_offsets[start : end + 1] - text_offsets[start],
                )
                edges += _tile_links(
                    batch_slice[start:end],
                    shingles,
                    rule.threshold - _ROUNDING_TOLERANCE,
                )
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["src", "dst"]
            )

    candidates = tiles.select(
        "leader", *TILE_KEY, "block", "doc_id", "class_id", "bands", "text"
    )
    return map_groups(
        candidates, ["leader", *TILE_KEY], verify_batch, "src bigint, dst bigint"
    )


def _tile_links(
    tile: pa.RecordBatch, shingles: Shingles, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the tile's pairs that share a bucket and meet the threshold."""
    ids, bands, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "bands", "block")
    )
    clusters = tile["class_id"].to_numpy().copy()
    codes = pa.array(shingles.hashes).dictionary_encode().indices.to_numpy()
    low_block, high_block = (tile[name][0].as_py() for name in TILE_KEY)
    is_candidate = blocks == high_block
    for member in np.flatnonzero(blocks == low_block):
        is_candidate[member] = False
        candidates = np.flatnonzero(
            is_candidate & (clusters != clusters[member]) & (bands & bands[member] != 0)
        )
        if not len(candidates):
            continue
        for candidate in candidates[
            probminhash.similarity_bounds(shingles, codes, member, candidates)
            >= threshold
        ]:
            if (
                clusters[candidate] != clusters[member]
                and probminhash.similarity(shingles, member, candidate) >= threshold
            ):
                clusters[clusters == clusters[candidate]] = clusters[member]
                yield ids[candidate], ids[member]
