"""Assign shuffle keys to possibly duplicated text, co-locating equal strings and filtering out unique text.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the smallest hash of
its n-grams, so equal windows have equal anchors. Windows whose anchor occurs in only one document are
dropped. Every other anchor gets a *route*: one of its positions in the corpus, used as the shuffle key.
Adjacent anchors in duplicated text get the same route, so that text is shuffled as long *passages*
rather than window by window. A hash collision only causes extra text to be shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from codeloom.llm.arrays import (
    as_lists,
    cut_rows,
    flat_bytes,
    flat_values,
    ranges,
    row_numbers,
    run_offsets,
    mix64,
)

CHUNK_BYTES = 6 << 20
PLACE_BYTES = 1 << 12
MAX_PASSAGE_WINDOWS = 1 << 13
# Hash this many windows at a time so the working arrays fit in the CPU cache.
STRIP_WINDOWS = 1 << 15


class _Runs(NamedTuple):
    """Runs of consecutive windows with the same key, as ranges of window start offsets in a batch's bytes."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray

    def select(self, indexer: np.ndarray) -> _Runs:
        return _Runs(*(column[indexer] for column in self))


def shared_passages(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the passages of ``texts`` (``doc_id``, ``owner``, ``bytes``) whose anchors occur in another document.

    Adds ``start`` and ``route`` columns. Documents are hash-partitioned into chunks of bounded size. Each
    chunk emits its distinct anchors as one list per anchor bucket, and each bucket returns the shared
    ones. An anchor that occurs in millions of documents therefore costs only one entry per chunk.
    """
    total_bytes = texts.selectExpr("coalesce(sum(length(bytes)), 0)").first()[0]
    num_chunks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / CHUNK_BYTES),
    )

    def compute_chunk_runs(chunk: pa.Table) -> tuple[pa.RecordBatch, _Runs]:
        """Compute anchor runs keyed by bucket and 32-bit tag. Sorting keeps positions stable across task retries."""
        batch = (
            chunk.sort_by([("doc_id", "ascending"), ("owner", "ascending")])
            .combine_chunks()
            .to_batches()[0]
        )
        runs = _anchor_runs(batch["bytes"], window, gram)
        return batch, runs._replace(
            keys=(runs.keys >> 32) % num_chunks << 32 | runs.keys & 0xFFFFFFFF
        )

    def list_anchors(chunk: pa.Table) -> pa.Table:
        return _anchor_lists(chunk["chunk"][0], compute_chunk_runs(chunk)[1])

    def extract_shared_passages(chunk: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        batch, runs = compute_chunk_runs(chunk)
        merged_runs = _merge_adjacent_runs(
            _route_shared_runs(runs, shared_anchors),
            overhang=window - gram,
            long=4 * window,
        )
        return pa.table(_passages(batch, merged_runs, window, MAX_PASSAGE_WINDOWS))

    chunked_texts = texts.selectExpr(
        "*", f"int(pmod(xxhash64(doc_id, owner), {num_chunks})) AS chunk"
    )
    anchors = chunked_texts.groupBy("chunk").applyInArrow(
        list_anchors, "bucket int, chunk int, tags array<int>, marks array<smallint>"
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _shared_anchors, "chunk int, keys array<bigint>, routes array<bigint>"
    )
    return (
        chunked_texts.groupBy("chunk")
        .cogroup(shared_anchors.groupBy("chunk"))
        .applyInArrow(extract_shared_passages, _passage_schema(texts))
    )


def finer_passages(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Split all of ``texts`` into short passages, each with a single anchor as its route.

    Periodic text has the same anchor throughout, so splitting it yields repeats of a few distinct passages.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in cut_rows(
                flat_bytes(batch["bytes"])[1], 8 * STRIP_WINDOWS
            ):
                batch_slice = batch[first:last]
                yield _passages(
                    batch_slice,
                    _anchor_runs(batch_slice["bytes"], window, gram),
                    window,
                    max_windows=window,
                )

    return texts.mapInArrow(split_batches, _passage_schema(texts))


def _passage_schema(texts: DataFrame) -> str:
    return f"doc_id bigint, owner {dict(texts.dtypes)['owner']}, start bigint, route bigint, bytes binary"


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a span from one value to ``width`` values, at most doubling it per step."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]


def _anchors(data: np.ndarray, window: int, gram: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    steps = _doubling_steps(gram)
    factors = mix64(np.arange(1, len(steps) + 2, dtype=np.uint64)) | np.uint64(1)
    for step, factor in zip(steps, factors):
        hashes = hashes[:-step] * factor + hashes[step:]
    hashes *= factors[-1]
    for step in _doubling_steps(window - gram + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _anchor_runs(texts: pa.Array, window: int, gram: int) -> _Runs:
    data, offsets = flat_bytes(texts)
    run_starts = [np.zeros(0, np.int64)]
    run_keys = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window + 1, STRIP_WINDOWS):
        anchors = _anchors(
            data[start : start + STRIP_WINDOWS + window - 1], window, gram
        )
        local_starts = run_offsets(anchors)[:-1]
        run_starts.append(start + local_starts)
        run_keys.append(mix64(anchors[local_starts]))
    run_starts = np.concatenate(run_starts)
    run_keys = np.concatenate(run_keys).view(np.int64)

    rows = np.flatnonzero(np.diff(offsets) >= window)
    starts = offsets[rows]
    ends = offsets[rows + 1] - window + 1
    first_runs = np.searchsorted(run_starts, starts, "right") - 1
    counts = np.searchsorted(run_starts, ends) - first_runs
    run_indices = ranges(first_runs, counts)
    return _Runs(
        rows.repeat(counts),
        np.maximum(run_starts[run_indices], starts.repeat(counts)),
        np.minimum(
            np.append(run_starts, len(data))[run_indices + 1], ends.repeat(counts)
        ),
        run_keys[run_indices],
    )


def _anchor_lists(chunk: pa.Scalar, runs: _Runs) -> pa.Table:
    """Group a chunk's distinct anchors into one list per bucket.

    Each mark packs the anchor's first position in the chunk, in units of ``PLACE_BYTES``, with a low bit
    that is set if the anchor occurs in more than one of the chunk's documents.
    """
    runs = runs.select(np.argsort(runs.keys))
    key_starts = run_offsets(runs.keys)[:-1]
    is_shared = np.minimum.reduceat(runs.rows, key_starts) != np.maximum.reduceat(
        runs.rows, key_starts
    )
    marks = np.minimum.reduceat(runs.starts, key_starts) // PLACE_BYTES << 1 | is_shared
    buckets = runs.keys[key_starts] >> 32
    bucket_offsets = run_offsets(buckets)
    return pa.table(
        {
            "bucket": buckets[bucket_offsets[:-1]].astype(np.int32),
            "chunk": pa.repeat(chunk, len(bucket_offsets) - 1),
            "tags": as_lists(runs.keys[key_starts].astype(np.int32), bucket_offsets),
            "marks": as_lists(marks.astype(np.int16), bucket_offsets),
        }
    )


def _shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return, per chunk, the keys and routes of anchors that occur in more than one document."""
    tags, offsets = flat_values(bucket["tags"].combine_chunks())
    order = np.argsort(tags)
    tags = tags[order].view(np.uint32)
    marks = flat_values(bucket["marks"].combine_chunks())[0][order]
    chunk_ids = bucket["chunk"].to_numpy()[row_numbers(offsets)[order]]
    anchor_offsets = run_offsets(tags)
    counts = np.diff(anchor_offsets)
    positions = chunk_ids.astype(np.int64) << 16 | marks.view(np.uint16) >> 1
    routes = np.minimum.reduceat(positions, anchor_offsets[:-1]).repeat(counts)
    shared_indices = np.flatnonzero((counts > 1).repeat(counts) | (marks & 1 > 0))
    shared_indices = shared_indices[np.argsort(chunk_ids[shared_indices])]
    chunk_offsets = run_offsets(chunk_ids[shared_indices])
    return pa.table(
        {
            "chunk": chunk_ids[shared_indices][chunk_offsets[:-1]],
            "keys": as_lists(
                bucket["bucket"][0].as_py() << 32
                | tags[shared_indices].astype(np.int64),
                chunk_offsets,
            ),
            "routes": as_lists(routes[shared_indices], chunk_offsets),
        }
    )


def _route_shared_runs(runs: _Runs, shared_anchors: pa.Table) -> _Runs:
    """Keep the runs whose anchors are shared and replace their keys with routes."""
    keys, routes = (
        shared_anchors[name].combine_chunks().flatten() for name in ("keys", "routes")
    )
    match_indices = pc.index_in(runs.keys, keys)
    shared_runs = runs.select(match_indices.is_valid().to_numpy(False))
    return shared_runs._replace(keys=routes.take(match_indices.drop_null()).to_numpy())


def _merge_adjacent_runs(runs: _Runs, overhang: int, long: int) -> _Runs:
    """Merge adjacent runs with the same route, splitting off both ends of spans of at least ``long`` windows.

    The ends extend up to ``overhang`` bytes into the context around the shared text. With them split off,
    a paragraph quoted by many documents yields an identical passage in each.
    """
    span_offsets = run_offsets(
        runs.rows, runs.keys, np.cumsum(runs.starts != np.roll(runs.ends, 1))
    )
    span_ids = row_numbers(span_offsets)
    starts = runs.starts[span_offsets[:-1]][span_ids]
    ends = runs.ends[span_offsets[1:] - 1][span_ids]
    is_inner = (
        (ends - starts >= long)
        & (runs.starts > starts + overhang)
        & (runs.ends < ends - overhang)
    )
    merged_offsets = run_offsets(span_ids, is_inner)
    return runs.select(merged_offsets[:-1])._replace(
        ends=runs.ends[merged_offsets[1:] - 1]
    )


def _passages(
    batch: pa.RecordBatch, runs: _Runs, window: int, max_windows: int
) -> pa.RecordBatch:
    """Extract the bytes of each run as passages of at most ``max_windows`` windows."""
    passage_counts = -((runs.starts - runs.ends) // max_windows)
    runs = runs.select(np.arange(len(passage_counts)).repeat(passage_counts))
    starts = (
        runs.starts
        + ranges(np.zeros_like(passage_counts), passage_counts) * max_windows
    )
    ends = np.minimum(runs.ends, starts + max_windows) + window - 1
    data, offsets = flat_bytes(batch["bytes"])
    raw_bytes = data.tobytes()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(runs.rows),
            "owner": batch["owner"].take(runs.rows),
            "start": starts - offsets[runs.rows],
            "route": runs.keys,
            "bytes": pa.array(
                [
                    raw_bytes[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ],
                pa.binary(),
            ),
        }
    )
