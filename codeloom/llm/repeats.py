"""Exact substring deduplication across documents, using merged suffix arrays.

1. Candidate passages get a route (grouping key) that co-locates identical windows (``passages``).
2. Identical passages are deduplicated before the shuffle, keeping the lowest ``doc_id``.
3. The passages of a batch of routes are sorted by document and split into shards. The shards'
   Burrows-Wheeler transforms are merged (``bwt``), and each interval of identical windows
   gives the first document that contains the window.
4. One result per passage is joined back. A window is removed from every document but its first.

A skewed route with too much distinct text, e.g. from a line on every page, is split again by single
anchors and then by single windows. This bounds the number of bytes that any task holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from codeloom.llm import bwt
from codeloom.llm.arrays import as_lists, cut_rows, flat_bytes, ranges, run_offsets
from codeloom.llm.groups import map_groups
from codeloom.llm.passages import MAX_PASSAGE_WINDOWS, finer_passages, shared_passages
from codeloom.llm.shared_ids import distinct_rows, with_findings
from codeloom.plans.grouping import summarise
from codeloom.plans.skew import lookup_join
from codeloom.plans.staging import short_lived_shuffles, stage, stage_measured

ROUTE_BYTES = 1 << 20
MERGE_BYTES = 1 << 15
SHARD_BYTES = 1 << 13
# Leave room for one more passage, since shards only end on passage boundaries.
MAX_WINDOW = bwt.MAX_SHARD_BYTES - SHARD_BYTES - MAX_PASSAGE_WINDOWS

_TEXT_KEY = ["doc_id", "owner"]


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a lower ``doc_id``.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Returns
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as ``start`` and exclusive
    ``end``) and ``kept``, which is binary because a span may split a multi-byte character.

    Null text is treated as empty, and texts are never truncated. Repeats within a document or
    among rows with the same id are kept. Every input row gets a result, including duplicates.
    Rows with a null id are excluded from matching. Empty input returns no rows.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"window must lie between 1 and {MAX_WINDOW}")
    gram_size = max(min(window, 8), window * 2 // 5)
    texts = docs.selectExpr(
        "bigint(doc_id)",
        "xxhash64(text) AS owner",
        "binary(coalesce(string(text), '')) AS bytes",
    )
    passages = shared_passages(
        distinct_rows(texts.filter("doc_id IS NOT NULL")), window, gram_size
    )
    with short_lived_shuffles(docs.sparkSession):
        spans = _repeated_spans(passages, window, [gram_size, window])
    # Cast to string only to concatenate in one step; Spark does not validate the bytes.
    kept_expr = """binary(array_join(zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
        (from, to) -> string(substr(bytes, from + 1, to - from))), ''))"""
    return with_findings(texts, spans, _TEXT_KEY).selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        f"if(spans IS NULL, bytes, {kept_expr}) AS kept",
    )


def _repeated_spans(
    passages: DataFrame, window: int, gram_sizes: Sequence[int]
) -> DataFrame:
    """Return the ``spans`` of the passages' source texts that also occur in an earlier document."""
    passages = stage(
        passages.selectExpr(
            "*", "length(bytes) AS size", "unhex(left(sha2(bytes, 256), 32)) AS digest"
        )
    )
    distinct = stage(
        summarise(
            passages, ["route", "digest", "size", "bytes"], "min(doc_id) AS doc_id"
        )
    )
    route_sizes = summarise(distinct, ["route"], "sum(size) AS size")
    hot_routes = stage_measured(
        route_sizes.filter(f"size > {ROUTE_BYTES}").select("route"),
        "count(*) AS routes",
    )
    if hot_routes.metrics["routes"] and gram_sizes:
        skewed, regular = (
            lookup_join(distinct, hot_routes.rows, ["route"], how)
            for how in ("left_semi", "left_anti")
        )
        texts = skewed.selectExpr("doc_id", "digest AS owner", "bytes")
        spans = _repeated_spans(
            finer_passages(texts, window, gram_sizes[0]), window, gram_sizes[1:]
        )
        results = _merged(regular, window).union(
            texts.select(_TEXT_KEY).join(spans, _TEXT_KEY, "left")
        )
    else:
        results = _merged(distinct, window)
    joined = lookup_join(
        passages.selectExpr(*_TEXT_KEY, "digest", "size", "start AS origin"),
        stage(results),
        ["digest"],
    )
    repeated = joined.selectExpr(
        "*",
        "inline(if(doc_id = first_doc_id, spans, array((0L AS start, size AS end))))",
    )
    return _maximal_spans(
        repeated.selectExpr(
            *_TEXT_KEY, "origin + start AS start", "origin + end AS end"
        )
    )


def _merged(passages: DataFrame, window: int) -> DataFrame:
    """Return each distinct passage's first document, and its spans that occur in an even earlier document."""
    schema = "first_doc_id bigint, digest binary, spans array<struct<start: bigint, end: bigint>>"
    return map_groups(
        passages.drop("size"), ["route"], partial(_merge_routes, window), schema
    )


def _merge_routes(
    window: int, batch: pa.RecordBatch, routes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start, end in cut_rows(flat_bytes(batch["bytes"])[1][routes], MERGE_BYTES):
        passages = batch[routes[start] : routes[end]].sort_by("doc_id")
        data, offsets = flat_bytes(passages["bytes"])
        shards = [
            data[offsets[a] : offsets[b]] for a, b in cut_rows(offsets, SHARD_BYTES)
        ]
        suffixes, intervals = bwt.repeated_intervals(shards, window)

        window_counts = np.diff(offsets) - window + 1
        rows = np.arange(len(window_counts)).repeat(window_counts)
        starts = ranges(offsets[:-1], window_counts)
        min_doc_ids = np.full(len(data), np.iinfo(np.int64).max)
        min_doc_ids[starts] = doc_ids = passages["doc_id"].to_numpy()[rows]
        min_doc_ids[suffixes] = np.minimum.reduceat(
            min_doc_ids[suffixes], intervals[:-1]
        ).repeat(np.diff(intervals))

        repeated = np.flatnonzero(min_doc_ids[starts] < doc_ids)
        rows, starts = rows[repeated], (starts - offsets[rows])[repeated]
        runs = run_offsets(rows, starts - np.arange(len(starts)))
        spans = pa.StructArray.from_arrays(
            [starts[runs[:-1]], starts[runs[1:] - 1] + window], ["start", "end"]
        )
        per_passage = as_lists(
            spans, np.searchsorted(rows[runs[:-1]], np.arange(len(offsets)))
        )
        yield pa.record_batch(
            {
                "first_doc_id": passages["doc_id"],
                "digest": passages["digest"],
                "spans": per_passage,
            }
        )


def _maximal_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted list of disjoint spans."""
    window_spec = "PARTITION BY doc_id, owner ORDER BY start, end"
    previous_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered = spans.selectExpr("*", f"start > {previous_max_end} AS opens").selectExpr(
        "*", f"count_if(opens) OVER ({window_spec}) AS span_no"
    )
    merged = summarise(
        numbered, [*_TEXT_KEY, "span_no"], "min(start) AS start", "max(end) AS end"
    )
    return summarise(
        merged, _TEXT_KEY, "sort_array(collect_list(struct(start, end))) AS spans"
    )
