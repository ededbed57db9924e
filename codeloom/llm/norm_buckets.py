"""Top-k maximum inner product search within one tile, by pruning buckets of vectors with similar norms.

Follows Teflioudi, Gemulla and Mykytiuk (2015). For a query q whose current k-th best score is t,
a bucket with maximum norm l requires a cosine similarity of at least t / (|q| l). If that exceeds 1,
the bucket is skipped. Otherwise *length pruning* keeps vectors with a norm of at least t / |q|,
and *coordinate pruning* keeps those whose direction, in the query's largest coordinates, lies within
that angle. The cheaper method is used, and the remaining candidates are verified with exact products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from codeloom.llm.arrays import ranges

NO_THRESHOLD = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max
BUCKET_VECTORS = 1024
FOCUS_COORDINATES = 3
# Approximate cost of scoring a pair individually, relative to one pair in a matrix product.
SCATTER_COST = 32
# Length pruning rounds prefix sizes up to a multiple of this, so many queries share one matrix product.
_PREFIX_STEP = 128
# Bounds are computed in floating point and relaxed by this tolerance; scores are exact.
_TOLERANCE = 1e-6


class Vectors(NamedTuple):
    """Integer vectors with their ids and Euclidean norms."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Vectors:
        """Return the vectors selected by an index array, mask or slice."""
        return Vectors(*(column[indexer] for column in self))


def search(
    queries: Vectors,
    thresholds: np.ndarray,
    threshold_ids: np.ndarray,
    candidates: Vectors,
    k: int,
    skip_own: bool,
) -> np.ndarray:
    """Return each query's top ``k`` candidates that outrank its threshold, as (query index, id, score) rows.

    ``candidates`` must be sorted by descending norm. Results are ranked by descending score, then ascending id.
    """
    thresholds = thresholds.copy()
    threshold_ids = threshold_ids.copy()
    top_k = np.zeros((0, 3), np.int64)
    for start in range(0, len(candidates.ids), BUCKET_VECTORS):
        bucket = candidates.take(slice(start, start + BUCKET_VECTORS))
        min_norms = needed_lengths(thresholds, queries.lengths)
        if min_norms.min() > bucket.lengths[0]:
            break
        hits = [top_k]
        for rows, columns, scores in _score_candidates(
            queries, thresholds, min_norms, bucket, k + skip_own
        ):
            ids = bucket.ids[columns]
            passes_threshold = (scores > thresholds[rows]) | (
                scores == thresholds[rows]
            ) & (ids < threshold_ids[rows])
            hits.append(
                np.column_stack([rows, ids, scores])[
                    passes_threshold & ~(skip_own & (ids == queries.ids[rows]))
                ]
            )
        top_k = np.concatenate(hits)
        top_k = top_k[np.lexsort((top_k[:, 1], ~top_k[:, 2], top_k[:, 0]))]
        ranks = np.arange(len(top_k)) - np.searchsorted(top_k[:, 0], top_k[:, 0])
        kth_hits = top_k[ranks == k - 1]
        top_k = top_k[ranks < k]
        threshold_ids[kth_hits[:, 0]], thresholds[kth_hits[:, 0]] = (
            kth_hits[:, 1],
            kth_hits[:, 2],
        )
    return top_k


def needed_lengths(thresholds: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """Return a lower bound on the norm a vector needs to reach each query's score threshold."""
    return np.maximum(thresholds, 0) / np.maximum(query_norms, 1) * (1 - _TOLERANCE)


def _score_candidates(
    queries: Vectors,
    thresholds: np.ndarray,
    min_norms: np.ndarray,
    bucket: Vectors,
    num_to_keep: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query indices, candidate indices and scores of the pairs left after pruning one bucket."""
    prefix_sizes = np.searchsorted(-bucket.lengths, -min_norms, "right")
    prunable = np.flatnonzero((prefix_sizes > 0) & (min_norms > 0))
    if len(prunable):
        cosines = min_norms[prunable] / bucket.lengths[0]
        selected, rows, columns = _by_coordinates(
            queries.take(prunable), cosines, prefix_sizes[prunable], bucket
        )
        prefix_sizes[prunable[selected]] = 0
        left, right = _exact_operands(
            queries.take(prunable[rows]), bucket.take(columns)
        )
        yield prunable[rows], columns, _as_scores((left * right).sum(axis=1))

    prefix_sizes += -prefix_sizes % _PREFIX_STEP
    for prefix_size in np.unique(prefix_sizes[prefix_sizes > 0]):
        query_indices = np.flatnonzero(prefix_sizes == prefix_size)
        left, right = _exact_operands(
            queries.take(query_indices), bucket.take(slice(prefix_size))
        )
        scores = _as_scores(left @ right.T)
        min_scores = thresholds[query_indices]
        if scores.shape[1] > num_to_keep:
            min_scores[min_scores == NO_THRESHOLD] = np.partition(
                scores[min_scores == NO_THRESHOLD], -num_to_keep
            )[:, -num_to_keep]
        rows, columns = np.nonzero(scores >= min_scores[:, None])
        yield query_indices[rows], columns, scores[rows, columns]


def _by_coordinates(
    queries: Vectors, cosines: np.ndarray, length_costs: np.ndarray, bucket: Vectors
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of queries for which coordinate pruning is cheaper, and their remaining candidate pairs."""
    directions = bucket.values / np.maximum(bucket.lengths, 1)[:, None]
    focus_dims = np.argsort(-np.abs(queries.values.astype(np.float64)), axis=1)[
        :, :FOCUS_COORDINATES
    ]
    axis_angles = np.arccos(
        np.clip(
            np.take_along_axis(queries.values, focus_dims, 1)
            / queries.lengths[:, None],
            -1,
            1,
        )
    )
    max_angles = np.arccos(cosines)[:, None]
    lower_bounds = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _TOLERANCE
    upper_bounds = np.cos(np.maximum(axis_angles - max_angles, 0)) + _TOLERANCE

    # Build one sorted list per coordinate. Offsetting list f by 4 * f lets one binary search cover all lists.
    order = np.argsort(directions.T, axis=1)
    sorted_coords = (
        np.take_along_axis(directions.T, order, 1) + 4 * np.arange(len(order))[:, None]
    ).ravel()
    starts = np.searchsorted(sorted_coords, lower_bounds[:, 0] + 4 * focus_dims[:, 0])
    counts = (
        np.searchsorted(
            sorted_coords, upper_bounds[:, 0] + 4 * focus_dims[:, 0], "right"
        )
        - starts
    )
    selected = np.flatnonzero(counts * SCATTER_COST < length_costs)
    rows = selected.repeat(counts[selected])
    columns = order.ravel()[ranges(starts[selected], counts[selected])]
    candidate_coords = directions[columns[:, None], focus_dims[rows]]
    feasible = (
        (candidate_coords >= lower_bounds[rows])
        & (candidate_coords <= upper_bounds[rows])
    ).all(axis=1)
    return selected, rows[feasible], columns[feasible]


def _exact_operands(left: Vectors, right: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """Cast both operands to the fastest dtype that represents all partial sums of their products exactly."""
    bound = left.lengths.max(initial=1) * right.lengths.max(initial=1)
    dtype_limits = (
        (2**23, np.float32),
        (2**52, np.float64),
        (2**62, np.int64),
        (np.inf, object),
    )
    dtype = next(dtype for limit, dtype in dtype_limits if bound < limit)
    return left.values.astype(dtype), right.values.astype(dtype)


def _as_scores(products: np.ndarray) -> np.ndarray:
    return (
        np.clip(products, NO_THRESHOLD + 1, NO_ID)
        if products.dtype == object
        else products
    ).astype(np.int64)
