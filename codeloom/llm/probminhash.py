"""Weighted word shingling, ProbMinHash signatures (Ertl, 2020) and exact similarity.

The probability Jaccard similarity of two weighted sets is the sum, over the shared elements i,
of 1 / sum_j max(x_j / x_i, y_j / y_i). For equal weights it reduces to the standard Jaccard similarity.
It is exactly the probability that two signatures collide in any given register.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from codeloom.llm.arrays import (
    lengths_to_offsets,
    ranges,
    row_numbers,
    row_sums,
    run_offsets,
    mix64,
)
from codeloom.llm.texts import split_words

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """The distinct shingle hashes of each text in ascending order, with weights that sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> slice:
        """Return the slice of ``hashes`` and ``weights`` for one text."""
        return slice(self.offsets[text_index], self.offsets[text_index + 1])


def build_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build shingles of ``shingle_size`` lowercased words; shorter or blank texts produce a single shingle.

    A shingle that occurs n times has weight 1 + ln n, so a single repeated line cannot dominate.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = padded_hashes[: len(padded_hashes) - shingle_size + 1].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    hashes = np.concatenate(
        [
            np.sort(rolling_hashes[a : b - shingle_size + 1])
            for a, b in zip(padded_offsets[:-1], padded_offsets[1:])
        ]
    )
    offsets = lengths_to_offsets(np.diff(padded_offsets) - shingle_size + 1)
    run_bounds = run_offsets(hashes, row_numbers(offsets))
    weights = 1 + np.log(np.diff(run_bounds))
    offsets = np.searchsorted(run_bounds, offsets)
    return Shingles(
        hashes[run_bounds[:-1]],
        weights / row_sums(weights, offsets).repeat(np.diff(offsets)),
        offsets,
    )


def signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a signature per text, in which each register holds the shingle hash with the earliest arrival.

    Each shingle is a Poisson process whose rate is its weight, and each arrival is assigned to a
    random register. Sampling stops for a shingle once its arrival time reaches the maximum over its
    text's m registers, so a text of n shingles needs about n + m ln m arrivals instead of n * m.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    hashes = shingles.hashes
    rates = shingles.weights
    text_indices = row_numbers(shingles.offsets)
    last_times, num_sampled = np.zeros(len(hashes)), 0
    while len(hashes):
        arrival_indices = np.arange(
            num_sampled, num_sampled + 1 + num_sampled // 2, dtype=np.uint64
        )
        intervals, register_indices = arrivals(
            hashes, arrival_indices[:, None], num_registers
        )
        times = (
            last_times + np.cumsum(intervals, axis=0) / rates
            if len(arrival_indices) > 1
            else last_times + intervals / rates
        )
        flat_indices = (text_indices * num_registers + register_indices).ravel()
        np.minimum.at(min_times, flat_indices, times.ravel())
        earliest_arrivals = np.flatnonzero(min_times[flat_indices] == times.ravel())
        signatures[flat_indices[earliest_arrivals]] = hashes[
            earliest_arrivals % len(hashes)
        ]
        active = np.flatnonzero(
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_times = times[-1][active]
        num_sampled += len(arrival_indices)
    return signatures.reshape(num_texts, num_registers)


def arrivals(
    hashes: np.ndarray, arrival_indices: np.ndarray, num_registers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exponential inter-arrival times and register indices for the given arrivals of each shingle."""
    bits = mix64(hashes + (arrival_indices + np.uint64(1)) * _GOLDEN_RATIO)
    uniform = ((bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
    return -np.log(uniform), (bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key per text and band, salted by register index so different bands do not collide."""
    salted_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * _GOLDEN_RATIO
    )
    return (
        salted_hashes.reshape(len(salted_hashes), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def similarity(shingles: Shingles, left_index: int, right_index: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts.

    With the shared shingles sorted by x / y, max(x_j / x_i, y_j / y_i) is the y term for j < i and the x term otherwise.
    """
    left = shingles.of(left_index)
    right = shingles.of(right_index)
    positions = np.searchsorted(shingles.hashes[right][:-1], shingles.hashes[left])
    is_shared = shingles.hashes[right][positions] == shingles.hashes[left]
    x = shingles.weights[left][is_shared]
    y = shingles.weights[right][positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        (1 / ((1 - np.cumsum(x) + x) / x + (1 - y.sum() + np.cumsum(y) - y) / y)).sum()
    )


def similarity_bounds(
    shingles: Shingles,
    codes: np.ndarray,
    query_index: int,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on the similarity of the query text to each candidate from their shared weight.

    ``codes`` holds the dictionary-encoded hashes. The bounds are exact for texts without repeated shingles.
    """
    query_codes = codes[shingles.of(query_index)]
    query_weights = np.zeros(query_codes.max() + 2)
    query_weights[query_codes] = shingles.weights[shingles.of(query_index)]
    sizes = (
        shingles.offsets[candidate_indices + 1] - shingles.offsets[candidate_indices]
    )
    positions = ranges(shingles.offsets[candidate_indices], sizes)
    starts = lengths_to_offsets(sizes)[:-1]
    matched_weights = query_weights.take(codes[positions], mode="clip")
    x = np.add.reduceat(matched_weights, starts)
    y = np.add.reduceat(shingles.weights[positions] * (matched_weights > 0), starts)
    return np.divide(
        x * y, x + y - x * y, out=np.zeros(len(candidate_indices)), where=x > 0
    )
