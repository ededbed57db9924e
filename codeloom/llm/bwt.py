"""Find repeated substrings by merging Burrows-Wheeler transforms (BWTs) without re-sorting.

Each shard is a cyclic string whose rotations are sorted independently. The merged order is found
by refining an interleave (Holt and McMillan, 2014): if the rows of all shards are ordered by their
first h bytes, a stable sort on their BWT symbols extends the order to h + 1 bytes. The pass in
which two adjacent rows first come from different blocks gives the length of their longest common
prefix, or LCP (Egidi and Manzini, 2017). Only the first ``depth`` bytes matter, so both the shard
sorts and the merge passes stop there.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from codeloom.llm.arrays import lengths_to_offsets

# Positions and ranks in a shard fit in 16 bits, so a 64-bit sort key holds three ranks and a position.
MAX_SHARD_BYTES = 1 << 16


def sort_rotations(shard: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the shard's rotations, sorted by at least their first ``depth`` bytes."""
    positions = np.arange(len(shard), dtype=np.uint16)
    ranks = shard.astype(np.uint16) << 8 | np.roll(shard, -1)
    prefix_length = 2
    fields = np.empty((len(shard), 4), "<u2")
    keys = fields.view("<u8").ravel()
    while True:
        fields[:, 0], fields[:, 3] = positions, ranks
        fields[:, 1], fields[:, 2] = np.roll(ranks, -2 * prefix_length), np.roll(
            ranks, -prefix_length
        )
        keys.sort()
        order = fields[:, 0].astype(np.intp)
        prefix_length = 3 * prefix_length
        if prefix_length >= depth:
            return order
        ranks[order] = lengths_to_offsets((keys[1:] ^ keys[:-1]) >= MAX_SHARD_BYTES)


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interleave of the shards' rows and each row's LCP length with the previous row.

    Row indices are global across shards. LCP lengths are capped at ``depth``.
    """
    symbols = np.concatenate(transforms)
    lf_mapping = np.empty(len(symbols), np.intp)
    for start, transform in zip(
        lengths_to_offsets([len(t) for t in transforms]), transforms
    ):
        lf_mapping[start + np.argsort(transform, kind="stable")] = start + np.arange(
            len(transform)
        )
    symbol_starts = lengths_to_offsets(np.bincount(symbols))[:-1]

    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    is_block_start = np.zeros(len(symbols), bool)
    is_block_start[symbol_starts] = True
    lcp = np.zeros(len(symbols), np.min_scalar_type(depth))
    block_count = 0
    for _ in range(depth):
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(order)
        source_blocks = block_ids.take(order)
        is_block_start[1:] |= source_blocks[1:] != source_blocks[:-1]
        lcp += ~is_block_start
        np.cumsum(is_block_start, dtype=np.int32, out=block_ids)
        if block_ids[-1] == block_count:
            break
        block_count = block_ids[-1]
    lcp[~is_block_start] = depth
    return interleave, lcp


def repeated_intervals(
    shards: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged suffix array and the offsets of intervals that share a ``depth``-byte prefix.

    Positions are global across shards. A substring that runs past the end of its shard wraps around.
    """
    orders = [sort_rotations(shard, depth) for shard in shards]
    interleave, lcp = merge_transforms(
        [shard[order - 1] for shard, order in zip(shards, orders)], depth
    )
    shard_offsets = lengths_to_offsets([len(shard) for shard in shards])
    positions = np.concatenate(
        [start + order for start, order in zip(shard_offsets, orders)]
    )
    return positions[interleave], np.append(np.flatnonzero(lcp < depth), len(lcp))
