"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree holds ``rank * width + i`` for the pair that starts at symbol i, and each
internal node holds the minimum of its children. The root is therefore the leftmost pair with the
lowest rank. A merge updates three leaves, and each update propagates to the root in logarithmic time.

Words are padded with at least one ``GAP``, and their symbols form a circular linked list. The first
and last symbols therefore need no special handling: their neighbour is padding, which never merges.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from codeloom.llm.arrays import lengths_to_offsets, ranges

GAP = (1 << 31) - 1
# Below this many words of the same width, a per-word loop is faster than vectorized merging.
MIN_LOCKSTEP_WORDS = 16
LOCKSTEP_SYMBOLS = 1 << 16


class MergeTable:
    """A tokenizer's merge rules, given as (left id, right id, merged id) in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._no_rank = len(merges)
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._no_rank])

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word until no rule applies, and return the token ids and their offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(widths == width)
            for batch in np.array_split(
                word_indices,
                min(
                    len(word_indices), len(word_indices) * width // LOCKSTEP_SYMBOLS + 1
                ),
            ):
                positions = ranges(offsets[batch], lengths[batch])
                symbol_mask = np.arange(width) < lengths[batch, None]
                padded = np.full(symbol_mask.shape, GAP)
                padded[symbol_mask] = symbols[positions]
                if len(batch) >= MIN_LOCKSTEP_WORDS:
                    self._merge_side_by_side(padded)
                else:
                    padded[:] = [self._merge_alone(word) for word in padded.tolist()]
                symbols[positions] = padded[symbol_mask]
        is_token = symbols != GAP
        return symbols[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def _merge_side_by_side(self, words: np.ndarray) -> None:
        """Merge a batch of words in place, applying one merge per unfinished word in each vectorized step."""
        num_words, width = words.shape
        symbols = words.ravel()
        slots = np.arange(words.size).reshape(words.shape)
        next_slot = np.roll(slots, -1, 1).ravel()
        prev_slot = np.roll(slots, 1, 1).ravel()
        trees = np.empty((num_words, 2 * width), np.int64)
        trees[:, width:] = (
            self._rank(symbols, symbols[next_slot]).reshape(words.shape) * width
            + slots[0]
        )
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])
        nodes, starts = trees.ravel(), slots[:, 0]
        while len(starts := starts[nodes[2 * starts + 1] < self._no_rank * width]):
            tree_offsets = 2 * starts
            rank, position = np.divmod(nodes[tree_offsets + 1], width)
            left = starts + position
            before, right = prev_slot[left], next_slot[left]
            after = next_slot[right]
            merged = self._merged[rank]
            symbols[left], symbols[right] = merged, GAP
            next_slot[left], prev_slot[after] = after, left
            for slot, new_rank in (
                (before, self._rank(symbols[before], merged)),
                (left, self._rank(merged, symbols[after])),
                (right, self._no_rank),
            ):
                node = slot - starts + width
                value = new_rank * width + slot - starts
                for _ in range(width.bit_length() - 1):
                    nodes[tree_offsets + node] = value
                    value = np.minimum(value, nodes[tree_offsets + (node ^ 1)])
                    node = node >> 1
                nodes[tree_offsets + 1] = value

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        get_rank = self._rank_of.get
        no_rank = self._no_rank
        next_slot = [*range(1, width), 0]
        prev_slot = [width - 1, *range(width - 1)]
        pairs = enumerate(pairwise([*symbols, GAP]))
        tree = [0] * width + [
            get_rank(left << 32 | right, no_rank) * width + i
            for i, (left, right) in pairs
        ]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_slot[left]
            symbols[left], symbols[right] = int(self._merged[rank]), GAP
            next_slot[left], prev_slot[next_slot[right]] = next_slot[right], left
            for slot in (prev_slot[left], right, left):
                node = width + slot
                value = (
                    get_rank(symbols[slot] << 32 | symbols[next_slot[slot]], no_rank)
                    * width
                    + slot
                )
                while node and tree[node] != value:
                    tree[node] = value
                    value = min(value, tree[node ^ 1])
                    node = node >> 1
        return symbols
