"""Byte-pair encoding (BPE) merges using one segment tree per word.

Leaf i packs the rank of the pair starting at symbol i into its high bits and i into its low bits.
Internal nodes store the minimum of their children, so the root gives the leftmost lowest-rank
merge. A merge updates three leaves and their ancestors, so a word of n bytes takes O(n log n).
Words of similar length are batched in one array, and each merge step is vectorized across them.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

EMPTY = -1


class MergeTable:
    """A vocabulary's merge rules in rank order, given as (left, right, result) token ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._results = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = {
            pair: rank for rank, pair in enumerate(((left << 32) | right).tolist())
        }
        self._never = len(merges)
        self._pairs = pd.Index(list(ranks), np.int64)
        self._ranks = np.array([*ranks.values(), self._never])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(((left << 32) | right).ravel())
        return self._ranks[pair_indices].reshape(left.shape)

    def merge(self, words: np.ndarray) -> np.ndarray:
        """Merge each row of token ids until no rule applies, setting vacated slots to ``EMPTY``.

        The width must be a power of two, and every row must end with at least one ``EMPTY``.
        """
        num_words, width = words.shape
        depth = width.bit_length() - 1
        symbols = words.astype(np.int64).ravel()
        indices = np.arange(symbols.size)
        next_index = indices + 1
        prev_index = indices - (indices % width > 0)

        trees = np.full((num_words, 2 * width), self._never << depth)
        rows = symbols.reshape(num_words, width)
        trees[:, width:-1] = (self._rank(rows[:, :-1], rows[:, 1:]) << depth) | indices[
            : width - 1
        ]
        for level in reversed(range(depth)):
            children = trees[:, 2 << level : 4 << level]
            trees[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes = trees.ravel()

        word_starts = indices[::width]
        while True:
            best_merges = nodes[2 * word_starts + 1]
            mergeable = best_merges >> depth < self._never
            word_starts = word_starts[mergeable]
            best_merges = best_merges[mergeable]
            if not len(word_starts):
                return rows
            left = word_starts + (best_merges & (width - 1))
            right = next_index[left]
            symbols[left], symbols[right] = self._results[best_merges >> depth], EMPTY
            next_index[left] = next_index[right]
            prev_index[next_index[left]] = left

            changed = np.concatenate([prev_index[left], left, right])
            position = changed & (width - 1)
            tree_offset = 2 * (changed - position)
            node = width + position
            value = (
                self._rank(symbols[changed], symbols[next_index[changed]]) << depth
            ) | position
            for _ in range(depth):
                flat_index = tree_offset + node
                nodes[flat_index] = value
                value = np.minimum(value, nodes[flat_index ^ 1])
                node >>= 1
            nodes[tree_offset + 1] = value
