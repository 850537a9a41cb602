"""Byte pair encoding (BPE) merges using a segment tree.

Each leaf holds ``rank * width + position`` for the symbol pair starting at its position, and each internal
node holds the minimum of its children, so the root identifies the leftmost pair with the lowest rank.
A merge updates three leaves, and each update propagates to the root in logarithmic time.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from caregauge.llm.batches import lengths_to_offsets, ranges

# A batch needs enough trees for vectorization to pay off, but should still fit in the CPU cache.
MIN_TREES_PER_BATCH = 16
MAX_LEAVES_PER_BATCH = 1 << 16


class Merges:
    """A tokenizer's BPE merge rules, given as ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], vocabulary_size: int):
        # Sentinels: the symbol for an empty position and the rank of an unmergeable pair.
        self._vacant = vocabulary_size
        self._never = len(merges)
        self._radix = vocabulary_size + 1
        self._rank_of = {
            left * self._radix + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), self._never])
        self._merged = np.array([merged for _, _, merged in merges], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges within each word delimited by ``offsets`` and return the tokens and their new offsets."""
        tokens = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        # Pad each word with an empty leaf on both sides so that every symbol has two neighbours.
        heights = np.ceil(np.log2(lengths + 2)).astype(int)
        for height in np.unique(heights).tolist():
            word_indices = np.flatnonzero(heights == height)
            batch_size = max(MIN_TREES_PER_BATCH, MAX_LEAVES_PER_BATCH >> height)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                positions = ranges(offsets[batch], lengths[batch])
                leaf_indices = ranges(
                    (np.arange(len(batch)) << height) + 1, lengths[batch]
                )
                padded = np.full(len(batch) << height, self._vacant)
                padded[leaf_indices] = tokens[positions]
                if len(batch) >= MIN_TREES_PER_BATCH:
                    self._merge_together(padded, height)
                else:
                    padded = np.concatenate(
                        [
                            self._merge_one(word)
                            for word in padded.reshape(len(batch), -1).tolist()
                        ]
                    )
                tokens[positions] = padded[leaf_indices]
        keep_mask = tokens != self._vacant
        return tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_one(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        prev_pos = list(range(-1, width - 1))
        next_pos = list(range(1, width + 1))
        unmergeable = self._never * width
        tree = [unmergeable] * (2 * width)

        def update(position: int) -> None:
            rank = self._rank_of.get(
                symbols[position] * self._radix + symbols[next_pos[position]],
                self._never,
            )
            node = width + position
            min_key = rank * width + position
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1

        for position in range(width - 1):
            update(position)
        while tree[1] < unmergeable:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), self._vacant
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (prev_pos[left], left, right):
                update(position)
        return symbols

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left * self._radix + right)]

    def _merge_together(self, symbols: np.ndarray, height: int) -> None:
        """Vectorized, in-place ``_merge_one`` for words of equal padded width. Each step applies one merge per tree."""
        width = 1 << height
        positions = np.arange(len(symbols))
        prev_pos, next_pos = positions - 1, positions + 1
        trees = np.zeros((len(symbols) >> height, 2 * width), np.int64)
        trees[:, width:] = self._rank(symbols, np.roll(symbols, -1)).reshape(
            -1, width
        ) * width + np.arange(width)
        for level in reversed(range(height)):
            level_start = 1 << level
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes, starts = trees.ravel(), positions[::width]
        while len(starts := starts[nodes[2 * starts + 1] < self._never * width]):
            tree_offsets = 2 * starts
            root = nodes[tree_offsets + 1]
            left = starts + (root & width - 1)
            previous, right = prev_pos[left], next_pos[left]
            following = next_pos[right]
            merged = self._merged[root >> height]
            symbols[left], symbols[right] = merged, self._vacant
            next_pos[left], prev_pos[following] = following, left
            ranks = (
                self._rank(symbols[previous], merged),
                self._rank(merged, symbols[following]),
                self._never,
            )
            for position, rank in zip((previous, left, right), ranks):
                node = position - starts + width
                min_key = position - starts + rank * width
                for _ in range(height):
                    flat_index = tree_offsets + node
                    nodes[flat_index] = min_key
                    np.minimum(min_key, nodes[flat_index ^ 1], out=min_key)
                    node >>= 1
                nodes[tree_offsets + 1] = min_key
