"""Vectorized tokenization of text batches. Tokens are split on ASCII whitespace (bytes 9 to 13 and 32)."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from caregauge.llm.batches import as_binary, flatten_bytes, lengths_to_offsets

# 2**64 divided by the golden ratio, the usual multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += second
    return mixed


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The combined ranges may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


class Minimisers(NamedTuple):
    """The position and hash of each selected seed, and the starts of the first and last windows that selected it."""

    position: np.ndarray
    seed: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


class TokenizedTexts:
    """The tokens of a batch of texts, indexed consecutively across the batch. A null text has no tokens.

    ``data`` holds the concatenated, newline-terminated texts, and ``text_starts`` holds each text's byte offset.
    ``starts`` and ``ends`` are the tokens' byte offsets, and ``offsets`` holds the index of each text's first token.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar(b"", pa.large_binary())
        newline = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, newline
        )
        self.data, self.text_starts = flatten_bytes(terminated)
        self.in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return as_binary(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct tokens, as bytes."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each token."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def _digests(self) -> np.ndarray:
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()

    def hashes(self, width: int = 1, half: int = 0) -> np.ndarray:
        """Return one half of the 128-bit hash of each ``width``-token n-gram. N-grams may cross text boundaries."""
        return sliding_reduce(self._digests[half][self.ids], width, chained)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-token window that fits within a single text."""
        return np.flatnonzero(
            np.arange(width, len(self) + width)
            <= np.repeat(self.offsets[1:], self.counts)
        )

    def minimisers(self, width: int, seed_length: int) -> Minimisers:
        """Select the ``seed_length``-token n-gram with the lowest hash in each window. Ties go to the leftmost."""
        seeds = self.hashes(seed_length)
        windows = self.windows(width)
        sort_keys = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        selected = (
            sliding_reduce(sort_keys, width - seed_length + 1, np.minimum)[windows]
            & 0xFFFFFFFF
        ).astype(np.int64)
        run_bounds = np.flatnonzero(np.diff(selected, prepend=-1, append=-1))
        positions = selected[run_bounds[:-1]]
        return Minimisers(
            positions,
            seeds[positions],
            windows[run_bounds[:-1]],
            windows[run_bounds[1:] - 1],
        )

    def line_offsets(self) -> np.ndarray:
        """Return the index of each non-blank line's first token, followed by the total token count."""
        return np.unique(
            np.append(0, np.searchsorted(self.starts, np.flatnonzero(self.data == 10)))
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens that fall in any of the given token ranges."""
        deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            ends, minlength=len(self) + 1
        )
        return np.cumsum(deltas[:-1]) > 0
