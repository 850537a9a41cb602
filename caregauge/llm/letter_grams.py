"""Hashed character n-gram features (n = 1 to 5) for language identification.

Text is lowercased and each run of non-letters is collapsed to a single space. Features are n-gram counts divided by
the square root of the text length, so that a linear model's margin grows with the amount of evidence.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from caregauge.llm.batches import lengths_to_offsets

MAX_NGRAM_LENGTH = 5
# Approximate number of characters processed at a time, regardless of text length.
CHUNK_CHARACTERS = 1 << 16
# 2**32 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = 32


class SparseRows(NamedTuple):
    """A CSR sparse matrix: ``values``, their column indices in ``columns``, and row boundaries in ``offsets``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product. Every row must be non-empty."""
        return np.add.reduceat(weights[self.columns] * self.values, self.offsets[:-1])


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(_SPACE)
    )


def _runs(texts: Sequence[str], slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash slots (one row per n-gram length, one column per end position) and the text offsets.

    Positions cover a text's letters and the spaces around each word. N-grams never extend back past the space
    before their word; those that would are mapped to slot 0, which serves as padding.
    """
    padded = [f" {unicodedata.normalize('NFC', text).lower()} " for text in texts]
    offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64, len(padded)))
    code_points = _build_letter_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]
    slots = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.intp)
    hashes = code_points * _HASH_MULTIPLIER
    is_valid = code_points != _SPACE
    slots[0] = (hashes >> (32 - slot_bits)) * is_valid
    is_valid = is_valid | np.roll(is_valid, 1)
    for prefix_length in range(1, MAX_NGRAM_LENGTH):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + code_points) * _HASH_MULTIPLIER
        slots[prefix_length] = (hashes >> (32 - slot_bits)) * is_valid
        is_valid = np.roll(is_valid & (code_points != _SPACE), 1)
    return slots, lengths_to_offsets(keep_mask)[offsets]


def _iter_text_batches(texts: Sequence[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Yield size-bounded batches of text chunks, with the index of each chunk's source text."""
    text_indices, chunks, batch_chars = [], [], 0
    for text_index, text in enumerate(texts):
        for start in range(0, len(text), CHUNK_CHARACTERS):
            text_indices.append(text_index)
            chunks.append(text[start : start + CHUNK_CHARACTERS])
            batch_chars += len(chunks[-1])
            if batch_chars >= CHUNK_CHARACTERS:
                yield text_indices, chunks
                text_indices, chunks, batch_chars = [], [], 0
    if chunks:
        yield text_indices, chunks


def compute_margins(texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Compute the dot product of each full text's ``features`` with each row of ``weights``, one row per text."""
    sums = np.zeros((len(texts), len(weights)))
    text_lengths = np.zeros(len(texts))
    for text_indices, chunks in _iter_text_batches(texts):
        slots, offsets = _runs(chunks, weights.shape[1].bit_length() - 1)
        np.add.at(text_lengths, text_indices, np.diff(offsets))
        for i, weight_row in enumerate(weights):
            np.add.at(
                sums[:, i],
                text_indices,
                np.add.reduceat(
                    weight_row[slots].sum(axis=0), offsets[:-1], dtype=float
                ),
            )
    return sums / np.sqrt(np.maximum(text_lengths, 1))[:, None] + weights[:, -1]


def features(snippets: Sequence[str], slot_bits: int) -> SparseRows:
    """Extract ``2 ** slot_bits`` hashed n-gram features per short text, followed by a constant bias feature of 1."""
    slots, offsets = _runs(snippets, slot_bits)
    text_lengths = np.diff(offsets)
    num_features = (1 << slot_bits) + 1
    row_starts = np.arange(len(snippets) + 1) * num_features
    flat_indices = np.append(
        (slots + np.repeat(row_starts[:-1], text_lengths))[slots > 0],
        row_starts[1:] - 1,
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, num_features)
    values = np.where(
        columns == num_features - 1, 1, counts / np.sqrt(text_lengths)[rows]
    )
    return SparseRows(
        columns.astype(np.int32),
        values.astype(np.float32),
        np.searchsorted(flat_indices, row_starts),
    )


def stack_rows(matrices: Sequence[SparseRows]) -> SparseRows:
    columns, values, offsets = zip(*matrices)
    lengths = np.concatenate([np.diff(row_offsets) for row_offsets in offsets])
    return SparseRows(
        np.concatenate(columns), np.concatenate(values), lengths_to_offsets(lengths)
    )
