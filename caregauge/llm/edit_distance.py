"""Banded bit-parallel edit distance as a Spark expression.

See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming"
(1999), and Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
Only ``limit + 1`` diagonals of the distance matrix can lie on a path within the limit. A bit vector holds one
bit per diagonal, so a few bitwise operations advance the whole band by one character.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDIT_LIMIT = 60
_INITIAL_SCAN_LENGTH = 8


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return F.transform(F.array(value), body)[0]


def character_parities(text: Column) -> Column:
    """Return a bitmask over 64 character classes, with a bit set for each class that has an odd count in ``text``."""

    def toggle_bit(bits: Column, character: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(character))
        )

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), toggle_bit)


def may_be_within_edit_limit(
    left_parities: Column,
    right_parities: Column,
    length_diff: Column,
    limit: Column | int,
) -> Column:
    """Prefilter a pair of texts, returning false only if they are more than ``limit`` edits apart.

    A substitution flips at most two bits of ``character_parities``, and an insertion or deletion flips one.
    """
    return (
        F.bit_count(left_parities.bitwiseXOR(right_parities)) + F.abs(length_diff)
        <= 2 * limit
    )


def _binary_search_max(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Find the largest integer up to ``upper_bound`` satisfying ``predicate``, which must hold for all smaller ones."""

    def try_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (candidate <= upper_bound) & predicate(candidate), candidate
        ).otherwise(acc)

    return F.aggregate(
        F.sequence(F.log2(upper_bound + 1).cast("int"), F.lit(0)), F.lit(0), try_bit
    )


def _align_to_utf8_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the byte offset of the nearest UTF-8 character boundary in the given direction."""
    aligned = offset + 3 * direction
    for distance in (2, 1, 0):
        is_continuation = F.substring(
            data, offset + distance * direction + 1, 1
        ).between(F.lit(b"\x80"), F.lit(b"\xbf"))
        aligned = F.when(~is_continuation, offset + distance * direction).otherwise(
            aligned
        )
    return aligned


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Decode two UTF-8 binaries without their common prefix and suffix, which don't affect the edit distance."""
    min_length = F.least(F.length(left), F.length(right))

    def trim(prefix_length: Column, suffix_length: Column) -> Column:
        trimmed = [
            F.substring(
                data, prefix_length + 1, F.length(data) - prefix_length - suffix_length
            ).cast("string")
            for data in (left, right)
        ]
        return F.array(*trimmed)

    def find_suffix_and_trim(prefix_length: Column) -> Column:
        common_length = _binary_search_max(
            min_length - prefix_length,
            lambda size: F.substring(left, -size, size)
            == F.substring(right, -size, size),
        )
        suffix_length = F.length(left) - bind_once(
            F.length(left) - common_length,
            lambda offset: _align_to_utf8_boundary(left, offset, 1),
        )
        return bind_once(
            suffix_length, lambda suffix_length: trim(prefix_length, suffix_length)
        )

    common_length = _binary_search_max(
        min_length,
        lambda size: F.substring(left, 1, size) == F.substring(right, 1, size),
    )
    return bind_once(
        bind_once(
            common_length, lambda offset: _align_to_utf8_boundary(left, offset, -1)
        ),
        find_suffix_and_trim,
    )


def _band_state(vertical_pos: Column, vertical_neg: Column, edits: Column) -> Column:
    """Pack a matrix column's +1 and -1 vertical delta bit vectors with the distance on the final cell's diagonal."""
    return F.struct(
        vertical_pos.alias("rising"),
        vertical_neg.alias("falling"),
        edits.alias("edits"),
    )


def _advance_band(
    band: Column, match_mask: Column, target_diagonal: Column, limit: int
) -> Column:
    """Advance the band by one column. ``match_mask`` marks the rows whose character matches that column's."""
    vertical_pos = band["rising"]
    vertical_neg = band["falling"]
    band_mask = (2 << limit) - 1

    def compute_diagonal_zero(match_mask: Column) -> Column:
        carried = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
            vertical_pos
        )
        return (
            carried.bitwiseOR(match_mask).bitwiseOR(vertical_neg).bitwiseAND(band_mask)
        )

    def compute_next_state(diagonal_zero: Column) -> Column:
        horizontal_pos = vertical_neg.bitwiseOR(
            F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
        )
        horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
        shifted = F.shiftright(diagonal_zero, 1)
        next_vertical_pos = horizontal_neg.bitwiseOR(
            F.bitwise_not(shifted.bitwiseOR(horizontal_pos))
        ).bitwiseAND(band_mask)
        return _band_state(
            next_vertical_pos,
            shifted.bitwiseAND(horizontal_pos),
            band["edits"] + 1 - F.getbit(diagonal_zero, target_diagonal),
        )

    return bind_once(bind_once(match_mask, compute_diagonal_zero), compute_next_state)


def _banded_distance(
    left: Column, right: Column, length: Column, length_diff: Column, limit: int
) -> Column:
    """Compute the banded edit distance, where ``left`` has ``length`` characters and ``right`` ``length_diff`` more."""
    band_offset = F.shiftright(limit - F.abs(length_diff), 1) + F.greatest(
        -length_diff, F.lit(0)
    )

    def process_chunk(band: Column, chunk_index: Column) -> Column:
        # Chunks double in size, which limits the text split unnecessarily once the edit limit is exceeded.
        size = F.call_function("shiftleft", F.lit(_INITIAL_SCAN_LENGTH), chunk_index)
        chunk_start = size - _INITIAL_SCAN_LENGTH
        padding = F.greatest(band_offset - chunk_start, F.lit(0))
        right_chars = F.split(
            F.substring(right, chunk_start - band_offset + padding + 1, size + limit),
            "",
        )
        right_chars = F.concat(
            F.array_repeat(F.lit(""), padding),
            right_chars,
            F.array_repeat(F.lit(""), limit),
        )

        def scan_characters(chunk: Column) -> Column:
            def step(band: Column, column: Column) -> Column:
                character = chunk["own"][column]
                match_bits = [
                    F.when(
                        chunk["facing"][column + row] == character, 1 << row
                    ).otherwise(0)
                    for row in range(limit + 1)
                ]
                advanced = _advance_band(
                    band,
                    reduce(operator.add, match_bits).cast("long"),
                    chunk["goal"],
                    limit,
                )
                return F.when(band["edits"] > limit, band).otherwise(advanced)

            return F.aggregate(
                F.sequence(F.lit(0), F.size(chunk["own"]) - 1), band, step
            )

        left_chars = F.split(F.substring(left, chunk_start + 1, size), "")
        chunk = F.struct(
            left_chars.alias("own"),
            right_chars.alias("facing"),
            (band_offset + length_diff).alias("goal"),
        )
        return F.when(
            (band["edits"] > limit) | (chunk_start >= length), band
        ).otherwise(bind_once(chunk, scan_characters))

    padding_mask = F.call_function("shiftleft", F.lit(1).cast("long"), band_offset) - 1
    initial_state = _band_state(
        padding_mask.bitwiseXOR((2 << limit) - 1), padding_mask, F.abs(length_diff)
    )
    chunk_indices = F.sequence(
        F.lit(0), F.log2(length / _INITIAL_SCAN_LENGTH + 1).cast("int")
    )
    return F.when(F.abs(length_diff) > limit, limit + 1).otherwise(
        F.aggregate(chunk_indices, initial_state, process_chunk)["edits"]
    )


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the character-level Levenshtein distance of two strings or UTF-8 binaries, capped at ``limit + 1``."""
    if not 0 <= limit <= MAX_EDIT_LIMIT:
        raise ValueError(f"the limit must be from 0 to {MAX_EDIT_LIMIT} edits")

    def compute_distance(trimmed: Column) -> Column:
        def compute_with_lengths(lengths: Column) -> Column:
            return _banded_distance(
                trimmed[0], trimmed[1], lengths[0], lengths[1] - lengths[0], limit
            )

        return bind_once(F.transform(trimmed, F.length), compute_with_lengths)

    return bind_once(
        _strip_common_affixes(left.cast("binary"), right.cast("binary")),
        compute_distance,
    )
