import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caregauge.llm import packing, queries
from tests.llm.corpora import (
    corpus,
    generate_text,
    records,
    table,
    with_clashing_columns,
)


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop(0)])
        if best_fit := next(
            (
                length
                for length in large_lengths
                if length + sequences[-1][0] <= capacity
            ),
            None,
        ):
            sequences[-1].append(large_lengths.pop(large_lengths.index(best_fit)))
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def check_and_get_sequence_lengths(pieces: list[dict], capacity: int) -> list[int]:
    """Assert that each sequence's pieces are contiguous and within capacity, then return sorted sequence lengths."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return sorted(end_offsets.values())


@settings(deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_reference_packing(lengths):
    sequence_lengths = Counter()
    for slot in packing.plan_slots(Counter(lengths), 30):
        for rank in range(slot.end_rank - slot.first_rank):
            sequence_lengths[slot.first_sequence + rank // slot.each] += slot.length
    assert sorted(sequence_lengths.values()) == sorted(
        map(sum, reference_packing(lengths, 30))
    )


def test_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**9 + length**3 for length in range(1, 2049)}
    slots = packing.plan_slots(histogram, 2048)
    assert len(slots) < 20_000
    assert sum(slot.end_rank - slot.first_rank for slot in slots) == sum(
        histogram.values()
    )


@pytest.mark.parametrize("length", [0, 31, None])
def test_rejects_invalid_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 30"):
        packing.plan_slots({length: 1}, 30)


def test_ranks_skewed_lengths_in_slices(spark):
    lengths = [7] * 300 + [length % 30 + 1 for length in range(200)]
    pieces_df = table(
        spark,
        "doc_id long, piece int, length long",
        [(n // 2, 0, length) for n, length in enumerate(lengths)],
    )
    packed_pieces = records(
        packing.pack_pieces(
            pieces_df.selectExpr("*", "'mine' AS rank", "'old' AS offset"),
            30,
            pieces_per_slice=20,
        )
    )
    assert check_and_get_sequence_lengths(packed_pieces, 30) == sorted(
        map(sum, reference_packing(lengths, 30))
    )
    assert {piece["rank"] for piece in packed_pieces} == {"mine"}


def test_sequences_preserve_all_token_ids_of_edge_case_documents(
    spark, tokenizer, library_tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(4, 5000)),
        (5, "a " * 63),
        (6, "a " * 64),
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(corpus(spark, rows), tokenizer, 64), 64
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [
            *library_tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        expected.update(
            (doc_id, *token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        )
    actual = Counter()
    for sequence in records(packing.assemble_sequences(packed_df)):
        pieces = np.split(
            np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:]
        )
        actual.update(
            (doc_id, *token_ids.tolist())
            for doc_id, token_ids in zip(sequence["doc_ids"], pieces)
        )
    assert actual == expected
    check_and_get_sequence_lengths(records(packed_df), 64)


def test_empty_input_returns_empty_manifest(spark, tokenizer):
    assert packing.build_packing_manifest(
        with_clashing_columns(table(spark, "doc_id long, text string", [])), tokenizer
    ).isEmpty()


def test_packs_sample_corpus_with_high_fill_ratio(spark, sample, library_tokenizer):
    pieces = records(queries.packed_sequences(spark, sample))
    token_ids_by_doc = defaultdict(list)
    for document in records(queries.read_table(spark, sample, "documents")):
        token_ids_by_doc[document["doc_id"]] = [
            *library_tokenizer.encode(document["text"], add_special_tokens=False).ids,
            0,
        ]
    for piece in pieces:
        expected_ids = np.array(
            token_ids_by_doc[piece["doc_id"]][piece["start"] :][:2048], "<u4"
        )
        assert (piece["start"], piece["length"], piece["ids_crc32"]) == (
            2048 * piece["piece"],
            len(expected_ids),
            zlib.crc32(expected_ids),
        )
    sequence_lengths = check_and_get_sequence_lengths(pieces, 2048)
    assert (
        sum(sequence_lengths)
        == sum(map(len, token_ids_by_doc.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
