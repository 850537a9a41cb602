"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Pieces of equal length are interchangeable, so bin packing is planned on the length histogram, which has
at most ``capacity`` rows. Each piece is then assigned a slot by its rank among pieces of the same length.
The result is equivalent to packing the whole corpus at once, regardless of partitioning.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    Columns,
    as_binary,
    map_batches,
    lengths_to_offsets,
    ranges,
)
from caregauge.llm.bpe import Tokenizer
from caregauge.sources.storage import materialize

SEQUENCE_CAPACITY = 2048
PIECES_PER_SLICE = 100_000
MIN_SLICES = 64


class Slot(NamedTuple):
    """Assignment of a rank range of equal-length pieces to consecutive sequences, ``each`` pieces per sequence."""

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    offset: int


class _PackingPlan:
    """Bin-packing state, tracked as runs of consecutive sequences that hold the same piece lengths."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.waiting = Counter(histogram)
        self.runs_by_gap: dict[int, list[range]] = defaultdict(
            list, {capacity: [range(sys.maxsize)]}
        )
        self.slots: list[Slot] = []

    def take(self, gap: int, max_sequences: int) -> range:
        run = self.runs_by_gap[gap].pop()
        if run[max_sequences:]:
            self.runs_by_gap[gap].append(run[max_sequences:])
        return run[:max_sequences]

    def fill(
        self, gap: int, max_sequences: int, counts_by_length: Mapping[int, int]
    ) -> None:
        """Add the given pieces to each of up to ``max_sequences`` sequences that have ``gap`` tokens free."""
        run = self.take(gap, max_sequences)
        for length, count in counts_by_length.items():
            rank = self.histogram[length] - self.waiting[length]
            self.slots.append(
                Slot(
                    length,
                    rank,
                    rank + count * len(run),
                    count,
                    run.start,
                    self.capacity - gap,
                )
            )
            self.waiting[length] -= count * len(run)
            gap -= count * length
        self.runs_by_gap[gap].append(run)

    def match_large(self, length: int) -> None:
        """Open new sequences for this length, paired with the longest large piece that still fits."""
        candidate_lengths = range(
            min(length, self.capacity - length), self.capacity // 3, -1
        )
        paired_length = next(
            (
                other
                for other in candidate_lengths
                if self.waiting[other] > (other == length)
            ),
            None,
        )
        counts = Counter([length, paired_length] if paired_length else [length])
        self.fill(
            self.capacity,
            min(self.waiting[size] // count for size, count in counts.items()),
            counts,
        )

    def fit_small(self, length: int) -> None:
        """Place pieces of this length in the smallest gaps that can hold them (best fit)."""
        gap = next(
            gap for gap in range(length, self.capacity + 1) if self.runs_by_gap[gap]
        )
        per_sequence = min(gap // length, self.waiting[length])
        self.fill(gap, self.waiting[length] // per_sequence, {length: per_sequence})


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slot]:
    """Assign slots longest first, using greedy matching above a third of the capacity and best fit otherwise.

    Each length splits at most three runs, so the plan size is bounded by the capacity regardless of piece counts.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan = _PackingPlan(histogram, capacity)
    for length in sorted(histogram, reverse=True):
        place_pieces = plan.match_large if 3 * length > capacity else plan.fit_small
        while plan.waiting[length]:
            place_pieces(length)
    return plan.slots


def _tokenize_and_split_batch(
    tokenizer: Tokenizer, capacity: int, end_id: int, documents: pa.RecordBatch
) -> Columns:
    encoded = tokenizer.encode(documents["text"])
    offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())
    ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return {
        "doc_id": documents["doc_id"].take(doc_idx),
        "piece": piece_idx,
        "start": piece_idx * capacity,
        "length": lengths,
        "ids": as_binary(ids, lengths_to_offsets(lengths)),
    }


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and split the token ids at every multiple of ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its ``length``,
    and its ``ids`` as little-endian uint32 values. Null or empty text yields only ``end_id``.
    Duplicate rows and rows with a null id are processed like any other. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        texts, partial(_tokenize_and_split_batch, tokenizer, capacity, end_id), schema
    )


def _rank_within_length(pieces: DataFrame, num_slices: int) -> DataFrame:
    """Rank pieces from 0 within each length, salting into slices to avoid skew when one length dominates."""
    pieces = pieces.withColumn(
        "slice",
        F.expr(
            f"pmod(xxhash64(coalesce(row.doc_id, serial), row.piece), {num_slices})"
        ),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets = (
        pieces.groupBy("length", "slice")
        .count()
        .withColumn("earlier", running_total - F.col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy(
            "row.doc_id", "row.piece", "serial"
        )
    )
    return pieces.join(slice_offsets, ["length", "slice"]).withColumn(
        "rank", F.col("earlier") + row_number - 1
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    pieces_per_slice: int = PIECES_PER_SLICE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and without gaps.

    Requires ``doc_id``, ``piece`` and ``length``. Other columns pass through, except that existing ``sequence_id``
    and ``offset`` columns are overwritten. The order of equal-length pieces depends only on the ids.
    """
    input_df = pieces.drop("sequence_id", "offset")
    rows = input_df.selectExpr(
        "struct(*) AS row",
        "bigint(length) AS length",
        "monotonically_increasing_id() AS serial",
    )
    rows = materialize(rows, "pieces")
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(Slot._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Slot._fields, plan.T)))
    )
    ranked = _rank_within_length(
        rows, max(histogram.values(), default=0) // pieces_per_slice + MIN_SLICES
    )
    packed_pieces = ranked.join(F.broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return packed_pieces.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return the packed pieces, replacing the token ids with an ``ids_crc32`` checksum to avoid shuffling them."""
    pieces = tokenize_and_split(documents, tokenizer, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
