"""Remove duplicate word spans from documents."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import Columns, apply_arrow_udf, segment_sums
from caregauge.llm.documents import DIGEST_KEY, DOCUMENT_KEY, apply_findings
from caregauge.llm.words import TokenizedTexts
from caregauge.llm.workspace import Store
from caregauge.operators.joins import salted_join
from caregauge.sources.storage import materialize

# Start position of a word span. Earlier occurrences sort first.
POSITION_TYPE = "struct<doc: long, version: long, start: int>"
_RESULT_SCHEMA = "text string, repeated_words long, removed_words long, removed_spans array<struct<start: int, end: int>>"


def find_repeated_windows(
    windows: DataFrame, window_size: int, store: Store
) -> DataFrame:
    """Return the spans of stored ``windows`` (``place`` and digest rows) that occur at multiple positions.

    An aggregation finds the first occurrence without sorting, regardless of the number of duplicates.
    """
    first_occurrences = windows.groupBy(*DIGEST_KEY).agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.count("*").alias("copies"),
    )
    first_occurrences = store(
        first_occurrences.filter("first < last").drop("last"), "firsts"
    )
    duplicates = salted_join(
        windows,
        first_occurrences,
        DIGEST_KEY,
        "inner",
        spread_by=["place"],
        counted_in="copies",
    )
    return duplicates.selectExpr(
        "place.*", f"place.start + {window_size} AS end", "place <> first AS later"
    )


def _remove_word_spans(words: TokenizedTexts, text_idx: int, spans: np.ndarray) -> str:
    """Remove word spans from a text. Of the two separators around a span, keep the one with more newlines."""
    parts = []
    cursor = words.text_starts[text_idx]
    text_end = words.text_starts[text_idx + 1] - 1
    for start, end in spans.tolist():
        has_before = start > words.offsets[text_idx]
        has_after = end < words.offsets[text_idx + 1]
        if has_before:
            parts.append(words.data[cursor : words.ends[start - 1]].tobytes())
        if has_before and has_after:
            separators = (
                words.data[words.ends[word_idx - 1] : words.starts[word_idx]].tobytes()
                for word_idx in (start, end)
            )
            parts.append(max(separators, key=lambda separator: separator.count(b"\n")))
        cursor = words.starts[end] if has_after else text_end
    return b"".join([*parts, words.data[cursor:text_end].tobytes()]).decode(
        errors="replace"
    )


def _filter_long_runs(
    words: TokenizedTexts, word_mask: np.ndarray, min_length: int
) -> np.ndarray:
    """Restrict ``word_mask`` to runs of at least ``min_length`` consecutive words within a single text."""
    run_ids = np.cumsum(np.diff(word_mask, prepend=False)) + words.text_of
    return word_mask & (np.bincount(run_ids)[run_ids] >= min_length)


def _cut(shortest_run: int, texts: pa.Array, packed: pa.ListArray) -> Columns:
    words = TokenizedTexts(texts)
    spans = packed.flatten().to_numpy()
    first_word = np.repeat(
        words.offsets[:-1], packed.value_lengths().fill_null(0).to_numpy()
    )
    starts = first_word + (spans >> 32)
    ends = first_word + (spans >> 2 & 0x3FFFFFFF)
    is_later, needs_run = spans & 1 > 0, spans & 2 > 0

    def build_coverage_mask(span_mask: np.ndarray) -> np.ndarray:
        standalone_mask = span_mask & ~needs_run
        run_mask = span_mask & needs_run
        covered = words.covered(starts[standalone_mask], ends[standalone_mask])
        if run_mask.any():
            covered |= _filter_long_runs(
                words, words.covered(starts[run_mask], ends[run_mask]), shortest_run
            )
        return covered

    removal_mask = build_coverage_mask(is_later)
    removed_counts = segment_sums(removal_mask, words.offsets)
    new_texts = [None] * len(texts)
    merged_spans = [[]] * len(texts)
    for text_idx in np.flatnonzero(removed_counts):
        text_mask = removal_mask[words.offsets[text_idx] : words.offsets[text_idx + 1]]
        runs = np.flatnonzero(np.diff(text_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        new_texts[text_idx] = _remove_word_spans(
            words, text_idx, runs + words.offsets[text_idx]
        )
        merged_spans[text_idx] = list(map(tuple, runs.tolist()))
    repeated_counts = segment_sums(
        build_coverage_mask(np.ones_like(is_later)), words.offsets
    )
    return {
        "text": new_texts,
        "repeated_words": repeated_counts,
        "removed_words": removed_counts,
        "removed_spans": merged_spans,
    }


def remove_spans(
    documents: DataFrame, spans: DataFrame, shortest_run: int = 0
) -> DataFrame:
    """Remove the ``spans`` flagged ``later`` from ``documents``. Spans are word ranges and may overlap.

    Adds ``repeated_words`` (words in any span, including first occurrences), ``removed_words`` and
    ``removed_spans`` (zero-based word offsets into the original text). Texts with no removals are unchanged.
    If ``shortest_run`` is set, spans flagged ``needs_run`` count only where they cover that many consecutive words.
    """
    needs_run_sql = "int(needs_run)" if shortest_run else "0"
    packed = F.expr(
        f"shiftleft(bigint(start), 32) + shiftleft(bigint(end), 2) + 2 * {needs_run_sql} + int(later)"
    )
    findings = materialize(
        spans.groupBy(*DOCUMENT_KEY).agg(F.collect_set(packed).alias("spans")), "spans"
    )
    result = apply_arrow_udf(
        partial(_cut, shortest_run),
        _RESULT_SCHEMA,
        F.when(F.isnotnull("spans"), F.col("text")),
        "spans",
    )
    stats_columns = {
        name: result[name]
        for name in ("repeated_words", "removed_words", "removed_spans")
    }
    return apply_findings(
        documents, findings, text=F.coalesce(result["text"], "text"), **stats_columns
    )
