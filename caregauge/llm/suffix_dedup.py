"""Exact substring deduplication using a sparse, word-level suffix array.

A window is ``min_words`` consecutive words, and a seed is half that length. Only one suffix is sampled per window:
the one starting at its smallest seed, or minimiser (Roberts et al., 2004). Identical windows share a minimiser, and
adjacent windows usually do, so about one suffix in thirteen is sampled and no duplicate is missed.

Sorting the sampled suffixes groups them by seed. Adjacent suffixes are compared to extend their match to the
right, and each run of matching suffixes is then extended to the left. A suffix stores only the words covered
by its own windows; a longer duplicate is the union of the matches along it.

Suffixes of a frequent seed are salted into slices that are sorted independently. The few that contain a window's first
occurrence in their slice go into another round, with one suffix per such window, until no seed needs salting.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    lengths_to_offsets,
)
from caregauge.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    take_document_keys,
    join_document_text,
)
from caregauge.llm.spans import remove_spans
from caregauge.llm.words import TokenizedTexts
from caregauge.llm.workspace import Store, workspace
from caregauge.operators.joins import salted_join

MIN_WORDS = 50
SUFFIXES_PER_SLICE = 500
_POSITION_COLUMNS = [*DOCUMENT_KEY, "position"]
_SUFFIX_SCHEMA = "doc long, version long, position int, seed long, check long, before binary, after binary"


def _seed_length(min_words: int) -> int:
    return (min_words + 1) // 2


def _compute_minimisers(min_words: int, documents: pa.RecordBatch) -> Columns:
    """Return each sampled suffix's ``seed`` and how far its windows extend to the ``left`` and ``right`` of it."""
    words = TokenizedTexts(documents["text"])
    slack = min_words - _seed_length(min_words)
    minimisers = words.minimisers(min_words, _seed_length(min_words))
    text_idx = words.text_of[minimisers.position]
    return take_document_keys(documents, text_idx) | {
        "position": minimisers.position - words.offsets[text_idx],
        "seed": minimisers.seed.view(np.int64),
        "left": minimisers.position - minimisers.first_window,
        "right": minimisers.last_window + slack - minimisers.position,
    }


def _extract_suffixes(min_words: int, documents: pa.RecordBatch) -> Columns:
    """Extract each candidate's 128-bit seed digest and the space-terminated words ``before`` and ``after`` the seed."""
    words = TokenizedTexts(documents["text"])
    seed_words = _seed_length(min_words)
    doc_position, left, right, count = (
        field.to_numpy() for field in documents["wanted"].flatten().flatten()
    )
    batch_position = doc_position + np.repeat(
        words.offsets[:-1], documents["wanted"].value_lengths().to_numpy()
    )
    normalised = np.where(words.in_word, words.data, 32)[
        words.in_word | np.roll(words.in_word, 1)
    ].tobytes()
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)

    def extract_spans(starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            normalised[start:end]
            for start, end in zip(
                byte_offsets[starts].tolist(), byte_offsets[ends].tolist()
            )
        ]

    seed, check = (
        words.hashes(seed_words, half)[batch_position].view(np.int64) for half in (0, 1)
    )
    return take_document_keys(documents, words.text_of[batch_position]) | {
        "position": doc_position,
        "seed": seed,
        "check": check,
        "before": extract_spans(batch_position - left, batch_position),
        "after": extract_spans(
            batch_position + seed_words, batch_position + seed_words + right
        ),
        "count": count,
    }


def _align_batches_to_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted suffixes so that no slice is split across batches."""
    pending = []
    for batch in batches:
        slice_ids = batch["slice"].to_numpy()
        if last_slice_start := int(np.searchsorted(slice_ids, slice_ids[-1])):
            yield pa.concat_batches([*pending, batch[:last_slice_start]])
            pending = []
        elif pending and pending[-1]["slice"][-1] != batch["slice"][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_slice_start:])
    if pending:
        yield pa.concat_batches(pending)


def _word_matrix(
    contexts: pa.Array, width: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a word ID matrix (one column per suffix, ordered outwards from the seed) and each suffix's word count."""
    words = TokenizedTexts(contexts)
    matrix = np.zeros((len(contexts), width), np.int32)
    matrix[np.arange(width)[::step] < words.counts[:, None]] = words.ids
    return np.ascontiguousarray(matrix.T[::step]), words.counts


def _matches(min_words: int, slack: int, suffixes: pa.RecordBatch) -> Columns:
    """Find duplicate spans among sorted suffixes whose windows have ``slack`` words outside the seed.

    Every window of a suffix contains its seed, so the duplicated windows form one span, ``start`` to ``end``, and those
    with an earlier occurrence form another. A suffix is ``open`` if it has a window whose earlier occurrence could only
    be in another slice; such windows start between ``least_reach`` and ``most_reach`` words before the suffix.
    """
    right_ids, right_lengths = _word_matrix(suffixes["after"], slack, step=1)
    left_ids, left_lengths = _word_matrix(suffixes["before"], slack, step=-1)
    keys = np.stack([suffixes[name].to_numpy() for name in ("slice", "check")])
    position = suffixes["position"].to_numpy()
    match_lengths = np.logical_and.accumulate(
        right_ids[:, 1:] == right_ids[:, :-1]
    ).sum(axis=0)
    match_lengths = np.minimum(
        match_lengths, np.minimum(right_lengths[1:], right_lengths[:-1])
    )
    lcp_array = np.append(
        -1, np.where((keys[:, 1:] == keys[:, :-1]).all(axis=0), match_lengths, -1)
    )

    position_keys = np.stack(
        [suffixes[name].to_numpy() for name in reversed(_POSITION_COLUMNS)]
    )
    position_order = np.lexsort(position_keys)
    # Duplicate input rows produce the same suffix, which must not count as a separate occurrence.
    position_order = position_order[
        np.append(True, np.diff(position_keys[:, position_order]).any(axis=0))
    ]
    left_context_ids, min_reach, max_reach = (
        np.full(len(position), fill_value) for fill_value in (0, slack, -1)
    )
    starts, ends = np.zeros((2, 2, len(position)), np.int64)
    for reach in range(slack + 1):
        if reach:
            left_context_ids = pd.factorize(
                left_context_ids << 32 | left_ids[reach - 1]
            )[0]
        run_ids = np.cumsum(lcp_array < slack - reach)
        rows = position_order[
            ((left_lengths >= reach) & (right_lengths >= slack - reach))[position_order]
        ]
        window_ids = pd.Index(
            left_context_ids[rows] * (len(position) + 1) + run_ids[rows]
        )
        is_duplicated = window_ids.duplicated(keep=False)
        occurs_earlier = window_ids.duplicated()
        first_rows = rows[~occurs_earlier]
        min_reach[first_rows], max_reach[first_rows] = (
            np.minimum(min_reach[first_rows], reach),
            reach,
        )
        for span_type, dup_rows in enumerate(
            (rows[is_duplicated], rows[occurs_earlier])
        ):
            starts[span_type, dup_rows] = position[dup_rows] - reach
            ends[span_type, dup_rows] = np.maximum(
                ends[span_type, dup_rows], position[dup_rows] - reach + min_words
            )
    is_unresolved = (max_reach >= 0) & (suffixes["slices"].to_numpy() > 1)
    rows = np.flatnonzero(is_unresolved | (ends[0] > 0))
    unresolved_rows = pa.array(rows, mask=~is_unresolved[rows])
    match_columns = dict(
        start=starts[0], end=ends[0], later_start=starts[1], later_end=ends[1]
    )
    match_columns |= dict(
        open=is_unresolved, least_reach=min_reach, most_reach=max_reach
    )
    return (
        {name: suffixes[name].take(rows) for name in _POSITION_COLUMNS}
        | {
            name: suffixes[name].take(unresolved_rows)
            for name in ("seed", "check", "before", "after")
        }
        | {name: values[rows] for name, values in match_columns.items()}
    )


def _match_suffixes(
    suffixes: DataFrame, min_words: int, slack: int, per_slice: int
) -> DataFrame:
    """Salt suffixes into slices based on their seed's ``count``, sort each slice and apply ``_matches``."""
    salted = suffixes.withColumn("slices", F.ceil(F.col("count") / per_slice)).drop(
        "count"
    )
    salted = salted.withColumn(
        "slice", F.xxhash64("seed", F.pmod(F.xxhash64(*_POSITION_COLUMNS), "slices"))
    )
    match_schema = "start int, end int, later_start int, later_end int, open boolean, least_reach int, most_reach int"
    return map_partitions(
        salted.repartition("slice").sortWithinPartitions("slice", "check", "after"),
        lambda batches: map(
            partial(_matches, min_words, slack), _align_batches_to_slices(batches)
        ),
        f"{_SUFFIX_SCHEMA}, {match_schema}",
    )


def _expand_to_window_starts(suffixes: DataFrame, slack: int) -> DataFrame:
    """Explode ``open`` suffixes into one suffix per window start, using the whole window as the seed."""
    context_sql = f"substring_index(string(before), ' ', -reach - 1), substring_index(string(after), ' ', {slack} - reach)"
    return suffixes.withColumn(
        "reach", F.expr("explode(sequence(least_reach, most_reach))")
    ).selectExpr(
        *DOCUMENT_KEY,
        "position - reach AS position",
        *(
            f"xxhash64({hash_column}, {context_sql}) AS {hash_column}"
            for hash_column in ("seed", "check")
        ),
        *(f"X'' AS {side}" for side in ("before", "after")),
    )


def _filter_shared_seeds(
    suffixes: DataFrame, per_slice: int, store: Store
) -> DataFrame:
    """Join stored suffixes to their seed's ``count``, dropping those with a unique seed, as they cannot match."""
    shared_seeds = store(suffixes.groupBy("seed").count().where("count > 1"), "seeds")
    return salted_join(
        suffixes,
        shared_seeds,
        ["seed"],
        "inner",
        spread_by=_POSITION_COLUMNS,
        counted_in="count",
        rows_per_slice=per_slice,
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    per_slice: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Remove from ``documents`` every word in a sequence of ``min_words`` words that also occurs earlier.

    Occurrences are ordered by document, then position, and whitespace between words is ignored. Seeds are
    compared by 128-bit digest, and matches are extended by comparing the actual words. ``per_slice`` affects the plan
    but not the result. Null text stays null, and a document with all its words removed is kept with empty
    text. See ``remove_spans`` for the added columns, and the ``documents`` module for edge cases.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    slack = min_words - _seed_length(min_words)
    per_slice = max(per_slice, 2)
    with workspace(documents.sparkSession) as store:
        schema = "doc long, version long, position int, seed long, left int, right int"
        minimisers = store(
            map_batches(
                select_keyed_text(documents),
                partial(_compute_minimisers, min_words),
                schema,
            ),
            "minimisers",
        )
        candidates = _filter_shared_seeds(minimisers, per_slice, store).groupBy(
            *DOCUMENT_KEY
        )
        candidates = store(
            candidates.agg(
                F.expr("collect_set(struct(position, left, right, count)) AS wanted")
            ),
            "wanted",
        )
        suffixes = map_batches(
            join_document_text(documents, candidates),
            partial(_extract_suffixes, min_words),
            f"{_SUFFIX_SCHEMA}, count long",
        )
        matches = [
            store(_match_suffixes(suffixes, min_words, slack, per_slice), "matches")
        ]
        while not (unresolved := matches[-1].where("open")).isEmpty():
            windows, slack = (
                store(_expand_to_window_starts(unresolved, slack), "windows"),
                0,
            )
            # Later rounds have far fewer suffixes, so use smaller slices to maintain parallelism.
            slice_size = max(math.isqrt(per_slice), 2)
            matches.append(
                store(
                    _match_suffixes(
                        _filter_shared_seeds(windows, slice_size, store),
                        min_words,
                        slack,
                        slice_size,
                    ),
                    "matches",
                )
            )
        outer_end_sql = "if(start < later_start OR end > later_end, end, 0)"
        unpivot_sql = (
            f"stack(2, later_start, later_end, true, start, {outer_end_sql}, false)"
        )
        spans = reduce(DataFrame.union, matches).selectExpr(*DOCUMENT_KEY, unpivot_sql)
        return remove_spans(
            documents,
            spans.toDF(*DOCUMENT_KEY, "start", "end", "later").where("end > 0"),
        )
