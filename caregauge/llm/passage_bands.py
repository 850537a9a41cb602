"""MinHash banding for duplicate passages that lie inside a paragraph or span several.

Every passage-length window is banded like a paragraph, using the same shingles and permutations. An exact duplicate
has a similarity of 1, so a single band always finds it. Consecutive windows whose band comes from the same shingles
form a content-defined chunk, and only chunks with colliding bands can contain a duplicate. Identical chunks are
duplicates in full. Chunks that collide but differ, such as at the edges of a passage, are verified window by window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import Columns, map_batches
from caregauge.llm.documents import DIGEST_KEY, take_document_keys
from caregauge.llm.minhash import compute_sliding_band
from caregauge.llm.spans import POSITION_TYPE, find_repeated_windows
from caregauge.llm.words import TokenizedTexts, chained
from caregauge.llm.workspace import Store
from caregauge.operators.joins import salted_join

# More rows reduce collisions between windows that share only a phrase, but each adds about one chunk per 24 words.
BAND_ROWS = 2


def split_into_chunks(
    words: TokenizedTexts, passage_words: int, shingle_words: int
) -> dict[str, np.ndarray]:
    """Return each chunk's ``start``, word count (``words``), ``band`` hash and the two halves of its digest."""
    starts = words.windows(passage_words)
    run_offsets, band = compute_sliding_band(
        words.hashes(shingle_words),
        starts,
        passage_words - shingle_words + 1,
        BAND_ROWS,
    )
    first = starts[run_offsets[:-1]]
    last = starts[run_offsets[1:] - 1]
    chunks = {"start": first, "words": last + passage_words - first, "band": band}
    for half, name in enumerate(DIGEST_KEY):
        # A chunk is shorter than two windows, so its first and last windows cover it entirely.
        window_hashes = words.hashes(passage_words, half)
        chunks[name] = chained(
            chained(window_hashes[first], window_hashes[last]),
            chunks["words"].view(np.uint64),
        )
    return chunks


def find_colliding_chunks(chunks: DataFrame, store: Store) -> DataFrame:
    """Store and return the ``chunks`` that share a band hash, with ``varies`` set where that band's texts differ."""
    band_stats = chunks.groupBy("band").agg(
        F.expr("count(*) AS uses"), F.expr("min(digest) < max(digest) AS varies")
    )
    band_stats = store(band_stats.filter("uses > 1"), "bands")
    colliding_chunks = salted_join(
        chunks, band_stats, ["band"], "inner", spread_by=["place"], counted_in="uses"
    )
    return store(colliding_chunks.drop("uses"), "chunks")


def _hash_windows(passage_words: int, chunks: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(chunks["text"])
    starts = words.windows(passage_words)
    chunk_idx = words.text_of[starts]
    starts_in_doc = (
        chunks["start"].to_numpy()[chunk_idx] + starts - words.offsets[chunk_idx]
    )
    digests = {
        name: words.hashes(passage_words, half)[starts].view(np.int64)
        for half, name in enumerate(DIGEST_KEY)
    }
    return digests | {
        "place": take_document_keys(chunks, chunk_idx) | {"start": starts_in_doc}
    }


def find_shared_windows(
    chunks: DataFrame, passage_words: int, store: Store
) -> DataFrame:
    """Find the spans shared by distinct chunks, given each chunk's first position (``node``) and ``text``."""
    schema = f"digest long, check long, place {POSITION_TYPE}"
    windows = map_batches(
        chunks.select("node.*", "text"), partial(_hash_windows, passage_words), schema
    )
    return find_repeated_windows(store(windows, "windows"), passage_words, store)
