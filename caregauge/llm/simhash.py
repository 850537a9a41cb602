"""Near-duplicate document detection using SimHash and a deletion-variant index.

For a maximum Hamming distance ``d``, fingerprints are split into ``d // 2 + 1`` segments, so any matching pair
has a segment that differs by at most one bit. Each segment is indexed once per bit, with that bit masked out,
so two fingerprints within the distance always share a variant. Candidate pairs that share one are then verified.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from caregauge.llm.batches import Columns, map_batches, lengths_to_offsets, ranges
from caregauge.llm.buckets import filter_colliding_buckets
from caregauge.llm.clusters import find_similarity_components
from caregauge.llm.documents import (
    DOCUMENT_KEY,
    restore_null_id,
    select_keyed_text,
    select_keyed_rows,
)
from caregauge.llm.words import TokenizedTexts
from caregauge.llm.workspace import workspace
from caregauge.operators.joins import salted_join
from caregauge.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 512
_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces.
    A shorter text forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    normalised, keep_mask = words.data.copy(), words.in_word.copy()
    normalised[words.ends], keep_mask[words.ends] = ord(" "), True
    normalised, byte_offsets = normalised[keep_mask].tobytes(), lengths_to_offsets(
        words.ends - words.starts + 1
    )

    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = ranges(words.offsets[:-1], shingle_counts)
    starts = byte_offsets[first_word]
    ends = (
        byte_offsets[
            np.minimum(first_word + shingle_words, words.offsets[1:][text_idx])
        ]
        - 1
    )
    hashes = (
        xxh64_intdigest(normalised[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    hash_bytes = (
        np.fromiter(hashes, "<u8", len(first_word)).view(np.uint8).reshape(-1, 8)
    )

    histograms = (
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _compute_fingerprint_columns(
    shingle_words: int, documents: pa.RecordBatch
) -> Columns:
    columns = {name: documents[name] for name in ("doc_id", *DOCUMENT_KEY)}
    return columns | {"key": fingerprints(documents["text"], shingle_words)}


def variant_masks(max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per fingerprint bit, selecting the other bits in its segment."""
    segments = np.array_split(
        np.uint64(1) << np.arange(64, dtype=np.uint64), max_distance // 2 + 1
    )
    return (
        np.concatenate([bits.sum() ^ bits for bits in segments]).view(np.int64).tolist()
    )


def _make_hamming_matcher(max_distance: int, members: pa.StructArray):
    bits = members.field("key").to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(bits[left, None] ^ bits[right])
        <= max_distance
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, document key, fingerprint (``key``) and component's first document (``root``)."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "a shingle needs a word, and the distance must be from 0 to 63 bits"
        )
    schema = "doc_id long, doc long, version long, key long"
    with workspace(documents.sparkSession) as store:
        rows = map_batches(
            select_keyed_text(documents, "doc_id"),
            partial(_compute_fingerprint_columns, shingle_words),
            schema,
        )
        rows = materialize(rows, "fingerprints")
        distinct_keys = rows.groupBy("key").agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("node"), F.count("*").alias("copies")
        )
        distinct_keys = store(distinct_keys, "different")
        masks = F.explode(F.lit(np.array(variant_masks(max_distance)))).alias("mask")
        index_entries = distinct_keys.select("key", masks).selectExpr(
            "xxhash64(mask, key & mask) AS bucket", "key", "1 AS weight"
        )
        members = store(filter_colliding_buckets(index_entries, store), "members")
        roots = find_similarity_components(
            members,
            distinct_keys.drop("copies"),
            partial(_make_hamming_matcher, max_distance),
            block_size,
            store,
        )
        groups = distinct_keys.join(roots, "node", "left").filter(
            "copies > 1 OR root IS NOT NULL"
        )
        groups = materialize(
            groups.selectExpr("key", "copies", "coalesce(root, node) AS root"), "groups"
        )
    rows = salted_join(
        rows, groups, ["key"], "left", spread_by=DOCUMENT_KEY, counted_in="copies"
    )
    return rows.withColumn("root", F.coalesce("root", F.struct(*DOCUMENT_KEY)))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` (first document in its group).

    Every pair of documents within Hamming distance ``max_distance`` is connected, with no false negatives.
    ``component_id`` is the lowest ID in the connected component, or null if it has no ID. Null and empty texts
    have fingerprint zero, so they are grouped together. See the ``documents`` module for edge cases.
    """
    return _assign_components(
        documents, shingle_words, max_distance, block_size
    ).select(
        "doc_id",
        F.expr("lpad(lower(hex(key)), 16, '0') AS fingerprint"),
        restore_null_id(F.col("root.doc"), "doc_id").alias("component_id"),
        (F.col("root") == F.struct(*DOCUMENT_KEY)).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one full row per group in ``near_duplicate_groups``: the first document's, even if duplicated."""
    root_keys = (
        _assign_components(documents, shingle_words, max_distance, block_size)
        .select("root.*")
        .distinct()
    )
    rows = select_keyed_rows(documents).join(
        root_keys.hint("shuffle_hash"), DOCUMENT_KEY, "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(F.lit(0))
    )
    return rows.withColumn("repeat", row_number).filter("repeat = 1").select("row.*")
