"""Deduplicate paragraphs using MinHash LSH banding.

Exact duplicates are collapsed first. Distinct paragraphs are compared when a band of their MinHash signatures
collides and are linked by exact Jaccard similarity. Only the first paragraph of each connected component is kept.

A passage pasted into the middle of a paragraph doesn't make that paragraph similar to its source, so the
text is also banded in overlapping chunks (see ``passage_bands``). Colliding chunks are counted and fetched
together with the paragraphs, then verified by exact word match.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import Columns, map_batches, lengths_to_offsets, ranges
from caregauge.llm.buckets import filter_colliding_buckets
from caregauge.llm.clusters import find_similarity_components
from caregauge.llm.documents import (
    DIGEST_KEY,
    select_keyed_text,
    take_document_keys,
    join_document_text,
)
from caregauge.llm.minhash import compute_band_hashes, tune_bands
from caregauge.llm.passage_bands import (
    split_into_chunks,
    find_colliding_chunks,
    find_shared_windows,
)
from caregauge.llm.spans import POSITION_TYPE, remove_spans
from caregauge.llm.words import TokenizedTexts
from caregauge.llm.workspace import Store, workspace
from caregauge.operators.joins import salted_join
from caregauge.sources.storage import held

# Number of words that adds one to a paragraph's weight when sizing blocks.
WORDS_PER_WEIGHT = 1000
_MATMUL_BLOCK_SHINGLES = 4096


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Settings for detecting duplicate paragraphs and passages.

    A paragraph is a line with at least one word; one shorter than a shingle is treated as a single shingle. Two
    paragraphs are linked if their shingle sets have a Jaccard similarity of at least ``threshold``, and ``recall`` is
    the probability of finding a pair exactly at the threshold. Duplicate paragraphs are removed only when a
    consecutive run totals at least ``min_words`` words, since unrelated texts can share a heading or boilerplate
    sentence. Every exact duplicate of ``passage_words`` words is found.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    permutations: int = 80
    min_words: int = 25
    passage_words: int = 50
    block_size: int = 512

    def __post_init__(self):
        if (
            not 0 < self.shingle_words < self.passage_words
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "a shingle must fit into a passage, and the threshold be a similarity"
            )


def _hash_shingles(
    words: TokenizedTexts, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes of the word ranges between consecutive bounds, and their offsets."""
    starts = bounds[:-1].copy()
    lengths = np.diff(bounds)
    word_hashes = words.hashes()
    shingles = words.hashes(width)
    short_idx = np.flatnonzero(lengths < width)
    short_hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(word_hashes[bounds[i] : bounds[i + 1]])
            for i in short_idx
        ],
        np.uint64,
    )
    starts[short_idx], counts = len(shingles) + np.arange(len(short_idx)), np.maximum(
        lengths - width + 1, 1
    )
    return np.append(shingles, short_hashes)[
        ranges(starts, counts)
    ], lengths_to_offsets(counts)


def _extract_units(rules: ParagraphDedupConfig, documents: pa.RecordBatch) -> Columns:
    """Extract the deduplication units: paragraphs, with a ``bands`` array, and chunks, with a single ``band``."""
    words = TokenizedTexts(documents["text"])
    line_offsets = words.line_offsets()
    word_hashes = words.hashes()
    starts, ends = line_offsets[:-1], line_offsets[1:]
    band_params = tune_bands(rules.threshold, rules.recall, rules.permutations)
    bands = compute_band_hashes(
        *_hash_shingles(words, line_offsets, rules.shingle_words), *band_params
    )
    digests = b"".join(
        xxhash.xxh3_128_digest(word_hashes[start:end])
        for start, end in zip(starts.data, ends.data)
    )
    digest_columns = dict(
        zip(DIGEST_KEY, np.frombuffer(digests, "<u8").reshape(-1, 2).T)
    )
    paragraphs = {
        "start": starts,
        "words": ends - starts,
        "band": np.zeros(len(starts), np.uint64),
    } | digest_columns

    chunks = split_into_chunks(words, rules.passage_words, rules.shingle_words)
    units = {
        name: np.append(paragraphs[name], chunks[name]).view(np.int64)
        for name in paragraphs
    }
    doc_idx = words.text_of[units["start"]]
    band_offsets = np.minimum(np.arange(len(doc_idx) + 1) * bands.shape[1], bands.size)
    return units | {
        "place": take_document_keys(documents, doc_idx)
        | {"start": units["start"] - words.offsets[doc_idx]},
        "band": pa.array(units["band"], mask=np.arange(len(doc_idx)) < len(starts)),
        "bands": pa.ListArray.from_arrays(band_offsets, bands.ravel()),
    }


def _extract_unit_texts(documents: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(documents["text"])
    units = documents["wanted"].flatten()
    first_word = np.repeat(
        words.offsets[:-1], documents["wanted"].value_lengths().to_numpy()
    )
    first_word += units.field("node").field("start").to_numpy()
    bounds = zip(
        words.starts[first_word],
        words.ends[first_word + units.field("words").to_numpy() - 1],
    )
    texts = [words.data[start:end].tobytes() for start, end in bounds]
    return {name: units.field(name) for name in ("key", "node", "varies")} | {
        "text": texts
    }


def _count_intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every left and right set by multiplying incidence matrices."""
    set_ids = [
        np.repeat(np.arange(len(sets)), [len(values) for values in sets])
        for sets in (left, right)
    ]
    _, value_ids, value_counts = np.unique(
        np.concatenate(left + right), return_inverse=True, return_counts=True
    )
    intersections = np.zeros((len(left), len(right)))
    for block_start in range(0, len(value_counts), _MATMUL_BLOCK_SHINGLES):
        width = min(_MATMUL_BLOCK_SHINGLES, len(value_counts) - block_start)
        incidence = np.zeros((len(left) + len(right), width), np.float32)
        in_block = (value_ids >= block_start) & (value_ids < block_start + width)
        incidence[
            np.append(set_ids[0], set_ids[1] + len(left))[in_block],
            value_ids[in_block] - block_start,
        ] = 1
        intersections += incidence[: len(left)] @ incidence[len(left) :].T
    return intersections


def _jaccard_verifier(rules: ParagraphDedupConfig, members: pa.StructArray):
    words = TokenizedTexts(members.field("text"))
    shingles, offsets = _hash_shingles(words, words.offsets, rules.shingle_words)
    shingle_sets = [np.sort(hashes) for hashes in np.split(shingles, offsets[1:-1])]
    shingle_sets = [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in shingle_sets
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersections = _count_intersections(
            [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
        )
        return (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= rules.threshold
        )

    return are_similar


def _deduplicate_units(units: DataFrame) -> DataFrame:
    """Return one row per distinct unit, with its first position (``node``), ``copies`` count and surrogate ``key``."""
    distinct_units = units.groupBy(*DIGEST_KEY).agg(
        F.min("place").alias("node"),
        F.expr("min(place) < max(place) AS recurs"),
        F.count("*").alias("copies"),
        F.expr("count(band) = 0 AS is_paragraph"),
        *(F.first(name).alias(name) for name in ("words", "varies", "bands")),
    )
    return distinct_units.withColumn("key", F.monotonically_increasing_id())


def _find_duplicate_candidates(
    documents: DataFrame, rules: ParagraphDedupConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the positions of all paragraphs and colliding chunks, and the distinct units among them.

    Only the distinct units retain the paragraph bands. Non-colliding chunks, the majority, are not kept on disk.
    """
    schema = f"place {POSITION_TYPE}, words int, digest long, check long, band long, bands array<long>"
    with held(
        map_batches(
            select_keyed_text(documents), partial(_extract_units, rules), schema
        ),
        "units",
    ) as units:
        chunks = find_colliding_chunks(
            units.filter("band IS NOT NULL").drop("bands"), store
        )
        paragraphs = units.filter("band IS NULL").withColumn("varies", F.lit(False))
        distinct_units = store(
            _deduplicate_units(
                paragraphs.unionByName(chunks, allowMissingColumns=True)
            ),
            "different",
        )
        return (
            store(paragraphs.drop("bands"), "paragraphs").unionByName(chunks),
            distinct_units,
        )


def _find_band_collisions(distinct_units: DataFrame, store: Store) -> DataFrame:
    """Return the bucket entries of paragraphs that share a band hash."""
    entries = distinct_units.selectExpr(
        "explode(bands) AS bucket",
        "key",
        f"int(1 + words div {WORDS_PER_WEIGHT}) AS weight",
    )
    return store(filter_colliding_buckets(entries, store), "members")


def _fetch_candidate_texts(
    documents: DataFrame, distinct_units: DataFrame, members: DataFrame, store: Store
) -> DataFrame:
    """Fetch the ``text`` of each unit that needs verification from the document where it first occurs."""
    paragraphs = distinct_units.filter("NOT varies").join(
        members.select("key"), "key", "left_semi"
    )
    units_by_doc = paragraphs.unionByName(distinct_units.filter("varies")).groupBy(
        "node.doc", "node.version"
    )
    units_by_doc = units_by_doc.agg(
        F.collect_list(F.struct("key", "node", "words", "varies")).alias("wanted")
    )
    schema = f"key long, node {POSITION_TYPE}, varies boolean, text binary"
    return map_batches(
        join_document_text(documents, store(units_by_doc, "wanted")),
        _extract_unit_texts,
        schema,
    )


def deduplicate_paragraphs(
    documents: DataFrame, rules: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Remove near-duplicate paragraphs and exact duplicate passages, keeping the first occurrence of each.

    Occurrences are ordered by document and then position, so duplicates within a document are also removed.
    A passage is removed from its first word to its last; ``ParagraphDedupConfig`` sets the minimum duplicate length.
    Null text stays null, and a document that loses all its words is kept with empty text. See ``remove_spans``
    for the added columns, and the ``documents`` module for how irregular rows are handled.
    """
    with workspace(documents.sparkSession) as store:
        units, distinct_units = _find_duplicate_candidates(documents, rules, store)
        members = _find_band_collisions(distinct_units, store)
        texts = store(
            _fetch_candidate_texts(documents, distinct_units, members, store), "texts"
        )

        # Duplicate input rows yield the same paragraphs more than once.
        candidates = texts.filter("NOT varies").drop("varies").dropDuplicates(["key"])
        roots = find_similarity_components(
            members,
            candidates,
            partial(_jaccard_verifier, rules),
            rules.block_size,
            store,
        )
        # A chunk may start at the same position as a paragraph, but must not inherit its root.
        roots = roots.union(roots.select("root", "root").distinct()).withColumn(
            "is_paragraph", F.lit(True)
        )
        duplicates = distinct_units.join(
            roots, ["node", "is_paragraph"], "left"
        ).filter("recurs OR root IS NOT NULL")
        duplicates = store(
            duplicates.selectExpr(
                *DIGEST_KEY, "copies", "coalesce(root, node) AS root"
            ),
            "repeated",
        )
        units = salted_join(
            units,
            duplicates,
            DIGEST_KEY,
            "inner",
            spread_by=["place"],
            counted_in="copies",
        )
        spans = units.selectExpr(
            "place.*",
            "place.start + words end",
            "place <> root later",
            "band IS NULL needs_run",
        )
        edge_spans = find_shared_windows(
            texts.filter("varies"), rules.passage_words, store
        ).withColumn("needs_run", F.lit(False))
        return remove_spans(documents, spans.union(edge_spans), rules.min_words)
