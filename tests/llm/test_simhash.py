import random
import string
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from caregauge.llm import clusters, queries, simhash
from caregauge.llm.workspace import workspace
from tests.llm.corpora import (
    by_id,
    corpus,
    brute_force_components,
    generate_text,
    records,
    table,
    replace_word,
    split_words,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(LOWER_CASE))
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def expected_groups(rows: list[tuple]) -> dict:
    """Compute each document's fingerprint and component ID by brute force. ``rows`` must be sorted by ID."""
    hashes = [fingerprint(text) for _, text in rows]
    root_indices = brute_force_components(hashes, lambda a, b: (a ^ b).bit_count() <= 3)
    return {
        doc_id: (f"{doc_hash:016x}", rows[root][0])
        for (doc_id, _), doc_hash, root in zip(rows, hashes, root_indices)
    }


def collect_groups(result) -> dict:
    return {
        doc_id: (row["fingerprint"], row["component_id"])
        for doc_id, row in by_id(result).items()
    }


def test_fingerprints_match_reference_on_edge_cases():
    texts = [
        None,
        "",
        " \n",
        "One",
        "one\ttwo",
        "ÉA  b\r\nC",
        "a b c d",
        "a b a b a b",
        "x y z\x1fw",
        generate_text(1, 50_000),
    ]
    assert simhash.fingerprints(pa.array(texts)).view(np.uint64).tolist() == [
        *map(fingerprint, texts)
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_fingerprints_within_hamming_distance_share_a_masked_variant(distance):
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    assert (
        (
            flips[:, None] & np.array(simhash.variant_masks(distance)).view(np.uint64)
            == 0
        )
        .any(axis=1)
        .all()
    )


def test_groups_match_brute_force_on_large_clusters_chains_and_edge_cases(spark):
    base = generate_text("base", 200)
    texts = [
        replace_word(replace_word(base, n, f"x{n}"), 199 - n // 2) for n in range(150)
    ]
    texts += (
        [base] * 20
        + [None, "", " ", "short", "SHORT"]
        + [generate_text(n, 30) for n in range(20)]
    )
    rows = [*enumerate(texts, start=-5), (None, base)]
    result = simhash.near_duplicate_groups(corpus(spark, rows + rows[:3]), block_size=4)
    assert result.count() == len(rows) + 3
    assert collect_groups(result) == expected_groups(rows)


@pytest.mark.parametrize("links_per_task", [0, 10_000], ids=["shuffled", "in one task"])
def test_bucket_with_many_small_components_loses_no_edges(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", links_per_task)
    keys = sorted(random.Random(1).sample(range(1 << 11), 120))
    items = table(spark, "key long", [(key,) for key in keys]).withColumn(
        "node", F.struct("key")
    )
    members = items.selectExpr("0L AS bucket", "key", "1 AS weight", "120L AS size")
    with workspace(spark) as store:
        roots = clusters.find_similarity_components(
            members, items, partial(simhash._make_hamming_matcher, 1), 8, store
        )
        actual = {row["node"]["key"]: row["root"]["key"] for row in records(roots)}
    root_indices = brute_force_components(keys, lambda a, b: (a ^ b).bit_count() <= 1)
    assert (
        actual
        == {
            key: keys[root]
            for key, root in zip(keys, root_indices)
            if keys[root] != key
        }
        != {}
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400)
    documents = corpus(
        spark,
        [
            (5, text_a),
            (5, text_a),
            (7, text_a.upper().replace("É", "é").replace("Ñ", "ñ")),
            (5, text_b),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sorted(
        (row["doc_id"], row["text"] or "") for row in records(deduplicated)
    ) == sorted([(5, text_a), (5, text_b), (8, "")])


def test_empty_corpus_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(corpus(spark, [])).collect() == []


def test_sample_corpus_groups_match_reference(spark, sample):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in records(queries.read_table(spark, sample, "documents"))
    )
    assert collect_groups(queries.simhash_duplicates(spark, sample)) == expected_groups(
        rows
    )
