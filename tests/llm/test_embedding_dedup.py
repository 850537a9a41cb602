import math
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caregauge.llm import buckets, embedding_dedup, quantiser, queries
from caregauge.llm.cliques import NO_CLIQUE, Cliques
from caregauge.llm.embedding_dedup import EmbeddingIndex, find_near_duplicate_vectors
from caregauge.llm.quantiser import SKETCH_TABLES, Quantiser
from tests.llm.corpora import (
    by_id,
    brute_force_components,
    records,
    table,
    with_clashing_columns,
)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embeddings(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    ).repartition(3)


def test_learned_rotation_is_balanced_and_outperforms_random_rotation(monkeypatch):
    rng = np.random.default_rng(1)
    sample = l2_normalize(
        rng.standard_normal((3000, 64)) * np.linspace(0.2, 2, 64) + 0.3
    )
    trained = Quantiser.fit(sample, 8, 0.9, 0.98)
    monkeypatch.setattr(quantiser, "ITERATIONS", 0)
    rotated, baseline = (
        (sample - model.centre) @ model.rotation
        for model in (trained, Quantiser.fit(sample, 8, 0.9, 0.98))
    )
    assert np.abs(rotated).mean() > 1.02 * np.abs(baseline).mean()
    assert np.abs((rotated > 0).mean(axis=0) - 0.5).max() < 0.05
    assert np.allclose(trained.rotation @ trained.rotation.T, np.eye(64))


@pytest.mark.parametrize(
    "dimension, shift, key_bits",
    [(64, 0, 8), (64, 0, 18), (64, 2, 8), (4, 0, 8), (384, 0.3, 10)],
)
def test_retrieves_unseen_pairs_at_similarity_threshold(dimension, shift, key_bits):
    rng = np.random.default_rng(dimension)
    vectors = l2_normalize(rng.standard_normal((3000, dimension)) + shift)
    model = Quantiser.fit(vectors[:1000], key_bits, 0.9, 0.98)
    hamming_distances = np.bitwise_count(
        model.codes(vectors[1000:])
        ^ model.codes(sample_vectors_at_cosine(vectors[1000:], 0.9, rng))
    )
    assert (
        (hamming_distances == 0).any(axis=1)
        & (hamming_distances[:, :SKETCH_TABLES].sum(axis=1) <= model.radius)
    ).mean() > 0.95


def test_meets_recall_target_without_links_below_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((800, 64)))
    vectors = np.vstack(
        [
            originals,
            sample_vectors_at_cosine(originals[:500], 0.9001, rng),
            sample_vectors_at_cosine(originals[500:], 0.8999, rng),
        ]
    )
    result = by_id(
        find_near_duplicate_vectors(embeddings(spark, [*enumerate(vectors.tolist())])),
        "vec_id",
    )
    actual = np.array([result[n]["n_links"] for n in range(1600)])
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum() == 950


@pytest.mark.parametrize("dimension", [384, 768])
def test_job_finds_outlier_pairs_outside_top_principal_components(
    spark, tmp_path, dimension
):
    rng = np.random.default_rng(dimension)
    leading_mask = np.arange(dimension) < 150
    inliers = l2_normalize(rng.standard_normal((2500, dimension)) * leading_mask)
    outliers = l2_normalize(rng.standard_normal((100, dimension)) * ~leading_mask)
    vectors = np.vstack(
        [outliers, sample_vectors_at_cosine(outliers, 0.901, rng), inliers]
    )
    pq.write_table(
        pa.table({"vec_id": range(2700), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    result = by_id(queries.embedding_duplicates(spark, str(tmp_path)), "vec_id")
    actual = np.array([result[n]["n_links"] for n in range(2700)])
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual <= expected).all() and actual.sum() >= 0.9 * expected.sum() == 180


def test_entry_size_is_independent_of_hash_table_count(spark):
    encoded_df = spark.range(2).selectExpr(
        "id AS key", "2 dimension", "9 radius", "-1 clique", "sequence(1, 100) AS code"
    )
    entries = records(
        embedding_dedup._assign_tiles(encoded_df, 512, store=lambda df, name: df)
    )
    assert len(entries) == 200 and {len(entry["code"]) for entry in entries} == {
        SKETCH_TABLES
    }


def test_counts_each_link_once_when_cluster_spans_many_tiles(spark):
    rng = np.random.default_rng(3)
    centres = l2_normalize(rng.standard_normal((40, 32)))
    vectors = np.vstack(
        [centres, sample_vectors_at_cosine(centres[[0] * 90 + [1] * 5], 0.95, rng)]
    )
    vectors = vectors[rng.permutation([*range(135), *[50] * 12, 2, 2])]
    index = EmbeddingIndex(recall=0.999999, block_size=16, sample_size=50)
    result = by_id(
        find_near_duplicate_vectors(
            embeddings(spark, [*enumerate(vectors.tolist())]), index
        ),
        "vec_id",
    )
    adjacency = vectors @ vectors.T >= 0.9
    component_ids = brute_force_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )
    assert [
        (result[n]["component_id"], result[n]["kept"]) for n in range(len(vectors))
    ] == [
        (component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]
    assert [result[n]["n_links"] for n in range(len(vectors))] == (
        adjacency.sum(axis=1) - 1
    ).tolist()


def test_clique_covers_dense_cluster_and_excludes_pairs_below_threshold():
    rng = np.random.default_rng(4)
    centres = l2_normalize(rng.standard_normal((500, 64)))
    vectors = np.vstack(
        [
            sample_vectors_at_cosine(centres[[0] * 900 + [1] * 200], 0.99, rng),
            centres[2:],
        ]
    )
    assert (
        Cliques.fit(vectors[::10], 0.9).numbers(vectors).tolist()
        == [0] * 900 + [1] * 200 + [NO_CLIQUE] * 498
    )

    circle_points = l2_normalize(rng.standard_normal((2000, 2)))
    clique_ids = Cliques.fit(circle_points, 0.9).numbers(circle_points)
    same_clique = (clique_ids[:, None] == clique_ids) & (clique_ids != NO_CLIQUE)
    assert 0.9 <= (circle_points @ circle_points.T)[same_clique].min() < 0.902


def test_tiles_generate_each_pair_once_and_skip_pairs_within_core(spark):
    members_df = spark.range(70).selectExpr(
        "0 AS bucket", "id AS key", "id >= 10 AS in_core"
    )
    members_df = members_df.selectExpr("*", "70 AS size", "60 AS core_size")
    candidate_pairs = []
    for tile in records(
        buckets.collect_tile_members(buckets.assign_triangular_tiles(members_df, 4))
    ):
        left, right = (
            [member["key"] for member in tile["members"] if member[side]]
            for side in ("left", "right")
        )
        candidate_pairs += (
            combinations(left, 2)
            if tile["row"] == tile["column"]
            else product(left, right)
        )
    assert sorted(tuple(sorted(pair)) for pair in candidate_pairs) == [
        pair for pair in combinations(range(70), 2) if pair[0] < 10
    ]


def test_links_within_between_and_outside_cliques_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = l2_normalize(rng.standard_normal((30, 32)))
    centres[1] = sample_vectors_at_cosine(centres[:1], 0.88, rng)
    cluster_points = sample_vectors_at_cosine(centres[[0] * 300 + [1] * 100], 0.99, rng)
    border_points = sample_vectors_at_cosine(centres[[0] * 40], 0.91, rng)
    vectors = np.vstack([cluster_points, border_points, centres, cluster_points[:20]])[
        rng.permutation(490)
    ]
    index = EmbeddingIndex(recall=0.999999, block_size=32, sample_size=200)
    result = by_id(
        find_near_duplicate_vectors(
            embeddings(spark, [*enumerate(vectors.tolist())]), index
        ),
        "vec_id",
    )
    adjacency = vectors @ vectors.T >= 0.9
    component_ids = brute_force_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )
    actual = [
        (result[n]["n_links"], result[n]["component_id"]) for n in range(len(vectors))
    ]
    assert actual == [*zip((adjacency.sum(axis=1) - 1).tolist(), component_ids)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (21, [3e200, 4e200]),
        (22, [3e-200, 4e-200]),
    ]
    rows += [(None, [3.0, 4.0]), (23, [3.0, 4.0, 0.0]), (24, [-3.0, -4.0]), (25, [1.0])]
    expected = [(n, 0, n, True) for n in [*range(14), 23, 24, 25]] + [
        (n, 4, 20, n == 20) for n in (20, 20, 21, 22, None)
    ]
    actual = [
        tuple(row.values())
        for row in records(find_near_duplicate_vectors(embeddings(spark, rows)))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
