import hashlib
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from caregauge.llm.centroids import cluster_vectors
from caregauge.llm.expiry_heaps import ExpiryHeaps
from caregauge.llm.queries import embedding_clusters
from tests.llm.corpora import table, with_clashing_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def embeddings(spark, rows):
    return (
        with_clashing_columns(table(spark, SCHEMA, rows))
        .selectExpr("*", "1 cluster", "2 point")
        .repartition(3)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, clusters, dimensions, max_iterations=10, steps=1024, seed=0):
    """Run brute-force k-means, comparing every vector with every centroid in each iteration."""
    rows = [
        (key, vector)
        for key, vector in rows
        if vector and len(vector) == dimensions and None not in vector
    ]
    rows = [
        (key, np.floor(np.multiply(vector, steps)))
        for key, vector in rows
        if np.isfinite(vector).all()
    ]
    points = np.array([point for _, point in rows], np.int64)
    init_candidates = [
        ("z" if key is None else sha256(f"{seed}:{key}"), point.tolist())
        for key, point in rows
    ]
    centroids = np.array(
        [point for _, point in sorted(init_candidates)[:clusters]], np.int64
    )
    for iteration in range(max_iterations + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < max_iterations else ():
            centroids[cluster] = (
                points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    return (
        list(
            zip(
                [key for key, _ in rows],
                nearest.tolist(),
                distances.min(axis=1).tolist(),
            )
        ),
        centroids,
    )


def assert_matches_reference_kmeans(
    spark, rows, clusters, dimensions, max_iterations=10, steps=1024
):
    clustering = cluster_vectors(
        embeddings(spark, rows), clusters, dimensions, max_iterations, steps
    )
    assignments, centroids = reference_kmeans(
        rows, clusters, dimensions, max_iterations, steps
    )
    assert clustering.centroids.tolist() == centroids.tolist()
    assert_same_rows(collect_rows(clustering.assignments), assignments)
    return clustering


def test_matches_brute_force_while_rescanning_few_vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(6, 3))[rng.integers(6, size=1500)] + rng.normal(
        scale=0.25, size=(1500, 3)
    )
    clustering = assert_matches_reference_kmeans(
        spark, list(enumerate(points.tolist())), clusters=6, dimensions=3
    )
    assert len(clustering.rescanned) > 4 and clustering.rescanned[-1] < len(points) / 5
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("heap-*"))


def test_distance_ties_resolve_to_lowest_cluster_id(spark):
    points = np.random.default_rng(1).integers(-4, 5, size=(300, 2)).astype(float)
    assert_matches_reference_kmeans(
        spark, list(enumerate(points.tolist())), clusters=7, dimensions=2, steps=1
    )


def test_drops_invalid_vectors_and_keeps_null_and_duplicate_ids(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [float("nan"), 0.0],
        [0.0, float("-inf")],
    ]
    rows = [
        *enumerate(invalid),
        (None, [0.3, -0.7]),
        (20, [0.0, 0.0]),
        *[(21, [0.5, 0.5])] * 3,
        (22, [-9.0, 4.0]),
    ]
    assert (
        assert_matches_reference_kmeans(
            spark, rows, clusters=2, dimensions=2
        ).assignments.count()
        == 6
    )


def test_duplicate_initial_centroids_leave_empty_clusters(spark):
    clustering = assert_matches_reference_kmeans(
        spark, [(1, [0.5]), (2, [0.5]), (3, [0.5])], clusters=8, dimensions=1
    )
    assert clustering.centroids.tolist() == [[512]] * 3 and clustering.inertias() == [
        0,
        0,
        0,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_rows(embedding_clusters(spark, str(tmp_path))) == []


def test_rejects_distances_that_overflow_int64(spark):
    with pytest.raises(OverflowError, match="coarser grid"):
        cluster_vectors(
            embeddings(spark, [(1, [1e30]), (2, [0.0])]), clusters=2, dimensions=1
        )


def test_heaps_pop_up_to_per_cluster_threshold_without_growing(spark):
    df = spark.range(100).selectExpr(
        "id", "int(id % 2) AS cluster", "double(id div 2) AS expiry"
    )
    plans = []

    def extend_expiry(expired_df):
        plans.append(physical_plan(expired_df))
        return expired_df.withColumn("expiry", expired_df["expiry"] + 1000)

    with closing(ExpiryHeaps(spark, "id long, cluster int, expiry double")) as heaps:
        heaps.push(df)
        pushed, count = heaps.replace_expired(np.array([2.0, 0.0]), extend_expiry)
        assert (sorted(row.id for row in pushed.collect()), count) == ([0, 1, 2, 4], 4)
        assert heaps.replace_expired(np.array([2.0, 0.5]), extend_expiry)[1] == 0
        assert heaps.replace_expired(np.array([40.0, 40.0]), extend_expiry)[1] == 78
        assert sorted(row.id for row in heaps.rows().collect()) == list(range(100))
        assert heaps.stored_rows() == 100
    assert "LessThanOrEqual(expiry,2.0)" in plans[0] and "Exchange" not in plans[0]


def test_embedding_clusters_match_reference_on_sample_data(spark, sample):
    vectors = pq.read_table(f"{sample}/embeddings.parquet")
    assignments, centroids = reference_kmeans(
        zip(vectors["vec_id"].to_pylist(), vectors["embedding"].to_pylist()),
        8,
        64,
        seed=3,
    )
    inertias = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids.tolist()]
    result = embedding_clusters(spark, sample)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(
        collect_rows(result),
        [
            (*row, inertias[row[1]], sum(inertias), digests[row[1]])
            for row in assignments
        ],
    )
