"""K-means clustering in integer arithmetic, accelerated with heap-ordered distance bounds.

Based on Hamerly and Drake, "Accelerating Lloyd's Algorithm for k-Means Clustering" (2015). A vector's gap is the
distance to its second-nearest centroid (a lower bound for all other centroids) minus the distance to its assigned
centroid (an upper bound). One iteration can shrink the gap by at most the assigned centroid's shift plus the largest
shift of any other centroid. Each cluster accumulates this amount as its drift and keeps its vectors in a heap keyed
by expiry: the gap plus the drift when the gap was computed. Only vectors whose expiry is at or below the drift are
popped and rescanned against all centroids, and only reassigned vectors update the cluster sums. The result is
identical to rescanning every vector in every iteration.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    Columns,
    as_binary,
    flatten_bytes,
    map_batches,
    map_partitions,
)
from caregauge.llm.expiry_heaps import ExpiryHeaps
from caregauge.llm.vectors import as_arrays, as_matrix, filter_finite_vectors
from caregauge.sources.storage import materialize

# Relative margin for floating-point error in square roots and drifts. It shrinks each gap so it never expires late.
_ROUNDING_TOLERANCE = 1e-12
# Size limit for the centroid and sum matrices, which are sent to every task.
MAX_CENTROID_ENTRIES = 1 << 24
_DISTANCES_PER_BATCH = 1 << 20
# ``point`` holds packed int32 coordinates, and ``previous`` is its cluster before the most recent scan.
_SCAN_SCHEMA = "vec_id long, point binary, previous int, cluster int, expiry double"
_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class Centroids:
    """A fitted k-means model. ``points`` has one centroid per row, quantized with scale factor ``steps_per_unit``."""

    points: np.ndarray
    steps_per_unit: int

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Return each embedding's ``vec_id``, nearest ``cluster`` and squared ``distance`` in one shuffle-free pass.

        Invalid rows and ties are handled as in ``cluster_vectors``. The result is empty if there are no centroids.
        """
        clusters, dimensions = self.points.shape

        def assign_batch(batch: pa.RecordBatch) -> Columns:
            return _compute_squared_distances(
                self.points,
                pa.record_batch(
                    _initialize_assignments(self.points, self.steps_per_unit, batch)
                ),
            )

        vectors = filter_finite_vectors(embeddings).filter(
            F.size("embedding") == dimensions
        )
        return map_batches(
            vectors if clusters else vectors.limit(0), assign_batch, _ASSIGNMENT_SCHEMA
        )


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``assignments`` holds each vector's ``vec_id``, ``cluster`` and squared ``distance`` to its row of ``centroids``.
    ``rescanned`` holds the number of vectors rescanned after each iteration in which a centroid moved.
    """

    assignments: DataFrame
    centroids: np.ndarray
    rescanned: list[int]
    steps_per_unit: int

    @property
    def model(self) -> Centroids:
        """The fitted model, for assigning new vectors to these clusters."""
        return Centroids(self.centroids, self.steps_per_unit)

    def inertias(self) -> list[int]:
        """Return the sum of squared distances within each cluster."""
        sums = dict(
            self.assignments.groupBy("cluster").agg(F.sum("distance")).collect()
        )
        return [sums.get(cluster, 0) for cluster in range(len(self.centroids))]


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = (
        vectors.withColumn("draw", sort_key)
        .orderBy(F.asc_nulls_last("draw"), "embedding")
        .limit(count)
    )
    return np.array([row.embedding for row in sample.collect()])


def _quantize(vectors: np.ndarray, steps_per_unit: int) -> np.ndarray:
    points = np.floor(vectors * steps_per_unit)
    if 4 * np.square(points).sum(axis=1).max(initial=0) >= 2**63:
        raise OverflowError(
            "a vector is too long for its squared distances to fit 64 bits; take a coarser grid"
        )
    return points.astype(np.int64)


def _unpack_points(points: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(points)[0].view("<i4").reshape(len(points), -1).astype(np.int64)
    )


def _find_two_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (lowest index on ties) and its distances to the nearest two."""
    squared = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    nearest_distances = np.sqrt(np.sort(squared, axis=1)[:, :2])
    return squared.argmin(axis=1), nearest_distances[:, 0], nearest_distances[:, -1]


def _assign_clusters(
    points: np.ndarray, centroids: np.ndarray, drift: np.ndarray
) -> Columns:
    """Return each point's nearest ``cluster`` and its ``expiry``, the drift at which the assignment may change."""
    chunks = np.array_split(
        points, 1 + len(points) * len(centroids) // _DISTANCES_PER_BATCH
    )
    nearest, upper, lower = map(
        np.concatenate, zip(*(_find_two_nearest(chunk, centroids) for chunk in chunks))
    )
    return {
        "cluster": nearest,
        "expiry": (drift[nearest] + lower) * (1 - _ROUNDING_TOLERANCE) - upper,
    }


def _initialize_assignments(
    centroids: np.ndarray, steps_per_unit: int, vectors: pa.RecordBatch
) -> Columns:
    points = _quantize(
        as_matrix(vectors["embedding"], centroids.shape[1]), steps_per_unit
    )
    packed = as_binary(
        points.astype("<i4").ravel(), np.arange(len(points) + 1) * points.shape[1]
    )
    columns = {
        "vec_id": vectors["vec_id"],
        "point": packed,
        "previous": np.full(len(points), -1),
    }
    return columns | _assign_clusters(points, centroids, np.zeros(len(centroids)))


def _reassign_expired(
    centroids: np.ndarray, drift: np.ndarray, popped: DataFrame
) -> DataFrame:
    def reassign_batch(vectors: pa.RecordBatch) -> Columns:
        columns = dict(
            zip(vectors.schema.names, vectors.columns), previous=vectors["cluster"]
        )
        return columns | _assign_clusters(
            _unpack_points(vectors["point"]), centroids, drift
        )

    return map_batches(popped, reassign_batch, popped.schema.toDDL())


def _sum_partition_deltas(
    shape: tuple[int, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    deltas = np.zeros(shape, np.int64)
    for batch in batches:
        points_with_count = np.pad(
            _unpack_points(batch["point"]), ((0, 0), (0, 1)), constant_values=1
        )
        previous = batch["previous"].to_numpy()
        np.add.at(deltas, batch["cluster"].to_numpy(), points_with_count)
        np.subtract.at(
            deltas, previous[previous >= 0], points_with_count[previous >= 0]
        )
    clusters = np.flatnonzero(deltas.any(axis=1))
    yield {"cluster": clusters, "change": as_arrays(deltas[clusters])}


def _aggregate_cluster_deltas(
    rescanned: DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate reassigned vectors into per-cluster deltas of the coordinate sums and, in the last column, count."""
    reassigned = rescanned.filter("cluster <> previous").select(
        "point", "cluster", "previous"
    )
    partition_deltas = map_partitions(
        reassigned,
        partial(_sum_partition_deltas, shape),
        "cluster int, change array<long>",
    )
    cells = (
        partition_deltas.select("cluster", F.posexplode("change"))
        .groupBy("cluster", "pos")
        .sum("col")
        .toArrow()
    )
    deltas = np.zeros(shape, np.int64)
    deltas[cells["cluster"].to_numpy(), cells["pos"].to_numpy()] = cells[2].to_numpy()
    return deltas


def _compute_squared_distances(
    centroids: np.ndarray, vectors: pa.RecordBatch
) -> Columns:
    residuals = (
        _unpack_points(vectors["point"]) - centroids[vectors["cluster"].to_numpy()]
    )
    return {
        "vec_id": vectors["vec_id"],
        "cluster": vectors["cluster"],
        "distance": (residuals**2).sum(axis=1),
    }


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    steps_per_unit: int = 1024,
    seed: int = 0,
) -> Clustering:
    """Run k-means on the embeddings that have ``dimensions`` finite values, dropping other rows and columns.

    Values are scaled by ``steps_per_unit`` and floored to integers so results don't depend on summation order.
    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. Each iteration moves a
    centroid to the floored mean of its vectors; empty clusters keep their centroid. Ties go to the lowest cluster ID.

    Duplicate rows are each counted, and rows with a null ID are sampled last. With fewer vectors than ``clusters``,
    the cluster count equals the vector count, and empty input gives an empty result. The job fails with an overflow
    error if a vector's squared distances may not fit in 64 bits (a norm above a million at the default scale).
    """
    if (
        min(clusters, dimensions, steps_per_unit) < 1
        or rounds < 0
        or clusters * dimensions > MAX_CENTROID_ENTRIES
    ):
        raise ValueError(
            f"cannot make {clusters} clusters of {dimensions} dimensions in {rounds} rounds"
        )
    vectors = filter_finite_vectors(embeddings).filter(
        F.size("embedding") == dimensions
    )
    centroids = _quantize(
        _sample_vectors(vectors, clusters, seed).reshape(-1, dimensions), steps_per_unit
    )
    drift = np.zeros(len(centroids))
    rescan_counts = []
    totals = np.zeros((len(centroids), dimensions + 1), np.int64)
    with closing(ExpiryHeaps(embeddings.sparkSession, _SCAN_SCHEMA)) as heaps:
        pushed = heaps.push(
            map_batches(
                vectors,
                partial(_initialize_assignments, centroids, steps_per_unit),
                _SCAN_SCHEMA,
            )
        )
        for _ in range(rounds):
            totals += _aggregate_cluster_deltas(pushed, totals.shape)
            sums, counts = totals[:, :-1], totals[:, -1:]
            means = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
            shifts = np.linalg.norm(means - centroids, axis=1)
            if not shifts.any():
                break
            second_max_shift, max_shift = np.sort(np.append(shifts, 0))[-2:]
            centroids, drift = means, drift + shifts + np.where(
                shifts == max_shift, second_max_shift, max_shift
            )
            pushed, num_popped = heaps.replace_expired(
                drift, partial(_reassign_expired, centroids, drift)
            )
            rescan_counts.append(num_popped)
        members = heaps.rows().select("vec_id", "cluster", "point")
        assignments = map_batches(
            members, partial(_compute_squared_distances, centroids), _ASSIGNMENT_SCHEMA
        )
        return Clustering(
            materialize(assignments, "assignments"),
            centroids,
            rescan_counts,
            steps_per_unit,
        )
