"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

The covariance is computed in a single pass. ``contours`` finds its leading eigenpairs, one eigenvalue interval per
task. Only matrices whose size depends on the embedding dimension are collected, and vectors are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caregauge.llm.batches import Columns, map_batches, map_partitions
from caregauge.llm.contours import Interval, compute_eigenpairs, find_leading_intervals
from caregauge.llm.vectors import (
    as_arrays,
    as_matrix,
    finite_rows,
    filter_finite_vectors,
    most_common_dimension,
)

# Caps the covariance matrix, which is sent to tasks, at 128 MB.
MAX_DIMENSIONS = 4096


class Moments(NamedTuple):
    """The ``count``, ``mean`` and ``scatter`` matrix (summed outer products of deviations) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        # Shift by the first vector so identical vectors have exactly zero scatter despite rounding.
        shifted = vectors - vectors[0]
        centred = shifted - shifted.mean(axis=0)
        return cls(len(vectors), vectors[0] + shifted.mean(axis=0), centred.T @ centred)

    def merged(self, other: "Moments") -> "Moments":
        """Merge moments using the pairwise update of Chan, Golub and LeVeque (1979).

        Only deviations are multiplied, so the result is numerically stable for large means.
        """
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / max(self.count, 1)


def _merge_moments_to_row(partials: Iterable[Moments]) -> Iterator[Columns]:
    partials = iter(partials)
    if first := next(partials, None):
        count, mean, scatter = reduce(Moments.merged, partials, first)
        yield {
            "count": [count],
            "mean": [mean.tobytes()],
            "scatter": [scatter.tobytes()],
        }


def _deserialize_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        mean = np.frombuffer(row["mean"])
        yield Moments(
            row["count"],
            mean,
            np.frombuffer(row["scatter"]).reshape(len(mean), len(mean)),
        )


def compute_moments(vectors: DataFrame, dim: int) -> Moments:
    """Tree-aggregate the moments of the finite vectors of length ``dim`` in a single-column DataFrame."""

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        matrices = (finite_rows(batch[0], dim)[1] for batch in batches)
        return _merge_moments_to_row(
            Moments.of(matrix) for matrix in matrices if len(matrix)
        )

    schema = "count long, mean binary, scatter binary"
    partials = map_partitions(vectors, aggregate_partition, schema)
    for num_partitions in (
        math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism),
        1,
    ):
        partials = map_partitions(
            partials.repartition(num_partitions),
            lambda batches: _merge_moments_to_row(_deserialize_moments(batches)),
            schema,
        )
    return next(
        _deserialize_moments(partials.toArrow().to_batches()),
        Moments(0, np.zeros(dim), np.zeros((dim, dim))),
    )


def _solve_eigenpairs(
    covariance: np.ndarray, intervals: list[Interval], numbers: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for index in (index for batch in numbers for index in batch["id"].to_pylist()):
        eigenvalues, eigenvectors = compute_eigenpairs(covariance, intervals[index])
        yield {"variance": eigenvalues, "axis": as_arrays(eigenvectors)}


def principal_axes(
    spark: SparkSession, covariance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eigenvalues in descending order and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    intervals = find_leading_intervals(covariance, k)
    if not intervals:
        return np.zeros(0), np.zeros((0, len(covariance)))
    interval_ids = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpairs = map_partitions(
        interval_ids,
        partial(_solve_eigenpairs, covariance, intervals),
        "variance double, axis array<double>",
    )
    eigenpairs = eigenpairs.toArrow().sort_by([("variance", "descending")])[:k]
    axes = as_matrix(eigenpairs["axis"].combine_chunks(), len(covariance))
    largest_entries = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return eigenpairs["variance"].to_numpy(), axes * np.sign(largest_entries)


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted to ``count`` vectors. Rows of ``axes`` are components with the given ``variances``."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``embedding`` and ``whitened`` for each finite embedding of the fitted dimension."""
        projection = (self.axes / np.sqrt(self.variances)[:, None]).T

        def whiten_batch(batch: pa.RecordBatch) -> Columns:
            indices, matrix = finite_rows(batch["embedding"], len(self.mean))
            columns = {name: batch[name].take(indices) for name in batch.schema.names}
            return columns | {"whitened": as_arrays((matrix - self.mean) @ projection)}

        vectors = embeddings.select("vec_id", "embedding")
        return map_batches(
            vectors,
            whiten_batch,
            ", ".join([*map(" ".join, vectors.dtypes), "whitened array<double>"]),
        )

    def identity_error(self, embeddings: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        moments = compute_moments(
            self.apply(embeddings).select("whitened"), len(self.axes)
        )
        return float(np.abs(moments.covariance - np.eye(len(self.axes))).max(initial=0))


def fit_whitening(
    embeddings: DataFrame, components: int, dim: int | None = None
) -> Whitening:
    """Fit a whitening model to the embeddings of length ``dim``, which defaults to the most common length.

    Embeddings that are null, have another length or contain null or non-finite values are skipped. IDs and other
    columns are ignored, and rows are not deduplicated. The population covariance (divided by the count) is used.
    Zero-variance directions cannot be scaled, so low-rank data may yield fewer components, and an empty table or
    identical vectors yield none. Components with equal variance form an arbitrary orthogonal basis.
    """
    if dim is None:
        dim = most_common_dimension(filter_finite_vectors(embeddings))
    if components < 1 or dim > MAX_DIMENSIONS:
        raise ValueError(f"cannot take {components} components of {dim} dimensions")
    moments = compute_moments(embeddings.select("embedding"), dim)
    variances, axes = principal_axes(
        embeddings.sparkSession, moments.covariance, components
    )
    return Whitening(
        moments.count, moments.mean, axes, variances, float(moments.covariance.trace())
    )
