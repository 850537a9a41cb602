"""Helpers for vector tables, which have a ``vec_id`` column and a numeric array ``embedding`` column."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (cast to doubles) for non-empty embeddings with only finite values."""
    df = embeddings.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    # Spark orders NaN above infinity, and a null element makes ``array_contains`` return null.
    is_finite = (F.array_min("embedding") > -math.inf) & (
        F.array_max("embedding") < math.inf
    )
    return df.filter(is_finite & ~F.array_contains("embedding", math.inf))


def finite_rows(vectors: pa.ListArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the non-empty, finite vectors of length ``dim``, and those vectors as a matrix."""
    indices = np.flatnonzero(
        vectors.value_lengths().fill_null(0).to_numpy() == (dim or -1)
    )
    matrix = (
        vectors.take(indices)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
        .reshape(len(indices), dim)
    )
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]


def quantise_embedding(scale: int, zero_point: int = 0) -> Column:
    """Quantise a finite ``embedding`` to integers as ``floor(x * scale) + zero_point``."""
    return F.transform("embedding", lambda x: F.floor(x * scale) + zero_point)


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common embedding length, preferring the largest on ties, or 0 for empty input."""
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    return (
        length_counts.agg(F.expr("max(struct(count, length)).length")).first()[0] or 0
    )


def as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per vector. Every vector must have length ``dim``."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def as_arrays(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
