"""Detect cliques: groups of vectors that are all mutually similar, so pairwise comparison can be skipped.

Two vectors within half the threshold angle of the same centre are within the threshold angle of each other. This
holds for any centre, so the sample used to choose the centres affects only performance, not correctness.
"""

import math
from dataclasses import dataclass

import numpy as np

NO_CLIQUE = -1
MIN_CLIQUE_SAMPLES = 10
_MATMUL_BLOCK_ROWS = 500


def _count_neighbours(sample: np.ndarray, threshold: float) -> np.ndarray:
    sample = sample.astype(np.float32)
    blocks = np.array_split(sample, len(sample) // _MATMUL_BLOCK_ROWS + 1)
    return np.concatenate(
        [(block @ sample.T >= threshold).sum(axis=1) for block in blocks]
    )


@dataclass(frozen=True)
class Cliques:
    """Assigns each vector to the first of the ``centres`` with cosine similarity of at least ``closeness``."""

    centres: np.ndarray
    closeness: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> "Cliques":
        """Fit a centre to each group of at least ``MIN_CLIQUE_SAMPLES`` similar unit vectors, largest group first."""
        neighbour_counts = _count_neighbours(sample, threshold)
        centres = []
        is_candidate = neighbour_counts >= MIN_CLIQUE_SAMPLES
        for pivot in np.argsort(-neighbour_counts, kind="stable"):
            if is_candidate[pivot]:
                is_member = is_candidate & (sample @ sample[pivot] >= threshold)
                is_candidate &= ~is_member
                if is_member.sum() >= MIN_CLIQUE_SAMPLES:
                    vector_sum = sample[is_member].sum(axis=0)
                    centres.append(vector_sum / np.linalg.norm(vector_sum))
        # The epsilon prevents rounding error from linking a pair just below the threshold.
        min_similarity = math.cos(math.acos(threshold) / 2) + 1e-9
        return cls(np.reshape(centres, (-1, sample.shape[1])), min_similarity)

    def numbers(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's clique index, or ``NO_CLIQUE`` if it has none."""
        if not len(self.centres):
            return np.full(len(vectors), NO_CLIQUE)
        is_member = vectors @ self.centres.T >= self.closeness
        return np.where(is_member.any(axis=1), is_member.argmax(axis=1), NO_CLIQUE)
