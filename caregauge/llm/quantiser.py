"""Encode unit vectors as binary codes by iterative quantisation (ITQ), split into keys for multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet, "Fast Search in
Hamming Space with Multi-Index Hashing" (2012).
"""

from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

ITERATIONS = 20
# Centring too close to the vectors widens the angles between near neighbours, giving them unrelated codes.
MAX_CENTRE_NORM = 0.5
# Codes are compared by their sketch: their keys in at most this many tables, regardless of the total table count.
SKETCH_TABLES = 12
_TRIAL_PAIRS, _MOST_TRIALS = 2000, 8


def _learn_rotation(centred: np.ndarray, num_bits: int, seed: int) -> np.ndarray:
    """Learn a rotation that maps the vectors close to the vertices of the binary hypercube.

    With fewer bits than dimensions, a random projection is used, which approximately preserves the angle of any
    pair. PCA would preserve angles only for typical vectors and miss near-duplicates among outliers.
    """
    rng = np.random.default_rng(seed)
    axes = np.linalg.qr(rng.standard_normal((centred.shape[1], num_bits))).Q
    projected = centred @ axes
    rotation = np.linalg.qr(rng.standard_normal((num_bits, axes.shape[1]))).Q.T
    for _ in range(ITERATIONS):
        # Adding the previous rotation regularises the directions that a small sample leaves undetermined.
        u, _, vt = np.linalg.svd(
            projected.T @ np.sign(projected @ rotation) + rotation, full_matrices=False
        )
        rotation = u @ vt
    return axes @ rotation


def _sample_threshold_pairs(
    sample: np.ndarray, threshold: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and pair each with a random vector whose cosine similarity to it equals ``threshold``.

    Returns empty arrays if the sample is empty or has fewer than two dimensions.
    """
    if not len(sample) or sample.shape[1] < 2:
        return sample[:0], sample[:0]
    rng = np.random.default_rng(seed + 1)
    vectors = sample[rng.integers(len(sample), size=_TRIAL_PAIRS)]
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return vectors, threshold * vectors + np.sqrt(1 - threshold**2) * orthogonal


@dataclass(frozen=True)
class Quantiser:
    """Binary encoder with ``key_bits`` bits per table. Candidate pairs' sketches differ by at most ``radius`` bits."""

    centre: np.ndarray
    rotation: np.ndarray
    key_bits: int
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        key_bits: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "Quantiser":
        """Fit on unit vectors, using enough tables to reach the target ``recall`` for pairs at the threshold.

        A bit differs between two vectors with probability equal to their angle after centring, divided by pi. Learned
        bits aren't independent, so the table count and radius are validated on synthetic pairs and increased if
        needed. An empty sample yields a random rotation.
        """
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centre *= MAX_CENTRE_NORM / max(np.linalg.norm(centre), MAX_CENTRE_NORM)
        distances = (
            np.linalg.norm(sample - centre, axis=1) if len(sample) else np.ones(1)
        )
        half_chord = np.sqrt((1 - threshold) / 2)
        flip_probs = np.minimum(
            2 * np.arcsin(np.minimum(half_chord / distances, 1)) / np.pi, 0.5
        )
        num_tables = 1
        table_miss_probs = 1 - (1 - flip_probs) ** key_bits
        while np.mean(table_miss_probs**num_tables) > 1 - recall:
            num_tables += 1
        z_score = NormalDist().inv_cdf(1 - (1 - recall) / 20)
        max_prob = flip_probs.max()
        left, right = _sample_threshold_pairs(sample, threshold, seed)
        for _ in range(_MOST_TRIALS):
            sketch_bits = min(num_tables, SKETCH_TABLES) * key_bits
            radius = int(
                np.ceil(
                    sketch_bits * max_prob
                    + z_score * np.sqrt(sketch_bits * max_prob * (1 - max_prob))
                )
            )
            fitted = cls(
                centre,
                _learn_rotation(sample - centre, num_tables * key_bits, seed),
                key_bits,
                radius,
            )
            hamming_distances = np.bitwise_count(
                fitted.codes(left) ^ fitted.codes(right)
            )
            collided = (hamming_distances == 0).any(axis=1)
            if (~collided).sum() <= 1.5 * (1 - recall) * len(collided):
                break
            num_tables += 1 + num_tables // 4
        return replace(
            fitted,
            radius=int(
                hamming_distances[collided, :SKETCH_TABLES]
                .sum(axis=1)
                .max(initial=radius)
            ),
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return hash keys with one row per unit vector and one column per table."""
        bits = (vectors - self.centre) @ self.rotation > 0
        bits_by_table = bits.reshape(
            len(vectors), bits.shape[1] // self.key_bits, self.key_bits
        )
        return bits_by_table @ (1 << np.arange(self.key_bits))
