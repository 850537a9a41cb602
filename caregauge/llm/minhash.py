"""MinHash LSH banding for shingle sets (Broder, 1997).

Each signature row is the minimum shingle hash under one permutation, and each band is a hash of several rows. Two
sets collide in a band with probability equal to their Jaccard similarity raised to the number of rows per band.
"""

import numpy as np
import xxhash

from caregauge.llm.words import chained, sliding_reduce


def tune_bands(
    threshold: float, recall: float, num_permutations: int
) -> tuple[int, int]:
    """Return ``(num_bands, rows_per_band)`` with the most rows per band that reaches ``recall`` at ``threshold``."""
    for rows_per_band in range(num_permutations, 0, -1):
        for num_bands in range(1, num_permutations // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** num_bands >= recall:
                return num_bands, rows_per_band
    raise ValueError(
        f"{num_permutations} permutations cannot reach a recall of {recall} at similarity {threshold}"
    )


def _truncate_hashes(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 32).astype(np.uint32)


def _permute_hashes(hashes32: np.ndarray, seed: int) -> np.ndarray:
    return hashes32 * np.uint32(xxhash.xxh32_intdigest(b"", seed) | 1)


def compute_band_hashes(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Compute one row of band hashes for each shingle set delimited by ``offsets``."""
    band_hashes = np.empty((len(offsets) - 1, num_bands), np.uint64)
    hashes32 = _truncate_hashes(shingles)
    for band in range(num_bands):
        combined = np.full(len(band_hashes), band + 1, np.uint64)
        for row in range(rows_per_band):
            combined = chained(
                combined,
                np.minimum.reduceat(
                    _permute_hashes(hashes32, band * rows_per_band + row), offsets[:-1]
                ),
            )
        band_hashes[:, band] = combined
    return band_hashes.view(np.int64)


def compute_sliding_band(
    shingles: np.ndarray, starts: np.ndarray, window_size: int, rows_per_band: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the first band hash of the window of ``window_size`` shingles at each of the ascending ``starts``.

    Adjacent windows usually take all their MinHash values from the same shingles. Returns the offsets of those runs in
    ``starts`` and each run's band hash. Windows in a run are never identical, as those shingles' positions differ.
    """
    hashes32 = _truncate_hashes(shingles)
    positions = np.arange(len(shingles), dtype=np.uint64)
    packed_keys = (
        _permute_hashes(hashes32, row).astype(np.uint64) << 32 | positions
        for row in range(rows_per_band)
    )
    window_minima = [
        sliding_reduce(keys, window_size, np.minimum)[starts] for keys in packed_keys
    ]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = np.any([row[1:] != row[:-1] for row in window_minima], axis=0)
    band_hashes = np.ones(is_run_start.sum(), np.uint64)
    for row in window_minima:
        band_hashes = chained(band_hashes, row[is_run_start] >> 32)
    return np.append(np.flatnonzero(is_run_start), len(starts)), band_hashes
