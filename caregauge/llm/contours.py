"""Compute the leading eigenpairs of a covariance matrix by contour integration.

Based on FEAST: Polizzi, "Density-Matrix-Based Algorithm for Solving Eigenvalue Problems" (2009). The integral
of ``(zI - V)^-1`` around an interval of the real axis projects onto the eigenvectors whose eigenvalues lie in it.
Quadrature reduces the integral to a few complex linear solves, and a Rayleigh-Ritz step extracts the eigenpairs
from the projected subspace. Intervals are independent, so each can run as a separate task. The inertia of the shifted
matrix gives each interval's eigenvalue count in advance, and convergence requires finding exactly that many.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Eigenvalues below roughly this fraction of the trace are numerically indistinguishable from zero.
EIGENVALUE_TOLERANCE = 1e-12
QUADRATURE_NODES = 8
# Eigenvalues within this relative distance stay in one interval, which keeps their eigenvectors orthogonal.
_MIN_INTERVAL_WIDTH = 1e-4
_MAX_REFINEMENTS = 40


class Interval(NamedTuple):
    """A range from ``low`` to ``high`` with ``count`` eigenvalues; ``nearby`` is the count at twice the width."""

    low: float
    high: float
    count: int
    nearby: int


class EigenvalueCounter:
    """Count a symmetric matrix's eigenvalues without computing them.

    By Sylvester's law of inertia, the count below ``s`` equals the number of negative pivots in the LDL factorisation
    of ``V - sI``. Householder reflections first make the matrix tridiagonal, so factorising is cheap and stable.
    """

    def __init__(self, matrix: np.ndarray):
        work = matrix.astype(float)
        self._couplings = np.zeros(len(work))
        for i in range(1, len(work)):
            reflector = work[i:, i - 1].copy()
            submatrix = work[i:, i:]
            self._couplings[i] = reflector @ reflector
            if self._couplings[i]:
                reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.vstack(
                    [update, reflector]
                )
        self._diagonal = work.diagonal().copy()

    def below(self, *shifts: float) -> np.ndarray:
        """Return the number of eigenvalues below each shift."""
        min_pivot = np.finfo(float).tiny * max(1.0, self._couplings.max())
        pivots = np.ones(len(shifts))
        negative_counts = np.zeros(len(shifts), int)
        for shifted, coupling in zip(
            np.subtract.outer(self._diagonal, shifts), self._couplings
        ):
            pivots = shifted - coupling / pivots
            pivots[np.abs(pivots) < min_pivot] = min_pivot
            negative_counts += pivots < 0
        return negative_counts

    def clear_point(self, low: float, high: float) -> float:
        """Return a split point near the interval's midpoint that is well separated from all eigenvalues."""
        eigenvalue_count = int(np.ptp(self.below(low, high)))
        edges = np.linspace(low, high, 2 * eigenvalue_count + 4)
        centres = ((edges[:-1] + edges[1:]) / 2)[np.diff(self.below(*edges)) == 0]
        return float(centres[np.abs(centres - (low + high) / 2).argmin()])


def _slices(
    counter: EigenvalueCounter,
    low: float,
    high: float,
    max_per_interval: int,
    min_width: float,
) -> Iterator[Interval]:
    """Recursively split a range and yield the intervals that contain eigenvalues, in descending order."""
    radius = (high - low) / 2
    below_outer_low, below_low, below_high, below_outer_high = counter.below(
        low - radius, low, high, high + radius
    ).tolist()
    if below_high - below_low > max_per_interval and high - low > max(
        _MIN_INTERVAL_WIDTH * high, min_width
    ):
        split_point = counter.clear_point(low, high)
        yield from _slices(counter, split_point, high, max_per_interval, min_width)
        yield from _slices(counter, low, split_point, max_per_interval, min_width)
    elif below_high > below_low:
        yield Interval(
            low, high, below_high - below_low, below_outer_high - below_outer_low
        )


def find_leading_intervals(
    covariance: np.ndarray, wanted: int, max_per_interval: int = 8
) -> list[Interval]:
    """Return descending intervals covering the ``wanted`` largest eigenvalues, or all non-negligible ones if fewer."""
    trace, intervals = float(covariance.trace()), []
    if trace > 0:
        counter = EigenvalueCounter(covariance)
        noise_floor = counter.clear_point(
            EIGENVALUE_TOLERANCE * trace / 2, EIGENVALUE_TOLERANCE * trace * 2
        )
        for interval in _slices(
            counter,
            noise_floor,
            1.25 * np.linalg.norm(covariance),
            max_per_interval,
            noise_floor,
        ):
            intervals.append(interval)
            if sum(selected.count for selected in intervals) >= wanted:
                break
    return intervals


def project(
    covariance: np.ndarray, interval: Interval, block: np.ndarray
) -> np.ndarray:
    """Apply the spectral projector to the columns of ``block``, damping eigenvector components outside the interval.

    Uses Gauss-Legendre quadrature over the upper half of a circle; the lower half is its complex conjugate.
    """
    centre = (interval.low + interval.high) / 2
    radius = (interval.high - interval.low) / 2
    projected = np.zeros_like(block)
    for node, weight in zip(*np.polynomial.legendre.leggauss(QUADRATURE_NODES)):
        offset = radius * np.exp(0.5j * np.pi * (1 - node))
        shifted = (centre + offset) * np.eye(len(covariance)) - covariance
        projected += weight / 2 * (offset * np.linalg.solve(shifted, block)).real
    return projected


def compute_eigenpairs(
    covariance: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval's eigenvalues and unit eigenvectors (as rows). Raise unless ``interval.count`` converge."""
    size = len(covariance)
    tolerance = 8 * np.sqrt(size) * np.finfo(float).eps * np.linalg.norm(covariance)
    block = np.random.default_rng(0).standard_normal(
        (size, min(size, interval.nearby + 2))
    )
    for _ in range(_MAX_REFINEMENTS):
        basis = np.linalg.qr(project(covariance, interval, block)).Q
        values, coefficients = np.linalg.eigh(basis.T @ covariance @ basis)
        block = basis @ coefficients
        residuals = np.linalg.norm(covariance @ block - block * values, axis=0)
        converged = (
            (values > interval.low)
            & (values < interval.high)
            & (residuals <= tolerance)
        )
        if converged.sum() == interval.count:
            return values[converged], block.T[converged]
    raise ArithmeticError(f"found {converged.sum()} eigenvalues in {interval}")
