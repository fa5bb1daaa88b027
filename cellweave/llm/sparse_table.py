"""Vectorized constant-time range minimum queries, and binary searches built on them."""

import numpy as np


class SparseTable:
    """Stores the minimum of every power-of-two-length window of ``values`` (Bender and Farach-Colton 2000)."""

    def __init__(self, values: np.ndarray):
        self._minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._minima)):
            half_width = 1 << (level - 1)
            prev_minima = self._minima[level - 1]
            self._minima[level, :-half_width] = np.minimum(
                prev_minima[:-half_width], prev_minima[half_width:]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[start:end]``. Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1].astype(np.intp) - 1
        return np.minimum(
            self._minima[levels, starts], self._minima[levels, ends - (1 << levels)]
        )

    def extend_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each start, return the largest end such that no value in ``values[start:end]`` is below its threshold."""
        ends = np.array(starts, np.intp)
        for level, minima in reversed(list(enumerate(self._minima))):
            width = 1 << level
            ends += width * (
                (ends + width <= len(minima))
                & (minima.take(ends, mode="clip") >= thresholds)
            )
        return ends

    def extend_left(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each end, return the smallest start such that no value in ``values[start:end]`` is below its threshold."""
        starts = np.array(ends, np.intp)
        for level, minima in reversed(list(enumerate(self._minima))):
            width = 1 << level
            starts -= width * (
                (starts >= width)
                & (minima.take(starts - width, mode="clip") >= thresholds)
            )
        return starts
