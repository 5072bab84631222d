"""Rolling hashes and minimizers. Identical windows select the same minimizer regardless of position."""

from typing import NamedTuple

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= multiplier
    return bits ^ bits >> 31


class RollingHash:
    """Polynomial rolling hash over unsigned integers that hashes any range in constant time."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.broadcast_to(np.uint64(HASH_BASE), len(symbols)))
        powers *= symbols
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers, out=self._sums[1:])
        self._shifts = np.cumprod(
            np.broadcast_to(np.uint64(pow(HASH_BASE, -1, 2**64)), len(symbols) + 1)
        )
        self._shifts *= HASH_BASE

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the given ranges."""
        return (self._sums[starts + sizes] - self._sums[starts]) * self._shifts[starts]

    def of_all(self, size: int) -> np.ndarray:
        """Return the hashes of all ranges of length `size`, ordered by start position."""
        hashes = self._sums[size:] - self._sums[:-size]
        hashes *= self._shifts[:-size]
        return hashes


class Stretches(NamedTuple):
    """Maximal runs of consecutive windows in one text that share a minimizer. Positions are relative to the block."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    fingerprints: np.ndarray

    def where(self, mask: np.ndarray) -> "Stretches":
        return Stretches(*(field[mask] for field in self))


def find_minimizer_runs(
    rolling_hash: RollingHash, offsets: np.ndarray, window: int, minimizer_size: int
) -> Stretches:
    """Group consecutive windows by minimizer: the leftmost range of `minimizer_size` symbols with the smallest hash.

    The minimizer depends only on the window's content, so identical windows have the same minimizer at the
    same offset, and a window whose minimizer has a unique fingerprint occurs nowhere else.
    """
    min_keys = rolling_hash.of_all(minimizer_size)
    min_keys &= 0xFFFFFFFF00000000
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    covered_count = 1
    candidate_count = window - minimizer_size + 1
    while covered_count < candidate_count:
        step = min(covered_count, candidate_count - covered_count)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered_count += step

    is_boundary = np.ones(len(min_keys) + 1, bool)
    is_boundary[1:-1] = min_keys[1:] != min_keys[:-1]
    has_full_window = np.diff(offsets) >= window
    is_boundary[offsets[:-1][has_full_window]] = is_boundary[
        offsets[1:][has_full_window] - window + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    minimizer_starts = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
    runs = Stretches(
        row_indices,
        starts,
        np.diff(boundaries),
        minimizer_starts,
        rolling_hash.of(minimizer_starts, minimizer_size).view(np.int64),
    )
    return runs.where(starts + window <= offsets[row_indices + 1])
