"""Vectorised 64-bit hash functions for integers and sequence ranges."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MODULUS = 1 << 64
_POWER_CACHE_SIZE = 1 << 19


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. For each seed this is a bijection, so distinct values never collide."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * GOLDEN_RATIO % _MODULUS)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


class PrefixHashes:
    """Polynomial prefix hashes for hashing any range of a sequence in constant time."""

    def __init__(self, values: np.ndarray, base: int = GOLDEN_RATIO):
        """Precompute the prefix hashes. ``base`` must be odd so that it is invertible modulo 2^64."""
        self._sums = np.cumulative_sum(
            values * _get_powers(base, len(values)), include_initial=True
        )
        self._shifts = _get_powers(pow(base, -1, _MODULUS), len(values) + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each range ``[start, end)``. The hash depends only on content, not on position."""
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


def _get_powers(base: int, count: int) -> np.ndarray:
    return (
        _get_cached_powers(base)[:count]
        if count <= _POWER_CACHE_SIZE
        else _build_power_table(base, count)
    )


@lru_cache(maxsize=4)
def _get_cached_powers(base: int) -> np.ndarray:
    return _build_power_table(base, _POWER_CACHE_SIZE)


def _build_power_table(base: int, count: int) -> np.ndarray:
    return np.cumulative_prod(np.full(count - 1, base, np.uint64), include_initial=True)
