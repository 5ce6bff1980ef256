"""Suffix sorting using mergesort with hash-based comparisons.

Two suffixes are compared by finding their longest common extension with a binary search on prefix hashes,
then comparing the next byte. This takes logarithmic time regardless of the common prefix length. A hash
collision could corrupt the order, so the result is verified against the bytes and the sort is retried on failure.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from courtline.llm.arrays import runs
from courtline.llm.hashing import GOLDEN_RATIO, PrefixHashes, mix

_HASH_BASES = (GOLDEN_RATIO, *(mix(np.arange(3)) | 1).tolist())
_VERIFY_BATCH_SIZE = 1 << 16


class SuffixComparator:
    """Compares suffixes of ``data`` by their first ``depth`` bytes. Every suffix must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, base: int = GOLDEN_RATIO):
        self._data = data
        self._depth = depth
        self._hashes = PrefixHashes(data, base)

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, capped at ``depth``."""
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), self._depth)
            is_match = self._hashes.between(
                left, left + candidate_lcp
            ) == self._hashes.between(right, right + candidate_lcp)
            lcp = np.where(is_match, candidate_lcp, lcp)
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a negative, zero or positive value per pair if ``left`` is less than, equal to or greater than ``right``."""
        mismatch_offsets = np.minimum(
            self.common_extensions(left, right), self._depth - 1
        )
        return (
            self._data[left + mismatch_offsets].astype(np.int16)
            - self._data[right + mismatch_offsets]
        )


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    bases: Sequence[int] = _HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes that start at ``suffixes`` by their first ``depth`` bytes, within each bucket.

    A bucket is a run of equal values in ``buckets``. Returns the suffix array and a mask of the entries that
    have the same bucket and first ``depth`` bytes as the previous entry. Both are exact.
    """
    for base in bases:
        suffix_array = _mergesort(
            SuffixComparator(data, depth, base), suffixes, buckets
        )
        if suffix_array is not None:
            comparisons = _compare_adjacent_suffixes(data, suffix_array, buckets, depth)
            if (comparisons >= 0).all():
                return suffix_array, comparisons == 0
    raise RuntimeError(f"suffix hashes collided under all {len(bases)} bases")


def _mergesort(
    comparator: SuffixComparator, suffixes: np.ndarray, buckets: np.ndarray
) -> np.ndarray | None:
    """Run a bottom-up mergesort on all buckets at once. Return None if the comparisons are inconsistent.

    To merge two sorted runs, binary search the left run for the rank of each suffix in the right run, then
    fill the remaining positions with the left run's suffixes.
    """
    suffix_array = suffixes.copy()
    starts, sizes = runs(buckets)
    positions = np.arange(len(suffix_array))
    bucket_start = np.repeat(starts, sizes)
    bucket_size = np.repeat(sizes, sizes)
    width = 1
    while (is_unsorted := bucket_size > width).any():
        positions = positions[is_unsorted]
        bucket_start = bucket_start[is_unsorted]
        bucket_size = bucket_size[is_unsorted]
        run_indices, run_offsets = np.divmod(positions - bucket_start, width)
        is_right = run_indices % 2 == 1
        right_suffixes = suffix_array[positions[is_right]]
        left_suffixes = suffix_array[positions[~is_right]]
        left_starts = (positions - run_offsets - width)[is_right]
        targets = (
            _upper_bounds(comparator, suffix_array, left_starts, width, right_suffixes)
            + run_offsets[is_right]
        )
        if (np.diff(targets) <= 0).any():
            return None
        is_free = np.ones(len(suffix_array), bool)
        is_free[targets] = False
        suffix_array[targets], suffix_array[positions[is_free[positions]]] = (
            right_suffixes,
            left_suffixes,
        )
        width *= 2
    return suffix_array


def _upper_bounds(
    comparator: SuffixComparator,
    suffix_array: np.ndarray,
    starts: np.ndarray,
    width: int,
    suffixes: np.ndarray,
) -> np.ndarray:
    """Return the position of the first greater suffix in each sorted run ``[start, start + width)``."""
    low, high = starts.copy(), starts + width
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_greater = comparator.compare(suffix_array[middle], suffixes[active]) > 0
        high[active[is_greater]], low[active[~is_greater]] = (
            middle[is_greater],
            middle[~is_greater] + 1,
        )
    return low


def _compare_adjacent_suffixes(
    data: np.ndarray, suffix_array: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Compare each suffix with the previous one, byte by byte. The result is positive at the start of a bucket."""
    comparisons = np.ones(len(suffix_array), np.int16)
    positions_to_check = np.flatnonzero(buckets[1:] == buckets[:-1]) + 1
    for chunk_start in range(0, len(positions_to_check), _VERIFY_BATCH_SIZE):
        positions = positions_to_check[chunk_start : chunk_start + _VERIFY_BATCH_SIZE]
        prefixes = sliding_window_view(data, depth)
        previous = suffix_array[positions - 1]
        current = suffix_array[positions]
        mismatch_offsets = (prefixes[previous] != prefixes[current]).argmax(axis=1)
        comparisons[positions] = (
            data[current + mismatch_offsets].astype(np.int16)
            - data[previous + mismatch_offsets]
        )
    return comparisons
