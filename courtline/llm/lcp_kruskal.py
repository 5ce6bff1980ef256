"""Find periodic runs in a sequence by merging suffixes in descending order of longest common prefix (LCP).

Adjacent suffix array entries form the edges of a path graph, weighted by LCP. Kruskal's algorithm processes the
edges by descending weight, so two suffixes join the same component exactly at their LCP. If a union at ``lcp``
makes positions ``i`` and ``i + q`` adjacent within their component and ``q <= lcp``, then ``[i, i + q + lcp)`` has
period ``q`` and cannot be extended to the right. A smaller period would imply another position between the two.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np

from courtline.llm.arrays import runs


def find_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Find maximal runs with at least ``min_length`` symbols and ``min_repeats`` periods.

    The last symbol must be a unique sentinel. Return ``(start, length, smallest period)`` tuples, sorted by start
    and then by period.
    """
    symbol_view = memoryview(symbols)
    union_find = _SuffixUnionFind()
    maximal_runs = []
    # Edges with a lower LCP cannot produce a qualifying run, so ordinary prose is filtered out before any union.
    for lcp, suffix_a, suffix_b in sorted(
        _find_lcp_edges(symbols, min_length - min_length // min_repeats), reverse=True
    ):
        for start, repeat_start in union_find.unite(suffix_a, suffix_b):
            period = repeat_start - start
            if (
                lcp + period >= max(min_length, min_repeats * period)
                and symbol_view[start - 1] != symbol_view[repeat_start - 1]
            ):
                maximal_runs.append((start, lcp + period, period))
    return sorted(maximal_runs, key=lambda run: (run[0], run[2]))


class _SuffixUnionFind:
    """Union-find with union by size, storing each component as a sorted list of suffix positions."""

    def __init__(self) -> None:
        self._class_of: dict[int, list[int]] = {}

    def unite(self, suffix_a: int, suffix_b: int) -> list[tuple[int, int]]:
        """Merge the components of two suffixes and return the newly adjacent position pairs."""
        components, adjacent_pairs = self._class_of, []
        smaller = components.setdefault(suffix_a, [suffix_a])
        larger = components.setdefault(suffix_b, [suffix_b])
        if len(smaller) > len(larger):
            smaller, larger = larger, smaller
        for position in smaller:
            insort(larger, position)
        for position in smaller:
            index = bisect_left(larger, position)
            if index and components[larger[index - 1]] is larger:
                adjacent_pairs.append((larger[index - 1], position))
            if index + 1 < len(larger) and components[larger[index + 1]] is larger:
                adjacent_pairs.append((position, larger[index + 1]))
        for position in smaller:
            components[position] = larger
        return adjacent_pairs


def _find_lcp_edges(
    symbols: np.ndarray, min_lcp: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP and positions of adjacent suffix array entries whose LCP is at least ``min_lcp``.

    From one position to the next, the LCP with the preceding suffix decreases by at most one (Kasai et al., 2001).
    """
    ranks, candidates = _rank_suffixes(symbols, min_lcp)
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(ranks))
    symbol_view, match_end = memoryview(symbols), 0
    for position, predecessor in zip(
        candidates.tolist(), suffix_array[ranks[candidates] - 1].tolist()
    ):
        match_end = max(match_end, position)
        offset = predecessor - position
        while symbol_view[match_end] == symbol_view[match_end + offset]:
            match_end += 1
        if match_end - position >= min_lcp:
            yield match_end - position, position, predecessor


def _rank_suffixes(symbols: np.ndarray, min_lcp: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all suffix ranks and the sorted positions of suffixes whose LCP with another may reach ``min_lcp``.

    Uses prefix doubling and re-sorts only the suffixes that are still tied at each step.
    """
    ranks = np.zeros(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    sort_keys = symbols
    prefix_length = 1
    candidates = tied
    while len(tied):
        order = np.argsort(sort_keys)
        tied, (starts, sizes) = tied[order], runs(sort_keys[order])
        ranks[tied] += np.repeat(starts, sizes) - np.repeat(*runs(ranks[tied]))
        tied = tied[np.repeat(sizes > 1, sizes)]
        if prefix_length <= min_lcp:
            candidates = tied
        sort_keys = ranks[tied] * len(symbols) + ranks[tied + prefix_length]
        prefix_length = 2 * prefix_length
    return ranks, np.sort(candidates)
