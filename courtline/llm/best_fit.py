"""Best-fit decreasing bin packing, planned from a histogram of item lengths.

Items of equal length are interchangeable, as are bins with equal remaining capacity. A single best-fit
lookup can therefore assign a whole run of items, with the same result as assigning them one by one. The
size of the plan depends on the capacity but not on the number of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PackingRun(NamedTuple):
    """Assignment of equal-length items, ``per_bin`` to a bin, starting at ``first_rank`` and ``first_bin``."""

    length: int
    first_rank: int
    n_items: int
    first_bin: int
    per_bin: int
    filled: int


class CapacityTree:
    """A segment tree over the remaining capacities of open bins. Each node stores the maximum of its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)

    def mark(self, free_space: int, available: bool) -> None:
        """Record whether any bin has exactly ``free_space`` remaining."""
        node = self._leaves + free_space
        self._largest[node] = free_space if available else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None. Runs in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves


def plan_runs(counts: Mapping[int, int], capacity: int) -> Iterator[PackingRun]:
    """Assign ``counts[length]`` items of each length to their best-fit bins, longest first.

    The number of runs is bounded because each length splits at most two bin ranges, and each range holds at
    most ``sqrt(2 * capacity)`` distinct lengths.
    """
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every length must be between 1 and {capacity}")
    tree = CapacityTree(capacity)
    open_bins = defaultdict(list)
    n_bins = 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while n_pending := counts[length] - rank:
            free_space = tree.tightest(length) or capacity
            per_bin = min(free_space // length, n_pending)
            bins_needed = n_pending // per_bin
            if free_space == capacity:
                assigned_bins = range(n_bins, n_bins + bins_needed)
                n_bins = n_bins + bins_needed
            else:
                bins = open_bins[free_space].pop()
                assigned_bins = bins[:bins_needed]
                open_bins[free_space] += (
                    [bins[bins_needed:]] if len(bins) > bins_needed else []
                )
                tree.mark(free_space, bool(open_bins[free_space]))
            yield PackingRun(
                length,
                rank,
                len(assigned_bins) * per_bin,
                assigned_bins.start,
                per_bin,
                capacity - free_space,
            )
            rank += len(assigned_bins) * per_bin
            if remaining_space := free_space - per_bin * length:
                open_bins[remaining_space].append(assigned_bins)
                tree.mark(remaining_space, True)
