"""A Burkhard-Keller tree over 64-bit fingerprints, built and searched breadth-first."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from courtline.llm.arrays import concat_ranges

_HASH_BITS = 64
_SLOTS_PER_NODE = _HASH_BITS + 1


@dataclass(frozen=True)
class BKTree:
    """A BK-tree stored in breadth-first order. Each child is keyed by its Hamming distance to its parent.

    ``edges[i]`` is ``parent * 65 + distance`` for node ``i + 1``. Edges are sorted, so a node's children
    within any distance range are contiguous.
    """

    fingerprints: np.ndarray
    labels: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, labels: np.ndarray) -> BKTree:
        """Build a tree from one or more distinct fingerprints, as if they were inserted in the given order."""
        levels = [np.zeros(1, np.int64)]
        edges = [np.zeros(0, np.int64)]
        size = 1
        pending = np.arange(1, len(fingerprints))
        parents = parent_input_idx = np.zeros(len(pending), np.int64)
        while len(pending):
            keys = parents * _SLOTS_PER_NODE + np.bitwise_count(
                fingerprints[pending] ^ fingerprints[parent_input_idx]
            )
            new_edges, first_idx, edge_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            levels.append(pending[first_idx])
            edges.append(new_edges)
            pending = np.delete(pending, first_idx)
            edge_idx = np.delete(edge_idx, first_idx)
            parents = size + edge_idx
            parent_input_idx = levels[-1][edge_idx]
            size = size + len(first_idx)
        order = np.concatenate(levels)
        return cls(fingerprints[order], labels[order], np.concatenate(edges))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and node labels of all matches within Hamming distance ``radius``.

        By the triangle inequality, a query at distance ``d`` from a node can match only in subtrees whose
        edge distance is between ``d - radius`` and ``d + radius``.
        """
        query_idx = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = [np.empty((2, 0), np.int64)]
        first_child = (
            np.searchsorted(
                self.edges, np.arange(len(self.labels) * _SLOTS_PER_NODE + 1)
            )
            + 1
        )
        while len(query_idx):
            distances = np.bitwise_count(
                queries[query_idx] ^ self.fingerprints[nodes]
            ).astype(np.int64)
            is_match = distances <= radius
            matches.append(
                np.stack([query_idx[is_match], self.labels[nodes[is_match]]])
            )
            starts = first_child[
                nodes * _SLOTS_PER_NODE + np.maximum(distances - radius, 0)
            ]
            counts = (
                first_child[
                    nodes * _SLOTS_PER_NODE
                    + np.minimum(distances + radius, _HASH_BITS)
                    + 1
                ]
                - starts
            )
            query_idx = np.repeat(query_idx, counts)
            nodes = concat_ranges(starts, counts)
        return tuple(np.concatenate(matches, axis=1))

    def to_bytes(self) -> bytes:
        """Serialise the tree for storage or transfer to other tasks."""
        return (
            np.concatenate([self.fingerprints.view(np.int64), self.labels, self.edges])
            .astype("<i8")
            .tobytes()
        )

    @classmethod
    def from_bytes(cls, encoded: bytes) -> BKTree:
        """Deserialise a tree from the output of :meth:`to_bytes`."""
        values = np.frombuffer(encoded, "<i8")
        size = (len(values) + 1) // 3
        return cls(
            values[:size].view(np.uint64), values[size : 2 * size], values[2 * size :]
        )
