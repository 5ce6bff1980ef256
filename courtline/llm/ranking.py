"""Per-task top-k ranking of the documents in one index partition for a batch of queries."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets, concat_ranges, runs
from courtline.llm.max_sketch import IMPACT_PER_LEVEL, hash_terms, lookup_impact_bounds

# Maximum number of (document, query term) pairs held in memory at once.
_PAIRS_PER_BATCH = 1 << 21


class TopKRanker:
    """Tracks the top ``k`` documents for each query.

    Each query row has an ``item_id``, distinct ``terms`` and their positive ``weights``.
    ``n_rescored`` counts the (query, document) pairs that could not be pruned by their score upper bound.
    """

    def __init__(self, queries: pa.RecordBatch, k: int) -> None:
        encoded = queries["terms"].flatten().dictionary_encode()
        self._item_ids, self._k = queries["item_id"], k
        self._vocabulary = encoded.dictionary
        self._hashes = hash_terms(ByteStringArray.of(encoded.dictionary))
        self._terms = encoded.indices.to_numpy()
        self._weights = queries["weights"].flatten().to_numpy()
        self._offsets = sizes_to_offsets(queries["terms"].value_lengths().to_numpy())
        # Each row is (query index, doc_id, score).
        self._hits = np.empty((0, 3), np.int64)
        self._thresholds = np.ones(queries.num_rows, np.int64)
        self.n_rescored = 0

    def search(self, documents: pa.RecordBatch) -> None:
        """Update the top-k results with a batch of index rows."""
        batch_size = max(1, _PAIRS_PER_BATCH // len(self._terms))
        for start in range(0, documents.num_rows, batch_size):
            self._search(documents.slice(start, batch_size))

    def hits(self) -> pa.RecordBatch:
        """Return ``item_id``, ``doc_id`` and ``score`` for the current top-k results."""
        query_indices, doc_ids, scores = self._hits.T
        return pa.record_batch(
            [self._item_ids.take(query_indices), doc_ids, scores],
            ["item_id", "doc_id", "score"],
        )

    def _search(self, documents: pa.RecordBatch) -> None:
        """Rescore documents by descending upper bound until the bound falls below each query's ``k``-th best score."""
        levels = lookup_impact_bounds(
            ByteStringArray.of(documents["sketch"]), self._hashes
        )
        weights = self._weights.astype(float)
        weighted_sums = [
            weights[start:end] @ levels[self._terms[start:end]]
            for start, end in pairwise(self._offsets)
        ]
        upper_bounds = np.stack(weighted_sums).astype(np.int64) * IMPACT_PER_LEVEL
        order = np.argsort(-upper_bounds, axis=1)
        impacts = np.zeros((documents.num_rows, len(self._vocabulary)), np.int32)
        is_loaded, start = np.zeros(documents.num_rows, bool), 0
        while True:
            candidates = order[:, start : (start := 2 * start + self._k)]
            query_indices, positions = np.nonzero(
                np.take_along_axis(upper_bounds, candidates, axis=1)
                >= self._thresholds[:, None]
            )
            if not len(query_indices):
                return
            doc_indices = candidates[query_indices, positions]
            self._read(
                documents, np.unique(doc_indices[~is_loaded[doc_indices]]), impacts
            )
            is_loaded[doc_indices] = True
            self._offer(
                query_indices,
                documents["doc_id"].to_numpy()[doc_indices],
                self._scores(query_indices, doc_indices, impacts),
            )

    def _read(
        self, documents: pa.RecordBatch, doc_indices: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Load the selected documents' exact query term impacts into ``impacts``. Terms are compared as strings."""
        terms = documents["terms"].take(doc_indices)
        term_ids = pc.index_in(terms.flatten(), self._vocabulary)
        is_query_term = term_ids.is_valid()
        parent_indices = doc_indices[
            pc.list_parent_indices(terms).filter(is_query_term).to_numpy()
        ]
        impacts[parent_indices, term_ids.drop_null().to_numpy()] = (
            documents["impacts"].take(doc_indices).flatten().filter(is_query_term)
        )

    def _scores(
        self, query_indices: np.ndarray, doc_indices: np.ndarray, impacts: np.ndarray
    ) -> np.ndarray:
        self.n_rescored += len(query_indices)
        term_counts = np.diff(self._offsets)[query_indices]
        term_positions = concat_ranges(self._offsets[query_indices], term_counts)
        term_scores = (
            self._weights[term_positions]
            * impacts[np.repeat(doc_indices, term_counts), self._terms[term_positions]]
        )
        return np.add.reduceat(term_scores, sizes_to_offsets(term_counts)[:-1])

    def _offer(
        self, query_indices: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        candidates = np.stack([query_indices, doc_ids, scores], axis=1)[
            scores >= self._thresholds[query_indices]
        ]
        if not len(candidates):
            return
        hits = np.concatenate([self._hits, candidates])
        hits = hits[np.lexsort((hits[:, 1], -hits[:, 2], hits[:, 0]))]
        ranks = concat_ranges(0, runs(hits[:, 0])[1])
        self._hits, kth_hits = hits[ranks < self._k], hits[ranks == self._k - 1]
        self._thresholds[kth_hits[:, 0]] = kth_hits[:, 2]
