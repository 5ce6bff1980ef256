"""Hashed max-sketches that give an upper bound on any term's impact in a document, using a few bytes per term.

Each term of a document is hashed to several cells, and each cell stores the maximum impact hashed to it. The
minimum over a term's cells is therefore never below its impact, and usually equals it (Bruch et al., "An Approximate
Algorithm for Maximum Inner Product Search over Streaming Sparse Vectors", 2023).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets
from courtline.llm.hashing import PrefixHashes, mix

MAX_IMPACT = 1_000_000
# Quantization step: impacts are rounded up to a multiple of this to fit in a one-byte cell.
IMPACT_PER_LEVEL = -(-MAX_IMPACT // 255)
_CELLS_PER_LOOKUP = 3


def hash_terms(terms: ByteStringArray) -> np.ndarray:
    """Return one column of hashes per term. The low bits index the term's cells in a sketch of any width."""
    base_hashes = PrefixHashes(terms.data).between(
        terms.offsets[:-1], terms.offsets[1:]
    )
    return np.stack([mix(base_hashes, seed) for seed in range(_CELLS_PER_LOOKUP)]).view(
        np.int64
    )


def fold(
    hashes: np.ndarray,
    impacts: np.ndarray,
    term_counts: np.ndarray,
    cells_per_term: float,
) -> ByteStringArray:
    """Build one sketch per document from hashed terms and impacts, split into consecutive groups by ``term_counts``.

    Each width is the smallest power of two that provides ``cells_per_term`` cells per term, so bounds are as tight
    for long documents as for short ones.
    """
    widths = 1 << np.ceil(np.log2(np.maximum(term_counts * cells_per_term, 1))).astype(
        np.int64
    )
    offsets = sizes_to_offsets(widths)
    base_offsets = np.repeat(offsets[:-1], term_counts)
    masks = np.repeat(widths - 1, term_counts)
    cells = np.zeros(offsets[-1], np.uint8)
    levels = (-(-impacts // IMPACT_PER_LEVEL)).astype(np.uint8)
    for hash_row in hashes:
        np.maximum.at(cells, base_offsets + (hash_row & masks), levels)
    return ByteStringArray(cells, offsets)


def lookup_impact_bounds(sketches: ByteStringArray, hashes: np.ndarray) -> np.ndarray:
    """Return the impact upper bound per hashed term (row) and sketch (column), in units of :data:`IMPACT_PER_LEVEL`."""
    widths = np.diff(sketches.offsets)
    levels = np.empty((hashes.shape[1], len(widths)), np.uint8)
    for width in np.unique(widths):
        sketch_indices = np.flatnonzero(widths == width)
        levels_by_cell = sliding_window_view(sketches.data, width)[
            sketches.offsets[sketch_indices]
        ].T.copy()
        levels[:, sketch_indices] = levels_by_cell[hashes & (width - 1)].min(axis=0)
    return levels
