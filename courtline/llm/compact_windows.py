"""Compute MinHash signatures for all passages of a text without enumerating the passages.

In the Cartesian tree over a text's token hashes, each node holds the minimum of its subtree. All passages
within the subtree that include the node's token therefore share a MinHash; together they form a *compact
window* (Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation", 2023). Only about ``2 n / span`` windows are wide enough for ``span`` tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets, concat_ranges
from courtline.llm.hashing import GOLDEN_RATIO, PrefixHashes, mix

_POSITION_CACHE_SIZE = 1 << 19
_PERMUTATION_MULTIPLIER = GOLDEN_RATIO >> 32
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, 1 << 32)


@dataclass(frozen=True)
class Shingles:
    """Word shingles for a batch of texts, used as the tokens when comparing passages.

    Text ``i`` has the shingles ``offsets[i]:offsets[i + 1]``. ``starts`` and ``ends`` are byte offsets
    relative to the shingle's text. Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: ByteStringArray, width: int) -> Shingles:
        """Build shingles of ``width`` words. Shorter texts produce no shingles."""
        in_word = (texts.data != 0x20) & (texts.data - np.uint8(0x09) > 0x0D - 0x09)
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        raw_hashes = PrefixHashes(
            np.frombuffer(texts.data.tobytes().lower(), np.uint8)
        ).between(starts, ends)
        word_hashes = mix(raw_hashes ^ (ends - starts).view(np.uint64) << 32)
        word_offsets = np.searchsorted(starts, texts.offsets)
        counts = np.maximum(np.diff(word_offsets) - width + 1, 0)
        first_words = concat_ranges(word_offsets[:-1], counts)
        text_starts = np.repeat(texts.offsets[:-1], counts)
        hashes = mix(
            PrefixHashes(word_hashes).between(first_words, first_words + width)
        )
        return cls(
            hashes,
            starts[first_words] - text_starts,
            ends[first_words + width - 1] - text_starts,
            sizes_to_offsets(counts),
        )

    def owners(self, shingle_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given shingle."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))[
            shingle_idx
        ]


@dataclass(frozen=True)
class CompactWindows:
    """Cartesian tree nodes in text order: ``centres[i]`` indexes the minimum token in ``[lefts[i], rights[i])``."""

    lefts: np.ndarray
    centres: np.ndarray
    rights: np.ndarray

    @classmethod
    def of(
        cls, priorities: np.ndarray, offsets: np.ndarray, span: int
    ) -> CompactWindows:
        """Build the nodes of each text's Cartesian tree whose subtrees have at least ``span`` tokens.

        All trees are built top-down together, one level per iteration. Tokens are ranked by the upper 32 bits
        of their priority. Equal tokens give the same MinHash whichever is chosen, so ties are broken in
        pseudorandom order, which keeps the trees of repetitive texts from becoming unbalanced.
        """
        sort_keys = np.append(priorities, np.uint64(0)).astype("<u8", copy=False)
        sort_keys.view("<u4")[::2] = _get_permuted_positions(len(sort_keys))
        bounds = np.stack([offsets[:-1], offsets[1:]], axis=1)
        nodes = [np.empty((0, 4), np.int64)]
        while len(
            bounds := bounds.compress(bounds[:, 1] - bounds[:, 0] >= span, axis=0)
        ):
            min_keys = np.minimum.reduceat(
                sort_keys[: bounds[-1, 1] + 1], bounds.ravel()
            )[::2]
            children = bounds.repeat(2, axis=1)
            children[:, 1] = _permute(min_keys.astype(np.uint32), _INVERSE_MULTIPLIER)
            children[:, 2] = children[:, 1] + 1
            nodes.append(children)
            bounds = children.reshape(-1, 2)
        lefts, centres, _, rights = np.concatenate(nodes).T
        order = np.argsort(centres)
        return cls(lefts[order], centres[order], rights[order])

    def passage_starts(self, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last start position of each window's passages of exactly ``span`` tokens.

        Each such passage has exactly one minimum token, so these intervals partition the possible starts.
        """
        return np.maximum(self.lefts, self.centres - span + 1), np.minimum(
            self.centres, self.rights - span
        )


def _permute(positions: np.ndarray, multiplier: int) -> np.ndarray:
    """Apply a permutation of the 32-bit integers. Pass the multiplier's modular inverse to reverse it."""
    positions = positions * np.uint32(multiplier)
    return (positions ^ positions >> 16) * np.uint32(multiplier)


def _get_permuted_positions(count: int) -> np.ndarray:
    if count <= _POSITION_CACHE_SIZE:
        return _get_cached_positions()[:count]
    return _permute(np.arange(count, dtype=np.uint32), _PERMUTATION_MULTIPLIER)


@cache
def _get_cached_positions() -> np.ndarray:
    return _permute(
        np.arange(_POSITION_CACHE_SIZE, dtype=np.uint32), _PERMUTATION_MULTIPLIER
    )


class Signatures(NamedTuple):
    """``keys[i]`` is the signature shared by passages starting at token positions ``firsts[i]`` to ``lasts[i]``.

    The tokens that contribute to it lie between positions ``lows[i]`` and ``highs[i]``, inclusive.
    """

    keys: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def compute_band_signatures(
    shingles: Shingles, span: int, bands: int, hashes_per_band: int, seed: int = 0
) -> Iterator[Signatures]:
    """Yield the signatures for each LSH band. A different ``seed`` gives independent hash functions.

    A band's signature combines the MinHash values of all its hash functions. It is computed by an interval
    join of their compact windows, and stays constant until one of those windows changes.
    """
    multipliers = (mix(np.arange(bands * hashes_per_band), seed) | 1).reshape(
        bands, hashes_per_band
    )
    # Build all of a band's trees at once, using one copy of the texts per hash function.
    shape = hashes_per_band, len(shingles.hashes)
    copy_offsets = np.arange(hashes_per_band)[:, None] * len(shingles.hashes)
    offsets = np.append(0, copy_offsets + shingles.offsets[1:])
    for band, band_multipliers in enumerate(multipliers):
        windows = CompactWindows.of(
            np.outer(band_multipliers, shingles.hashes).ravel(), offsets, span
        )
        is_start, is_end = np.zeros((2, *shape), bool)
        for mask, positions in zip((is_start, is_end), windows.passage_starts(span)):
            mask.put(positions, True)
        first_pos = np.flatnonzero(is_start.any(axis=0))
        last_pos = np.flatnonzero(is_end.any(axis=0))
        is_new_window = is_start.take(first_pos, axis=1)
        minhash_pos = (
            windows.centres[np.cumsum(is_new_window) - 1].reshape(is_new_window.shape)
            - copy_offsets
        )
        keys = np.zeros(len(first_pos), np.uint64)
        for token_pos in minhash_pos:
            keys = mix(keys ^ shingles.hashes[token_pos], band)
        yield Signatures(
            keys, first_pos, last_pos, minhash_pos.min(axis=0), minhash_pos.max(axis=0)
        )


def compute_anchored_signatures(
    shingles: Shingles, span: int, n_hashes: int, seed: int = 0
) -> Signatures:
    """Compute a signature for each passage from one MinHash value and the passage's first and last tokens.

    A text that quotes only part of the passage may share all its MinHash values, but cannot contain both ends.
    The first token selects the hash function, so adjacent passages get separate chances of a collision.
    """
    first_pos, last_pos = _get_passage_bounds(shingles, span)
    band_signatures = compute_band_signatures(shingles, span, n_hashes, 1, seed)
    minhashes = np.stack(
        [np.repeat(band.keys, band.lasts - band.firsts + 1) for band in band_signatures]
    )
    selected_hashes = minhashes[
        shingles.hashes[first_pos] % n_hashes, np.arange(len(first_pos))
    ]
    keys = mix(
        mix(selected_hashes ^ shingles.hashes[first_pos]) ^ shingles.hashes[last_pos]
    )
    return Signatures(keys, first_pos, first_pos, first_pos, last_pos)


def compute_exact_signatures(shingles: Shingles, span: int) -> Signatures:
    """Compute a signature for each passage by hashing all of its tokens."""
    first_pos, last_pos = _get_passage_bounds(shingles, span)
    return Signatures(
        mix(PrefixHashes(shingles.hashes).between(first_pos, last_pos + 1)),
        first_pos,
        first_pos,
        first_pos,
        last_pos,
    )


def _get_passage_bounds(shingles: Shingles, span: int) -> tuple[np.ndarray, np.ndarray]:
    first_pos = concat_ranges(
        shingles.offsets[:-1], np.maximum(np.diff(shingles.offsets) - span + 1, 0)
    )
    return first_pos, first_pos + span - 1
