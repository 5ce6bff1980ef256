"""Align two token sequences to verify their near-duplicate passages."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np

from courtline.llm.arrays import search_sorted, runs
from courtline.llm.hashing import PrefixHashes

_EPSILON = 1e-6
_MAX_MATRIX_CELLS = 1 << 18


def find_similar_passages(
    tokens: np.ndarray, source: np.ndarray, span: int, threshold: float
) -> list[tuple[int, int, float]]:
    """Return (first index, last index, similarity) for passages of ``tokens`` with a near duplicate in ``source``.

    Each passage has at least ``span`` tokens, starts and ends with a token from the matching source passage, and
    has an exact Jaccard similarity to it of at least ``threshold``. Passages may overlap, and they cover every
    exact match of ``span`` tokens. The source passage may have its tokens in any order, but in repetitive text
    the search for reordered matches starts only at the first occurrence of each token.
    """
    if len(tokens) < span:
        return []
    if np.array_equal(tokens, source):
        return [(0, len(tokens) - 1, 1.0)]
    token_pos, source_pos, ambiguous = _match_tokens(tokens, source)
    if len(token_pos) < threshold * span - _EPSILON:
        return []
    length = int(token_pos[-1] - token_pos[0]) + 1
    if np.array_equal(
        tokens[token_pos[0] : token_pos[-1] + 1],
        source[source_pos[0] : source_pos[0] + length],
    ):
        return [(int(token_pos[0]), int(token_pos[-1]), 1.0)] if length >= span else []
    passages = []
    for first, last in _find_dense_spans(token_pos, source_pos, span, threshold):
        similarity = _jaccard(
            tokens[token_pos[first] : token_pos[last] + 1],
            source[source_pos[first] : source_pos[last] + 1],
        )
        if similarity >= threshold:
            passages.append((int(token_pos[first]), int(token_pos[last]), similarity))
        else:
            ambiguous = True
    if any(last - first + 1 == length for first, last, _ in passages):
        return passages
    if ambiguous:
        passages += _find_exact_matches(tokens, source, span)
    if ambiguous or (np.diff(source_pos) < 1).any():
        covered = np.zeros(len(tokens), bool)
        for first, last, _ in passages:
            covered[first : last + 1] = True
        for segment in np.split(
            np.arange(len(token_pos)), np.flatnonzero(np.diff(token_pos) > span) + 1
        ):
            passages += _find_reordered_passages(
                tokens,
                source,
                token_pos[segment],
                source_pos[segment],
                covered,
                span,
                threshold,
            )
    return passages


def _match_tokens(
    tokens: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the positions of shared tokens in ``tokens`` and ``source``, and whether any match was ambiguous.

    If a token occurs several times in the source, prefer its first occurrence after the previous match.
    """
    order = np.argsort(source, kind="stable")
    sorted_source = source[order]
    run_starts, counts = runs(sorted_source)
    indices, found = _find_unsorted(sorted_source[run_starts], tokens)
    token_pos = np.flatnonzero(found)
    indices = indices[found]
    low = run_starts[indices]
    high = (run_starts + counts)[indices]
    source_pos = order[low]
    ambiguous_idx = np.flatnonzero(high - low > 1)
    if len(ambiguous_idx):
        order = order.tolist()
        source_pos = source_pos.tolist()
        for match, start, end in zip(
            ambiguous_idx.tolist(),
            low[ambiguous_idx].tolist(),
            high[ambiguous_idx].tolist(),
        ):
            next_idx = bisect_right(
                order, source_pos[match - 1] if match else -1, start, end
            )
            source_pos[match] = order[next_idx if next_idx < end else start]
    return token_pos, np.asarray(source_pos), len(ambiguous_idx) > 0


def _find_unsorted(
    sorted_values: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up unsorted tokens with :func:`~courtline.llm.arrays.search_sorted`, sorting them first for speed."""
    order = tokens.argsort()
    indices = np.empty(len(tokens), np.int64)
    found = np.empty(len(tokens), bool)
    indices[order], found[order] = search_sorted(sorted_values, tokens[order])
    return indices, found


def _find_dense_spans(
    token_pos: np.ndarray, source_pos: np.ndarray, span: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the first and last match index of each maximal span whose match-to-union ratio reaches ``threshold``.

    The score ``matches - threshold * union`` is additive along a chain of matches, so a binary search over the
    chain's running maximum finds the farthest end for each start.
    """
    run_starts, sizes = runs(
        token_pos - source_pos, token_pos - np.arange(len(token_pos))
    )
    run_ends = run_starts + sizes - 1
    token_gaps = token_pos[run_starts[1:]] - token_pos[run_ends[:-1]]
    source_gaps = source_pos[run_starts[1:]] - source_pos[run_ends[:-1]]
    breaks = (
        np.flatnonzero((source_gaps < 1) | (np.maximum(token_gaps, source_gaps) > span))
        + 1
    )
    scores = np.arange(len(token_pos)) * (1 + threshold) - threshold * (
        token_pos + source_pos
    )
    chain_starts = np.append(0, breaks)
    chain_ends = np.append(breaks, len(run_starts))
    long_enough = (
        token_pos[run_ends[chain_ends - 1]] - token_pos[run_starts[chain_starts]] + 1
        >= span
    )
    for low, high in zip(chain_starts[long_enough], chain_ends[long_enough]):
        starts = run_starts[low:high]
        ends = run_ends[low:high]
        suffix_max = np.maximum.accumulate(scores[ends[::-1]])
        farthest_ends = ends[::-1][
            np.searchsorted(suffix_max, scores[starts] - (1 - threshold) - _EPSILON)
        ]
        prev_last = -1
        for first, last in zip(starts.tolist(), farthest_ends.tolist()):
            if last > prev_last and token_pos[last] - token_pos[first] + 1 >= span:
                prev_last = last
                yield first, last


def _find_reordered_passages(
    tokens: np.ndarray,
    source: np.ndarray,
    token_pos: np.ndarray,
    source_pos: np.ndarray,
    covered: np.ndarray,
    span: int,
    threshold: float,
) -> Iterator[tuple[int, int, float]]:
    """Yield densely matched passages that are not yet fully ``covered``, ignoring token order in the source.

    Extending to the end of a run of matches never lowers the similarity, so passages align with run boundaries.
    The longest passage is chosen for each start, and ``covered`` is updated in place.
    """
    run_starts, sizes = runs(
        token_pos - source_pos, token_pos - np.arange(len(token_pos))
    )
    run_ends = run_starts + sizes - 1
    seen_tokens = set()
    for first_match, start in zip(run_starts.tolist(), token_pos[run_starts].tolist()):
        if tokens[start] in seen_tokens:
            continue
        seen_tokens.add(tokens[start])
        suffix_covered = covered[start : token_pos[-1] + 1]
        if suffix_covered.all():
            return
        lengths = token_pos[run_ends] - start + 1
        is_dense = run_ends - first_match + 1 >= threshold * lengths - _EPSILON
        lengths = lengths[
            is_dense & (lengths >= max(span, suffix_covered.argmin() + 1))
        ]
        if not len(lengths):
            continue
        for length in _filter_candidate_lengths(
            tokens[start : start + lengths[-1]], lengths, source, threshold
        ):
            similarity = _max_jaccard_similarity(tokens[start : start + length], source)
            if similarity >= threshold:
                covered[start : start + length] = True
                yield start, start + length - 1, similarity
                break


def _filter_candidate_lengths(
    tokens: np.ndarray, lengths: np.ndarray, source: np.ndarray, threshold: float
) -> Iterator[int]:
    """Yield the prefix ``lengths``, longest first, for which some source span has a high enough match density.

    A source span scores one per match, minus ``threshold`` per other token, and must reach ``threshold`` times
    the prefix's distinct token count. A recently repeated match scores zero, because a set counts it only once.
    """
    distinct, first_seen = np.unique(tokens, return_index=True)
    indices, found = _find_unsorted(distinct, source)
    source_pos = np.flatnonzero(found)
    first_prefix_idx = np.searchsorted(
        lengths, first_seen[indices[source_pos]], "right"
    )
    previous = _find_previous_occurrences(source[source_pos])
    is_new = (previous < 0) | (source_pos - source_pos[previous] > len(tokens))
    run_starts, sizes = runs(
        first_prefix_idx, source_pos - np.arange(len(source_pos)), is_new
    )
    min_scores = threshold * np.searchsorted(np.sort(first_seen), lengths) - _EPSILON
    shared_counts = np.searchsorted(np.unique(first_seen[indices[source_pos]]), lengths)
    candidates = np.flatnonzero(shared_counts >= min_scores)[::-1]
    batch_size = 1 + _MAX_MATRIX_CELLS // len(run_starts)
    for offset in range(0, len(candidates), batch_size):
        batch = candidates[offset : offset + batch_size]
        gains = (
            (first_prefix_idx[run_starts] <= batch[:, None])
            * sizes
            * (is_new[run_starts] + threshold)
        )
        end_scores = np.cumsum(gains, axis=1) - threshold * (
            source_pos[run_starts] + sizes
        )
        best_scores = (
            end_scores
            - np.minimum.accumulate(end_scores - gains + threshold * sizes, axis=1)
        ).max(axis=1)
        yield from lengths[batch[best_scores >= min_scores[batch]]].tolist()


def _max_jaccard_similarity(passage: np.ndarray, source: np.ndarray) -> float:
    """Return the highest Jaccard similarity to any source span containing the passage's first and last tokens."""
    distinct = np.unique(passage)
    previous = _find_previous_occurrences(source)
    _, matched = search_sorted(distinct, source)
    first_pos = np.flatnonzero(source == passage[0])
    last_pos = np.flatnonzero(source == passage[-1])
    starts = np.flatnonzero(matched & ~np.append(False, matched[:-1]))
    max_similarity = 0.0
    for start in starts[starts <= min(first_pos[-1], last_pos[-1])].tolist():
        is_new = previous[start:] < start
        similarities = np.cumsum(is_new & matched[start:]) / (
            len(distinct) + np.cumsum(is_new & ~matched[start:])
        )
        min_end = max(
            first_pos[np.searchsorted(first_pos, start)],
            last_pos[np.searchsorted(last_pos, start)],
        )
        max_similarity = max(
            max_similarity, float(similarities[min_end - start :].max())
        )
    return max_similarity


def _find_previous_occurrences(tokens: np.ndarray) -> np.ndarray:
    """Return the index of each token's previous occurrence, or -1 if there is none."""
    order = np.argsort(tokens, kind="stable")
    previous = np.full(len(tokens), -1)
    repeats = np.flatnonzero(tokens[order[1:]] == tokens[order[:-1]])
    previous[order[repeats + 1]] = order[repeats]
    return previous


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    n_left, n_right, n_union = (
        _count_distinct(tokens)
        for tokens in (left, right, np.concatenate([left, right]))
    )
    return (n_left + n_right - n_union) / n_union


def _count_distinct(tokens: np.ndarray) -> int:
    sorted_tokens = np.sort(tokens)
    return 1 + int(np.count_nonzero(sorted_tokens[1:] != sorted_tokens[:-1]))


def _find_exact_matches(
    tokens: np.ndarray, source: np.ndarray, span: int
) -> list[tuple[int, int, float]]:
    """Find exact duplicate passages, which alignment can miss if it picks the wrong occurrence of a token."""
    starts = np.flatnonzero(
        _find_unsorted(
            np.sort(hash_passages(source, span)), hash_passages(tokens, span)
        )[1]
    )
    run_starts, sizes = runs(starts - np.arange(len(starts)))
    return [
        (first, first + size + span - 2, 1.0)
        for first, size in zip(starts[run_starts].tolist(), sizes.tolist())
    ]


def hash_passages(tokens: np.ndarray, span: int) -> np.ndarray:
    """Hash each sliding window of ``span`` tokens."""
    starts = np.arange(max(0, len(tokens) - span + 1))
    return PrefixHashes(tokens).between(starts, starts + span)
