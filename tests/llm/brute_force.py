"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import groupby

import numpy as np
import xxhash
from tokenizers import Tokenizer

from courtline.llm.tokens import Encoding


def encode_utf8(text: str | None) -> bytes:
    return (text or "").encode()


def tokenize_corpus(corpus: dict, encoding: Encoding) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(encoding.definition)
    if encoding.plain_specials:
        tokenizer.encode_special_tokens = True
    encoded = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False)
        for doc_id, text in corpus.items()
    }
    return {
        doc_id: [*tokens.ids, encoding.end_id] for doc_id, tokens in encoded.items()
    }


def best_fit_loads(lengths, capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + length <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += length
        else:
            loads.append(length)
    return sorted(loads)


def find_true_runs(flags) -> list[tuple[int, int]]:
    runs = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def find_duplicate_bytes(corpus: dict, length: int) -> dict[int, tuple[list, bytes]]:
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        data = encode_utf8(corpus[doc_id])
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        removed = [False] * len(data)
        for start, window in enumerate(windows):
            if window in seen:
                removed[start : start + length] = [True] * length
        seen.update(windows)
        result[doc_id] = find_true_runs(removed), bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
    return result


def word_windows(text: str | None, width: int) -> list[tuple]:
    words = encode_utf8(text).lower().split()
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_near_duplicate_windows(corpus: dict) -> dict[int, set[tuple]]:
    """Return each document's 50-word windows that have a near duplicate but no exact match in earlier documents.

    Two windows are near duplicates if at least 41 of their 46 shingles match by position, including the first
    and last. This corresponds to a Jaccard similarity above 0.8.
    """
    shingle_index = defaultdict(list)
    seen = set()
    result = {}
    for doc_id in sorted(corpus):
        shingles, windows = word_windows(corpus[doc_id], 5), word_windows(
            corpus[doc_id], 50
        )
        if set(windows) <= seen:
            continue
        diagonals = defaultdict(list)
        for pos, shingle in enumerate(shingles):
            for source_id, source_pos in shingle_index[shingle]:
                diagonals[source_id, source_pos - pos].append(pos)
        similar_windows = {
            windows[start]
            for matches in diagonals.values()
            for first, last in zip(matches, matches[40:])
            for start in range(max(0, last - 45), min(first + 1, len(windows)))
            if start in matches and start + 45 in matches
        }
        result[doc_id] = similar_windows - seen
        seen.update(windows)
        for pos, shingle in enumerate(shingles):
            shingle_index[shingle].append((doc_id, pos))
    return result


def find_near_duplicate_word_positions(corpus: dict) -> set[tuple[int, int]]:
    """Return ``(doc_id, position)`` for each word in a near-duplicate passage, checking all text pairs and passages.

    Assumes equal-length texts in which each shingle can occur at only one position. A near-duplicate passage has
    at least 50 words and, compared with the same span of an earlier text, has the same first and last shingles
    and a Jaccard similarity of at least 0.8.
    """
    shingle_ids = defaultdict(lambda: len(shingle_ids))
    doc_ids = sorted(corpus)
    positions = set()
    shingles = np.array(
        [
            [shingle_ids[shingle] for shingle in word_windows(corpus[doc_id], 5)]
            for doc_id in doc_ids
        ]
    )
    starts, ends = np.triu_indices(shingles.shape[1], 45)
    for row, doc_id in enumerate(doc_ids):
        is_match = shingles[:row] == shingles[row]
        cumulative_matches = np.cumsum(is_match, axis=1, dtype=np.int16)
        intersection = cumulative_matches[:, ends] - cumulative_matches[:, starts] + 1
        union = 2 * (ends - starts + 1).astype(np.int16) - intersection
        is_similar = (
            is_match[:, starts] & is_match[:, ends] & (5 * intersection >= 4 * union)
        ).any(axis=0)
        for start, end in dict(zip(starts[is_similar], ends[is_similar])).items():
            positions.update((doc_id, pos) for pos in range(start, end + 5))
    return positions


def simhash(text: str | None) -> int:
    width = max(1, min(3, len(encode_utf8(text).split())))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42)
        for shingle in word_windows(text, width)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def cluster_by_hamming_distance(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return components(fingerprints, edges)


def find_contamination(text: str | None, items: list[tuple]) -> tuple[int, list, list]:
    def tokenize(content):
        return re.findall(rb"[0-9a-z\x80-\xff]+", encode_utf8(content).lower())

    words, matched_ids = tokenize(text), set()
    is_contaminated = [False] * len(words)
    for item_id, item in items:
        item = tokenize(item)
        size = min(10, len(item))
        ngrams = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                is_contaminated[start : start + size] = [True] * size
                matched_ids.add(item_id)
    return len(words), find_true_runs(is_contaminated), sorted(matched_ids - {None})


def compute_quality_metrics(text: str | None) -> dict[str, int]:
    words = [word.decode() for word in encode_utf8(text).split()]
    lines = [line for line in encode_utf8(text).split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + k
                for pos, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
    }


def remove_duplicate_lines(
    corpus: dict, min_chars=40, min_documents=5, keep_first=False
) -> dict[int, tuple]:
    def normalize(line):
        return line.encode().strip().lower().decode()

    lines = {doc_id: (text or "").split("\n") for doc_id, text in corpus.items()}
    doc_ids_by_line = defaultdict(set)
    result = {}
    for doc_id in lines:
        for line in lines[doc_id]:
            doc_ids_by_line[normalize(line)].add(doc_id)
    duplicates = {
        line: ids
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    canonical_doc_ids = {
        line: min(ids) if keep_first else max(ids) for line, ids in duplicates.items()
    }
    for doc_id, doc_lines in lines.items():
        keep_mask = [
            canonical_doc_ids.get(normalize(line), doc_id) == doc_id
            for line in doc_lines
        ]
        dropped_indices = [index for index, keep in enumerate(keep_mask) if not keep]
        result[doc_id] = (
            len(doc_lines),
            dropped_indices,
            "\n".join(line for line, keep in zip(doc_lines, keep_mask) if keep),
        )
    return result


def top_k_documents(corpus: dict, items: dict, k: int = 10) -> list[tuple]:
    def count_terms(text):
        return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", encode_utf8(text).lower()))

    def bm25_score(query_tf, doc_tf):
        length_norm = 25 + 75 * doc_tf.total() * len(tf_by_doc) // n_terms
        impacts = {
            term: 10**9 * doc_tf[term] // (1000 * doc_tf[term] + 8 * length_norm)
            for term in query_tf.keys() & doc_tf.keys()
        }
        return sum(
            query_tf[term] * idf[term] * impact for term, impact in impacts.items()
        )

    tf_by_doc = {
        doc_id: count_terms(text)
        for doc_id, text in corpus.items()
        if count_terms(text)
    }
    n_terms = sum(doc_tf.total() for doc_tf in tf_by_doc.values())
    doc_freqs = Counter(term for doc_tf in tf_by_doc.values() for term in doc_tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(tf_by_doc) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    results = []
    for item_id, query_tf in (
        (item_id, count_terms(text)) for item_id, text in items.items()
    ):
        top_docs = sorted(
            (-bm25_score(query_tf, doc_tf), doc_id)
            for doc_id, doc_tf in tf_by_doc.items()
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return sorted(results)


def find_periodic_runs(
    words: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` runs. Periods are tried in ascending order, so each run gets its smallest."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, min_repeats * period):
                periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def run_summary(text: str | None) -> tuple:
    words = encode_utf8(text).split()
    runs = find_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    deduped_text = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(deduped_text).hexdigest(),
    )


@cache
def bigrams(text: str) -> list[tuple]:
    words = re.findall(
        r"[^\W_]+", text.encode().lower().decode().replace("licenc", "licens")
    )
    words = " ".join(words).replace("under the terms of", "under").split()
    return list(zip(words, words[1:]))


def match_licenses(text: str, templates, threshold: float = 0.8) -> tuple:
    """Return the best license, its Dice coefficient and all matched licenses, checking every passage and window."""
    text_bigrams, matches, windows, selected_spans = bigrams(text), [], [], []
    candidates = [
        (template.license, set(bigrams(template.text)), set(bigrams(template.name)))
        for template in templates
    ]
    candidates = [
        (license, template_bigrams, name_bigrams & template_bigrams)
        for license, template_bigrams, name_bigrams in candidates
        if name_bigrams & template_bigrams <= set(text_bigrams)
    ]
    delimiters = r"[.!?]\s+|\n", r"[.!?]\s+|\n[ \t]*\n", r"\n[ \t]*\n"
    for span_bigrams in (
        set(bigrams(passage))
        for passage in {text}.union(
            *(re.split(delimiter, text) for delimiter in delimiters)
        )
    ):
        scored = [
            (
                -2
                * len(span_bigrams & template_bigrams)
                / (len(span_bigrams) + len(template_bigrams)),
                -len(span_bigrams & template_bigrams),
                license,
            )
            for license, template_bigrams, name_bigrams in candidates
            if name_bigrams <= span_bigrams
        ]
        matches += [match for match in sorted(scored)[:1] if -match[0] >= threshold]
    for license, template_bigrams, name_bigrams in candidates:
        for start in (
            start
            for start, bigram in enumerate(text_bigrams)
            if bigram in template_bigrams
        ):
            span_bigrams, scored = set(), []
            for end in range(
                start + 1,
                [*text_bigrams, text_bigrams[start]].index(
                    text_bigrams[start], start + 1
                )
                + 1,
            ):
                span_bigrams.add(text_bigrams[end - 1])
                overlap = len(span_bigrams & template_bigrams)
                if (
                    dice := 2
                    * overlap
                    / (
                        max(len(span_bigrams), len(template_bigrams))
                        + len(template_bigrams)
                    )
                ) >= threshold and name_bigrams <= span_bigrams:
                    scored.append(
                        (
                            -overlap * dice,
                            end - start,
                            license,
                            start,
                            end,
                            (-dice, -overlap, license),
                        )
                    )
            windows += sorted(scored)[:1]
    for *_, start, end, match in sorted(windows):
        if not any(
            span_start < end and start < span_end
            for span_start, span_end in selected_spans
        ):
            selected_spans.append((start, end))
            matches.append(match)
    matches = [
        match for match in matches if match[2] != "All-Rights-Reserved"
    ] or matches
    if not matches:
        return None, None, []
    best_match = min(matches, key=lambda match: (-match[0] * match[1], match))
    return best_match[2], -best_match[0], sorted({license for *_, license in matches})


def split_oversized_shards(corpus, max_bytes, shard=1):
    if (
        len(corpus) == 1
        or sum(len(encode_utf8(text)) for text in corpus.values()) <= max_bytes
    ):
        return dict.fromkeys(corpus, shard)
    partitions = {}, {}
    for doc_id, text in corpus.items():
        id_hash = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), seed=42
        )
        partitions[id_hash >> (64 - shard.bit_length()) & 1][doc_id] = text
    left, right = (
        split_oversized_shards(partition, max_bytes, 2 * shard + bit)
        for bit, partition in enumerate(partitions)
    )
    return left | right


def classify_pages(urls: dict, rules, links=()) -> list[tuple]:
    """Return each page's id, host, path, rule and verdict. ``links`` connect URLs by exact match, without normalization."""

    def classify_url(url):
        host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
        host = host.encode().lower().decode()
        matching_rules = [
            (len(domain + prefix), domain + prefix, action)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *max(matching_rules, default=(0, None, None))[1:]

    component_by_url = components(
        {url or "" for url in urls.values()}.union(*links), links
    )
    blocked_components = {
        component
        for url, component in component_by_url.items()
        if classify_url(url)[3] == "block"
    }
    return sorted(
        (
            page_id,
            *classify_url(url)[:3],
            classify_url(url)[3]
            or (
                "block"
                if component_by_url[url or ""] in blocked_components
                else "allow"
            ),
        )
        for page_id, url in urls.items()
    )


def failed_rules(text: str | None) -> set[str]:
    """Return the rules of the standard quality policy that the text fails."""
    metrics = compute_quality_metrics(text)
    n_words = metrics["n_words"]
    failed_by_rule = {
        "too_short": n_words < 50,
        "mostly_repeated_words": metrics["n_repeat_words"] > n_words / 2,
        "many_symbols": 10 * metrics["n_symbols"] > n_words,
        "mostly_duplicate_lines": metrics["n_dup_lines"] > metrics["n_lines"] / 2,
        "odd_word_length": not 2 * n_words <= metrics["word_chars"] <= 15 * n_words,
        "mostly_without_letters": metrics["n_letter_words"] < n_words / 2,
    }
    return {rule for rule, failed in failed_by_rule.items() if failed}
