import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.llm import substring_dedup
from courtline.llm.alignment import find_similar_passages
from courtline.llm.arrays import ByteStringArray
from courtline.llm.compact_windows import (
    CompactWindows,
    Shingles,
    compute_exact_signatures,
    compute_anchored_signatures,
    compute_band_signatures,
)
from courtline.llm.substring_dedup import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_passages,
    deduplicate_passages,
)
from tests.llm.brute_force import word_windows, find_near_duplicate_word_positions
from tests.llm.corpora import (
    make_dirty_corpus_df,
    index_by_id,
    replace_words,
    make_templated_corpus,
    make_corpus_df,
    make_edge_case_corpus,
    make_text,
)

TOKENS = st.lists(st.integers(1, 5), max_size=40)


@settings(deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 6))
def test_each_eligible_passage_maps_to_one_window_centred_on_its_min_token(
    tokens_a, tokens_b, span
):
    values = tokens_a + tokens_b
    offsets = [0, len(tokens_a), len(tokens_a) + len(tokens_b)]
    tree = CompactWindows.of(np.array(values, np.uint64) << 32, np.array(offsets), span)
    actual = [
        (start, end, values[centre])
        for left, centre, right in zip(tree.lefts, tree.centres, tree.rights)
        for start in range(left, centre + 1)
        for end in range(max(centre + 1, start + span), right + 1)
    ]
    assert sorted(actual) == [
        (start, end, min(values[start:end]))
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end)
        for end in range(start + span, doc_end + 1)
    ]


def test_window_tree_stays_shallow_for_identical_tokens():
    tree = CompactWindows.of(
        np.zeros(200_000, np.uint64), np.array([0, 200_000]), span=46
    )
    mean_depth = (tree.rights - tree.lefts).sum() / 200_000
    assert mean_depth < 30


def test_passage_signatures_are_independent_of_context():
    passage = make_text(0, 50)
    shingles = Shingles.of(
        ByteStringArray.of(
            pa.array([passage, "", f"{make_text(1, 9)}\n{passage}\t{make_text(2, 30)}"])
        ),
        5,
    )
    band_signatures = compute_band_signatures(
        shingles, span=46, bands=4, hashes_per_band=3
    )
    for keys, firsts, lasts, *_ in [
        *band_signatures,
        compute_anchored_signatures(shingles, 46, 8),
        compute_exact_signatures(shingles, 46),
    ]:
        key_by_start = {
            start: key
            for key, first, last in zip(keys, firsts, lasts)
            for start in range(first, last + 1)
        }
        assert sorted(key_by_start) == [0, *range(46, 46 + 40)]
        assert key_by_start[0] == key_by_start[46 + 9]


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS)
def test_verified_passages_meet_threshold_and_cover_all_exact_matches(tokens, source):
    span = 3
    matches = find_similar_passages(
        np.array(tokens, np.uint64), np.array(source, np.uint64), span, 0.8
    )
    source_slices = [
        source[start:end]
        for start in range(len(source))
        for end in range(start + 1, len(source) + 1)
    ]
    for first, last, _ in matches:
        token_set = set(tokens[first : last + 1])
        assert last - first + 1 >= span
        assert any(
            len(token_set & set(candidate)) >= 0.8 * len(token_set | set(candidate))
            for candidate in source_slices
        )
    exact_starts = [
        start
        for start in range(len(tokens) - span + 1)
        if tokens[start : start + span] in source_slices
    ]
    covered = {pos for first, last, _ in matches for pos in range(first, last + 1)}
    assert {start + k for start in exact_starts for k in range(span)} <= covered


def test_reordered_passage_coverage_matches_brute_force():
    rng, span = random.Random(0), 10
    for _ in range(150):
        source = list(range(24))
        bounds = [0, *sorted(rng.sample(range(1, 24), 4)), 24]
        blocks = [
            source[start:end] + [100 + start] * rng.randrange(2)
            for start, end in zip(bounds, bounds[1:])
        ]
        tokens = sum(rng.sample(blocks, rng.choice([4, 5])), [])
        source_sets = [
            set(source[start:end])
            for start in range(24)
            for end in range(start + 1, 25)
        ]
        expected = set()
        for first in range(len(tokens)):
            for last in range(first + span - 1, len(tokens)):
                token_set, endpoints = set(tokens[first : last + 1]), {
                    tokens[first],
                    tokens[last],
                }
                if any(
                    endpoints <= other
                    and len(token_set & other) / len(token_set | other) >= 0.8
                    for other in source_sets
                ):
                    expected.update(range(first, last + 1))
        matches = find_similar_passages(
            np.array(tokens, np.uint64), np.array(source, np.uint64), span, 0.8
        )
        assert {
            pos for first, last, _ in matches for pos in range(first, last + 1)
        } == expected


def test_detects_passage_with_swapped_halves(spark):
    words = make_text(1, 80).split(" ")
    swapped = " ".join(words[40:] + words[:40])
    rows = find_repeated_passages(
        make_corpus_df(spark, {1: make_text(1, 80), 2: swapped})
    ).collect()
    assert [(row.doc_id, row.start, row.end, row.similarity) for row in rows] == [
        (2, 0, len(swapped.encode()), 0.9)
    ]


def test_high_recall_for_reordered_copies_embedded_in_other_text(spark):
    corpus = {}
    for seed in range(200):
        words = make_text(seed, 90).split(" ")
        reordered = " ".join(words[60:] + words[30:60] + words[:30])
        for doc_id, passage in ((seed, make_text(seed, 90)), (1000 + seed, reordered)):
            corpus[doc_id] = (
                f"{make_text(2000 + doc_id, 100)} {passage} {make_text(4000 + doc_id, 100)}"
            )
    matched_ids = {
        row.doc_id
        for row in find_repeated_passages(make_corpus_df(spark, corpus)).collect()
    }
    assert len(matched_ids) >= 0.99 * 200
    assert min(matched_ids) >= 1000


def test_detects_exact_and_near_duplicates_but_not_short_or_dissimilar_passages(spark):
    min_length_text = make_text(1, 50)
    short_text = make_text(2, 49)
    long_text = make_text(3, 120)
    words = long_text.split(" ")
    positives = {
        2: min_length_text,
        3: replace_words(long_text, 60),
        4: " ".join([*words[:60], "two", "more", *words[60:]]),
    }
    negatives = {5: short_text, 6: replace_words(long_text, *range(5, 120, 12))}
    corpus = {
        1: f"{min_length_text} x {short_text} y {long_text}",
        7: f"{make_text(70, 80)} " * 2,
    }
    corpus |= {
        n: f"{make_text(10 + n, 30)} {passage} {make_text(20 + n, 30)}"
        for n, passage in (positives | negatives).items()
    }
    rows = find_repeated_passages(make_corpus_df(spark, corpus)).collect()
    assert {row.doc_id for row in rows} == set(positives)
    matches = {row.doc_id: row for row in rows if row.source_id == 1}
    assert {
        n: corpus[n].encode()[row.start : row.end].decode()
        for n, row in matches.items()
    } == positives
    assert {n: row.similarity for n, row in matches.items()} == {
        2: 1.0,
        3: 111 / 121,
        4: 112 / 122,
    }


def test_high_recall_for_min_length_passages_at_similarity_threshold(spark):
    corpus = {n: make_text(n, 50) for n in range(300)} | {
        1000 + n: replace_words(make_text(n, 50), 25) for n in range(300)
    }
    matched_ids = {
        row.doc_id
        for row in find_repeated_passages(make_corpus_df(spark, corpus)).collect()
    }
    assert min(matched_ids) >= 1000
    assert len(matched_ids) >= 0.94 * 300


def test_removes_all_exact_duplicates_despite_earlier_partial_copies(spark):
    rng, corpus = random.Random(0), {}
    for seed in range(20):
        words = make_text(seed, 60).split(" ")
        for start in range(0, 13, 4):
            excerpt = " ".join(words[start : start + 48])
            corpus[len(corpus)] = (
                f"{make_text(1000 + len(corpus), 10)} {excerpt} {make_text(2000 + len(corpus), 10)}"
            )
    partial_copies = dict(corpus)
    for _ in range(120):
        corpus[len(corpus)] = (
            f"{make_text(3000 + len(corpus), 5)} {make_text(rng.randrange(20), 60)} {len(corpus)}"
        )
    rows = index_by_id(
        remove_repeated_passages(
            make_corpus_df(spark, corpus), PassageSettings(block_bytes=8000)
        )
    )
    seen = set()
    assert {doc_id: rows[doc_id].text for doc_id in partial_copies} == partial_copies
    for doc_id in sorted(corpus):
        assert not seen & set(word_windows(rows[doc_id].text, 50))
        seen |= set(word_windows(corpus[doc_id], 50))


def test_earlier_partial_copies_do_not_reduce_near_duplicate_recall(spark):
    partial_copies, full_copies = {}, {}
    for seed in range(60):
        passage = make_text(seed, 60)
        for text in (passage, replace_words(passage, 30)):
            for start in range(0, 13, 2):
                excerpt = " ".join(text.split(" ")[start : start + 48])
                partial_copies[len(partial_copies)] = (
                    f"{make_text(1000 + len(partial_copies), 10)} {excerpt} {make_text(3000 + len(partial_copies), 10)}"
                )
        full_copies |= {
            10_000 + seed: passage,
            20_000 + seed: replace_words(passage, 30),
        }
    baseline_ids, ids_with_partials = (
        {
            row.doc_id
            for row in find_repeated_passages(make_corpus_df(spark, corpus)).collect()
        }
        for corpus in (full_copies, partial_copies | full_copies)
    )
    assert len(ids_with_partials) >= len(baseline_ids) >= 58
    assert ids_with_partials >= baseline_ids and min(ids_with_partials) >= 20_000


def test_checks_every_candidate_when_all_passage_shingles_are_frequent(spark):
    passage, corpus = make_text(1, 60), {}
    for doc_id in range(600):
        start = doc_id % 13
        excerpt = " ".join(
            (passage, replace_words(passage, 30))[doc_id % 2].split(" ")[
                start : start + 48
            ]
        )
        corpus[doc_id] = (
            f"{make_text(1000 + doc_id, 10)} {excerpt} {make_text(3000 + doc_id, 10)}"
        )
    corpus |= {700: passage, 701: replace_words(passage, 30)}
    rows = find_repeated_passages(make_corpus_df(spark, corpus)).collect()
    assert [(row.doc_id, row.source_id, row.similarity) for row in rows] == [
        (701, 700, 51 / 61)
    ]


def test_removes_nearly_all_duplicates_in_templated_documents(spark):
    corpus = make_templated_corpus(600)
    expected = find_near_duplicate_word_positions(corpus)
    rows = index_by_id(remove_repeated_passages(make_corpus_df(spark, corpus)))
    removed = {
        (doc_id, pos)
        for doc_id, row in rows.items()
        for start, end in row.spans
        for pos in range(
            corpus[doc_id].encode()[:start].count(b" "),
            corpus[doc_id].encode()[:end].count(b" ") + 1,
        )
    }
    expected_ids, actual_ids = (
        {doc_id for doc_id, _ in positions} for positions in (expected, removed)
    )
    assert len(expected_ids) > 400
    assert len(actual_ids & expected_ids) >= 0.98 * len(expected_ids)
    assert len(removed & expected) >= 0.95 * len(expected)
    assert removed <= expected


def test_candidate_pairs_scale_linearly_for_templated_documents(spark, monkeypatch):
    original_verify = substring_dedup._verify
    pair_counts = []

    def count_and_verify(candidates_df, *args):
        pair_counts[-1] += candidates_df.count()
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(substring_dedup, "_verify", count_and_verify)
    for n_docs in (500, 2000):
        pair_counts.append(0)
        find_repeated_passages(make_corpus_df(spark, make_templated_corpus(n_docs)))
    assert pair_counts[1] < 1.5 * 4 * pair_counts[0]


def test_removes_all_exact_duplicates_across_long_repetitive_documents(spark):
    rng = random.Random(0)
    sentences = [make_text(i, 7) for i in range(6)]

    def make_repetitive_text(seed):
        parts = rng.choices(sentences, k=4000)
        parts[::40] = [make_text(1000 * seed + i, 12) for i in range(100)]
        return " ".join(parts)

    corpus = {
        1: make_repetitive_text(1),
        2: make_repetitive_text(2),
        3: "ha " * 30_000,
        4: f"{'ha ' * 20_000}ho {'ha ' * 20_000}",
    }
    rows = index_by_id(remove_repeated_passages(make_corpus_df(spark, corpus)))
    assert (rows[1].text, rows[3].text) == (corpus[1], corpus[3])
    for doc_id in (2, 4):
        assert not set(word_windows(rows[doc_id].text, 50)) & set(
            word_windows(corpus[doc_id - 1], 50)
        )
        assert rows[doc_id].spans
    assert rows[4].text.split() == ["ho"]


def test_preserves_columns_and_drops_emptied_documents_on_edge_cases(spark):
    corpus = make_edge_case_corpus()
    docs_df = make_dirty_corpus_df(spark, corpus).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    deduplicated_df = deduplicate_passages(docs_df)
    rows = index_by_id(deduplicated_df)
    expected = {doc_id: text for doc_id, text in corpus.items() if doc_id not in (7, 8)}
    expected |= {
        doc_id: corpus[doc_id].replace(make_text(1, 70), "") for doc_id in (15, 2**62)
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {doc_id: row.text for doc_id, row in rows.items()} == expected
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in rows.values()
    )
    assert {row.spans for row in rows.values()} == {"clash"}


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus_df(spark, {})).collect() == []
