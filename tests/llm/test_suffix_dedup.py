import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.llm.hashing import GOLDEN_RATIO
from courtline.llm.suffix_dedup import SuffixSettings, remove_repeated_bytes
from courtline.llm.suffix_sort import SuffixComparator, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_corpus_df,
    index_by_id,
    make_corpus_df,
    make_edge_case_corpus,
    make_text,
)


def assert_sorted(content, depth, bucket_size, **options):
    suffixes = np.arange(len(content) - depth + 1)
    sorted_suffixes, ties = sort_suffixes(
        np.frombuffer(content, np.uint8),
        suffixes,
        suffixes // bucket_size,
        depth,
        **options,
    )
    keys = sorted(
        (start // bucket_size, content[start : start + depth], start)
        for start in suffixes.tolist()
    )
    assert sorted_suffixes.tolist() == [start for *_, start in keys]
    assert ties.tolist() == [
        i > 0 and key[:2] == keys[i - 1][:2] for i, key in enumerate(keys)
    ]


def assert_matches_brute_force(docs_df, corpus, suffix_settings):
    rows = index_by_id(remove_repeated_bytes(docs_df, suffix_settings))
    actual = {
        doc_id: ([tuple(span) for span in row.spans], bytes(row.kept))
        for doc_id, row in rows.items()
    }
    assert actual == brute_force.find_duplicate_bytes(corpus, suffix_settings.min_bytes)
    assert all(
        row.n_bytes == len(brute_force.encode_utf8(corpus[doc_id]))
        for doc_id, row in rows.items()
    )


def test_common_extensions_stop_at_first_mismatch_or_max_depth():
    comparator = SuffixComparator(np.frombuffer(b"abababcababab", np.uint8), depth=5)
    assert comparator.common_extensions(
        np.array([0, 0, 0, 2]), np.array([1, 2, 7, 4])
    ).tolist() == [0, 4, 5, 2]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 97, 255]), max_size=150),
    st.integers(1, 12),
    st.integers(1, 200),
)
def test_mergesort_is_stable_within_each_bucket(values, depth, bucket_size):
    assert_sorted(bytes(values), depth, bucket_size)


def test_sort_detects_hash_collisions_and_retries():
    content = bytes(random.Random(0).choices(b"ab", k=400))
    # With base 1, the hash is the sum of the bytes, so all anagrams collide.
    for bucket_size in (2, 400):
        assert_sorted(content, 8, bucket_size, bases=[1, GOLDEN_RATIO])
        with pytest.raises(RuntimeError, match="collided"):
            assert_sorted(content, 8, bucket_size, bases=[1])


def test_edge_case_documents_match_brute_force(spark):
    assert_matches_brute_force(
        make_dirty_corpus_df(spark, make_edge_case_corpus()),
        make_edge_case_corpus(),
        SuffixSettings(),
    )


def test_matches_require_fifty_bytes_and_do_not_span_document_boundaries(spark):
    digits = "".join(f"{i:02}" for i in range(25))
    corpus = {
        1: digits[:25],
        2: digits[25:],
        3: f"<{digits}>{digits}",
        4: f"[{digits[:49]}]",
        5: f"({digits})",
    }
    corpus |= {6: "x" * 49 + "é", 7: "x" * 49 + "è"}
    actual = {
        doc_id: bytes(row.kept)
        for doc_id, row in index_by_id(
            remove_repeated_bytes(make_corpus_df(spark, corpus))
        ).items()
    }
    assert actual == {doc_id: text.encode() for doc_id, text in corpus.items()} | {
        5: b"()",
        7: b"\xa8",
    }


@pytest.mark.parametrize(("min_bytes", "crowd"), [(50, 1000), (50, 3), (13, 5)])
def test_multiple_blocks_and_skewed_anchors_match_brute_force(spark, min_bytes, crowd):
    rng = random.Random(min_bytes + crowd)
    parts = [make_text(seed, rng.randint(1, 12)) for seed in range(12)] + [
        "a",
        "b",
        "ab" * 20,
        "\x00" * 30,
    ]
    corpus = {
        doc_id: "".join(rng.choices(parts, k=rng.randrange(12)))
        for doc_id in rng.sample(range(9999), 300)
    }
    assert_matches_brute_force(
        make_corpus_df(spark, corpus),
        corpus,
        SuffixSettings(min_bytes, block_bytes=4000, crowd=crowd),
    )


@pytest.mark.parametrize("corpus", [{}, {1: None, 2: ""}])
def test_handles_empty_corpus_and_null_or_empty_text(spark, corpus):
    assert_matches_brute_force(make_corpus_df(spark, corpus), corpus, SuffixSettings())
