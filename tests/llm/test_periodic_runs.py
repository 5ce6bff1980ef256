import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.llm.lcp_kruskal import find_runs
from courtline.llm.periodic_runs import RunSettings, collapse_runs, summarize_runs
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_corpus_df,
    index_by_id,
    make_corpus_df,
    make_edge_case_corpus,
    make_text,
)

BLOCKS = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=6), st.integers(1, 6)), max_size=6
)


def find_symbol_runs(symbols, min_length=24, min_repeats=3):
    return find_runs(np.array([*symbols, 0]), min_length, min_repeats)


@settings(deadline=None, max_examples=400)
@given(BLOCKS, st.integers(1, 3), st.integers(2, 24), st.integers(2, 4))
def test_finds_overlapping_and_nested_runs_exactly_once(
    blocks, n_copies, min_length, min_repeats
):
    symbols = sum((block * repeats for block, repeats in blocks), []) * n_copies
    assert find_symbol_runs(
        symbols, min_length, min_repeats
    ) == brute_force.find_periodic_runs(symbols, min_length, min_repeats)


def test_finds_all_runs_in_fibonacci_word():
    prev_word, word = [1], [1, 2]
    while len(word) < 1500:
        prev_word, word = word, word + prev_word
    assert find_symbol_runs(word, 2, 2) == brute_force.find_periodic_runs(word, 2, 2)
    assert len(find_symbol_runs(word)) == len(brute_force.find_periodic_runs(word)) > 50


def test_min_length_and_min_repeats_boundaries(spark):
    phrase = f"{make_text(1, 9)} "
    corpus = {
        1: "ha " * 24,
        2: "ha " * 23,
        3: f"so {phrase * 3}end",
        4: (phrase * 3).rsplit(" ", 2)[0],
        5: "ha Ha " * 11,
    }
    rows = index_by_id(collapse_runs(make_corpus_df(spark, corpus).coalesce(1)))
    assert {
        doc_id: [tuple(run) for run in row.runs]
        for doc_id, row in rows.items()
        if row.runs
    } == {
        1: [(0, 24, 1)],
        3: [(1, 27, 9)],
    }
    assert (rows[1].text, rows[3].text, rows[4].text) == (
        "ha",
        f"so {phrase}end",
        corpus[4],
    )


def test_handles_edge_case_documents(spark):
    rng = random.Random(0)
    corpus = {
        doc_id: text for doc_id, text in make_edge_case_corpus().items() if doc_id != 15
    }
    corpus |= {
        20: "a " * 30 + "b " * 30,
        21: ("x " * 25 + "y\n") * 4,
        22: "a b c " * 9 + "a " + "d e f g " * 9 + "d",
    }
    for doc_id in range(100, 160):
        corpus[doc_id] = "".join(
            pattern * rng.randrange(20)
            for pattern in rng.choices(["a b ", "a ", "c a b "], k=3)
        )
    rows = index_by_id(
        summarize_runs(collapse_runs(make_dirty_corpus_df(spark, corpus)))
    )
    assert {doc_id: tuple(row)[1:] for doc_id, row in rows.items()} == {
        doc_id: brute_force.run_summary(text) for doc_id, text in corpus.items()
    }
    assert tuple(rows[0])[1:6] == (0, None, None, None, None)
    assert tuple(rows[20])[1:6] == (2, 0, 30, 1, 30_000)


def test_handles_very_long_texts(spark):
    corpus = {
        1: "ha " * 150_000,
        2: f"{make_text(1, 5000)} " * 20,
        3: make_edge_case_corpus()[15],
    }
    rows = index_by_id(collapse_runs(make_corpus_df(spark, corpus)))
    assert [rows[doc_id].runs for doc_id in corpus] == [
        [(0, 150_000, 1)],
        [(0, 100_000, 5000)],
        [],
    ]
    assert [rows[doc_id].text for doc_id in corpus] == [
        "ha",
        make_text(1, 5000),
        corpus[3],
    ]


def test_handles_empty_corpus_and_rejects_invalid_settings(spark):
    assert summarize_runs(collapse_runs(make_corpus_df(spark, {}))).collect() == []
    with pytest.raises(ValueError, match="two repeats"):
        RunSettings(min_repeats=1)
