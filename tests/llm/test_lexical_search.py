import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline.llm.arrays import ByteStringArray
from courtline.llm.lexical_search import ScoreSettings, SearchIndex
from courtline.llm.max_sketch import (
    IMPACT_PER_LEVEL,
    MAX_IMPACT,
    fold,
    hash_terms,
    lookup_impact_bounds,
)
from courtline.llm.ranking import TopKRanker
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_corpus_df,
    make_corpus_df,
    make_edge_case_corpus,
    make_text,
)

IMPACTS = st.dictionaries(st.integers(0, 19), st.integers(1, MAX_IMPACT), min_size=1)


def hits(df):
    return sorted(map(tuple, df.collect()))


def make_skewed_texts(seed, count, word_limit):
    rng = random.Random(seed)
    vocabulary = make_text(0, 3000).split(" ")
    cum_weights = np.cumsum([1 / rank for rank in range(1, 3001)]).tolist()
    return {
        i: " ".join(
            rng.choices(
                vocabulary, cum_weights=cum_weights, k=rng.randrange(word_limit)
            )
        )
        for i in range(count)
    }


@settings(deadline=None)
@given(st.lists(IMPACTS, min_size=1, max_size=5), st.sampled_from([0.1, 1, 4]))
def test_sketch_never_underestimates_impact(documents, cells_per_term):
    hashes = hash_terms(ByteStringArray.of(pa.array(map(str, range(20)))))
    terms, impacts = np.array(
        [pair for document in documents for pair in document.items()]
    ).T
    sketches = fold(
        hashes[:, terms], impacts, np.array(list(map(len, documents))), cells_per_term
    )
    exact_impacts = [
        [document.get(term, 0) for document in documents] for term in range(20)
    ]
    assert (
        lookup_impact_bounds(sketches, hashes).astype(int) * IMPACT_PER_LEVEL
        >= exact_impacts
    ).all()


def test_scores_match_hand_computed_values(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path)).write(
        make_corpus_df(spark, {1: "Cat, cat; dog", 2: "dog", 3: "?"})
    )
    cat_idf, dog_idf = 693, 182
    assert hits(index.search(make_corpus_df(spark, {7: "cat dog DOG"}, "item_id"))) == [
        (
            7,
            1,
            1,
            cat_idf * (2 * 10**9 // (2000 + 8 * 137))
            + 2 * dog_idf * (10**9 // (1000 + 8 * 137)),
        ),
        (7, 2, 2, 2 * dog_idf * (10**9 // (1000 + 8 * 62))),
    ]


def test_handles_edge_case_documents_and_queries(spark, tmp_path):
    corpus = make_edge_case_corpus() | dict.fromkeys(range(100, 130), "tied copies")
    queries = {
        1: make_text(1, 20),
        2: "ONE one, two!",
        3: "École İ 中文",
        4: None,
        5: "",
        6: "unheard",
        7: "copies",
    }
    queries[8] = corpus[15]
    queries_df = make_dirty_corpus_df(spark, queries).selectExpr(
        "*", "doc_id AS item_id", "1 AS term", "1 AS score"
    )
    hits_df = (
        SearchIndex(spark, str(tmp_path))
        .write(make_dirty_corpus_df(spark, corpus))
        .search(queries_df)
    )
    assert hits_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert hits(hits_df) == brute_force.top_k_documents(corpus, queries)
    assert [doc_id for item_id, _, doc_id, _ in hits(hits_df) if item_id == 7] == list(
        range(100, 110)
    )


def test_ranking_is_exact_with_sketch_collisions_multiple_query_blocks_and_string_ids(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    corpus = make_skewed_texts(1, 300, 200)
    queries = make_skewed_texts(2, 30, 12)
    index = SearchIndex(spark, str(tmp_path)).write(
        make_corpus_df(spark, corpus), ScoreSettings(cells_per_term=0.3)
    )
    queries_df = make_corpus_df(spark, queries, "item_id").withColumn(
        "item_id", F.concat(F.lit("q"), "item_id")
    )
    expected = brute_force.top_k_documents(
        corpus, {f"q{item_id}": text for item_id, text in queries.items()}, k=3
    )
    assert hits(index.search(queries_df, k=3, block_bytes=2500)) == expected


def test_upper_bounds_prune_most_candidates_before_rescoring(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path)).write(
        make_corpus_df(spark, make_skewed_texts(1, 2000, 200))
    )
    query_terms = [
        sorted(set(text.split()))
        for text in make_skewed_texts(2, 20, 12).values()
        if text
    ]
    weights = [[1000] * len(terms) for terms in query_terms]
    ranker = TopKRanker(
        pa.record_batch(
            {
                "item_id": range(len(query_terms)),
                "terms": query_terms,
                "weights": weights,
            }
        ),
        k=10,
    )
    ranker.search(index.read().toArrow().combine_chunks().to_batches()[0])
    assert 0 < ranker.n_rescored < 0.05 * 2000 * len(query_terms)


def test_missing_index_raises_and_empty_inputs_return_no_hits(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    queries_df = make_corpus_df(spark, {1: "word"}, "item_id")
    with pytest.raises(FileNotFoundError):
        index.search(queries_df)
    assert index.write(make_corpus_df(spark, {})).search(queries_df).collect() == []
    assert (
        index.write(make_corpus_df(spark, {1: None, 2: "?"}))
        .search(queries_df)
        .collect()
        == []
    )
    assert (
        index.write(make_corpus_df(spark, {1: "word"}))
        .search(queries_df.limit(0))
        .collect()
        == []
    )
