import random
from collections import Counter

import pytest

from courtline.llm.sharding import find_document, plan_shards, write_shards
from tests.llm.brute_force import split_oversized_shards, encode_utf8
from tests.llm.corpora import (
    make_dirty_corpus_df,
    make_corpus_df,
    make_edge_case_corpus,
)


def get_shard_assignments(docs_df, max_bytes):
    return dict(
        plan_shards(docs_df, max_bytes).documents.select("doc_id", "shard").collect()
    )


def test_splits_only_oversized_buckets_before_and_after_corpus_growth(spark):
    rng = random.Random(0)
    corpus = {doc_id: "é" * int(rng.paretovariate(1.1) * 8) for doc_id in range(400)}
    extended_corpus = corpus | {doc_id: "x" * 300 for doc_id in range(400, 410)}
    before, after = (
        get_shard_assignments(make_corpus_df(spark, docs), 1000)
        for docs in (corpus, extended_corpus)
    )
    assert before == split_oversized_shards(corpus, 1000)
    assert after == split_oversized_shards(extended_corpus, 1000)
    assert all(bin(after[doc_id]).startswith(bin(before[doc_id])) for doc_id in corpus)


def test_bucket_at_size_limit_is_not_split(spark):
    assert get_shard_assignments(
        make_corpus_df(spark, {1: "abc", 2: "éf", 3: None}), 6
    ) == {1: 1, 2: 1, 3: 1}


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs_df = make_dirty_corpus_df(spark, make_edge_case_corpus())
    written_rows = write_shards(docs_df, str(tmp_path), 3000).collect()
    assert sorted(
        (repr(row.doc_id), row.text or "", row.slot) for row in written_rows
    ) == sorted(
        (repr(row.doc_id), row.text or "", "clash") for row in docs_df.collect()
    )
    for shard in {row.shard for row in written_rows}:
        shard_rows = [row for row in written_rows if row.shard == shard]
        assert {row.shard_bytes for row in shard_rows} == {
            sum(len(encode_utf8(row.text)) for row in shard_rows)
        }
        assert shard_rows[0].shard_bytes <= 3000 or len(shard_rows) == 1
        assert (
            len(list((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))) == 1
        )
    assert [row.text for row in find_document(spark, str(tmp_path), 4).collect()] == [
        "Two WORDS"
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_skewed_and_null_keys_are_distributed_within_shard_size_limit(
    spark, tmp_path, set_conf, broadcast_limit
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = (
        [(doc_id, "x" * 40) for doc_id in range(200)]
        + [(7, "same" * 10)] * 200
        + [(None, "y" * 40)] * 200
        + [(8, "twice")]
    )
    written_rows = write_shards(
        make_corpus_df(spark, rows), str(tmp_path), 2000
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    bytes_by_shard = Counter()
    for row in written_rows:
        bytes_by_shard[row.shard] += row.n_bytes
    assert all(
        row.shard_bytes == bytes_by_shard[row.shard] <= 2000 for row in written_rows
    )
    assert len({row.shard for row in written_rows if row.doc_id == 8}) == 1
    assert [
        find_document(spark, str(tmp_path), doc_id).count() for doc_id in (7, 8, 9)
    ] == [201, 2, 1]


def test_handles_empty_corpus(spark, tmp_path):
    assert write_shards(make_corpus_df(spark, {}), str(tmp_path), 10).collect() == []
    assert find_document(spark, str(tmp_path), 4) is None
