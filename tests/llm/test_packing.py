import json
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.llm import tokens
from courtline.llm.best_fit import plan_runs
from courtline.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from courtline.llm.queries import sequence_encoding, store_encoding
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_corpus_df,
    make_corpus_df,
    make_edge_case_corpus,
    make_text,
)

FRAGMENTS = [
    *"  \n\n\r\t'.,-=1aséΣ🙂̸́\xa0 \x85\x1c",
    "The",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def encode_to_dict(encoding, texts):
    encoded_texts = []
    for _, token_ids, lengths in encoding.encode(pa.array(texts, pa.string())):
        encoded_texts += [
            doc_tokens.tolist()
            for doc_tokens in np.split(token_ids, np.cumsum(lengths)[:-1])
        ]
    return dict(enumerate(encoded_texts))


def test_special_token_literal_encodes_to_its_id_unless_plain_specials_is_set():
    texts = ["one <|endoftext|> two"]
    assert encode_to_dict(sequence_encoding(), texts) == {0: [505, 220, 50256, 734, 0]}
    assert encode_to_dict(store_encoding(), texts) == {0: [637, 49407, 1237, 1]}
    assert (
        50256
        not in encode_to_dict(replace(sequence_encoding(), plain_specials=True), texts)[
            0
        ]
    )


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("make_encoding", [sequence_encoding, store_encoding])
def test_chunked_encoding_matches_full_text_encoding_even_when_cache_is_full(
    make_encoding, plain, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50_000)
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 3000)
    rng = random.Random(0)
    encoding = replace(make_encoding(), plain_specials=plain)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)]
    assert encode_to_dict(encoding, texts) == brute_force.tokenize_corpus(
        dict(enumerate(texts)), encoding
    )


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(sequence_encoding().definition) | {
        "normalizer": {"type": "Prepend", "prepend": "x"}
    }
    encoding = tokens.Encoding(json.dumps(definition), 0)
    texts = ["one two three", "", make_text(0, 30)]
    assert encode_to_dict(encoding, texts) == brute_force.tokenize_corpus(
        dict(enumerate(texts)), encoding
    )


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40))
def test_plan_runs_matches_per_item_best_fit(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=120))
    bin_loads = Counter()
    for run in plan_runs(Counter(lengths), capacity):
        for position in range(run.n_items):
            bin_id = run.first_bin + position // run.per_bin
            assert bin_loads[bin_id] == run.filled + position % run.per_bin * run.length
            bin_loads[bin_id] += run.length
    assert sorted(bin_loads.values()) == brute_force.best_fit_loads(lengths, capacity)


def test_plan_stays_small_at_trillion_chunk_scale():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**9) + 1 for length in range(1, 2049)}
    runs = list(plan_runs(counts, 2048))
    assert len(runs) < 20_000
    assert sum(run.n_items for run in runs) == sum(counts.values())


def test_edge_case_documents_round_trip_through_contiguous_sequences(spark):
    corpus = make_edge_case_corpus() | {20: " the" * 255, 21: " the" * 256}
    encoding = sequence_encoding()
    capacity = 256
    assigned_df = assign_chunks_to_sequences(
        chunk_documents(make_dirty_corpus_df(spark, corpus), encoding, capacity),
        capacity,
    )
    chunks = assigned_df.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    reconstructed = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(reconstructed[chunk.doc_id])
        assert chunk.piece == 0 or chunk.length == capacity
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")
        reconstructed[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    assert reconstructed == brute_force.tokenize_corpus(corpus, encoding)
    assert [chunk.length for chunk in chunks if chunk.doc_id in (0, 20, 21)] == [
        1,
        256,
        1,
        256,
    ]
    assert sorted(sequences) == list(range(len(sequences)))
    expected_loads = brute_force.best_fit_loads(
        [chunk.length for chunk in chunks], capacity
    )
    assert sorted(row.n_tokens for row in sequences.values()) == expected_loads


@pytest.mark.parametrize("end_id", [0, 1 << 16])
def test_narrow_intermediate_dtype_preserves_token_ids(spark, end_id):
    docs_df = make_dirty_corpus_df(spark, make_edge_case_corpus())
    encoding = replace(sequence_encoding(), end_id=end_id)
    packed_df = pack_documents(docs_df, encoding, 256)
    expected_df = assign_chunks_to_sequences(
        chunk_documents(docs_df, encoding, 256), 256
    )
    assert packed_df.dtypes == expected_df.dtypes
    assert sorted(packed_df.collect()) == sorted(expected_df.collect())


def test_assignment_breaks_ties_independently_of_partitioning_and_preserves_extra_columns(
    spark,
):
    chunks_df = spark.range(500).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "IF(id % 3 = 0, 5, 1 + id % 16) AS length",
        "'x' AS rank",
        "-1 AS offset",
    )
    single_partition_rows, multi_partition_rows = (
        sorted(assign_chunks_to_sequences(chunks_df.repartition(n), 16).collect())
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert {row["rank"] for row in single_partition_rows} == {"x"}
    assert len({(row.sequence_id, row.offset) for row in single_partition_rows}) == 500


@pytest.mark.parametrize("length", ["0", "17", "NULL"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        assign_chunks_to_sequences(
            spark.sql(
                f"SELECT 1 AS doc_id, 0 AS piece, CAST({length} AS long) AS length"
            ),
            16,
        )


def test_empty_corpus_produces_no_chunks(spark):
    assert (
        assign_chunks_to_sequences(
            chunk_documents(make_corpus_df(spark, {}), sequence_encoding(), 8), 8
        ).collect()
        == []
    )
