import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtline.llm.bk_tree import BKTree
from courtline.llm.components import connected_components
from courtline.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_corpus_df,
    index_by_id,
    make_corpus_df,
    make_edge_case_corpus,
)

FINGERPRINTS = (
    st.integers(0, 255)
    | st.integers(2**64 - 256, 2**64 - 1)
    | st.integers(0, 2**64 - 1)
)


@settings(deadline=None)
@given(
    st.lists(FINGERPRINTS, min_size=1, unique=True),
    st.lists(FINGERPRINTS),
    st.sampled_from([0, 1, 2, 5, 64]),
)
def test_bk_tree_radius_search_matches_brute_force(fingerprints, queries, radius):
    tree = BKTree.from_bytes(
        BKTree.of(
            np.array(fingerprints, np.uint64), np.arange(len(fingerprints))
        ).to_bytes()
    )
    actual = sorted(zip(*tree.within(np.array(queries, np.uint64), radius)))
    pairs = [(i, j) for i in range(len(queries)) for j in range(len(fingerprints))]
    assert actual == [
        (i, j) for i, j in pairs if (queries[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (900, 901),
        (901, 900),
        (902, 902),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame([*edges, (None, 5)], "a long, b long")
        ).collect()
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


@pytest.mark.parametrize(("radius", "broadcast_limit"), [(2, "10MB"), (3, "-1")])
def test_preserves_connectivity_when_dense_cluster_exceeds_tree_capacity(
    spark, set_conf, radius, broadcast_limit
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(radius)
    cluster_centers = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(900)
    )
    fingerprints = dict(
        enumerate({rng.choice(cluster_centers) ^ mask for mask in flip_masks})
    )
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges_df = find_similarity_edges(
        spark.createDataFrame(signed_rows, "node long, fingerprint long"),
        SimHashSettings(3, radius, 32),
    )
    assert brute_force.components(
        fingerprints, edges_df.collect()
    ) == brute_force.cluster_by_hamming_distance(fingerprints, radius)


def test_handles_edge_case_documents(spark):
    corpus = make_edge_case_corpus()
    rows = index_by_id(find_near_duplicate_groups(make_dirty_corpus_df(spark, corpus)))
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in corpus.items()
    }
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    assert {
        doc_id: row.component_id for doc_id, row in rows.items()
    } == brute_force.cluster_by_hamming_distance(fingerprints, 2)
    assert [rows[doc_id].component_id for doc_id in (0, 1, 2, 5, 7)] == [0, 0, 0, 4, 6]


def test_dedup_keeps_min_id_per_group_and_preserves_columns(spark):
    docs_df = make_dirty_corpus_df(
        spark, {5: "a b c d", 3: "A  B\nC D", 4: "something else", 8: None, 9: ""}
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(index_by_id(deduped_df)) == [3, 4, 8]


def test_handles_empty_corpus(spark):
    assert find_near_duplicate_groups(make_corpus_df(spark, {})).collect() == []
