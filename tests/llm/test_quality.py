import random

import pytest

from courtline.llm import quality
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_corpus_df,
    index_by_id,
    make_corpus_df,
    make_edge_case_corpus,
    make_text,
)

SAMPLES = {
    1: make_text(1, 50),
    2: make_text(2, 49),
    3: f"{make_text(3, 15)} {make_text(4, 30)} {make_text(3, 15)}",
    4: f"{make_text(3, 15)} {make_text(4, 29)} {make_text(3, 15)}",
    5: make_text(5, 60).replace(" ", "# "),
    6: " ".join(map(str, range(1000, 1060))),
    7: f"{make_text(7, 45)} {' '.join(map(str, range(1000, 1015)))}",
    8: None,
}


def test_metrics_match_brute_force_for_edge_case_rows(spark):
    rng = random.Random(0)
    noisy_docs = {
        100 + n: "".join(rng.choices(["a ", "b ", "A", "\n", "\r", "é", "|", "1"], k=n))
        for n in range(150)
    }
    docs_df = make_dirty_corpus_df(spark, make_edge_case_corpus() | noisy_docs)
    metric_names = list(brute_force.compute_quality_metrics(""))
    actual = [
        tuple(row)
        for row in quality.build_ledger(docs_df)
        .select("doc_id", *metric_names)
        .collect()
    ]
    expected = [
        (row.doc_id, *brute_force.compute_quality_metrics(row.text).values())
        for row in docs_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_policies_and_ablations_require_only_the_persisted_ledger(spark, tmp_path):
    ledger_df = quality.write_ledger(
        make_corpus_df(spark, SAMPLES), str(tmp_path / "ledger")
    )
    retained_ids = [
        sorted(index_by_id(quality.apply_policy(ledger_df, policy).filter("kept")))
        for policy in quality.POLICIES
    ]
    assert retained_ids == [[1, 3, 5, 6, 7], [1, 3, 7], [1, 3]]
    ablation_stats = {
        (row.policy, row.rule): tuple(row)[2:]
        for row in quality.ablations(ledger_df).collect()
    }
    assert len(ablation_stats) == 2 + 6 + 10
    assert ablation_stats["v1-base", "too_short"] == (5, 2, 2, 49, 0)
    assert ablation_stats["v2-standard", "mostly_without_letters"] == (3, 1, 1, 60, 0)
    assert ablation_stats["v3-strict", "mostly_without_letters"] == (2, 1, 0, 0, 1 << 8)


def test_filter_preserves_input_columns(spark):
    docs_df = make_dirty_corpus_df(spark, SAMPLES)
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(
        (row.doc_id for row in filtered_df.filter("n_words = 'clash'").collect()),
        key=repr,
    ) == [1, 1, 3, 7, None]


def test_handles_empty_corpus(spark, tmp_path):
    ledger_df = quality.write_ledger(
        make_corpus_df(spark, {}), str(tmp_path / "ledger")
    )
    assert ledger_df.collect() == quality.ablations(ledger_df).collect() == []


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="unknown rules"):
        quality.Policy("v9", ("too_shrot",))
