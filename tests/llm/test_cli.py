"""Smoke tests that run every corpus CLI command on a small synthetic dataset."""

import shlex

import pytest

from courtline.llm.cli import main
from courtline.llm.url_filters import create_rule_table
from tests.llm.corpora import make_corpus_df, make_text

TOKENIZER_ARGS = "--tokenizer byte_bpe_50k.json --end-id 50256"


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    corpus = {1: make_text(1, 60), 2: make_text(1, 60), 3: "All rights reserved."}
    docs_df = make_corpus_df(spark, corpus).selectExpr(
        "*", "doc_id AS page_id", "'http://a.org/' || doc_id AS url", "text AS html"
    )
    docs_df.write.parquet(str(input_dir / "docs"))
    make_corpus_df(spark, {1: make_text(1, 10)}, "item_id").write.parquet(
        str(input_dir / "items")
    )
    create_rule_table(spark, [("block", "org", "/2")]).write.parquet(
        str(input_dir / "rules")
    )
    return input_dir


@pytest.mark.parametrize(
    ("command", "table", "condition", "count"),
    [
        ("quality", "ablations", "rule = 'too_short' AND n_regained = 1", 3),
        ("urls --rules {inputs}/rules", "", "verdict = 'block'", 1),
        ("licenses", "", "category = 'proprietary'", 1),
        ("decontaminate --benchmark {inputs}/items", "", "true", 1),
        ("dedup-documents", "", "true", 2),
        ("dedup-passages", "", "true", 2),
        ("dedup-bytes", "", "length(kept) = n_bytes", 2),
        ("dedup-lines --min-documents 2", "", "doc_id = 1 AND text = ''", 1),
        (
            "dedup-new-lines --index {inputs}/lines --batch 0 --min-documents 2",
            "",
            "size(dropped) = 1",
            1,
        ),
        ("collapse-runs", "", "size(runs) = 0", 3),
        ("shard --max-bytes 1", "shards", "shard_bytes = n_bytes", 3),
        (f"pack {TOKENIZER_ARGS}", "", "size(doc_ids) = 3", 1),
        (f"store-tokens {TOKENIZER_ARGS}", "index_list", "n_keys = 3", 1),
    ],
)
def test_command_writes_expected_output(
    spark, inputs, tmp_path, command, table, condition, count
):
    main(
        shlex.split(
            f"{command.format(inputs=inputs)} --input {inputs}/docs --output {tmp_path}/out"
        )
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / table)).filter(condition).count()
        == count
    )


def test_search_uses_prebuilt_index(spark, inputs, tmp_path):
    main(
        shlex.split(
            f"build-search-index --input {inputs}/docs --output {tmp_path}/index"
        )
    )
    main(
        shlex.split(
            f"search --index {tmp_path}/index --top 1 --input {inputs}/items --output {tmp_path}/hits"
        )
    )
    assert [
        row[:3] for row in spark.read.parquet(str(tmp_path / "hits")).collect()
    ] == [(1, 1, 1)]
