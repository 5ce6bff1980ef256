import random
import re

import pyarrow.parquet as pq
import pytest

from courtline.llm.line_dedup import LineSettings, add_batch, remove_repeated_lines
from courtline.llm.line_index import LineIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    make_dirty_corpus_df,
    index_by_id,
    make_corpus_df,
    make_edge_case_corpus,
    make_text,
)

FOOTER = "Made-up footer of exactly forty létters."


def results(df):
    return {
        doc_id: (row.n_lines, row.dropped, row.text)
        for doc_id, row in index_by_id(df).items()
    }


def pages(count):
    rng = random.Random(0)
    lines = [make_text(seed, 9) for seed in range(40)]
    return {
        doc_id: "\n".join(rng.choices(lines, range(40, 0, -1), k=rng.randrange(6)))
        for doc_id in range(count)
    }


def make_line_hashes_df(spark, *hash_rank_pairs):
    values = ", ".join(
        f"({line_hash}L, {line_hash}L, {rank}L)" for line_hash, rank in hash_rank_pairs
    )
    return spark.sql(f"SELECT * FROM VALUES {values} AS lines(high, low, rank)")


def entries(run):
    rows = pq.read_table(run.location.removeprefix("file:")).to_pylist()
    return sorted((row["high"], row["n_documents"], row["keeper"]) for row in rows)


def test_handles_edge_case_documents(spark):
    rare_line = make_text(1, 12)
    short_line = FOOTER[:-1]
    variants = [
        FOOTER,
        f" \t{FOOTER}\r",
        FOOTER.replace("M", "m"),
        f"{FOOTER}\n{FOOTER}",
        f"{FOOTER}\x0b\n\n{FOOTER}",
    ]
    corpus = make_edge_case_corpus() | {
        30 + i: f"{short_line}\n{variant}\n" for i, variant in enumerate(variants)
    }
    corpus |= {
        20: FOOTER.replace("é", "É"),
        21: f"\xa0{FOOTER}",
        22: f"{FOOTER}\n" * 30_000,
        -(2**63): FOOTER,
    }
    corpus |= dict.fromkeys(range(40, 44), f"{rare_line}\n{rare_line}")
    actual = results(remove_repeated_lines(make_dirty_corpus_df(spark, corpus)))
    assert actual == brute_force.remove_duplicate_lines(corpus)
    assert {doc_id for doc_id, (_, dropped, _) in actual.items() if dropped} == {
        -(2**63),
        22,
        30,
        31,
        32,
        33,
    }
    assert (actual[0], actual[-(2**63)], actual[33]) == (
        (1, [], ""),
        (1, [0], ""),
        (4, [1, 2], f"{short_line}\n"),
    )


@pytest.mark.parametrize(
    ("n_batches", "settings"),
    [(1, LineSettings()), (4, LineSettings(0, 3, keep_first=True))],
)
def test_dedup_is_independent_of_batch_count_and_uses_no_python_udfs(
    spark, capsys, n_batches, settings
):
    deduped_df = remove_repeated_lines(
        make_corpus_df(spark, pages(70)), settings, n_batches
    )
    assert results(deduped_df) == brute_force.remove_duplicate_lines(
        pages(70), **vars(settings)
    )
    deduped_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_incremental_dedup_matches_full_recompute_and_is_idempotent(spark, tmp_path):
    corpus = pages(60)
    settings = LineSettings(keep_first=True)
    index_dir = str(tmp_path / "it's an index")
    for batch_no in (0, 1, 1, 2):
        batch = {
            doc_id: text for doc_id, text in corpus.items() if doc_id // 20 == batch_no
        }
        cumulative_corpus = {
            doc_id: text for doc_id, text in corpus.items() if doc_id // 20 <= batch_no
        }
        expected = brute_force.remove_duplicate_lines(
            cumulative_corpus, keep_first=True
        )
        assert results(
            add_batch(make_corpus_df(spark, batch), index_dir, batch_no, settings)
        ) == {doc_id: expected[doc_id] for doc_id in batch}
    with pytest.raises(ValueError, match="batch 3 must be added before"):
        add_batch(make_corpus_df(spark, {}), index_dir, 4, settings)
    with pytest.raises(ValueError, match="other settings"):
        add_batch(make_corpus_df(spark, {}), index_dir, 3)


def test_index_compacts_runs_by_level_and_skips_redundant_entries(
    spark, tmp_path, capsys
):
    index = LineIndex(spark, str(tmp_path), min_documents=2, fan_in=2)
    run_ranges = []
    (tmp_path / "run-0-9-8-unfinished").mkdir()
    for batch_no in range(5):
        index.add(
            make_line_hashes_df(
                spark, (1, 100 - batch_no), (2, batch_no), (10 + batch_no, batch_no)
            ),
            batch_no,
        )
        run_ranges.append([(run.first, run.end) for run in index.runs()])
    assert run_ranges == [
        [(0, 1)],
        [(0, 2)],
        [(0, 2), (2, 3)],
        [(0, 4)],
        [(0, 4), (4, 5)],
    ]
    assert entries(index.runs()[-1]) == [(2, 1, 4), (14, 1, 4)]
    assert sorted((row.high, row.keeper) for row in index.repeated().collect()) == [
        (1, 100),
        (2, 4),
    ]
    index.repeated().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert not spark.catalog.listTables(pattern="line_run_*")


def test_handles_empty_corpus(spark):
    assert remove_repeated_lines(make_corpus_df(spark, {}), n_batches=2).collect() == []
