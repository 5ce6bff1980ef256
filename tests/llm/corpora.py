"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row _rank block bucket key keys start end size spans kept words tokens lines n_words n_bytes fingerprint node "
    "shard slot depth length piece ids offset part window place gone untouched failure_bits passage bigrams host rule"
).split()


def make_text(seed: int, n_words: int) -> str:
    """Generate deterministic random text that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_templated_corpus(count: int) -> dict[int, str]:
    """Generate variants of a 120-word template in which every twelfth word takes one of twelve values."""
    rng = random.Random(0)
    words = make_text(1, 120).split(" ")
    return {
        doc_id: " ".join(
            f"{word}{rng.randrange(12)}" if position % 12 == 6 else word
            for position, word in enumerate(words)
        )
        for doc_id in range(count)
    }


def make_edge_case_corpus() -> dict[int, str | None]:
    """Return null, empty, blank, short, long, repetitive, duplicate and non-ASCII texts with non-contiguous IDs."""
    shared_passage = make_text(1, 70)
    page = make_text(2, 300)
    return {
        -7: f"{make_text(3, 40)} {shared_passage}\n{make_text(4, 30)}",
        0: None,
        1: "",
        2: " \t\r\n\x0b\x0c ",
        3: "one",
        4: "Two WORDS",
        5: "two words",
        6: page,
        7: page,
        8: replace_words(page, 150),
        9: page.upper(),
        10: "a" * 700,
        11: "a" * 120 + "b",
        12: "spam and eggs " * 150,
        13: "line one\nline two\n\nline one\n \n \nline one\r\n#*$%&|<> ÉCOLE école İ ß",
        14: "中文 🙂 no break\x85 \x00nul e ́ <|endoftext|> it's  12.5% 　 x" * 4,
        15: f"{make_text(5, 12_000)} {shared_passage} {make_text(6, 12_000)}",
        2**62: f"{shared_passage} {make_text(7, 60)}",
    }


def make_corpus_df(spark: SparkSession, rows, id_col: str = "doc_id") -> DataFrame:
    """Build a three-partition DataFrame from (ID, text) pairs or an ID-to-text dict."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    return spark.createDataFrame(pa.table(columns, [id_col, "text"])).repartition(3)


def make_dirty_corpus_df(
    spark: SparkSession, corpus: dict[int, str | None]
) -> DataFrame:
    """Build a corpus DataFrame with duplicate rows, a duplicate ID with null text, null IDs and conflicting columns."""
    longest_doc_id = max(corpus, key=lambda doc_id: len(corpus[doc_id] or ""))
    dirty_rows = [
        *list(corpus.items())[:2],
        (longest_doc_id, None),
        (None, make_text(99, 80)),
        (None, None),
    ]
    return make_corpus_df(spark, [*corpus.items(), *dirty_rows]).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ``id_col``, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
