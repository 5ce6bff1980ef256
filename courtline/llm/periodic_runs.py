"""Detection and collapsing of consecutive verbatim repetitions, as found in spam and looping model output.

A *run* is a maximal periodic span of words: no adjacent word extends it with the same smallest period. Runs may
overlap and nest. They are found exactly by :mod:`~courtline.llm.lcp_kruskal`. Each document is processed
independently, so there is no shuffle, and duplicate documents or common passages cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets
from courtline.llm.documents import texts
from courtline.llm.lcp_kruskal import find_runs

_REPORT_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
_WHITESPACE_BYTES = b" \t\n\v\f\r"
_TEXT_BATCH_BYTES = 200_000


@dataclass(frozen=True)
class RunSettings:
    """Detection thresholds: a run must span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if min(self.min_words, self.min_repeats) < 2:
            raise ValueError("a run has at least two words and two repeats")


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``runs`` sorted by start and period, and collapsed ``text``.

    Words are split on ASCII whitespace, compared without normalization and indexed from 0. The collapsed text drops
    every word past the first period of a run and joins the rest with single spaces. A null or empty text has no
    words and yields an empty string. A long text is processed by a single task, using memory proportional to its
    length. Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty input
    produces empty output.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, text_batch in ByteStringArray.of(batch["text"]).batches(
                _TEXT_BATCH_BYTES
            ):
                yield _collapse_batch(
                    batch["doc_id"].slice(first_row, len(text_batch.offsets) - 1),
                    text_batch,
                    settings,
                )

    return texts(docs).mapInArrow(collapse_batches, _REPORT_SCHEMA)


def summarize_runs(report: DataFrame) -> DataFrame:
    """Summarize :func:`collapse_runs` output as ``n_runs``, the run with the most repeats, and run and text checksums.

    Ties are broken by smallest start, then smallest period. The run's four columns are null if there are no runs.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    return report.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), max_by_repeats)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def _collapse_batch(
    doc_ids: pa.Array, text_batch: ByteStringArray, settings: RunSettings
) -> pa.RecordBatch:
    """Collapse runs by searching all texts as one sequence, giving each a disjoint alphabet and its own end sentinel."""
    word_bytes, n_words = text_batch.split(_WHITESPACE_BYTES)
    words = word_bytes.to_arrow()
    offsets = sizes_to_offsets(n_words)
    word_ids = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, offsets[1:], 0
    )
    symbols = np.repeat(np.arange(len(n_words)) << 32, n_words + 1) | word_ids
    raw_runs = find_runs(symbols, settings.min_words, settings.min_repeats)
    starts, lengths, periods = np.array(raw_runs, np.int64).reshape(-1, 3).T
    doc_indices = symbols[starts] >> 32
    starts = starts - doc_indices

    keep_mask = np.ones(len(words), bool)
    for drop_start, drop_end in zip(
        (starts + periods).tolist(), (starts + lengths).tolist()
    ):
        keep_mask[drop_start:drop_end] = False
    retained_words = pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    runs = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], lengths, periods], ["start", "length", "period"]
    )
    runs = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(doc_indices, minlength=len(n_words))), runs
    )
    text = pc.binary_join(retained_words, b" ").view(pa.string())
    return pa.record_batch(
        [doc_ids, n_words, runs, text], ["doc_id", "n_words", "runs", "text"]
    )
