"""Cross-document deduplication of boilerplate lines, such as menus and footers, using built-in Spark functions only.

Lines are compared by a 128-bit hash of their key. Hashes are added to a :class:`~courtline.llm.line_index.LineIndex`
in batches, so a corpus can grow incrementally without rereading earlier documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.documents import ascii_lower, texts, window_starts
from courtline.llm.execution import broadcast_if_small
from courtline.llm.line_index import LINE_HASH_COLUMNS, LineIndex
from courtline.operators.relational import evaluate_once, join_aggregate
from courtline.storage.filesystem import join_path, glob_paths, touch
from courtline.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

_WHITESPACE_CHARS = " \t\n\v\f\r"
_ROW_BYTES, _LINE_NUMBER_BYTES = 64, 4


@dataclass(frozen=True)
class LineSettings:
    """Settings for line deduplication.

    A key of at least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in
    the document with the largest id, or the smallest if ``keep_first`` is set. A line's key is the line with
    ASCII whitespace trimmed and ASCII letters lowercased.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_first: bool = False


def remove_repeated_lines(
    docs: DataFrame, settings: LineSettings = LineSettings(), n_batches: int = 5
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, zero-based ``dropped`` line numbers and deduplicated ``text``.

    The corpus is added to a scratch index in ``n_batches`` id ranges, starting with the ids that take precedence,
    and is then deduplicated against the full index. The result does not depend on the number of batches.

    Lines are split on line feeds, and a null or empty text is one empty line. A line repeated within a document
    counts once, and its copies there are all kept or all dropped. Long texts are processed in full. Rows with a null
    id are dropped, rows are deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    if n_batches < 1:
        raise ValueError(f"a corpus is at least one batch, got {n_batches}")
    docs = texts(docs)
    lines, rank_bounds = materialize_with_metrics(
        _hash_lines(docs, settings), low=F.min("rank"), high=F.max("rank")
    )
    min_rank = rank_bounds["low"] or 0
    max_rank = rank_bounds["high"] or 0
    boundaries = (
        min_rank + (max_rank - min_rank) * i // n_batches for i in range(1, n_batches)
    )
    line_batch_no = sum(
        ((F.col("rank") < boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    index = LineIndex(
        docs.sparkSession,
        scratch_folder(docs.sparkSession, "line-index"),
        settings.min_documents,
    )
    for batch_no in range(n_batches):
        index.add(lines.filter(line_batch_no == batch_no), batch_no)
    return _drop_duplicate_lines(docs, lines, index)


def add_batch(
    docs: DataFrame,
    index_folder: str,
    batch_no: int,
    settings: LineSettings = LineSettings(),
) -> DataFrame:
    """Add new documents to a persistent index and return them deduplicated as in :func:`remove_repeated_lines`.

    They are deduplicated against all batches so far. Earlier batches are not reprocessed, so prefer ``keep_first``
    when ids are increasing. Ids must be unique across batches. Batches are numbered from 0, as in
    ``foreachBatch``, and replaying one does not double-count. An index's settings are fixed by its first batch.
    """
    spark, docs = docs.sparkSession, texts(docs)
    marker = f"_settings-{settings.min_chars}-{settings.min_documents}-{'first' if settings.keep_first else 'last'}"
    if conflicting_markers := set(glob_paths(spark, index_folder, "_settings-*")) - {
        marker
    }:
        raise ValueError(
            f"the index {index_folder} was built with other settings: {conflicting_markers.pop()}"
        )
    touch(spark, join_path(index_folder, marker))
    lines = materialize(_hash_lines(docs, settings))
    index = LineIndex(spark, index_folder, settings.min_documents)
    index.add(lines, batch_no)
    return _drop_duplicate_lines(docs, lines, index)


def _lines() -> Column:
    return F.split("text", "\n")


def _hash_lines(docs: DataFrame, settings: LineSettings) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and hash for lines of at least ``min_chars``. The highest ``rank`` keeps a line."""
    stripped = F.transform(
        _lines(), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )
    lines = docs.select("doc_id", F.posexplode(stripped).alias("line_no", "line"))
    keyed = lines.filter(F.length("line") >= settings.min_chars).withColumn(
        "key", ascii_lower("line")
    )
    hash_columns = (
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(LINE_HASH_COLUMNS)
    )
    rank = F.bitwise_not("doc_id") if settings.keep_first else F.col("doc_id")
    return keyed.select("doc_id", "line_no", rank.alias("rank"), *hash_columns)


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    duplicates = join_aggregate(
        lines, index.repeated(), LINE_HASH_COLUMNS, "inner"
    ).filter("rank <> keeper")
    duplicates, metrics = materialize_with_metrics(
        duplicates.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("line_no")).alias("dropped")
        ),
        n_bytes=F.sum(_ROW_BYTES + _LINE_NUMBER_BYTES * F.size("dropped")),
    )
    rows = docs.join(
        broadcast_if_small(duplicates, metrics["n_bytes"] or 0), "doc_id", "left"
    )
    rows = evaluate_once(
        rows.withColumn("dropped", F.coalesce("dropped", F.array())), lines=_lines()
    )
    retained_lines = F.transform(
        F.array_except(window_starts(F.col("lines"), 1), "dropped"),
        lambda pos: F.get("lines", pos),
    )
    n_lines = F.size("lines").cast("long").alias("n_lines")
    return rows.select(
        "doc_id", n_lines, "dropped", F.array_join(retained_lines, "\n").alias("text")
    )
