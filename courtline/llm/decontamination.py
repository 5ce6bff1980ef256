"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in Spark functions.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A document that
contains the window contains all of its shingles, so the prefix filter needs only the rarest one as the
join key. A match is pruned if the document is shorter than the window (length filter) or has too few
words before or after the shingle (positional filter). Each remaining candidate identifies one
window-sized span, which is verified by exact comparison with the window.

The corpus is scanned once for shingle frequencies and once for matches, regardless of benchmark size. In both
scans a size-bounded Bloom filter drops nearly all irrelevant shingles, so only counts and candidates are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.bloom import apply_bloom_filter
from courtline.llm.documents import (
    PUNCTUATION_PATTERN,
    ascii_lower,
    deduplicate_by_id,
    texts,
    window_starts,
    words,
)
from courtline.llm.execution import (
    broadcast_if_small,
    checkpoint_and_clean_shuffles,
    exclude_documents,
)
from courtline.llm.spans import merge_spans, empty_spans
from courtline.operators.relational import evaluate_once, join_aggregate
from courtline.operators.skew import broadcast_limit
from courtline.storage.scratch import materialize, materialize_with_metrics

# Estimated size of a broadcast table row, excluding its text.
_ROW_BYTES = 64
_MIN_FILTER_BYTES = 64 << 10


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for benchmark overlap detection.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ``shingle_words`` and ``filter_bytes`` affect the query plan but not the result. ``filter_bytes`` caps the Bloom
    filter size and defaults to the session's broadcast threshold. Allow at least one byte per benchmark word.
    """

    window_words: int = 10
    shingle_words: int = 3
    filter_bytes: int | None = None


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, contaminated word ``spans`` and sorted matching ``item_ids``.

    ``items`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Null and empty texts have no words, and long texts are not truncated.
    Duplicate items are allowed; an item with a null id contributes to ``spans`` but not to ``item_ids``.
    Documents with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    If ``items`` is empty, every document is reported as clean; if ``docs`` is empty, the result is empty.
    """
    docs = texts(docs)
    windows = _build_windows(items, settings.window_words)
    occurrences = _find_window_occurrences(docs, windows, settings)
    matched_items = (
        occurrences.select("doc_id", "window").distinct().join(windows, "window")
    )
    item_ids = matched_items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    word_counts = docs.select(
        "doc_id",
        F.size(words("text", PUNCTUATION_PATTERN)).cast("long").alias("n_words"),
    )
    report = word_counts.join(merge_spans(occurrences), "doc_id", "left").join(
        item_ids, "doc_id", "left"
    )
    return report.withColumns(
        {
            "spans": F.coalesce("spans", empty_spans()),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the documents that contain no benchmark window, preserving all columns. See :func:`find_contamination`."""
    docs = deduplicate_by_id(docs)
    occurrences = _find_window_occurrences(
        docs.select("doc_id", "text"),
        _build_windows(items, settings.window_words),
        settings,
    )
    return exclude_documents(docs, occurrences.select("doc_id").distinct())


def _tokenize_text() -> Column:
    return words(ascii_lower("text"), PUNCTUATION_PATTERN)


def _window_text(start: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, F.col("size")), " ")


def _build_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Split items into sliding windows and return distinct rows of ``item_id``, ``window`` text and ``size`` in words."""
    tokenized = evaluate_once(
        items.select("item_id", "text"), words=_tokenize_text()
    ).filter(F.size("words") > 0)
    with_size = tokenized.withColumn(
        "size", F.least(F.size("words"), F.lit(window_words))
    )
    exploded = with_size.withColumn(
        "start", F.explode(window_starts(F.col("words"), F.col("size")))
    )
    return checkpoint_and_clean_shuffles(
        exploded.select(
            "item_id", _window_text(F.col("start")).alias("window"), "size"
        ).distinct()
    )


def _find_window_occurrences(
    docs: DataFrame, windows: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return ``doc_id``, ``window`` and the ``start`` and ``end`` word offsets of every window occurrence.

    A window shorter than ``shingle_words`` forms a single shingle, so documents are shingled at each such width.
    """
    filter_bytes = settings.filter_bytes or max(
        broadcast_limit(docs), _MIN_FILTER_BYTES
    )
    shingle_width = F.least("size", F.lit(settings.shingle_words))
    window_size = F.col("size")
    windows, window_metrics = materialize_with_metrics(
        windows.select("window", "size", shingle_width.alias("width")).distinct(),
        widths=F.collect_set("width"),
        n_shingles=F.sum(window_size - F.col("width") + 1),
        n_bytes=F.sum(F.octet_length("window") + _ROW_BYTES),
    )
    exploded_width = F.explode(
        F.lit(list(window_metrics["widths"])).cast("array<int>")
    ).alias("width")
    doc_shingles = _explode_shingles(
        evaluate_once(docs, words=_tokenize_text()).select(
            "doc_id", "words", exploded_width
        ),
        settings,
    )
    window_shingles = _explode_shingles(
        windows.withColumn("words", F.split("window", " ")), settings
    ).drop("words")
    shingle_counts = (
        apply_bloom_filter(
            doc_shingles,
            window_shingles,
            "shingle",
            window_metrics["n_shingles"] or 0,
            filter_bytes,
        )
        .groupBy("shingle")
        .count()
    )
    prefixes, prefix_metrics = materialize_with_metrics(
        _select_rarest_shingles(window_shingles, shingle_counts), count=F.count("*")
    )

    # Trim each match to the words that a window containing the shingle could cover.
    context_start = F.greatest(F.col("place") - settings.window_words + 1, F.lit(0))
    context_cols = {
        "first": context_start,
        "n_words": F.size("words"),
        "words": F.slice("words", context_start + 1, 2 * settings.window_words),
    }
    matches = apply_bloom_filter(
        doc_shingles, prefixes, "shingle", prefix_metrics["count"], filter_bytes
    ).withColumns(context_cols)
    matches = matches.join(
        broadcast_if_small(prefixes, prefix_metrics["count"] * _ROW_BYTES), "shingle"
    )
    start = F.col("place") - F.col("lead")
    n_words = F.col("n_words")
    length_filter = n_words >= window_size
    positional_filter = start.between(0, n_words - window_size)
    candidate_text = F.when(
        positional_filter, _window_text(start - F.col("first"))
    ).alias("window")
    candidates = matches.filter(length_filter & positional_filter)
    candidate_spans = candidates.select(
        "doc_id",
        candidate_text,
        start.alias("start"),
        (start + window_size).alias("end"),
    )
    return materialize(
        candidate_spans.join(
            broadcast_if_small(windows, window_metrics["n_bytes"] or 0),
            "window",
            "left_semi",
        )
    )


def _explode_shingles(df: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return one row per hashed ``shingle`` of ``width`` consecutive ``words``, with its word offset in ``place``."""
    width, position = F.col("width"), F.col("place")
    exploded = df.select(
        "*", F.explode(window_starts(F.col("words"), width)).alias("place")
    )
    tokens = (
        F.when(width > i, F.get("words", position + i))
        for i in range(settings.shingle_words)
    )
    return exploded.withColumn("shingle", F.xxhash64(*tokens))


def _select_rarest_shingles(
    window_shingles: DataFrame, shingle_counts: DataFrame
) -> DataFrame:
    """Return each window's rarest ``shingle``, its word offset in the window (``lead``) and the window ``size``.

    Windows with a shingle that is absent from the corpus cannot match and are dropped. Windows that share all
    three values generate the same candidates, so they are deduplicated to one row.
    """
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)).alias("count"),
        "shingle",
        F.col("place").alias("lead"),
    )
    rarest = (
        join_aggregate(window_shingles, shingle_counts, ["shingle"])
        .groupBy("window", "size")
        .agg(F.min(sort_key).alias("prefix"))
    )
    return (
        rarest.filter(F.col("prefix.count") > 0)
        .select("prefix.shingle", "prefix.lead", "size")
        .distinct()
    )
