"""Utilities for merging half-open ranges ``[start, end)`` and removing them from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.columns import ColumnOrName
from courtline.llm.execution import broadcast_if_small, checkpoint_and_clean_shuffles

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_ROW_BYTES, _SPAN_BYTES = 48, 32


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast(_SPANS_TYPE)


def covered(spans: ColumnOrName) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge rows of ``doc_id``, ``start`` and ``end`` into a sorted array of disjoint ``spans`` per document.

    Overlapping and adjacent ranges are merged. Rows are grouped by document, so its length bounds the work per group.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if(F.col("start") > F.col("reached")).over(doc_window)
    runs = ranges.select(
        "doc_id", "start", "end", prev_max_end.alias("reached")
    ).withColumn("run", run_id)
    bounds = F.struct(
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
    )
    merged = runs.groupBy("doc_id", "run").agg(bounds.alias("span"))
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def remove_spans(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove byte ranges from the UTF-8 texts of ``docs``.

    Replaces ``text`` with ``n_bytes`` (its original length), the merged ``spans`` and ``kept`` (the remaining bytes).
    """
    spans = checkpoint_and_clean_shuffles(merge_spans(ranges))
    estimated_bytes = (
        spans.agg(F.sum(_ROW_BYTES + _SPAN_BYTES * F.size("spans"))).first()[0] or 0
    )
    joined = docs.join(broadcast_if_small(spans, estimated_bytes), "doc_id", "left")
    joined = joined.withColumns(
        {
            "text": F.col("text").cast("binary"),
            "spans": F.coalesce("spans", empty_spans()),
        }
    )
    length = F.length("text").cast("long")
    retained_parts = F.zip_with(
        F.array_prepend("spans.end", F.lit(0).cast("long")),
        F.array_append("spans.start", length),
        lambda start, end: F.substring(
            "text", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    # Casting between binary and string preserves the raw bytes, even for partial UTF-8 characters.
    return joined.withColumns(
        {"n_bytes": length, "kept": F.array_join(retained_parts, "").cast("binary")}
    ).drop("text")
