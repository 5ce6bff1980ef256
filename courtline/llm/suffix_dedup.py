"""Exact substring deduplication using a distributed suffix array.

A byte is removed if it lies in a substring of length ``min_bytes`` that also occurs in a document with a smaller
id. Such substrings are adjacent in the suffix array and can be found without a global sort:

1. Every suffix is keyed by an *anchor*, a substring of its first ``min_bytes`` bytes selected by their
   content alone. Suffixes that share this prefix get the same anchor, as do most consecutive suffixes of a
   text, which are therefore shuffled together as one *segment*.
2. Segments whose anchor occurs in no other text are not shuffled. Identical texts count as one here.
3. The rest are shuffled by anchor, and each task sorts their suffixes (:mod:`~courtline.llm.suffix_sort`).
   Segments are deduplicated before and after the shuffle, so each distinct segment is sorted once.
4. A *hot* anchor, one that occurs in very many documents, would skew its task. Its distinct segments are
   exploded into individual suffixes, which a second shuffle partitions by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets, concat_ranges, runs
from courtline.llm.documents import find_exact_duplicates, texts
from courtline.llm.execution import checkpoint_and_clean_shuffles
from courtline.llm.hashing import GOLDEN_RATIO, PrefixHashes, mix
from courtline.llm.shared_keys import (
    BATCH_BYTES,
    DocumentBlock,
    count_blocks,
    map_blocks_with_shared_keys,
)
from courtline.llm.spans import remove_spans
from courtline.llm.suffix_sort import sort_suffixes

# Each row is a segment of ``size`` bytes that occurs at ``starts`` in one document, with its anchor at offset
# ``lead``. Confirmed duplicates have null ``bytes`` and pass through later stages unchanged.
_SEGMENT_SCHEMA = "key int, lead int, crowded boolean, bytes binary, size int, doc_id long, starts array<int>"


@dataclass(frozen=True)
class SuffixSettings:
    """``min_bytes`` is the minimum duplicate length to remove. The other settings affect the plan but not the result.

    Each task processes about ``block_bytes`` of text at a time, and an anchor is treated as a hot key if it
    occurs in more than ``crowd`` documents.
    """

    min_bytes: int = 50
    block_bytes: int = 2 << 20
    crowd: int = 128

    def __post_init__(self):
        if not 9 <= self.min_bytes <= 1000:
            raise ValueError("min_bytes must be between 9 and 1000")


def remove_repeated_bytes(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id``, ``n_bytes``, the removed UTF-8 byte ``spans`` and the ``kept`` bytes.

    Substrings are matched against the original input and never cross document boundaries. The earliest document
    containing a substring keeps all its occurrences, and a span may end inside a multi-byte character. Null texts
    are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Each text is processed by a single
    task, using memory proportional to its length. Rows with a null id are dropped, rows are deduplicated by id,
    other columns are ignored, and empty input produces empty output.
    """
    docs = texts(docs)
    n_blocks = count_blocks(docs, settings.block_bytes)

    def extract_anchors(batch: ByteStringArray) -> tuple[np.ndarray, np.ndarray]:
        segments = _Segments.of(batch, settings.min_bytes)
        return segments.anchors, batch.owners(segments.starts)

    def extract_shared_segments(block: DocumentBlock) -> pa.Table:
        return _find_shared_segments(block, settings)

    def find_repeats(segments: pa.Table) -> pa.Table:
        return _find_bucket_repeats(segments.drop_columns("bucket"), settings.min_bytes)

    def explode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _explode_suffixes(
                pa.table(batch), settings.min_bytes
            ).to_batches()

    def find_repeats_by_bucket(segments: DataFrame) -> DataFrame:
        bucket = F.pmod("key", F.lit(n_blocks))
        return (
            segments.withColumn("bucket", bucket)
            .groupBy("bucket")
            .applyInArrow(find_repeats, _SEGMENT_SCHEMA)
        )

    exact_duplicates = find_exact_duplicates(
        docs, start=F.lit(0), end=F.octet_length("text")
    ).filter(F.col("end") >= settings.min_bytes)
    first_pass = checkpoint_and_clean_shuffles(
        find_repeats_by_bucket(
            map_blocks_with_shared_keys(
                docs,
                exact_duplicates,
                n_blocks,
                extract_anchors,
                extract_shared_segments,
                _SEGMENT_SCHEMA,
            )
        )
    )
    is_unresolved = F.col("bytes").isNotNull()
    hot_suffixes = first_pass.filter(is_unresolved).mapInArrow(
        explode_segments, _SEGMENT_SCHEMA
    )
    repeats = first_pass.filter(~is_unresolved).unionByName(
        find_repeats_by_bucket(hot_suffixes)
    )
    starts = repeats.select("doc_id", "size", F.explode("starts").alias("start"))
    repeat_ranges = starts.select(
        "doc_id", "start", (F.col("start") + F.col("size")).alias("end")
    )
    return remove_spans(
        docs, repeat_ranges.unionByName(exact_duplicates.drop("source_id"))
    )


@dataclass(frozen=True)
class _Segments:
    """Runs of consecutive suffixes that share an anchor, for a batch of texts."""

    starts: np.ndarray
    sizes: np.ndarray
    leads: np.ndarray
    anchors: np.ndarray
    hashes: PrefixHashes

    @classmethod
    def of(cls, batch: ByteStringArray, depth: int) -> _Segments:
        positions, anchor_bytes = _find_anchor_positions(batch.data, depth)
        tail_sizes = np.minimum(np.diff(batch.offsets), depth - 1)
        positions[concat_ranges(batch.offsets[1:] - tail_sizes, tail_sizes)] = -1
        starts, counts = runs(positions)
        is_valid = positions[starts] >= 0
        starts = starts[is_valid]
        counts = counts[is_valid]
        hashes = PrefixHashes(batch.data)
        positions = positions[starts].astype(np.int64)
        anchors = mix(hashes.between(positions, positions + anchor_bytes))
        return cls(starts, counts + depth - 1, positions - starts, anchors, hashes)


def _find_anchor_positions(data: np.ndarray, depth: int) -> tuple[np.ndarray, int]:
    """Return the anchor position for each window of ``depth`` bytes, and the anchor length.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): the position of the minimal short n-gram,
    modulo half the number of n-grams. They are long, so seldom match by chance, yet rarely change between windows.
    """
    ngram_size = 7 + depth % 2
    n_candidates = (depth - ngram_size + 1) // 2
    padded = np.concatenate([data, np.zeros(depth + 8, np.uint8)])
    ngrams = np.ndarray(len(data) + 2 * n_candidates - 1, "<u8", padded, strides=(1,))
    minima = ngrams * np.uint64((GOLDEN_RATIO << 8 * (8 - ngram_size)) % 2**64)
    minima &= 0xFFFFFFFF00000000
    minima |= np.arange(len(minima), dtype=np.uint64)
    window_size = 1
    while window_size < 2 * n_candidates:
        step = min(window_size, 2 * n_candidates - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    positions = minima.astype(np.int32)
    positions -= (
        positions - np.arange(len(data), dtype=np.int32) >= n_candidates
    ) * np.int32(n_candidates)
    return positions, ngram_size + n_candidates


def _find_shared_segments(block: DocumentBlock, settings: SuffixSettings) -> pa.Table:
    """Return the segments whose anchor also occurs in another document, deduplicated within the block."""
    tables = []
    for row_offset, batch in block.texts.batches(BATCH_BYTES):
        segments = _Segments.of(batch, settings.min_bytes)
        doc_counts = block.holders(segments.anchors)
        is_shared = doc_counts > 1
        starts = segments.starts[is_shared]
        sizes = segments.sizes[is_shared]
        is_hot = doc_counts[is_shared] > settings.crowd
        keys = np.where(
            is_hot,
            mix(segments.hashes.between(starts, starts + sizes)),
            segments.anchors[is_shared],
        )
        row_indices = batch.owners(starts)
        start_lists = _to_list_array(
            starts - batch.offsets[row_indices], np.ones_like(starts)
        )
        content = ByteStringArray.gather(batch.data, starts, sizes).to_arrow()
        tables.append(
            _rows(
                keys,
                segments.leads[is_shared],
                is_hot,
                content,
                sizes,
                block.doc_ids[row_offset + row_indices],
                start_lists,
            )
        )
    return pa.concat_tables(_deduplicate_segments(pa.concat_tables(tables)))


def _find_bucket_repeats(segments: pa.Table, depth: int) -> pa.Table:
    """Return the duplicates in one bucket, plus its distinct hot-anchor segments, which are deferred to the second pass."""
    is_resolved = segments["bytes"].is_null()
    earliest, duplicates = _deduplicate_segments(
        segments.filter(pc.invert(is_resolved))
    )
    hot_segments = earliest.filter(earliest["crowded"])
    regular_segments = earliest.filter(pc.invert(earliest["crowded"]))
    return pa.concat_tables(
        [
            segments.filter(is_resolved),
            duplicates,
            hot_segments,
            _find_repeated_suffixes(regular_segments, depth),
        ]
    )


def _deduplicate_segments(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return one row per distinct segment from its earliest document, and the duplicate ranges in later documents."""
    content_ids = pc.dictionary_encode(
        segments["bytes"].combine_chunks()
    ).indices.to_numpy()
    order = np.lexsort((segments["doc_id"].to_numpy(), content_ids))
    content_ids = content_ids[order]
    doc_ids = segments["doc_id"].to_numpy()[order]
    group_starts, sizes = runs(content_ids)
    is_earliest = doc_ids == np.repeat(doc_ids[group_starts], sizes)
    starts, counts = _flatten_list_array(segments["starts"].take(order[is_earliest]))
    counts = np.bincount(content_ids[is_earliest], counts).astype(np.int64)
    earliest = (
        segments.take(order[group_starts])
        .drop_columns("starts")
        .append_column("starts", _to_list_array(starts, counts))
    )
    duplicates = segments.take(order[~is_earliest])
    return earliest, _build_repeat_ranges(
        duplicates, np.zeros(len(duplicates), np.int64), duplicates["size"].to_numpy()
    )


def _enumerate_suffixes(
    segments: pa.Table, depth: int
) -> tuple[ByteStringArray, np.ndarray, np.ndarray]:
    """Return the segments' bytes, and the position and row index of each suffix with at least ``depth`` bytes in its segment."""
    content = ByteStringArray.of(segments["bytes"])
    counts = np.diff(content.offsets) - depth + 1
    return (
        content,
        concat_ranges(content.offsets[:-1], counts),
        np.repeat(np.arange(len(counts)), counts),
    )


def _explode_suffixes(segments: pa.Table, depth: int) -> pa.Table:
    """Explode segments into one ``depth``-byte segment per suffix, keyed by its content hash."""
    content, suffixes, row_indices = _enumerate_suffixes(segments, depth)
    keys = mix(PrefixHashes(content.data).between(suffixes, suffixes + depth))
    sizes = np.full(len(row_indices), depth)
    starts, counts = _flatten_list_array(segments["starts"].take(row_indices))
    starts = _to_list_array(
        starts + np.repeat(suffixes - content.offsets[row_indices], counts), counts
    )
    windows = ByteStringArray.gather(content.data, suffixes, sizes).to_arrow()
    zeros = np.zeros(len(row_indices), bool)
    return _rows(
        keys,
        zeros,
        zeros,
        windows,
        sizes,
        segments["doc_id"].to_numpy()[row_indices],
        starts,
    )


def _find_repeated_suffixes(segments: pa.Table, depth: int) -> pa.Table:
    """Sort the suffixes of distinct segments and return ranges for those whose first ``depth`` bytes occur in an earlier document."""
    content, suffixes, row_indices = _enumerate_suffixes(segments, depth)
    anchor_offsets = (content.offsets[:-1] + segments["lead"].to_numpy())[
        row_indices
    ] - suffixes
    buckets = (
        segments["key"].to_numpy().astype(np.int64)[row_indices] * depth
        + anchor_offsets
    )
    order = np.argsort(buckets)
    suffix_array, matches_previous = sort_suffixes(
        content.data, suffixes[order], buckets[order], depth
    )
    doc_ids = np.repeat(segments["doc_id"].to_numpy(), np.diff(content.offsets))[
        suffix_array
    ]
    group_starts, sizes = runs(np.cumsum(~matches_previous))
    duplicates = np.sort(
        suffix_array[
            doc_ids > np.repeat(np.minimum.reduceat(doc_ids, group_starts), sizes)
        ]
    )
    group_starts, counts = runs(duplicates - np.arange(len(duplicates)))
    row_indices = content.owners(duplicates[group_starts])
    return _build_repeat_ranges(
        segments.take(row_indices),
        duplicates[group_starts] - content.offsets[row_indices],
        counts + depth - 1,
    )


def _build_repeat_ranges(
    segments: pa.Table, offsets: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    """Mark ``sizes`` bytes of each segment as duplicate, starting at ``offsets``. Overlapping ranges are merged."""
    starts, counts = _flatten_list_array(segments["starts"])
    doc_ids, doc_indices = np.unique(
        np.repeat(segments["doc_id"].to_numpy(), counts), return_inverse=True
    )
    starts = (doc_indices << 32) + starts + np.repeat(offsets, counts)
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate(
        (starts + np.repeat(sizes, counts))[order]
    )
    group_starts, counts = runs(np.cumsum(starts > np.roll(max_ends, 1)))
    starts, sizes = (
        starts[group_starts],
        max_ends[group_starts + counts - 1] - starts[group_starts],
    )
    doc_ids = doc_ids[starts >> 32]
    zeros = np.zeros(len(starts), bool)
    start_lists = _to_list_array(starts & 0xFFFFFFFF, np.ones_like(starts))
    return _rows(
        mix(doc_ids),
        zeros,
        zeros,
        pa.nulls(len(starts), pa.binary()),
        sizes,
        doc_ids,
        start_lists,
    )


def _rows(
    keys: np.ndarray,
    anchor_offsets: np.ndarray,
    is_hot: np.ndarray,
    content: pa.Array,
    sizes: np.ndarray,
    doc_ids: np.ndarray,
    starts: pa.Array,
) -> pa.Table:
    keys, anchor_offsets, sizes = (
        column.astype(np.int32) for column in (keys, anchor_offsets, sizes)
    )
    names = ["key", "lead", "crowded", "bytes", "size", "doc_id", "starts"]
    return pa.table(
        [keys, anchor_offsets, is_hot, content, sizes, doc_ids, starts], names
    )


def _to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(counts), values.astype(np.int32))


def _flatten_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
