"""Remove passages that are near-duplicates of a passage in an earlier document.

1. Compute banded MinHash signatures for every passage of ``min_words`` words using compact windows
   (:mod:`~courtline.llm.compact_windows`). Longer duplicates appear as runs of such passages.
2. Drop signatures that occur in only one text. Identical texts count as one here.
3. Join each occurrence of a signature to the earliest document that contains it, so the number of candidate
   pairs is linear rather than quadratic in the number of documents that share a passage.
4. Align and verify the colliding intervals of each pair (:mod:`~courtline.llm.alignment`).
5. The earliest document may contain only part of a passage, leaving the full copies unmatched with each other.
   Where several documents still contain a signature's tokens, rerun steps 1 to 4 on those regions with more
   selective signatures: many longer bands, MinHashes anchored to both ends of the passage, and a hash of the
   whole passage.

A document is thus compared with at most one source per signature, however many others resemble it. No passage of
``min_words`` words remains intact in two documents. A near-duplicate with similarity ``s`` collides with probability
``1 - (1 - s ** hashes_per_band) ** bands``, which is 0.97 at 0.8 for the shortest passages and grows with their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.alignment import find_similar_passages
from courtline.llm.arrays import ByteStringArray, sizes_to_offsets, runs
from courtline.llm.compact_windows import (
    Shingles,
    Signatures,
    compute_exact_signatures,
    compute_anchored_signatures,
    compute_band_signatures,
)
from courtline.llm.documents import deduplicate_by_id, find_exact_duplicates, texts
from courtline.llm.execution import join_salted, checkpoint_and_clean_shuffles
from courtline.llm.shared_keys import (
    BATCH_BYTES,
    DocumentBlock,
    count_blocks,
    map_blocks_with_shared_keys,
)
from courtline.llm.spans import remove_spans, merge_spans, empty_spans
from courtline.operators.relational import evaluate_once, join_aggregate, union_by_name

# A region is a slice of a document's ``text`` starting at byte ``origin``. Its offsets are relative to ``origin``.
_REGION = ["doc_id", "origin"]
_SOURCE = ["source_id", "source_origin"]
# A signature, the byte range to verify on a collision, and its core (the byte range from its first to its last token).
_HELD = "key long, start int, end int, core_start int, core_end int, is_crowded boolean, is_uncut boolean"
_SUSPECTS = f"doc_id long, origin long, text binary, held array<struct<{_HELD}>>"
_PASSAGES = "doc_id long, start long, end long, source_id long, similarity double"
_PINNED_FUNCTIONS = 8

_SignatureFn = Callable[[Shingles], Iterable[Signatures]]


@dataclass(frozen=True)
class PassageSettings:
    """Passages of at least ``min_words`` words are duplicates if their shingles' Jaccard similarity reaches ``threshold``."""

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 5
    hashes_per_band: int = 3
    fine_bands: int = 20
    hashes_per_fine_band: int = 6
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not (1 <= self.shingle_words <= self.min_words and 0 < self.threshold <= 1):
            raise ValueError(
                "shingles must fit into a passage, and the threshold must be in (0, 1]"
            )

    @property
    def span(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    def coarse_signatures(self, shingles: Shingles) -> Iterator[Signatures]:
        """Compute the first-pass signatures, used on the whole corpus."""
        return compute_band_signatures(
            shingles, self.span, self.bands, self.hashes_per_band
        )

    def fine_signatures(self, shingles: Shingles) -> Iterator[Signatures]:
        """Compute the second-pass signatures, which distinguish regions that share a coarse signature."""
        yield from compute_band_signatures(
            shingles, self.span, self.fine_bands, self.hashes_per_fine_band, seed=1
        )
        yield compute_anchored_signatures(
            shingles, self.span, _PINNED_FUNCTIONS, seed=2
        )
        yield compute_exact_signatures(shingles, self.span)


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return verified duplicates: ``doc_id``, byte offsets ``start`` and ``end``, the earlier ``source_id`` and ``similarity``.

    Edge cases are handled as in :func:`remove_repeated_passages`.
    """
    return _find_passages(texts(docs), settings)


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the remaining ``text``.

    Only whole words are removed, and the document with the smallest id keeps the passage. Duplicates within a
    document are kept. Null texts are treated as empty, and texts shorter than ``min_words`` are unchanged. Each
    text is processed by a single task, using memory proportional to its length. Rows with a null id are dropped,
    rows are deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    docs = texts(docs)
    cleaned = remove_spans(docs, _find_passages(docs, settings))
    return cleaned.select(
        "doc_id", "n_bytes", "spans", F.col("kept").cast("string").alias("text")
    )


def deduplicate_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove duplicate passages as in :func:`remove_repeated_passages`, preserving all input columns.

    Documents that lose all their words are dropped. Those that lose some have ``n_chars`` recomputed, if the
    column exists. All others are unchanged, including those with null text.
    """
    rows = deduplicate_by_id(docs).select("doc_id", "text", F.struct("*").alias("row"))
    cleaned = remove_spans(rows, _find_passages(texts(docs), settings))
    cleaned = evaluate_once(
        cleaned.drop("n_bytes"),
        text=F.col("kept").cast("string"),
        untouched=F.size("spans") == 0,
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained = cleaned.filter(
        F.col("untouched") | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return retained.select(
        F.when(F.col("untouched"), F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def _find_passages(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    exact_duplicates = _find_exact_duplicates(docs, settings.min_words)
    full_regions = docs.withColumns(
        {"origin": F.lit(0).cast("long"), "spans": empty_spans()}
    )
    candidate_regions = _find_candidate_regions(
        full_regions, exact_duplicates, settings.coarse_signatures, settings
    )
    matches = [
        _verify(_build_candidate_pairs(candidate_regions), candidate_regions, settings)
    ]
    removed_spans = checkpoint_and_clean_shuffles(merge_spans(matches[0]))
    unresolved = _find_unresolved_signatures(candidate_regions, removed_spans)
    shared_keys = checkpoint_and_clean_shuffles(
        unresolved.groupBy("key").count().filter("count > 1")
    )
    if not shared_keys.isEmpty():
        regions = _filter_by_shared_shingles(
            _build_regions(
                candidate_regions,
                unresolved.join(shared_keys, "key", "left_semi"),
                removed_spans,
            ),
            settings,
        )
        candidate_regions = _find_candidate_regions(
            regions, regions.limit(0), settings.fine_signatures, settings
        )
        matches.append(
            _verify(
                _build_candidate_pairs(candidate_regions), candidate_regions, settings
            )
        )
    return exact_duplicates.unionByName(union_by_name(matches).distinct())


def _find_exact_duplicates(docs: DataFrame, min_words: int) -> DataFrame:
    """Return one passage covering all words of each later copy of a text, skipping texts shorter than ``min_words``."""
    whitespace = F.lit(" \t\n\v\f\r")
    n_bytes = F.octet_length("text")
    start = n_bytes - F.octet_length(F.ltrim("text", whitespace))
    end = F.octet_length(F.rtrim("text", whitespace))
    eligible_docs = docs.filter(F.col("text").rlike(rf"^(?:\s*+\S++){{{min_words}}}+"))
    return find_exact_duplicates(eligible_docs, start=start, end=end).withColumn(
        "similarity", F.lit(1.0)
    )


def _find_candidate_regions(
    regions: DataFrame,
    excluded: DataFrame,
    sign: _SignatureFn,
    settings: PassageSettings,
) -> DataFrame:
    """Return the regions with shared signatures, listed in ``held``. Input ``spans`` are already marked for removal."""

    def compute_signatures(batch: ByteStringArray) -> tuple[Shingles, Signatures]:
        shingles = Shingles.of(batch, settings.shingle_words)
        return shingles, Signatures(*map(np.concatenate, zip(*sign(shingles))))

    def extract_keys(batch: ByteStringArray) -> tuple[np.ndarray, np.ndarray]:
        shingles, signatures = compute_signatures(batch)
        return signatures.keys, shingles.owners(signatures.firsts)

    def extract_candidates(block: DocumentBlock) -> pa.Table:
        return pa.concat_tables(
            _batch_candidate_regions(
                block,
                block.rows.slice(row_offset, len(batch.offsets) - 1),
                batch,
                *compute_signatures(batch),
                settings.span,
            )
            for row_offset, batch in block.texts.batches(BATCH_BYTES)
        )

    n_blocks = count_blocks(regions, settings.block_bytes)
    return checkpoint_and_clean_shuffles(
        map_blocks_with_shared_keys(
            regions, excluded, n_blocks, extract_keys, extract_candidates, _SUSPECTS
        )
    )


def _batch_candidate_regions(
    block: DocumentBlock,
    rows: pa.Table,
    batch: ByteStringArray,
    shingles: Shingles,
    signatures: Signatures,
    span: int,
) -> pa.Table:
    """Return the candidate regions in one batch of a block's rows.

    The range to verify is padded by the minimum passage length on each side, since reordering may have moved part
    of a duplicate there. An occurrence whose core is already removed can only serve as a source, so only the
    earliest such occurrence of each signature in the batch is kept.
    """
    doc_counts = block.holders(signatures.keys)
    shared = np.flatnonzero(doc_counts > 1)
    row_indices = shingles.owners(signatures.firsts[shared])
    order = np.lexsort((signatures.keys[shared], row_indices))
    shared, row_indices = shared[order], row_indices[order]
    group_starts, _ = runs(row_indices, signatures.keys[shared])

    def to_byte_ranges(lows: np.ndarray, highs: np.ndarray) -> list[np.ndarray]:
        starts = np.minimum.reduceat(
            shingles.starts[np.maximum(lows, shingles.offsets[row_indices])],
            group_starts,
        )
        ends = np.maximum.reduceat(
            shingles.ends[np.minimum(highs, shingles.offsets[row_indices + 1] - 1)],
            group_starts,
        )
        return [starts.astype(np.int32), ends.astype(np.int32)]

    padded_ranges = to_byte_ranges(
        signatures.firsts[shared] - span, signatures.lasts[shared] + 2 * span - 1
    )
    core_ranges = to_byte_ranges(signatures.lows[shared], signatures.highs[shared])
    keys = signatures.keys[shared[group_starts]]
    is_frequent = doc_counts[shared[group_starts]] > 2
    group_rows = row_indices[group_starts]
    is_uncovered = _extends_beyond_spans(
        batch,
        rows["spans"].combine_chunks(),
        *(batch.offsets[group_rows] + bound for bound in core_ranges),
    )
    keep_mask = is_uncovered.copy()
    sources = np.flatnonzero(~is_uncovered)
    sources = sources[
        np.lexsort((rows["doc_id"].to_numpy()[group_rows[sources]], keys[sources]))
    ]
    keep_mask[sources[runs(keys[sources])[0]]] = True

    columns = [
        column[keep_mask]
        for column in (
            keys.view(np.int64),
            *padded_ranges,
            *core_ranges,
            is_frequent,
            is_uncovered,
        )
    ]
    occurrences = pa.StructArray.from_arrays(
        columns, [field.split()[0] for field in _HELD.split(", ")]
    )
    candidate_rows, counts = np.unique(group_rows[keep_mask], return_counts=True)
    candidate_regions = rows.select([*_REGION, "text"]).take(candidate_rows)
    return candidate_regions.append_column(
        "held", pa.ListArray.from_arrays(sizes_to_offsets(counts), occurrences)
    )


def _extends_beyond_spans(
    batch: ByteStringArray, spans: pa.ListArray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of the batch's byte ranges that are not fully covered by their text's ``spans``."""
    text_offsets = np.repeat(batch.offsets[:-1], spans.value_lengths().fill_null(0))
    span_starts, span_ends = (
        text_offsets + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    return np.append(0, span_ends)[np.searchsorted(span_starts, starts, "right")] < ends


def _build_candidate_pairs(suspects: DataFrame) -> DataFrame:
    """Pair each remaining occurrence of a signature with the earliest one, and compute each pair's bounding intervals."""
    occurrences = suspects.select(*_REGION, F.inline("held"))
    earliest = occurrences.groupBy("key").agg(
        F.min(F.struct(*_REGION, "start", "end")).alias("source")
    )
    collisions = join_aggregate(
        occurrences.filter("is_uncut"), earliest, ["key"], "inner"
    ).filter("doc_id > source.doc_id")
    source_columns = (
        F.col("source")[name].alias(alias) for name, alias in zip(_REGION, _SOURCE)
    )
    pairs = collisions.groupBy(*_REGION, *source_columns).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source.start").alias("source_start"),
        F.max("source.end").alias("source_end"),
    )
    # A join with an empty side leaves stages running, which stall if ``checkpoint_and_clean_shuffles`` deletes their shuffle files.
    return (
        pairs.limit(0)
        if occurrences.filter("is_uncut").isEmpty()
        else checkpoint_and_clean_shuffles(pairs)
    )


def _slice_text(start: str, end: str) -> Column:
    return F.substring("text", F.col(start) + 1, F.col(end) - F.col(start))


def _verify(
    candidates: DataFrame, suspects: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the passages in each candidate's interval that are near-duplicates of one in its source interval."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in batches:
            sizes = sum(
                np.diff(ByteStringArray.of(pairs[side]).offsets)
                for side in ("excerpt", "source")
            )
            for row_offset, count in zip(*runs(np.cumsum(sizes) // BATCH_BYTES)):
                if matches := list(
                    _verify_pairs(pairs.slice(row_offset, count), settings)
                ):
                    names = ["doc_id", "start", "end", "source_id", "similarity"]
                    yield pa.record_batch(
                        [pa.array(column) for column in zip(*matches)], names
                    )

    region_texts = suspects.select(*_REGION, "text")
    pairs = join_salted(candidates, region_texts.toDF(*_SOURCE, "text"), _SOURCE)
    pairs = (
        pairs.withColumn("source", _slice_text("source_start", "source_end"))
        .drop("text")
        .join(region_texts, _REGION)
    )
    start = F.col("origin") + F.col("start")
    excerpt = _slice_text("start", "end")
    pairs = pairs.select(
        "doc_id", "source_id", start.alias("start"), excerpt.alias("excerpt"), "source"
    )
    passages = pairs.mapInArrow(verify_batches, _PASSAGES)
    return (
        passages.limit(0)
        if candidates.isEmpty()
        else checkpoint_and_clean_shuffles(passages)
    )


def _verify_pairs(
    pairs: pa.RecordBatch, settings: PassageSettings
) -> Iterator[tuple[int, int, int, int, float]]:
    excerpt, source = (
        Shingles.of(ByteStringArray.of(pairs[side]), settings.shingle_words)
        for side in ("excerpt", "source")
    )
    for row, pair in enumerate(
        pairs.select(["doc_id", "source_id", "start"]).to_pylist()
    ):
        excerpt_slice = slice(*excerpt.offsets[row : row + 2])
        source_slice = slice(*source.offsets[row : row + 2])
        matches = find_similar_passages(
            excerpt.hashes[excerpt_slice],
            source.hashes[source_slice],
            settings.span,
            settings.threshold,
        )
        for first, last, similarity in dict.fromkeys(matches):
            start = int(excerpt.starts[excerpt_slice][first])
            end = int(excerpt.ends[excerpt_slice][last])
            yield pair["doc_id"], pair["start"] + start, pair["start"] + end, pair[
                "source_id"
            ], similarity


def _find_unresolved_signatures(
    suspects: DataFrame, removed_spans: DataFrame
) -> DataFrame:
    """Return signatures whose core is not fully removed and that occur in 3+ documents, so not all pairs were compared."""

    def covers_core(span: Column) -> Column:
        return (span["start"] <= F.col("core_start")) & (
            F.col("core_end") <= span["end"]
        )

    frequent = suspects.select(
        "doc_id",
        F.filter("held", lambda signature: signature["is_crowded"]).alias("held"),
    )
    occurrences = frequent.join(removed_spans, "doc_id", "left").select(
        "doc_id", "spans", F.inline("held")
    )
    unresolved = occurrences.filter(
        ~F.exists(F.coalesce("spans", empty_spans()), covers_core)
    )
    return checkpoint_and_clean_shuffles(
        unresolved.select("doc_id", "key", "start", "end")
    )


def _build_regions(
    suspects: DataFrame, intervals: DataFrame, removed_spans: DataFrame
) -> DataFrame:
    """Merge ``intervals`` into regions, each with its removed ``spans`` as region-relative offsets."""

    def clip_to_region(span: Column) -> Column:
        start = F.greatest(span["start"], "start")
        end = F.least(span["end"], "end")
        return F.struct(
            (start - F.col("start")).alias("start"), (end - F.col("start")).alias("end")
        )

    merged = merge_spans(intervals).withColumnRenamed("spans", "intervals")
    documents = merged.join(suspects.select("doc_id", "text"), "doc_id")
    regions = documents.join(removed_spans, "doc_id", "left").select(
        "*", F.inline("intervals")
    )
    region_spans = F.filter(
        F.transform(F.coalesce("spans", empty_spans()), clip_to_region),
        lambda span: span["start"] < span["end"],
    )
    columns = (
        F.col("start").alias("origin"),
        _slice_text("start", "end").alias("text"),
        region_spans.alias("spans"),
    )
    return checkpoint_and_clean_shuffles(regions.select("doc_id", *columns))


def _filter_by_shared_shingles(
    regions: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Keep regions with enough shared shingles for a minimum-length duplicate. Most regions only quote a common line."""

    def extract_keys(batch: ByteStringArray) -> tuple[np.ndarray, np.ndarray]:
        shingles = Shingles.of(batch, settings.shingle_words)
        return shingles.hashes, shingles.owners(np.arange(len(shingles.hashes)))

    def count_shared_shingles(
        block: DocumentBlock, batch: ByteStringArray
    ) -> np.ndarray:
        keys, row_indices = extract_keys(batch)
        return np.bincount(
            row_indices[block.holders(keys) > 1], minlength=len(batch.offsets) - 1
        )

    def filter_block(block: DocumentBlock) -> pa.Table:
        counts = np.concatenate(
            [
                count_shared_shingles(block, batch)
                for _, batch in block.texts.batches(BATCH_BYTES)
            ]
        )
        return block.rows.drop_columns("block").filter(
            counts >= int(settings.threshold * settings.span)
        )

    n_blocks = count_blocks(regions, settings.block_bytes)
    return checkpoint_and_clean_shuffles(
        map_blocks_with_shared_keys(
            regions,
            regions.limit(0),
            n_blocks,
            extract_keys,
            filter_block,
            regions.schema,
        )
    )
