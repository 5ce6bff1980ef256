"""Exact top-k BM25 search, pruned by hashed max-sketches.

The index stores one row per document with its distinct terms, their *impacts* (normalised term frequencies) and a
sketch of the impacts (:mod:`~courtline.llm.max_sketch`). A score is the sum, over the query terms, of the impact
times an inverse document frequency (IDF) *weight*. Scoring uses integer arithmetic, so ranks do not depend on
summation order.

Queries are broadcast in size-bounded blocks. Each task derives score upper bounds from the sketches and fully scores
only the documents that can still enter its top ``k`` (:mod:`~courtline.llm.ranking`). The index is never
shuffled and has no posting lists, so a term that appears in every document does not become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets, runs
from courtline.llm.documents import PUNCTUATION_PATTERN, ascii_lower, texts, words
from courtline.llm.max_sketch import MAX_IMPACT, fold, hash_terms
from courtline.llm.ranking import TopKRanker
from courtline.operators.relational import join_aggregate, union_by_name
from courtline.operators.skew import broadcast_limit
from courtline.storage.filesystem import escape_glob
from courtline.storage.scratch import materialize, materialize_with_metrics
from courtline.storage.versions import current_version, new_version

_INDEX_SCHEMA = "doc_id long, terms array<string>, impacts array<int>, sketch binary"
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_TEXT_BATCH_BYTES = 400_000
_QUERY_TERMS_PER_BATCH = 4096
# Estimated memory overhead per query term, excluding its text.
_TERM_BYTES = 32


@dataclass(frozen=True)
class ScoreSettings:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent.

    Increasing ``cells_per_term`` gives larger sketches and tighter bounds. It affects performance but not the result.
    """

    k1_tenths: int = 8
    b_percent: int = 75
    cells_per_term: float = 4

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 may not be negative, and b lies between 0 and 100 percent"
            )

    def damping(self, doc_length: int, n_documents: int, n_terms: int) -> int:
        """Return the length-normalised ``k1`` in thousandths: the term frequency that gives half the maximum impact."""
        return self.k1_tenths * (
            100 - self.b_percent + self.b_percent * doc_length * n_documents // n_terms
        )


class SearchIndex:
    """A BM25 index stored at ``path``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._folder = spark, path

    def write(
        self, docs: DataFrame, settings: ScoreSettings = ScoreSettings()
    ) -> SearchIndex:
        """Rebuild the index from ``docs``. The previous version remains searchable until the write completes.

        Documents with no terms, including null or empty texts, are excluded from corpus statistics and results.
        Long texts are not truncated. Rows with a null id are dropped, and the rest are deduplicated by id.
        Other columns are ignored.
        """

        def compute_doc_lengths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, batch in _iter_text_batches(batches):
                yield pa.record_batch([batch.split(_SEPARATORS)[1]], ["length"])

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, batch in _iter_text_batches(batches):
                yield _build_index_rows(doc_ids, batch, settings, n_documents, n_terms)

        docs = texts(docs)
        doc_lengths = docs.mapInArrow(compute_doc_lengths, "length long")
        n_documents, n_terms = doc_lengths.agg(
            F.count_if(F.col("length") > 0), F.sum("length")
        ).first()
        with new_version(self._spark, self._folder) as version_path:
            docs.mapInArrow(index_partition, _INDEX_SCHEMA).write.parquet(version_path)
        return self

    def read(self) -> DataFrame:
        """Read the current version of the index."""
        version_path = current_version(self._spark, self._folder)
        if version_path is None:
            raise FileNotFoundError(f"no search index in {self._folder}")
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(escape_glob(version_path))

    def search(
        self, items: DataFrame, k: int = 10, block_bytes: int = 16 << 20
    ) -> DataFrame:
        """Return the top ``k`` documents with a positive score for each item.

        The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by ascending
        ``doc_id``. Items with no indexed terms produce no rows, and an empty index gives an empty result.

        ``items`` must have an ``item_id`` of any type and a ``text`` of any length. Repeated terms count once per
        occurrence. Items with a null id are dropped, and the rest are deduplicated by id, keeping the
        lexicographically greatest text. Other columns are ignored. The index is scanned once to compute the
        weights and once per ``block_bytes`` of queries.
        """
        if k < 1:
            raise ValueError(f"k must be positive, got {k}")
        index = self.read()
        queries, metrics = materialize_with_metrics(
            _build_weighted_queries(items, index), n_bytes=F.sum("n_bytes")
        )
        n_blocks = max(1, math.ceil((metrics["n_bytes"] or 0) / block_bytes))
        block_col = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
        return union_by_name(
            _search_block(index, queries.filter(block_col == block_id), k)
            for block_id in range(n_blocks)
        )


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ByteStringArray]]:
    for record_batch in batches:
        for start, text_batch in ByteStringArray.of(record_batch["text"]).batches(
            _TEXT_BATCH_BYTES
        ):
            yield record_batch["doc_id"].to_numpy()[
                start : start + len(text_batch.offsets) - 1
            ], text_batch


def _build_index_rows(
    doc_ids: np.ndarray,
    batch: ByteStringArray,
    settings: ScoreSettings,
    n_documents: int,
    n_terms: int,
) -> pa.RecordBatch:
    terms, doc_lengths = ByteStringArray(
        np.frombuffer(batch.data.tobytes().lower(), np.uint8), batch.offsets
    ).split(_SEPARATORS)
    doc_ids, doc_lengths, encoded_terms = (
        doc_ids[doc_lengths > 0],
        doc_lengths[doc_lengths > 0],
        terms.to_arrow().dictionary_encode(),
    )
    doc_term_keys = np.sort(
        np.repeat(np.arange(len(doc_lengths)) << 32, doc_lengths)
        | encoded_terms.indices.to_numpy()
    )
    run_starts, term_freqs = runs(doc_term_keys)
    doc_indices = doc_term_keys[run_starts] >> 32
    term_ids = doc_term_keys[run_starts] & 0xFFFFFFFF
    damping = np.array(
        [
            settings.damping(length, n_documents, n_terms)
            for length in doc_lengths.tolist()
        ],
        np.int64,
    )
    impacts = (
        MAX_IMPACT * 1000 * term_freqs // (1000 * term_freqs + damping[doc_indices])
    )

    distinct_term_counts = np.bincount(doc_indices, minlength=len(doc_lengths))
    hashes = hash_terms(ByteStringArray.of(encoded_terms.dictionary)).take(
        term_ids, axis=1
    )
    flat_cols = encoded_terms.dictionary.take(term_ids).view(
        pa.string()
    ), impacts.astype(np.int32)
    list_cols = [
        pa.ListArray.from_arrays(sizes_to_offsets(distinct_term_counts), column)
        for column in flat_cols
    ]
    sketches = fold(
        hashes, impacts, distinct_term_counts, settings.cells_per_term
    ).to_arrow()
    return pa.record_batch(
        [doc_ids, *list_cols, sketches], ["doc_id", "terms", "impacts", "sketch"]
    )


def _build_weighted_queries(items: DataFrame, index: DataFrame) -> DataFrame:
    """Return the positively weighted ``terms``, their ``weights`` and estimated ``n_bytes`` per item that can match."""
    items = items.select("item_id", "text").dropna(subset=["item_id"])
    items = items.groupBy("item_id").agg(F.max("text").alias("text"))
    query_terms = items.withColumn(
        "term", F.explode(words(ascii_lower("text"), PUNCTUATION_PATTERN))
    )
    query_terms = materialize(
        query_terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
    )
    n_bytes = F.sum(F.octet_length("term") + _TERM_BYTES)
    query_vocab, metrics = materialize_with_metrics(
        query_terms.select("term").distinct(), n_bytes=n_bytes
    )

    doc_terms = index.select(F.explode("terms").alias("term"))
    # If the query vocabulary is too large to broadcast, count all terms; only per-task partial counts are shuffled.
    if (metrics["n_bytes"] or 0) <= broadcast_limit(index):
        doc_terms = doc_terms.join(F.broadcast(query_vocab), "term", "left_semi")
    idf = F.floor(
        1000 * F.ln(F.lit(2.0 * index.count() + 2) / (2 * F.col("count") + 1))
    )
    weighted_terms = join_aggregate(
        query_terms, doc_terms.groupBy("term").count(), ["term"], "inner"
    )
    weighted_terms = (
        weighted_terms.withColumn("weight", idf * F.col("repeats"))
        .filter("weight > 0")
        .groupBy("item_id")
    )
    queries = weighted_terms.agg(
        F.collect_list(F.struct("term", "weight")).alias("asked"),
        n_bytes.alias("n_bytes"),
    )
    return queries.selectExpr(
        "item_id", "asked.term AS terms", "asked.weight AS weights", "n_bytes"
    )


def _search_block(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    broadcast_queries = index.sparkSession.sparkContext.broadcast(
        queries.toArrow().combine_chunks().to_batches()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankers = [
            TopKRanker(query_batch.slice(start, count), k)
            for query_batch in broadcast_queries.value
            for start, count in zip(
                *runs(
                    query_batch["terms"].offsets.to_numpy()[:-1]
                    // _QUERY_TERMS_PER_BATCH
                )
            )
        ]
        for doc_batch in batches:
            for ranker in rankers:
                ranker.search(doc_batch)
        yield from (ranker.hits() for ranker in rankers)

    hits = index.mapInArrow(
        search_partition,
        f"item_id {dict(queries.dtypes)['item_id']}, doc_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    top_hits = materialize(
        hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
            F.col("rank") <= k
        )
    )
    broadcast_queries.unpersist()
    return top_hits
