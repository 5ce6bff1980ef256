"""Packing of tokenized documents into training sequences, without splitting any document that fits in one.

This is best-fit packing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) over the whole
corpus at once. Spark counts the chunks of each length, :mod:`~courtline.llm.best_fit` builds a plan from those
counts, and each chunk is then assigned a position by its rank among chunks of the same length. The result
matches a single best-fit decreasing pass, regardless of how the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets, concat_ranges
from courtline.llm.best_fit import PackingRun, plan_runs
from courtline.llm.documents import texts
from courtline.llm.execution import checkpoint_and_clean_shuffles
from courtline.llm.tokens import Encoding
from courtline.operators.relational import create_small_dataframe

_RUN_SCHEMA = StructType([StructField(name, LongType()) for name in PackingRun._fields])
_SALT_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("length", "n_salts")]
)
_WIDENED_BYTES = 1 << 20


def pack_documents(docs: DataFrame, encoding: Encoding, capacity: int) -> DataFrame:
    """Return the rows of :func:`chunk_documents` with their assignments from :func:`assign_chunks_to_sequences`.

    Only chunk lengths are ranked. Token ids are stored in two bytes each, if the vocabulary allows, and are
    shuffled once for the join with the assignments.
    """
    id_dtype = "<u2" if encoding.largest_id() < 1 << 16 else "<u4"

    def upcast_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, packed_ids in ByteStringArray.of(batch["ids"]).batches(
                _WIDENED_BYTES
            ):
                ids = packed_ids.data.view(id_dtype)
                uint32_ids = ByteStringArray(
                    ids.astype("<u4").view(np.uint8),
                    packed_ids.offsets // ids.itemsize * 4,
                ).to_arrow()
                yield batch.slice(first_row, len(uint32_ids)).set_column(
                    batch.schema.get_field_index("ids"), "ids", uint32_ids
                )

    chunks = checkpoint_and_clean_shuffles(
        chunk_documents(docs, encoding, capacity, id_dtype)
    )
    assignments = assign_chunks_to_sequences(
        chunks.select("doc_id", "piece", "length"), capacity
    ).drop("length")
    assigned_chunks = chunks.join(assignments, ["doc_id", "piece"])
    return assigned_chunks.mapInArrow(upcast_ids, assigned_chunks.schema)


def chunk_documents(
    docs: DataFrame, encoding: Encoding, capacity: int, id_dtype: str = "<u4"
) -> DataFrame:
    """Tokenize each document and, if needed, split it into chunks of ``capacity`` tokens, with the remainder first.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, packed as the NumPy type ``id_dtype``. A null
    or empty text yields one chunk containing only the end token. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces empty output.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, ids, token_counts in encoding.encode(batch["text"]):
                chunk_counts = -(-token_counts // capacity)
                chunk_indices = concat_ranges(0, chunk_counts)
                ends = (
                    np.repeat(
                        token_counts - (chunk_counts - 1) * capacity, chunk_counts
                    )
                    + chunk_indices * capacity
                )
                lengths = np.minimum(ends, capacity)
                doc_ids = np.repeat(
                    batch["doc_id"].to_numpy()[
                        first_row : first_row + len(token_counts)
                    ],
                    chunk_counts,
                )
                packed_ids = ids.astype(id_dtype)
                content = ByteStringArray(
                    packed_ids.view(np.uint8),
                    packed_ids.itemsize * sizes_to_offsets(lengths),
                ).to_arrow()
                columns = [
                    doc_ids,
                    chunk_indices.astype(np.int32),
                    ends - lengths,
                    lengths,
                    content,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )

    return texts(docs).mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from zero and filled without gaps. Ties between equal-length chunks are broken by
    a hash of their ids, so the result is deterministic. Other columns are passed through, except for
    previous assignments. Raises ``ValueError`` if a length is null or outside ``1..capacity``.
    """
    row = F.struct("*").alias("row")
    rows = checkpoint_and_clean_shuffles(
        chunks.drop("sequence_id", "offset").select(F.col("length").cast("long"), row)
    )
    length_counts = dict(
        rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    runs = create_small_dataframe(
        rows.sparkSession,
        (run._asdict() for run in plan_runs(length_counts, capacity)),
        _RUN_SCHEMA,
    )
    index_in_run = F.col("rank") - F.col("first_rank")
    assigned_chunks = (
        _rank_within_length(rows, length_counts)
        .join(F.broadcast(runs), "length")
        .filter(index_in_run.between(0, F.col("n_items") - 1))
    )
    return assigned_chunks.withColumn("place", index_in_run).select(
        "row.*",
        F.expr("first_bin + place div per_bin").alias("sequence_id"),
        F.expr("filled + place % per_bin * length").alias("offset"),
    )


def _rank_within_length(rows: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Rank the rows of each length from zero. The ``n`` rows of a length are salted into ``sqrt(n)`` groups."""
    salt_counts = (
        {"length": length, "n_salts": math.isqrt(count)}
        for length, count in length_counts.items()
    )
    salted = rows.join(
        F.broadcast(
            create_small_dataframe(rows.sparkSession, salt_counts, _SALT_SCHEMA)
        ),
        "length",
    )
    salted = salted.withColumn(
        "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "n_salts")
    )
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    groups = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", group_offset.alias("before"))
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.withColumn("within", rank_in_group).join(groups, ["length", "salt"])
    return ranked.select(
        "length", "row", (F.col("before") + F.col("within") - 1).alias("rank")
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    columns = {
        "doc_ids": F.col("parts.doc_id"),
        "offsets": F.col("parts.offset"),
        "ids": ids,
    }
    return sequences.withColumns(columns).drop("parts")
