"""Find the content hashes in each document that also occur in other documents.

Most of a corpus is unique, and it produces more hashes than words. This pass filters out unique hashes at a
cost of a few bytes each, so only duplicated content has to be shuffled with its positions and context.

Documents are hash-partitioned into size-bounded blocks. Each block emits its distinct hashes and their local
document frequencies, packed by bucket. Each bucket sums the frequencies and returns the totals to the blocks.
With this pre-aggregation, even a hash that occurs in a third of the corpus costs only one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.llm.arrays import ByteStringArray, search_sorted, sizes_to_offsets, runs
from courtline.llm.hashing import mix
from courtline.operators.relational import union_by_name

_PACKET_SCHEMA = "bucket long, block long, remainders binary, holders binary"
# NumPy is fastest on arrays that fit in the CPU cache.
BATCH_BYTES = 400_000
# Every block sends a packet to every bucket. Above this block count, the block size grows (up to a limit) to
# avoid tiny packets. Packing only degrades to one hash per row for corpora of many terabytes.
_SMALL_BLOCKS, _MAX_BLOCK_GROWTH = 1024, 8

# Returns the hashes for a batch of texts and the index of the source text for each hash.
KeyExtractor = Callable[[ByteStringArray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class DocumentBlock:
    """A block of documents, with its shared hashes and their corpus-wide document frequencies."""

    rows: pa.Table
    doc_ids: np.ndarray
    texts: ByteStringArray
    n_buckets: int
    shared: np.ndarray
    counts: np.ndarray

    def holders(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide document frequency of each given hash from this block.

        Hashes are truncated for the shuffle, so collisions can occasionally overcount, but never undercount.
        """
        indices, found = search_sorted(
            self.shared, _to_bucketed_keys(keys, self.n_buckets)
        )
        counts = np.ones(len(keys), np.int64)
        counts[found] = self.counts[indices[found]]
        return counts


def count_blocks(docs: DataFrame, block_bytes: int) -> int:
    """Return the number of blocks needed for the text in ``docs``, with a minimum of one."""
    return max(
        1,
        math.ceil(
            (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )


def map_blocks_with_shared_keys(
    docs: DataFrame,
    skipped_ids: DataFrame,
    n_blocks: int,
    extract_keys: KeyExtractor,
    map_block: Callable[[DocumentBlock], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Find each block's shared hashes, apply ``map_block`` to the block and return the resulting rows.

    ``docs`` must not contain null texts. Extra columns pass through to each block's ``rows``. Documents listed
    in ``skipped_ids`` are treated as empty. Those ids are unioned with the documents as null-text marker rows,
    so both passes share a single shuffle of the corpus.
    """
    n_blocks = max(
        min(n_blocks, _SMALL_BLOCKS), math.ceil(n_blocks / _MAX_BLOCK_GROWTH)
    )
    combined = union_by_name(
        [
            docs.withColumn("text", F.col("text").cast("binary")),
            skipped_ids.select("doc_id"),
        ]
    )
    partitioned = combined.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    )

    def emit_key_packets(documents: pa.Table) -> pa.Table:
        return _build_key_packets(
            documents["block"][0].as_py(),
            _extract_texts(documents),
            extract_keys,
            n_blocks,
        )

    def process_block(documents: pa.Table, key_counts: pa.Table) -> pa.Table:
        key_counts = key_counts.sort_by("bucket")
        remainders, sizes = _unpack_uint32(key_counts["remainders"])
        shared_keys = (
            np.repeat(key_counts["bucket"].to_numpy().astype(np.uint64), sizes) << 32
            | remainders
        )
        doc_counts, _ = _unpack_uint32(key_counts["holders"])
        return map_block(
            DocumentBlock(
                documents,
                documents["doc_id"].to_numpy(),
                _extract_texts(documents),
                n_blocks,
                shared_keys,
                doc_counts,
            )
        )

    key_counts = (
        partitioned.groupBy("block")
        .applyInArrow(emit_key_packets, _PACKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_shared_keys, _PACKET_SCHEMA)
    )
    return (
        partitioned.groupBy("block")
        .cogroup(key_counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _extract_texts(documents: pa.Table) -> ByteStringArray:
    skipped_ids = documents["doc_id"].filter(documents["text"].is_null())
    return ByteStringArray.of(
        pc.if_else(pc.is_in(documents["doc_id"], skipped_ids), b"", documents["text"])
    )


def _to_bucketed_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with its bucket id. The low 32 bits identify it within the bucket."""
    return ((keys >> 32) * np.uint64(n_buckets)) >> 32 << 32 | keys & 0xFFFFFFFF


def _build_key_packets(
    block_id: int, texts: ByteStringArray, extract_keys: KeyExtractor, n_buckets: int
) -> pa.Table:
    keys = np.sort(
        np.concatenate(
            [
                _truncated_hashes_per_text(batch, extract_keys, n_buckets)
                for _, batch in texts.batches(BATCH_BYTES)
            ]
        )
    )
    key_starts, doc_counts = runs(keys)
    bucket_ids = (keys[key_starts] >> 32).astype(np.int64)
    bucket_starts, sizes = runs(bucket_ids)
    return _build_packets(
        bucket_ids[bucket_starts],
        np.full(len(bucket_starts), block_id),
        sizes,
        keys[key_starts],
        doc_counts,
    )


def _truncated_hashes_per_text(
    texts: ByteStringArray, extract_keys: KeyExtractor, n_buckets: int
) -> np.ndarray:
    """Deduplicate the hashes within each text and return them truncated."""
    keys, text_indices = extract_keys(texts)
    dedup_keys = keys ^ mix(text_indices)
    order = np.argsort(dedup_keys)
    return _to_bucketed_keys(
        keys[order[runs(dedup_keys[order], text_indices[order])[0]]], n_buckets
    )


def _count_shared_keys(packets: pa.Table) -> pa.Table:
    remainders, sizes = _unpack_uint32(packets["remainders"])
    _, key_indices = np.unique(remainders, return_inverse=True)
    doc_counts = np.minimum(
        np.bincount(key_indices, _unpack_uint32(packets["holders"])[0]),
        np.iinfo(np.uint32).max,
    )[key_indices]
    is_shared = doc_counts > 1
    block_ids = np.repeat(packets["block"].to_numpy(), sizes)[is_shared]
    block_starts, sizes = runs(block_ids)
    bucket_ids = np.full(len(block_starts), packets["bucket"][0].as_py())
    return _build_packets(
        bucket_ids,
        block_ids[block_starts],
        sizes,
        remainders[is_shared],
        doc_counts[is_shared],
    )


def _build_packets(
    bucket_ids: np.ndarray,
    block_ids: np.ndarray,
    sizes: np.ndarray,
    remainders: np.ndarray,
    doc_counts: np.ndarray,
) -> pa.Table:
    def pack_uint32(values: np.ndarray) -> pa.Array:
        return ByteStringArray(
            values.astype("<u4").view(np.uint8), 4 * sizes_to_offsets(sizes)
        ).to_arrow()

    return pa.table(
        {
            "bucket": bucket_ids,
            "block": block_ids,
            "remainders": pack_uint32(remainders),
            "holders": pack_uint32(doc_counts),
        }
    )


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed = ByteStringArray.of(column)
    return packed.data.view("<u4"), np.diff(packed.offsets) // 4
