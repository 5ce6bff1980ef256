"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time lookup by document.

A store is a directory with the following layout:

``shards/<name>.ids``
    The token ids of consecutive documents, as raw little-endian unsigned integers of ``id_bytes`` bytes each,
    so that a trainer can memory-map the file. ``<name>.keys`` lists their doc ids.
``index/<name>.mph``
    The pilots of one index partition (:mod:`~courtline.llm.perfect_hash`), followed by one record per slot: the
    key's fingerprint, shard, token offset within the shard and token count. Keys are hash-partitioned.
``shard_list``, ``index_list``
    Parquet manifests of the valid files. Each task attempt writes to a unique file name, so a failed or retried
    attempt cannot corrupt a listed file. ``index_list`` is written last and marks the store as complete.

Executors open the files through PyArrow, which supports local paths, HDFS and the common object stores.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets, runs
from courtline.llm.documents import texts
from courtline.llm.execution import checkpoint_and_clean_shuffles
from courtline.llm.hashing import mix
from courtline.llm.perfect_hash import (
    PILOT_DTYPE,
    compute_buckets,
    count_buckets,
    find_pilots,
    compute_slots,
)
from courtline.llm.tokens import Encoding
from courtline.operators.skew import shuffle_partition_count
from courtline.storage.filesystem import join_path, glob_paths, qualify_path

# A shard is identified by its first doc id. The fingerprint is a bijection of the key, so it cannot collide.
_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_FINGERPRINT_SEED, _PART_SEED = 3, 4
_READ_BYTES = 8 << 20


class TokenStore:
    """A sharded token store rooted at ``folder``, which must be accessible from all executors."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        # PyArrow treats a path without a scheme as local, even when Spark's default filesystem is shared storage.
        self.spark = spark
        self.folder = qualify_path(spark, folder)

    def write(
        self,
        docs: DataFrame,
        encoding: Encoding,
        tokens_per_shard: int = 1 << 28,
        keys_per_partition: int = 1 << 12,
    ) -> TokenStore:
        """Tokenize the documents and write them in ascending ``doc_id`` order. The directory must be empty.

        A shard ends with the document that brings it to ``tokens_per_shard``, so long documents are never split.
        An index partition holds about ``keys_per_partition`` keys, or the square root of the key count if larger.
        Null or empty text is stored as just the end id. Rows without an id are dropped, rows are deduplicated
        by id, other columns are ignored, and empty input produces a valid, empty store.
        """
        folder = self.folder
        id_bytes = 2 if encoding.largest_id() < 1 << 16 else 4
        if glob_paths(self.spark, folder, "*"):
            raise FileExistsError(f"{folder} is not empty")

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, chunks in groupby(
                _encode_shard_chunks(batches, encoding, tokens_per_shard),
                key=lambda chunk: chunk[0],
            ):
                yield from _write_shard(folder, chunks, id_bytes)

        def write_partition(locations: pa.Table) -> pa.Table:
            return _write_index_partition(folder, locations)

        sorted_docs = (
            texts(docs)
            .repartitionByRange(shuffle_partition_count(docs), "doc_id")
            .sortWithinPartitions("doc_id")
        )
        locations = checkpoint_and_clean_shuffles(
            sorted_docs.mapInArrow(write_shards, f"{_LOCATION_SCHEMA}, file string")
        )
        shards = locations.groupBy("shard", "file").agg(
            F.count("*").alias("n_docs"), F.sum("n_tokens").alias("size")
        )
        first_token = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shards = shards.withColumns(
            {"first_token": first_token, "id_bytes": F.lit(id_bytes)}
        )
        shards.write.parquet(join_path(folder, "shard_list"))

        n_keys = locations.count()
        n_partitions = max(
            1, math.ceil(n_keys / max(keys_per_partition, math.isqrt(n_keys)))
        )
        partitions = _with_partition_id(locations.drop("file"), n_partitions).groupBy(
            "part"
        )
        partitions.applyInArrow(
            write_partition, "part long, file string, n_keys long"
        ).write.parquet(join_path(folder, "index_list"))
        return self

    def keys(self) -> DataFrame:
        """Read the ``doc_id`` of every stored document from the shards."""
        folder = self.folder

        def read_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_name in (
                name for batch in batches for name in batch["file"].to_pylist()
            ):
                with _open_input(
                    join_path(folder, "shards", f"{file_name}.keys")
                ) as file:
                    while content := file.read(_READ_BYTES):
                        yield pa.record_batch(
                            [np.frombuffer(content, "<i8")], ["doc_id"]
                        )

        shards = self._list("shard_list")
        return shards.repartition(shuffle_partition_count(shards), "shard").mapInArrow(
            read_keys, "doc_id long"
        )

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``shard``, ``offset`` and ``n_tokens`` for each distinct key found in the store."""
        folder = self.folder
        partitions = self._list("index_list")

        def lookup_locations(lookup_keys: pa.Table) -> pa.Table:
            n_keys = lookup_keys["n_keys"][0].as_py()
            doc_ids = lookup_keys["doc_id"].to_numpy()
            with _open_input(
                join_path(folder, "index", lookup_keys["file"][0].as_py())
            ) as file:
                pilots = np.frombuffer(
                    file.read(count_buckets(n_keys) * PILOT_DTYPE.itemsize), PILOT_DTYPE
                )
                records = np.frombuffer(file.read(), _RECORD_DTYPE)
            candidates = records[
                compute_slots(doc_ids, pilots[compute_buckets(doc_ids, n_keys)], n_keys)
            ]
            locations = pa.table(
                {
                    "doc_id": doc_ids,
                    **{name: candidates[name] for name in _RECORD_DTYPE.names[1:]},
                }
            )
            return locations.filter(
                candidates["fingerprint"] == mix(doc_ids, _FINGERPRINT_SEED)
            )

        distinct_keys = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        partitioned_keys = _with_partition_id(
            distinct_keys, max(1, partitions.count())
        ).join(partitions, "part")
        return partitioned_keys.groupBy("part").applyInArrow(
            lookup_locations, _LOCATION_SCHEMA
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Look up ``keys`` (all documents by default) in the index and read those documents from the shards.

        Returns ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids`` as
        little-endian 32-bit integers.
        """
        folder = self.folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, size in zip(*runs(batch["shard"].to_numpy())):
                    yield from _read_documents(folder, batch.slice(start, size))

        locations = self.locate(self.keys() if keys is None else keys)
        locations = locations.repartition(
            shuffle_partition_count(locations), "shard"
        ).join(self._list("shard_list"), "shard")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return locations.sortWithinPartitions("shard", "offset").mapInArrow(
            read_shards, schema
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Calls after the first need three small reads and no Spark job."""
        partitions, shards = self._catalog
        if not partitions:
            return None
        key = np.array([doc_id], np.int64)
        partition = partitions[int(_partition_ids(key, len(partitions))[0])]
        with _open_input(join_path(self.folder, "index", partition.file)) as file:
            pilot = _read_array(
                file, PILOT_DTYPE, compute_buckets(key, partition.n_keys)[0], 1
            )
            pilot_bytes = count_buckets(partition.n_keys) * PILOT_DTYPE.itemsize
            record = _read_array(
                file,
                _RECORD_DTYPE,
                compute_slots(key, pilot, partition.n_keys)[0],
                1,
                pilot_bytes,
            )[0]
        if record["fingerprint"] != mix(key, _FINGERPRINT_SEED)[0]:
            return None
        shard = shards[int(record["shard"])]
        with _open_input(join_path(self.folder, "shards", f"{shard.file}.ids")) as file:
            return _read_array(
                file,
                np.dtype(f"<u{shard.id_bytes}"),
                record["offset"],
                record["n_tokens"],
            )

    @cached_property
    def _catalog(self) -> tuple[dict, dict]:
        """The index and shard manifests, keyed by partition id and shard id respectively."""
        partitions = self._list("index_list").collect()
        shards = self._list("shard_list").collect()
        return {row.part: row for row in partitions}, {row.shard: row for row in shards}

    def _list(self, name: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folder, name))


_ShardChunk = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _encode_shard_chunks(
    batches: Iterable[pa.RecordBatch], encoding: Encoding, tokens_per_shard: int
) -> Iterator[_ShardChunk]:
    """Tokenize one task's documents into single-shard chunks of (shard index, doc ids, token counts, token ids)."""
    tokens_written = 0
    for batch in batches:
        for first_row, token_ids, sizes in encoding.encode(batch["text"]):
            offsets = sizes_to_offsets(sizes)
            doc_ids = batch["doc_id"].to_numpy()[first_row:]
            shard_indices = (tokens_written + offsets[:-1]) // tokens_per_shard
            for start, count in zip(*runs(shard_indices)):
                end = start + count
                yield shard_indices[start], doc_ids[start:end], sizes[
                    start:end
                ], token_ids[offsets[start] : offsets[end]]
            tokens_written += offsets[-1]


def _write_shard(
    folder: str, chunks: Iterable[_ShardChunk], id_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_name = uuid.uuid4().hex
    shard_id = None
    tokens_written = 0
    with _open_output(join_path(folder, "shards", f"{file_name}.ids")) as ids_file:
        with _open_output(
            join_path(folder, "shards", f"{file_name}.keys")
        ) as keys_file:
            for _, doc_ids, sizes, token_ids in chunks:
                shard_id = doc_ids[0] if shard_id is None else shard_id
                ids_file.write(token_ids.astype(f"<u{id_bytes}").tobytes())
                keys_file.write(doc_ids.astype("<i8").tobytes())
                offsets, tokens_written = tokens_written + sizes_to_offsets(sizes)[
                    :-1
                ], tokens_written + len(token_ids)
                columns = [
                    doc_ids,
                    np.full(len(sizes), shard_id),
                    offsets,
                    sizes,
                    pa.repeat(file_name, len(sizes)),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens", "file"]
                )


def _write_index_partition(folder: str, locations: pa.Table) -> pa.Table:
    keys = locations["doc_id"].to_numpy()
    file_name = f"{uuid.uuid4().hex}.mph"
    pilots = find_pilots(keys)
    records = np.empty(len(keys), _RECORD_DTYPE)
    slots = compute_slots(keys, pilots[compute_buckets(keys, len(keys))], len(keys))
    records["fingerprint"][slots] = mix(keys, _FINGERPRINT_SEED)
    for field in _RECORD_DTYPE.names[1:]:
        records[field][slots] = locations[field].to_numpy()
    with _open_output(join_path(folder, "index", file_name)) as file:
        file.write(pilots.tobytes() + records.tobytes())
    return pa.table(
        {"part": locations["part"][:1], "file": [file_name], "n_keys": [len(keys)]}
    )


def _read_documents(folder: str, locations: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Read documents from one shard in offset order, coalescing contiguous documents into a single read."""
    shard = locations.slice(0, 1).to_pylist()[0]
    offsets = locations["offset"].to_numpy()
    sizes = locations["n_tokens"].to_numpy()
    with _open_input(join_path(folder, "shards", f"{shard['file']}.ids")) as file:
        for start, count in zip(
            *runs(
                offsets - sizes_to_offsets(sizes)[:-1],
                offsets * shard["id_bytes"] // _READ_BYTES,
            )
        ):
            rows = slice(start, start + count)
            token_ids = _read_array(
                file,
                np.dtype(f"<u{shard['id_bytes']}"),
                offsets[start],
                sizes[rows].sum(),
            )
            content = ByteStringArray(
                token_ids.astype("<u4").view(np.uint8),
                4 * sizes_to_offsets(sizes[rows]),
            ).to_arrow()
            columns = [
                locations["doc_id"][rows],
                shard["first_token"] + offsets[rows],
                sizes[rows],
                content,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _partition_ids(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    return (mix(keys, _PART_SEED) % np.uint64(n_partitions)).astype(np.int64)


def _with_partition_id(df: DataFrame, n_partitions: int) -> DataFrame:
    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "part",
                pa.array(_partition_ids(batch["doc_id"].to_numpy(), n_partitions)),
            )

    return df.mapInArrow(assign_partitions, f"{df.schema.toDDL()}, part long")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, byte_offset: int = 0
) -> np.ndarray:
    content = file.read_at(
        int(count) * dtype.itemsize, byte_offset + int(start) * dtype.itemsize
    )
    if len(content) < count * dtype.itemsize:
        raise EOFError("a file of the token store is shorter than its index says")
    return np.frombuffer(content, dtype)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def _open_input(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _open_output(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)
