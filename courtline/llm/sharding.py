"""Size-bounded sharding with extendible hashing, supporting document lookup by id alone.

A shard contains the documents whose hash starts with its ``depth``-bit ``prefix``. Starting from a single
bucket, only buckets over the byte limit are split on their next bit, so corpus growth only changes the shards
that overflow. The shard directory maps each observed prefix at the global depth to its shard.
It is a regular DataFrame and is never collected to the driver.

Rows with the same id share a hash, so splitting cannot separate them. If they overflow a shard, they are salted
with a per-row hash, and the ``scattered`` table records which shards contain that id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.execution import broadcast_if_small, checkpoint_and_clean_shuffles
from courtline.operators.relational import join_aggregate
from courtline.operators.skew import shuffle_partition_count
from courtline.storage.filesystem import join_path

_HASH_BITS = 62
# Sizes are first aggregated this many bits deeper than uniformly filled shards would need. The depth then
# increases by the same amount while any bucket still overflows.
_SPARE_BITS = 4
_ENTRY_BYTES = 64
_PLACEMENT_COLUMNS = ("shard", "depth", "shard_bytes", "n_bytes")


@dataclass(frozen=True)
class ShardDirectory:
    """Maps hash prefixes to shards.

    Each row of ``entries`` has a ``slot`` of ``global_depth`` hash bits and its ``shard``, ``depth`` and
    ``shard_bytes``. A shard id is its prefix with a leading 1 bit, so shard ``s`` splits into ``2s`` and ``2s + 1``.
    """

    entries: DataFrame
    global_depth: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Join each row to the entry for its ``hash``. Only valid for rows the directory was built from."""
        entries = broadcast_if_small(self.entries, self.entries.count() * _ENTRY_BYTES)
        return df.withColumn(
            "slot", _prefix(F.col("hash"), _HASH_BITS, self.global_depth)
        ).join(entries, "slot")


@dataclass(frozen=True)
class ShardPlan:
    """Shard assignments. ``scattered`` lists the (``doc_id``, ``shard``) pairs of ids too large for one shard.

    ``documents`` contains the input rows plus their shard columns and per-row ``n_bytes``, which replace any
    input columns with the same names.
    """

    directory: ShardDirectory
    documents: DataFrame
    scattered: DataFrame


def plan_shards(docs: DataFrame, max_bytes: int) -> ShardPlan:
    """Split buckets until each contains at most ``max_bytes`` of UTF-8 text.

    A shard only exceeds the limit if it consists of a single oversized document. A bucket exactly at the limit
    is not split. Rows with duplicate or null ids are included; if they are salted, their shard assignments
    depend on input order. Null and empty texts count as zero bytes, other columns pass through, and empty
    input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    hashed = docs.drop(*_PLACEMENT_COLUMNS).select(
        F.struct("*").alias("row"), _hash(F.col("doc_id")).alias("hash"), n_bytes
    )
    sizes = checkpoint_and_clean_shuffles(hashed.drop("row"))
    salted = hashed.limit(0)
    hot_keys = checkpoint_and_clean_shuffles(_find_overflowing_hashes(sizes, max_bytes))
    if n_hot_keys := hot_keys.count():
        hot_keys = broadcast_if_small(hot_keys, n_hot_keys * _ENTRY_BYTES)
        # Checkpoint the nondeterministic salt so a task retry cannot move a row after shard sizes are computed.
        salted_hash = _hash(F.col("hash"), F.monotonically_increasing_id())
        salted = checkpoint_and_clean_shuffles(
            hashed.join(hot_keys, "hash", "left_semi").withColumn("hash", salted_hash)
        )
        hashed = hashed.join(hot_keys, "hash", "left_anti").unionByName(salted)
        sizes = checkpoint_and_clean_shuffles(
            sizes.join(hot_keys, "hash", "left_anti").unionByName(salted.drop("row"))
        )
    directory = build_directory(sizes, max_bytes)
    documents = directory.assign(hashed).select("row.*", *_PLACEMENT_COLUMNS)
    return ShardPlan(
        directory,
        documents,
        directory.assign(salted).select("row.doc_id", "shard").distinct(),
    )


def build_directory(sizes: DataFrame, max_bytes: int) -> ShardDirectory:
    """Build the directory from (``hash``, ``n_bytes``) rows. Each shard fits the limit or has a single hash."""
    sizes = sizes.withColumns({"low": F.col("hash"), "high": F.col("hash")})
    aggregates = (
        F.sum("n_bytes").alias("n_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    needs_split = (F.col("n_bytes") > max_bytes) & (F.col("low") < F.col("high"))
    prefix_bits = math.ceil(
        (sizes.agg(F.sum("n_bytes")).first()[0] or 0) / max_bytes
    ).bit_length()
    while True:
        prefix_bits = min(prefix_bits + _SPARE_BITS, _HASH_BITS)
        buckets = checkpoint_and_clean_shuffles(
            sizes.groupBy(
                _prefix(F.col("hash"), _HASH_BITS, prefix_bits).alias("cell")
            ).agg(*aggregates)
        )
        if not buckets.filter(needs_split).count():
            break

    # Roll up each bucket (``cell``) into all its ancestor prefixes. Its shard is the shortest that needs no split.
    ancestors = buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(prefix_bits)))
    )
    ancestors = ancestors.withColumn(
        "shard",
        _prefix(F.col("cell") + (1 << prefix_bits), prefix_bits, F.col("depth")),
    )
    candidates = (
        ancestors.groupBy("shard")
        .agg(*aggregates)
        .filter(~needs_split)
        .selectExpr("shard", "n_bytes AS shard_bytes")
    )
    shallowest = F.min(F.struct("shard", "depth", "shard_bytes")).alias("first")
    leaves = checkpoint_and_clean_shuffles(
        join_aggregate(ancestors, candidates, ["shard"], "inner")
        .groupBy("cell")
        .agg(shallowest)
        .select("cell", "first.*")
    )
    global_depth = leaves.agg(F.max("depth")).first()[0] or 0
    entries = (
        leaves.withColumn("slot", _prefix(F.col("cell"), prefix_bits, global_depth))
        .drop("cell")
        .distinct()
    )
    return ShardDirectory(checkpoint_and_clean_shuffles(entries), global_depth)


def write_shards(docs: DataFrame, base_path: str, max_bytes: int) -> DataFrame:
    """Write the documents under ``base_path``, one Parquet file per shard, and read them back.

    See :func:`plan_shards` for edge cases. The shard directory is written last and acts as the completion marker.
    """
    plan = plan_shards(docs, max_bytes)
    partitioned = plan.documents.repartition(
        shuffle_partition_count(docs), "shard"
    ).sortWithinPartitions("shard", "doc_id")
    partitioned.write.partitionBy("shard").parquet(
        join_path(base_path, "shards"), compression="zstd"
    )
    plan.scattered.write.parquet(join_path(base_path, "scattered"))
    plan.directory.entries.write.parquet(join_path(base_path, "directory"))
    return docs.sparkSession.read.schema(partitioned.schema).parquet(
        join_path(base_path, "shards")
    )


def find_document(spark: SparkSession, base_path: str, doc_id: int) -> DataFrame | None:
    """Look up the rows for ``doc_id``, reading only shards that can contain it. Return None if no shard can."""
    expected_shard = _prefix(
        _hash(F.lit(doc_id)) + (1 << _HASH_BITS), _HASH_BITS, F.col("depth")
    )
    primary_entries = spark.read.parquet(join_path(base_path, "directory")).filter(
        F.col("shard") == expected_shard
    )
    salted_entries = spark.read.parquet(join_path(base_path, "scattered")).filter(
        F.col("doc_id") == doc_id
    )
    shards = (
        primary_entries.select("shard")
        .union(salted_entries.select("shard"))
        .distinct()
        .collect()
    )
    paths = [join_path(base_path, "shards", f"shard={entry.shard}") for entry in shards]
    return (
        spark.read.parquet(*paths).filter(F.col("doc_id") == doc_id) if paths else None
    )


def _find_overflowing_hashes(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return hashes shared by multiple rows whose total size exceeds ``max_bytes``.

    Empty texts count as one byte here, so a large number of them can also overflow.
    """
    is_hot_key = (F.count("*") > 1) & (
        F.sum(F.greatest("n_bytes", F.lit(1))) > max_bytes
    )
    return (
        sizes.groupBy("hash")
        .agg(is_hot_key.alias("is_crowded"))
        .filter("is_crowded")
        .select("hash")
    )


def _hash(*columns: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(*(column.cast("long") for column in columns)), 64 - _HASH_BITS
    )


def _prefix(value: Column, width: int, depth: Column | int) -> Column:
    """Return the ``depth`` most significant bits of a ``width``-bit value."""
    return F.call_function("shiftright", value, F.lit(width) - depth)
