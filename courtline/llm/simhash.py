"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Documents with the same fingerprint are first collapsed into one node, so exact duplicates add no search cost.
If the bits are split into ``max_distance + 1`` blocks, two fingerprints within that Hamming distance match on
at least one whole block. Each fingerprint is therefore assigned to one group per block and is only queried
against the trees of the shards that contain its groups. Oversized groups are split recursively in the same way,
on the bits where their members may still differ. This loses no matches and keeps each tree small enough for a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.columns import let
from courtline.llm.arrays import sizes_to_offsets
from courtline.llm.bk_tree import BKTree
from courtline.llm.components import connected_components
from courtline.llm.documents import (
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
from courtline.operators.relational import union_by_name

_FINGERPRINT_BITS = 64
_NODE_BYTES = 24
_HASH_BATCH_SIZE = 1 << 15
_PROBE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Documents match if their word-shingle fingerprints differ in at most ``max_distance`` bits.

    ``tree_size`` is the maximum group size and the average shard size. It affects the plan but not the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    tree_size: int = 512

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < _FINGERPRINT_BITS
            or self.tree_size < 2**self.max_distance
        ):
            raise ValueError(
                "shingles need a word, and a tree must hold 2 ** max_distance fingerprints"
            )


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Null, empty and blank texts get fingerprint zero and are matched like any other. A text shorter than a
    shingle is treated as one shingle, and long texts are not truncated. Rows with a null id are dropped, rows
    are deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    doc_fingerprints = checkpoint_and_clean_shuffles(
        fingerprints(texts(docs), settings.shingle_words)
    )
    nodes = checkpoint_and_clean_shuffles(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = nodes.join(
        connected_components(find_similarity_edges(nodes, settings)), "node", "left"
    )
    groups = components.select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return doc_fingerprints.join(groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the lowest-id document in each group from :func:`find_near_duplicate_groups`, with its columns unchanged."""
    groups = find_near_duplicate_groups(docs, settings)
    return exclude_documents(
        deduplicate_by_id(docs), groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the bits set in more than half of the shingles' XXH64 hashes (seed 42)."""

    def hash_shingles(tokens: Column) -> Column:
        width = F.greatest(F.least(F.size(tokens), F.lit(shingle_words)), F.lit(1))
        return F.transform(
            window_starts(tokens, width),
            lambda start: F.xxhash64(
                F.concat_ws(
                    " ", *(F.get(tokens, start + k) for k in range(shingle_words))
                )
            ),
        )

    hashed = docs.select(
        "doc_id", let(words(ascii_lower("text")), hash_shingles).alias("hashes")
    )
    return hashed.mapInArrow(_compute_fingerprints, "doc_id long, fingerprint long")


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["hashes"].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        offsets = sizes_to_offsets(batch["hashes"].value_lengths().to_numpy())
        bit_counts = np.zeros((batch.num_rows, _FINGERPRINT_BITS), np.int64)
        for row, (start, end) in enumerate(
            zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ):
            for chunk_start in range(start, end, _HASH_BATCH_SIZE):
                bits = np.unpackbits(
                    hashes[chunk_start : min(end, chunk_start + _HASH_BATCH_SIZE)]
                ).reshape(-1, _FINGERPRINT_BITS)
                bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
        majority_bits = np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(
            np.int64
        )
        yield pa.record_batch(
            [batch["doc_id"], majority_bits], ["doc_id", "fingerprint"]
        )


def find_similarity_edges(
    nodes: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges that preserve the similarity graph's components, given rows of ``node`` and distinct ``fingerprint``.

    Trees are joined to their probes with a broadcast join if they fit the session's broadcast threshold, and with
    a shuffle join otherwise. Each shard emits its components as star graphs, with at most one edge per member.
    """
    members = _assign_groups(nodes, settings)
    n_members = members.count()
    shard = F.pmod(
        F.xxhash64("mask", "bits"),
        F.lit(max(1, math.ceil(n_members / settings.tree_size))),
    )
    shards = members.select(shard.alias("shard"), "fingerprint", "node").groupBy(
        "shard"
    )
    trees = broadcast_if_small(
        shards.applyInArrow(_build_shard_tree, "shard long, tree binary"),
        n_members * _NODE_BYTES,
    )
    probes = shards.agg(F.collect_set(F.struct("fingerprint", "node")).alias("probes"))

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, shard_probes in zip(batch["tree"], batch["probes"]):
                yield _find_star_edges(
                    BKTree.from_bytes(tree.as_py()),
                    shard_probes.values,
                    settings.max_distance,
                )

    return probes.join(trees, "shard").mapInArrow(
        search_shards, "node long, neighbour long"
    )


def _assign_groups(nodes: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return one row per node and group. Groups have at most ``tree_size`` nodes, all with ``fingerprint & mask == bits``."""
    assigned = []
    pending = nodes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        members = pending.withColumn(
            "mask", F.explode(_refine_masks(F.col("mask"), settings.max_distance + 1))
        )
        members = checkpoint_and_clean_shuffles(
            members.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized = checkpoint_and_clean_shuffles(
            members.groupBy("mask", "bits")
            .count()
            .filter(F.col("count") > settings.tree_size)
        )
        if oversized.isEmpty():
            return union_by_name([*assigned, members])
        assigned.append(members.join(oversized, ["mask", "bits"], "left_anti"))
        pending = members.join(oversized, ["mask", "bits"], "left_semi")


def _refine_masks(mask: Column, n_blocks: int) -> Column:
    """Return ``n_blocks`` masks, each extending ``mask`` with a disjoint block of its unset bits."""
    single_bits = F.array(
        *(
            F.shiftleft(F.lit(1).cast("long"), position)
            for position in range(_FINGERPRINT_BITS)
        )
    )

    def extend_mask(unset: Column, block: int) -> Column:
        block_bits = F.filter(unset, lambda _, index: index % n_blocks == block)
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    unset_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) == 0)
    return let(
        unset_bits,
        lambda unset: F.array(
            *(extend_mask(unset, block) for block in range(n_blocks))
        ),
    )


def _build_shard_tree(members: pa.Table) -> pa.Table:
    nodes, first_indices = np.unique(members["node"].to_numpy(), return_index=True)
    tree = BKTree.of(
        members["fingerprint"].to_numpy().view(np.uint64)[first_indices], nodes
    )
    return pa.table({"shard": members["shard"][:1], "tree": [tree.to_bytes()]})


def _find_star_edges(
    tree: BKTree, probes: pa.StructArray, radius: int
) -> pa.RecordBatch:
    """Query a shard's tree with its own members and link each to the smallest node in its component (union-find)."""
    probes = probes.sort(by="node")
    nodes = probes.field("node").to_numpy()
    probe_fingerprints = probes.field("fingerprint").to_numpy().view(np.uint64)
    roots = np.arange(len(nodes))
    for chunk_start in range(0, len(nodes), _PROBE_BATCH_SIZE):
        src, dst = tree.within(
            probe_fingerprints[chunk_start : chunk_start + _PROBE_BATCH_SIZE], radius
        )
        src = chunk_start + src
        dst = np.searchsorted(nodes, dst)
        while (roots[src] != roots[dst]).any():
            edge_roots = roots[src], roots[dst]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_leaf], nodes[roots[is_leaf]]], ["node", "neighbour"]
    )
