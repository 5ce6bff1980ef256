"""Helpers that limit disk usage, broadcast size and task skew in multi-pass jobs."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.skew import broadcast_limit, shuffle_partition_count
from courtline.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()
_ID_BYTES = 16
_BUCKETS_PER_TASK = 16


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files.

    Spark otherwise retains these files until garbage collection, so a job would need disk space for all its passes
    over the corpus at once. Deleting them is safe because the checkpoint truncates the lineage.
    """
    conf = df.sparkSession.conf
    # A DataFrame captures this config at creation, so the session value can be restored immediately.
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the session's threshold; larger tables use a shuffle join."""
    return F.broadcast(df) if n_bytes <= broadcast_limit(df) else df


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join the narrow rows of ``df`` to the wide rows of ``lookup_df``, salting skewed keys.

    A key is skewed if its row count in ``df`` exceeds the per-task average. Adaptive query execution detects skew
    from the join's input size in bytes and would miss such keys. Keys are counted in a fixed number of hash
    buckets, and ``lookup_df`` rows are replicated only for skewed buckets.
    """
    n_partitions = shuffle_partition_count(df)
    bucket = F.pmod(
        F.xxhash64(*join_keys), F.lit(n_partitions * _BUCKETS_PER_TASK)
    ).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_task = math.ceil(sum(bucket_counts.values()) / n_partitions)
    salt_map_args = [
        F.lit(value)
        for bucket_id, count in bucket_counts.items()
        if count > rows_per_task
        for value in (bucket_id, math.ceil(count / rows_per_task))
    ]
    n_salts = F.coalesce(
        F.try_element_at(F.create_map(*salt_map_args).cast("map<int, int>"), bucket),
        F.lit(1),
    )
    salted = df.withColumn("salt", F.pmod(F.hash(*df.columns), n_salts))
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "salt"]).drop("salt")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving all columns."""
    excluded_ids = checkpoint_and_clean_shuffles(
        excluded_docs.select(F.col("doc_id").alias("gone"))
    )
    return docs.join(
        broadcast_if_small(excluded_ids, excluded_ids.count() * _ID_BYTES),
        docs["doc_id"] == excluded_ids["gone"],
        "left_anti",
    )
