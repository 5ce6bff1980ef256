"""Skew handling: choose a plain window or a skew-aware plan based on the row count of the largest key."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.relational import join_aggregate

# A key with at most this many rows is never worth splitting.
HOT_KEY_MIN_ROWS_CONF = "spark.courtline.hotKeyMinRows"
_HOT_KEY_MIN_ROWS = 2_000
_BUCKETS_PER_TASK = 16
_MAX_SALTS = 64


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgt".index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size for stored tables) without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def join_dimension(
    df: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension table to a batch or streaming DataFrame whose join key may be skewed.

    Spark broadcasts the dimension if its estimated size allows. Otherwise it is replicated once per salt
    and each partition of ``df`` uses one salt. Adaptive query execution (AQE) alone is not enough: it detects
    skew by compressed size, and redelivered duplicates compress to almost nothing.
    """
    if estimate_size_bytes(dimension) <= broadcast_limit(df):
        return df.join(dimension, key, how)
    n_salts = min(shuffle_partition_count(df), _MAX_SALTS)
    salted_dim = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return (
        df.withColumn("_salt", F.spark_partition_id() % n_salts)
        .join(salted_dim, [key, "_salt"], how)
        .drop("_salt")
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a single key may have more rows than the average shuffle partition.

    Reads only the key columns and counts rows in a fixed number of hash buckets rather than per key.
    """
    n_partitions = shuffle_partition_count(df)
    buckets = df.groupBy(
        F.pmod(F.xxhash64(*keys), F.lit(n_partitions * _BUCKETS_PER_TASK))
    ).count()
    bucket_sizes = [bucket["count"] for bucket in buckets.collect()]
    min_rows = int(
        df.sparkSession.conf.get(HOT_KEY_MIN_ROWS_CONF, str(_HOT_KEY_MIN_ROWS))
    )
    return max(bucket_sizes, default=0) > max(
        min_rows, sum(bucket_sizes) / n_partitions
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to every row. Keys must not be null.

    A window needs only one shuffle but processes each key in a single task. With a hot key, the aggregates
    are computed separately and joined back, so that AQE can split the skewed join.
    """
    if has_hot_key(df, keys):
        return join_aggregate(
            df,
            df.groupBy(*keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            ),
            keys,
        )
    return df.withColumns(
        {
            name: expr.over(Window.partitionBy(*keys))
            for name, expr in aggregates.items()
        }
    )
