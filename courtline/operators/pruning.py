"""Prune a large stored table before joining it to a small batch."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Limits a broadcast of game ids or team codes to a few megabytes.
MAX_BROADCAST_VALUES = 100_000
# Blocked Bloom filter: each value sets a few bits in one 64-bit block (cell). The false positive rate is about 1%.
_BITS_PER_VALUE = 4
_VALUES_PER_CELL = 5
_MAX_CELLS = 1_000_000


def prune_to_batch(
    stored: DataFrame,
    batch: DataFrame,
    key_column: str,
    partition_exprs: Mapping[str, Column] | None = None,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
    min_filtered_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Prune ``stored``, keeping at least every row whose ``key_column`` value occurs in ``batch``.

    An anti-join or a left join cannot broadcast its small left side, so it would shuffle all of
    ``stored``. One pass over the batch collects its key range and its ``partition_exprs`` values for
    file skipping and partition pruning. If there are few enough distinct keys, a broadcast semi-join
    drops all non-matching rows before any shuffle. Otherwise, a Bloom filter drops nearly all of them,
    provided the batch has at least ``min_filtered_values`` distinct keys to justify building it.
    """
    partition_exprs = partition_exprs or {}
    metrics = [
        F.min(key_column),
        F.max(key_column),
        F.count("*"),
        F.approx_count_distinct(key_column),
    ]
    metrics += map(F.collect_set, partition_exprs)
    batch_keys = batch.select(
        key_column, *(expr.alias(name) for name, expr in partition_exprs.items())
    )
    # Unlike an aggregation, an observation needs no second stage.
    observation = Observation()
    aliased_metrics = (metric.alias(str(index)) for index, metric in enumerate(metrics))
    batch_keys.observe(observation, *aliased_metrics).write.format("noop").mode(
        "append"
    ).save()
    min_key, max_key, n_rows, n_distinct, *partition_values = observation.get.values()
    for name, values in zip(partition_exprs, partition_values):
        stored = stored.filter(F.col(name).isin(values) | F.col(name).isNull())
    stored = stored.filter(F.col(key_column).between(F.lit(min_key), F.lit(max_key)))
    if n_distinct > max_broadcast_values:
        if n_distinct < min_filtered_values:
            return stored
        return (
            with_membership_flag(stored, batch, key_column, n_distinct, "_is_near")
            .filter("_is_near")
            .drop("_is_near")
        )
    values = (
        batch.select(key_column)
        if n_rows <= max_broadcast_values
        else batch.select(key_column).distinct()
    )
    return stored.join(F.broadcast(values), key_column, "left_semi")


def with_membership_flag(
    df: DataFrame, members: DataFrame, key_column: str, n_members: int, flag_column: str
) -> DataFrame:
    """Add ``flag_column`` using a Bloom filter: true for every ``key_column`` value in ``members``, plus false positives.

    ``df`` is not shuffled. The broadcast filter has a bounded size, so the false positive rate rises with
    many millions of members.
    """
    hash_sql = f"xxhash64(try_cast(`{key_column}` AS {dict(df.dtypes)[key_column]}))"
    n_cells = min(max(math.ceil(n_members / _VALUES_PER_CELL), 1), _MAX_CELLS)
    cell_index = F.expr(
        f"shiftrightunsigned({hash_sql}, {6 * _BITS_PER_VALUE}) % {n_cells}"
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
            for i in range(_BITS_PER_VALUE)
        )
    )
    bloom_filter = members.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), cell_index == F.col("_cell"), "left")
    return probed.withColumn(
        flag_column, F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_cell", "_bits")
