"""Trailing window measures that stay parallel under key skew.

A plain window sends all rows of a key to one task, so :func:`with_window_measures` first checks for
hot keys. If no key exceeds the average partition size, it uses a plain window. Otherwise it
range-partitions the rows into evenly sized blocks, regardless of key boundaries, and supplies each
block with the trailing rows and sums of the preceding blocks. Both strategies give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.relational import first_per_key
from courtline.operators.skew import has_hot_key, shuffle_partition_count
from courtline.storage.scratch import materialize

_MAX_CHUNKS = 8


@dataclass(frozen=True)
class Lag:
    """The SQL expression ``value`` lagged by ``rows`` rows; null if the key has no such row."""

    value: str
    rows: int = 1

    def sql(self, window: str) -> str:
        """Return the SQL expression for this measure over the given window specification."""
        return f"lag({self.value}, {self.rows}) OVER ({window})"


@dataclass(frozen=True)
class RollingSum:
    """The sum of ``value`` over the last ``rows`` rows, optionally including the current row; 0 for an empty frame."""

    value: str
    rows: int
    include_current: bool = False

    def sql(self, window: str) -> str:
        """Return the SQL expression for this measure over the given window specification."""
        end_offset = 0 if self.include_current else 1
        frame = f"ROWS BETWEEN {self.rows - 1 + end_offset} PRECEDING AND {end_offset} PRECEDING"
        return f"coalesce(sum({self.value}) OVER ({window} {frame}), 0)"


@dataclass(frozen=True)
class CumulativeSum:
    """The sum of ``value`` over all preceding rows of the key; 0 for an empty frame."""

    value: str

    def sql(self, window: str) -> str:
        """Return the SQL expression for this measure over the given window specification."""
        return f"coalesce(sum({self.value}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"


Measure = Lag | RollingSum | CumulativeSum


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by`` (ascending, nulls last).

    ``order_by`` should leave no ties. Without ``keys`` the window spans the whole DataFrame. The input is
    read more than once, so materialize it first if it is expensive to compute.
    """
    if not keys:
        result = _compute_in_blocks(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, measures
        )
    elif has_hot_key(df, keys):
        result = _compute_in_blocks(df, keys, order_by, measures)
    else:
        result = _compute_with_windows(df, keys, order_by, measures)
    return result.selectExpr(*(f"`{name}`" for name in [*df.columns, *measures]))


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers, globally or per key."""
    return with_window_measures(
        df, keys, order_by, {name: CumulativeSum("1")}
    ).withColumn(name, F.col(name) + 1)


def _compute_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute the measures with plain windows, processing each key in a single task.

    Spark recomputes a sliding frame's sum for every row. When frame sizes share a divisor (e.g. 5, 10 and 20),
    only chunks of that size are summed, and each rolling sum is built from lagged chunk sums.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{name} NULLS LAST' for name in order_by)}"
    rolling_sums = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, RollingSum)
    }
    chunk_size = math.gcd(*(measure.rows for measure in rolling_sums.values()))
    n_chunks = max(
        (measure.rows // chunk_size for measure in rolling_sums.values()), default=0
    )
    if not 1 < n_chunks <= _MAX_CHUNKS:
        return df.selectExpr(
            "*",
            *(
                f"{measure.sql(window)} AS `{name}`"
                for name, measure in measures.items()
            ),
        )

    chunk_sums = list(
        dict.fromkeys(
            replace(measure, rows=chunk_size) for measure in rolling_sums.values()
        )
    )
    chunk_fields = ", ".join(
        f"{chunk.sql(window)} AS sum{index}" for index, chunk in enumerate(chunk_sums)
    )
    other_exprs = [
        f"{measure.sql(window)} AS `{name}`"
        for name, measure in measures.items()
        if name not in rolling_sums
    ]

    def build_rolling_sum_sql(measure: RollingSum) -> str:
        index = chunk_sums.index(replace(measure, rows=chunk_size))
        return " + ".join(
            f"coalesce(_chunk{offset}.sum{index}, 0)"
            for offset in range(measure.rows // chunk_size)
        )

    return (
        df.selectExpr("*", *other_exprs, f"struct({chunk_fields}) AS _chunk0")
        .selectExpr(
            "*",
            *(
                f"lag(_chunk0, {offset * chunk_size}) OVER ({window}) AS _chunk{offset}"
                for offset in range(1, n_chunks)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{build_rolling_sum_sql(measure)} AS `{name}`"
                for name, measure in rolling_sums.items()
            ),
        )
    )


def _compute_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute the measures over range-partitioned blocks, processing each block in a single task."""
    running_totals = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, CumulativeSum)
    }
    lookback = max(
        (
            measure.rows
            for name, measure in measures.items()
            if name not in running_totals
        ),
        default=0,
    )

    # Range boundaries are sampled, so materialize the block assignments before anything depends on them.
    partitioned = df.repartitionByRange(
        *(F.asc_nulls_last(name) for name in [*keys, *order_by])
    )
    blocks = materialize(
        partitioned.withColumn("_block", F.spark_partition_id())
    ).withColumn("_key", F.struct(*keys))
    segments = F.broadcast(
        materialize(_summarise_boundary_keys(blocks, running_totals, lookback))
    )

    padded = blocks.join(segments, ["_key", "_block"], "left").withColumn(
        "_own", F.lit(True)
    )
    if lookback:
        reverse_order = [F.desc_nulls_first(name) for name in order_by]
        trailing_rows = first_per_key(
            blocks.join(segments, ["_key", "_block"]),
            ["_key", "_block"],
            reverse_order,
            lookback,
        )
        overlap_rows = trailing_rows.withColumn(
            "_block", F.explode("_next_blocks")
        ).withColumn("_own", F.lit(False))
        padded = padded.unionByName(overlap_rows)

    repartitioned = padded.drop("_key", "_next_blocks").repartitionById(
        shuffle_partition_count(df), "_block"
    )
    local_totals = {
        name: CumulativeSum(f"if(_own, {total.value}, NULL)")
        for name, total in running_totals.items()
    }
    result = _compute_with_windows(
        repartitioned, [*keys, "_block"], order_by, {**measures, **local_totals}
    ).filter("_own")
    return result.withColumns(
        {
            name: F.expr(f"`{name}` + coalesce(`_before_{name}`, 0)")
            for name in running_totals
        }
    )


def _summarise_boundary_keys(
    blocks: DataFrame, running_totals: Mapping[str, CumulativeSum], lookback: int
) -> DataFrame:
    """Return the preceding sums and following block ids for each segment of a key that spans blocks.

    A segment is one key's rows within one block. Each block boundary splits at most one key, so the result
    has fewer than twice as many rows as there are blocks, regardless of the data, and is safe to broadcast.
    """
    sums = [
        F.expr(f"sum({total.value})").alias(name)
        for name, total in running_totals.items()
    ]
    segments = blocks.groupBy("_key", "_block").agg(F.count("*").alias("_size"), *sums)
    key_window = Window.partitionBy("_key")
    ordered_window = key_window.orderBy("_block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    summary = segments.select(
        "_key",
        "_block",
        (F.sum("_size").over(key_window) > F.col("_size")).alias("_is_split"),
        # Each segment has at least one row, so no row is needed more than ``lookback`` segments ahead.
        F.collect_list("_block")
        .over(ordered_window.rowsBetween(1, max(lookback, 1)))
        .alias("_next_blocks"),
        *(
            F.sum(f"`{name}`").over(preceding_window).alias(f"_before_{name}")
            for name in running_totals
        ),
    )
    return summary.filter("_is_split").drop("_is_split")
