"""General-purpose relational operators that tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from courtline.functions.columns import ColumnOrName
from courtline.functions.numbers import finite_or_null


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, ordered by ``order_by``.

    Spark plans this filter as a window group limit that runs before the shuffle, so each map task emits at
    most ``limit`` rows per key and a hot key does not overload a single task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= limit).drop("_rank")


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that was just aggregated by the join keys.

    Adaptive query execution (AQE) can split a skewed join partition only if both sides come directly from a
    shuffle. Repartitioning the aggregate by a different hash forces that shuffle, and gives AQE its actual size
    when deciding whether to broadcast it.
    """
    return rows.join(aggregated.repartition(F.xxhash64(*keys)), list(keys), how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Catalyst inlines a projected expression into every filter that it pushes below the projection. It
    cannot push a filter below the generator that produces the filtered column.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def parse_columns(
    rows: DataFrame,
    raw_values: Column,
    parser: Callable[[Column], Column],
    column_names: Sequence[str],
) -> DataFrame:
    """Parse each element of the array ``raw_values`` into the corresponding column in ``column_names``.

    A single ``transform`` parses all elements. Inlining the parser per column would generate a method too
    large for the JVM to JIT-compile, which then runs many times slower.
    """
    parsed = rows.withColumn(
        "_parsed", F.transform(raw_values, lambda text: parser(text))
    )
    return parsed.withColumns(
        {name: F.expr(f"_parsed[{index}]") for index, name in enumerate(column_names)}
    ).drop("_parsed")


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return rows.withColumns(
        {
            name: finite_or_null(f"`{name}`")
            for name, dtype in rows.dtypes
            if dtype in ("double", "float")
        }
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as fold bounds or model weights, via Arrow so that it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
