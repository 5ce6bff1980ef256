"""Data profiling summaries for inspecting a table before downstream use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.times import EASTERN, instant, local_date
from courtline.operators.relational import create_small_dataframe
from courtline.schemas import make_string_struct

# 2**14 registers give a standard error below 1% in 16 kB per column.
_SKETCH_BITS = 14


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts for each column in a single scan.

    The data is unpivoted and grouped by column and value, so no column's values have to fit in one task.
    """
    string_df = df.select(*(F.col(f"`{name}`").cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Ensure that every column appears in the profile, even if the table is empty.
    column_names = create_small_dataframe(
        df.sparkSession,
        ({"column_name": name} for name in df.columns),
        make_string_struct("column_name"),
    )
    return (
        value_counts.unionByName(
            column_names.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
        )
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Compute an exact null count (including NaNs) and an approximate distinct count for each column.

    Each task emits one HyperLogLog sketch per column, regardless of table size.
    """

    def profile_column(name: str, dtype: str) -> Column:
        value = F.col(f"`{name}`")
        is_present = (
            value.isNotNull() & ~F.isnan(value)
            if dtype in ("double", "float")
            else value.isNotNull()
        )
        sketch = F.hll_sketch_agg(F.when(is_present, F.xxhash64(value)), _SKETCH_BITS)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(~is_present).alias("n_null"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = F.array(*(profile_column(name, dtype) for name, dtype in df.dtypes))
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def summarise_odds_coverage(flat_odds: DataFrame) -> DataFrame:
    """Return the row count, tip-off range and number of distinct fetch dates for each flat odds file."""
    tip_off = instant("commence_time")
    file_stats = flat_odds.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.min(tip_off).alias("first_tip"),
        F.max(tip_off).alias("last_tip"),
        F.count_distinct("fetch_date").alias("fetch_days"),
    )
    date_bounds = [
        local_date(f"{bound}_tip", EASTERN).alias(f"{bound}_date")
        for bound in ("first", "last")
    ]
    return file_stats.select(
        "file_name", "n_rows", "first_tip", "last_tip", *date_bounds, "fetch_days"
    )


def summarise_table_layouts(tables: DataFrame) -> DataFrame:
    """Return the table count, row count and fetch time range for each page kind and table header."""
    return tables.groupBy("kind", F.array_join("header", "|").alias("header")).agg(
        F.count("*").alias("n_tables"),
        F.sum(F.array_size("body")).alias("n_rows"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
