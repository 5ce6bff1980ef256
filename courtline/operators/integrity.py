"""Primary-key, foreign-key and ordering checks.

If an input has a ``copies`` column, row counts are weighted by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.times import PACIFIC, local_date
from courtline.operators.pruning import prune_to_batch
from courtline.operators.relational import join_aggregate
from courtline.operators.timeline import Lag, with_window_measures
from courtline.schemas import LOG_KEY, QUOTE_KEY, require_columns


def deduplicate_quotes(quotes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row by ``order_by`` for each quote key and team, with the group's row count in ``copies``.

    Run this before any join, so that a quote delivered millions of times does not skew it.
    """
    first_row = F.min_by(F.struct(*quotes.columns), F.struct(*order_by)).alias("first")
    return (
        quotes.groupBy(*QUOTE_KEY, "team")
        .agg(first_row, F.count("*").alias("copies"))
        .select("first.*", "copies")
    )


def filter_matched_quotes(quotes: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the quotes whose game and home team have a log, without modifying or duplicating rows."""
    require_columns(quotes, LOG_KEY, "quotes")
    require_columns(logs, LOG_KEY, "game logs")
    return quotes.join(logs.select(LOG_KEY), LOG_KEY, "left_semi").select(
        quotes.columns
    )


def find_missing_game_logs(quotes: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the log keys referenced by quotes but missing from ``logs``, each with its ``n_quotes``."""
    require_columns(quotes, LOG_KEY, "quotes")
    referenced_keys = (
        quotes.dropna(subset=LOG_KEY)
        .groupBy(LOG_KEY)
        .agg(_row_count(quotes).alias("n_quotes"))
    )
    return referenced_keys.join(logs.select(LOG_KEY), LOG_KEY, "left_anti")


def mark_examples(
    df: DataFrame, keys: Sequence[str], n_examples: int = 10
) -> DataFrame:
    """Add ``is_example``, true for the first ``n_examples`` rows ordered by ``keys``, which must be unique."""
    examples = (
        df.select(*keys)
        .orderBy(*keys)
        .limit(n_examples)
        .withColumn("is_example", F.lit(True))
    )
    return df.join(F.broadcast(examples), list(keys), "left").fillna(
        False, ["is_example"]
    )


def key_violation_reason(keys: Sequence[str]) -> Column:
    """Return the primary-key violation reason, or null if there is none. Requires ``n_rows`` and ``is_stored``.

    The reason is the first of ``null_in_key``, ``already_stored`` and ``repeated`` that applies.
    """
    return (
        F.when(F.array_contains(F.array(*map(F.isnull, keys)), True), "null_in_key")
        .when(F.col("is_stored"), "already_stored")
        .when(F.col("n_rows") > 1, "repeated")
    )


def find_key_violations(
    df: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of ``df`` flagged by :func:`key_violation_reason`, with ``n_rows`` and ``reason``."""
    keys = list(keys)
    key_counts = df.groupBy(keys).agg(_row_count(df).alias("n_rows"))
    joined = key_counts.join(
        stored.select(*keys, F.lit(True).alias("is_stored")), keys, "left"
    )
    return joined.select(
        *keys, "n_rows", key_violation_reason(keys).alias("reason")
    ).dropna(subset=["reason"])


def find_key_violations_by_batch(
    df: DataFrame, stored: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """Return ``n_rows`` per batch and key, with any violation ``reason`` evaluated across all batches."""
    key_struct = F.struct(*keys).alias("_key")
    violations = find_key_violations(df, stored, keys).select(key_struct, "reason")
    # Join on a struct: unlike top-level columns, its fields are compared null-safely.
    key_counts = df.groupBy(batch_column, key_struct).agg(
        _row_count(df).alias("n_rows")
    )
    return join_aggregate(key_counts, violations, ["_key"]).select(
        batch_column, "_key.*", "n_rows", "reason"
    )


def find_unpaired_games(logs: DataFrame) -> DataFrame:
    """Return the games that do not have exactly one home log and one away log, with the reason in ``problem``."""
    require_columns(logs, ["game_id", "home"], "game logs")
    is_home = F.col("home")
    side_counts = logs.groupBy("game_id").agg(
        F.count_if(is_home).alias("n_home"),
        F.count_if(~is_home).alias("n_away"),
        F.count_if(is_home.isNull()).alias("n_unknown"),
    )
    problem = (
        F.when(F.greatest("n_home", "n_away") > 1, "repeated_side")
        .when(F.least("n_home", "n_away") == 0, "missing_side")
        .when(F.col("n_unknown") > 0, "unknown_side")
    )
    return side_counts.withColumn("problem", problem).dropna(subset=["problem"])


def summarise_date_order(df: DataFrame, order_column: str) -> DataFrame:
    """Return a one-row summary of whether ``game_date`` is non-decreasing when sorted by the unique ``order_column``."""
    dated = df.select(order_column, "game_date").dropna(subset=["game_date"])
    lagged = with_window_measures(
        dated, [], [order_column], {"previous_date": Lag("game_date")}
    )
    is_out_of_order = F.col("game_date") < F.col("previous_date")
    summary = lagged.agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_out_of_order).alias("n_descents"),
        F.min(F.when(is_out_of_order, F.col(order_column))).alias(
            f"first_descent_{order_column}"
        ),
    )
    return summary.withColumn("dates_monotonic_increasing", F.col("n_descents") == 0)


def summarise_staging_backlog(
    staged: DataFrame, odds: DataFrame, logs: DataFrame
) -> DataFrame:
    """Count the staged quotes per Pacific day that are incomplete, stored, waiting for a log or stranded.

    A ``stranded`` quote now has a matching log but was never promoted, because the log arrived on a later day.
    """
    odds = prune_to_batch(odds, staged, "game_id")
    staged_counts = staged.groupBy(*QUOTE_KEY, "team").count()
    flagged = staged_counts.join(
        odds.select(*QUOTE_KEY, F.lit(True).alias("is_stored")), QUOTE_KEY, "left"
    ).join(logs.select(*LOG_KEY, F.lit(True).alias("has_log")), LOG_KEY, "left")
    status = (
        F.when(
            F.isnull("bookmaker_key") | F.isnull("snapshot_time_pacific"), "incomplete"
        )
        .when(F.col("is_stored"), "stored")
        .when(F.col("has_log"), "stranded")
        .otherwise("waiting")
    )
    status_counts = [
        F.sum(F.when(status == name, F.col("count")).otherwise(0)).alias(f"n_{name}")
        for name in ("incomplete", "stored", "waiting", "stranded")
    ]
    snapshot_day = local_date("snapshot_time_pacific", PACIFIC).alias("snapshot_day")
    return flagged.groupBy(snapshot_day).agg(
        F.sum("count").alias("n_staged"), *status_counts
    )


def _row_count(df: DataFrame) -> Column:
    return F.sum("copies") if "copies" in df.columns else F.count("*")
