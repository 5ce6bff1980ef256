"""Compare out-of-sample margin predictions with the bookmakers' lines.

A favourite's point is negative, so the ``edge``, the margin by which the model expects the home side
to cover, is the prediction plus the point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions.numbers import error_metrics, finite_or_null
from courtline.operators.lines import LINE_KEY, SNAPSHOT_TIME_COLUMN
from courtline.operators.pruning import prune_to_batch
from courtline.operators.quotes import filter_pregame_quotes
from courtline.operators.relational import first_per_key, join_aggregate
from courtline.schemas import LABEL, LOG_KEY, QUOTE_KEY

EDGE_THRESHOLDS = (1, 2, 3, 4, 5)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Deduplicate a single model's predictions by game, keeping the one from the latest fold."""
    return first_per_key(predictions, ["game_id"], [F.desc("fold")])


def prune_to_predicted_games(
    predictions: DataFrame, *tables: DataFrame
) -> list[DataFrame]:
    """Prune each table to the games in the materialized ``predictions``; a few rows of other games may remain.

    Only part of the history is ever predicted, so this avoids ranking or shuffling the rest for the comparison.
    """
    return [prune_to_batch(table, predictions, "game_id") for table in tables]


def with_edge(quotes: DataFrame) -> DataFrame:
    """Add ``edge`` and the ``side`` that it favours to quotes that have a ``prediction``."""
    edge = F.col("prediction") + F.col("point")
    return quotes.withColumns(
        {"edge": edge, "side": F.when(edge >= 0, "home").otherwise("away")}
    )


def compute_quote_edges(predictions: DataFrame, odds: DataFrame) -> DataFrame:
    """Compute the edge for every pregame quote of a predicted game."""
    games = get_latest_predictions(predictions).select(
        *LOG_KEY, "fold", "game_date", LABEL, "prediction"
    )
    return with_edge(filter_pregame_quotes(odds).join(games, LOG_KEY))


def with_side_price(edges: DataFrame, away_prices: DataFrame) -> DataFrame:
    """Add ``side_price``, the decimal odds of the favoured side; null if the price is missing or invalid."""
    price = finite_or_null(
        F.when(F.col("side") == "home", F.col("price")).otherwise(F.col("away_price"))
    )
    priced_edges = edges.join(
        away_prices.select(*QUOTE_KEY, "away_price"), QUOTE_KEY, "left"
    )
    return priced_edges.withColumn("side_price", F.when(price > 1, price)).drop(
        "away_price"
    )


def cover_margin() -> Column:
    """Return the points by which the favoured side covered the spread; zero for a push."""
    return F.when(F.col("edge") >= 0, 1).otherwise(-1) * (F.col(LABEL) + F.col("point"))


def get_first_signals(
    edges: DataFrame, thresholds: Sequence[int], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each line's earliest quote whose absolute edge reaches each ``threshold``.

    Keeping only the earliest avoids double-counting games. All thresholds are computed in a single aggregation.
    """

    def build_signal(threshold: int) -> Column:
        reached_at = F.when(F.abs("edge") >= threshold, F.col(SNAPSHOT_TIME_COLUMN))
        first_values = (
            F.min_by(name, reached_at).alias(name) for name in ["edge", *columns]
        )
        return F.struct(F.lit(threshold).alias("threshold"), *first_values)

    lines = edges.groupBy(LINE_KEY).agg(
        F.array(*map(build_signal, thresholds)).alias("signals")
    )
    return lines.select("bookmaker_key", F.inline("signals")).filter(
        F.col("edge").isNotNull()
    )


def compute_bet_returns(
    edges: DataFrame,
    away_prices: DataFrame,
    thresholds: Sequence[int] = EDGE_THRESHOLDS,
) -> DataFrame:
    """Backtest a one-unit stake on every signal at the quoted price, aggregated by threshold, bookmaker and month.

    Quotes without a valid price for the favoured side are excluded. The running balance starts at zero and is
    updated once per game date, so each window partition has at most one row per day. ``max_drawdown`` is the
    month's largest decline from the running peak balance.
    """
    priced_edges = with_side_price(edges, away_prices).dropna(subset=["side_price"])
    profit = (
        F.when(cover_margin() > 0, F.col("side_price") - 1)
        .when(cover_margin() < 0, -1.0)
        .otherwise(0.0)
    )
    bets = get_first_signals(
        priced_edges.withColumn("profit", profit), thresholds, ["game_date", "profit"]
    )
    daily_totals = bets.groupBy("threshold", "bookmaker_key", "game_date").agg(
        F.count("*").alias("bets"),
        F.count_if(F.col("profit") > 0).alias("wins"),
        F.count_if(F.col("profit") == 0).alias("pushes"),
        F.sum("profit").alias("units"),
    )
    running_window = Window.partitionBy("threshold", "bookmaker_key").orderBy(
        "game_date"
    )
    balances = daily_totals.withColumn("balance", F.sum("units").over(running_window))
    drawdown = F.greatest(F.max("balance").over(running_window), F.lit(0.0)) - F.col(
        "balance"
    )
    month = F.date_format("game_date", "yyyy-MM").alias("month")
    monthly_groups = balances.withColumn("shortfall", drawdown).groupBy(
        "threshold", "bookmaker_key", month
    )
    return monthly_groups.agg(
        *(F.sum(name).alias(name) for name in ("bets", "wins", "pushes", "units")),
        (F.sum("units") / F.sum("bets")).alias("roi"),
        F.max_by("balance", "game_date").alias("end_balance"),
        F.max("shortfall").alias("max_drawdown"),
    )


def compute_edge_hit_rates(
    edges: DataFrame, thresholds: Sequence[int] = EDGE_THRESHOLDS
) -> DataFrame:
    """Compute how often the favoured side covered per threshold and bookmaker, using :func:`get_first_signals`."""
    signals = get_first_signals(
        edges.withColumn("won_by", cover_margin()), thresholds, ["won_by"]
    )
    won_by = F.col("won_by")
    hits = F.count_if(won_by > 0)
    misses = F.count_if(won_by < 0)
    return signals.groupBy("threshold", "bookmaker_key").agg(
        hits.alias("hits"),
        misses.alias("misses"),
        F.count_if(won_by == 0).alias("pushes"),
        F.try_divide(hits, hits + misses).alias("hit_rate"),
        F.avg(F.abs("edge")).alias("mean_edge"),
    )


def compare_model_to_market(predictions: DataFrame, residuals: DataFrame) -> DataFrame:
    """Compute error metrics for the model and each bookmaker on the games that both predicted.

    Both errors are measured as prediction minus margin, so the market's bias has the opposite sign to the
    mean of its residuals.
    """
    latest_predictions = get_latest_predictions(predictions).select(
        "game_id", LABEL, "prediction"
    )
    spreads = residuals.select("game_id", "bookmaker_key", "spread").filter(
        F.col("spread").isNotNull()
    )
    return (
        join_aggregate(spreads, latest_predictions, ["game_id"], "inner")
        .groupBy("bookmaker_key")
        .agg(
            F.count("*").alias("n"),
            *error_metrics(F.col("prediction") - F.col(LABEL), "model_"),
            *error_metrics(-F.col("spread") - F.col(LABEL), "market_"),
        )
    )


def get_current_signals(predictions: DataFrame, staged_quotes: DataFrame) -> DataFrame:
    """Return the edge of each bookmaker's latest staged pregame quote for the predicted games.

    Ties on snapshot time resolve to the quote staged first. Streamed quotes have no ``stage_id`` and sort last.
    """
    newest_first = [F.desc(SNAPSHOT_TIME_COLUMN), F.asc_nulls_last("stage_id")]
    latest_quotes = first_per_key(
        filter_pregame_quotes(staged_quotes).dropna(subset=LINE_KEY),
        LINE_KEY,
        newest_first,
    )
    scored = with_edge(
        join_aggregate(
            latest_quotes,
            predictions.select("game_id", "prediction"),
            ["game_id"],
            "inner",
        )
    )
    return scored.select(*QUOTE_KEY, "point", "prediction", "edge", "side")
