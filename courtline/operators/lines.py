"""Pregame line movement, closing line accuracy, consensus lines and bookmaker juice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.numbers import decimal_number, error_metrics, finite_or_null
from courtline.functions.text import trimmed
from courtline.functions.times import season_of
from courtline.operators.game_logs import home_games
from courtline.operators.quotes import filter_pregame_quotes
from courtline.operators.skew import has_hot_key, with_group_aggregates
from courtline.operators.timeline import Lag, with_window_measures, number_rows
from courtline.schemas import LOG_KEY, QUOTE_KEY
from courtline.storage.scratch import materialize

# A line is the time series of one bookmaker's quotes for one game.
LINE_KEY = ["game_id", "bookmaker_key"]
SNAPSHOT_TIME_COLUMN = "snapshot_time_pacific"
_MICROS_PER_MINUTE = 60_000_000


def with_previous_quote(quotes: DataFrame) -> DataFrame:
    """Add ``previous_time``, ``previous_point`` and ``point_change`` from the previous quote in each line."""
    lag_measures = {
        "previous_time": Lag(SNAPSHOT_TIME_COLUMN),
        "previous_point": Lag("point"),
    }
    lagged = with_window_measures(
        quotes, LINE_KEY, [SNAPSHOT_TIME_COLUMN], lag_measures
    )
    return lagged.withColumn("point_change", F.col("point") - F.col("previous_point"))


def compute_line_movement(odds: DataFrame) -> DataFrame:
    """Return one row per line with its opening quote, closing quote and movement statistics."""
    abs_change = F.abs(F.coalesce("point_change", F.lit(0.0)))
    open_point = F.min_by("point", SNAPSHOT_TIME_COLUMN)
    close_point = F.max_by("point", SNAPSHOT_TIME_COLUMN)
    return (
        with_previous_quote(filter_pregame_quotes(odds).select(*QUOTE_KEY, "point"))
        .groupBy(LINE_KEY)
        .agg(
            F.count("*").alias("n_quotes"),
            F.min(SNAPSHOT_TIME_COLUMN).alias("open_time"),
            open_point.alias("open_point"),
            F.max(SNAPSHOT_TIME_COLUMN).alias("close_time"),
            close_point.alias("close_point"),
            (close_point - open_point).alias("movement"),
            F.count_if(abs_change > 0).alias("n_moves"),
            F.max(abs_change).alias("largest_move"),
        )
    )


def grade_quotes(odds: DataFrame, logs: DataFrame) -> DataFrame:
    """Grade each pregame quote against the actual margin and its line's closing spread."""
    micros_to_tip = F.unix_micros("commence_time") - F.unix_micros(SNAPSHOT_TIME_COLUMN)
    minutes_to_tip = F.floor(micros_to_tip / _MICROS_PER_MINUTE).alias("minutes_to_tip")
    quotes = filter_pregame_quotes(odds).select(
        *QUOTE_KEY, "team", "point", minutes_to_tip
    )
    with_closing_point = with_group_aggregates(
        quotes,
        [*LINE_KEY, "team"],
        {"closing_point": F.max_by("point", SNAPSHOT_TIME_COLUMN)},
    )
    cover_margin = F.col("home_margin") + F.col("point")
    return with_closing_point.join(
        home_games(logs).select(*LOG_KEY, "home_margin"), LOG_KEY
    ).select(
        *QUOTE_KEY,
        "minutes_to_tip",
        "point",
        "home_margin",
        F.when(cover_margin > 0, "home")
        .when(cover_margin == 0, "push")
        .when(cover_margin < 0, "away")
        .alias("cover"),
        "closing_point",
        (F.col("point") - F.col("closing_point")).alias("line_value"),
    )


def compute_closing_line_accuracy(odds: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute error metrics for the opening and closing spreads per bookmaker and season.

    The line aggregation and the join share one shuffle and one sort by game. If a game is a hot key, quotes are
    aggregated to lines first instead, at the cost of a second shuffle.
    """
    quotes = filter_pregame_quotes(odds).select(*QUOTE_KEY, "team", "point")
    if not has_hot_key(quotes, LOG_KEY):
        quotes = quotes.repartition(*LOG_KEY)
    quote = F.struct(SNAPSHOT_TIME_COLUMN, "point")
    lines = quotes.groupBy(*LOG_KEY, "bookmaker_key").agg(
        F.min(quote)["point"].alias("opening"), F.max(quote)["point"].alias("closing")
    )
    games = (
        home_games(logs)
        .select(*LOG_KEY, season_of("game_date").alias("season"), "home_margin")
        .dropna()
    )
    margin = F.col("home_margin")
    return (
        lines.join(games, LOG_KEY)
        .groupBy("bookmaker_key", "season")
        .agg(
            F.count("*").alias("n"),
            *error_metrics(margin + F.col("opening"), "open_"),
            *error_metrics(margin + F.col("closing"), "close_"),
        )
        .select(
            "bookmaker_key",
            "season",
            "n",
            "open_mae",
            "close_mae",
            "close_bias",
            "close_rmse",
        )
    )


def compute_consensus_lines(odds: DataFrame) -> DataFrame:
    """Return the median spread and the bookmaker with the best line for each side, per game snapshot.

    The median is exact. Spark's built-in median buffers a group's values in one task, so if a snapshot is a
    hot key, the quotes are ranked in parallel and the middle values are averaged.
    """
    point = F.col("point")
    snapshot_key = ["game_id", SNAPSHOT_TIME_COLUMN]
    quotes = odds.filter(finite_or_null(point).isNotNull()).select(*QUOTE_KEY, point)
    median = F.median(point)
    if has_hot_key(quotes, snapshot_key):
        with_counts = with_group_aggregates(
            quotes, snapshot_key, {"size": F.count("*")}
        )
        quotes = number_rows(
            materialize(with_counts), ["point", "bookmaker_key"], "rank", snapshot_key
        )
        median = F.avg(
            F.when(F.abs(F.col("rank") - (F.col("size") + 1) / 2) < 1, point)
        )

    def get_best_bookmaker(sort_key: Column) -> Column:
        return F.min_by("bookmaker_key", F.struct(sort_key, "bookmaker_key"))

    return quotes.groupBy(snapshot_key).agg(
        F.count("*").alias("n_books"),
        median.alias("median_point"),
        F.max(point).alias("best_home_point"),
        get_best_bookmaker(-point).alias("best_home_book"),
        (0.0 - F.min(point)).alias("best_away_point"),
        get_best_bookmaker(point).alias("best_away_book"),
    )


def compute_bookmaker_juice(flat_odds: DataFrame) -> DataFrame:
    """Summarise each bookmaker's juice (overround): the sum of a market's two implied probabilities minus 1."""
    market_key = ["event_id", "bookmaker_key", "snapshot_time_utc"]
    outcome = trimmed("outcome_name")
    side = F.when(outcome == trimmed("home_team"), "home").when(
        outcome == trimmed("away_team"), "away"
    )
    outcomes = flat_odds.dropna(subset=market_key).select(
        *market_key,
        "row_id",
        side.alias("side"),
        decimal_number("price").alias("price"),
    )
    first_prices = [
        F.min_by("price", F.when(F.col("side") == name, F.col("row_id"))).alias(name)
        for name in ("home", "away")
    ]
    markets = (
        outcomes.groupBy(market_key).agg(*first_prices).filter("home > 1 AND away > 1")
    )
    juice = 1 / F.col("home") + 1 / F.col("away") - 1
    return markets.groupBy("bookmaker_key").agg(
        F.count("*").alias("n_markets"),
        F.avg(juice).alias("mean_juice"),
        F.min(juice).alias("min_juice"),
        F.max(juice).alias("max_juice"),
    )
