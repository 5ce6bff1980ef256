"""Queries that compare bookmakers' lines with actual results and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import lines, market, quotes
from courtline.operators.game_logs import require_side
from courtline.operators.relational import nullify_non_finite
from courtline.sources.tables import read_table, read_tables


def bookmaker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each bookmaker's latest spreads, ordered by game count descending."""
    logs, odds = read_tables(spark, data_dir, "game_logs", "odds")
    require_side(logs, home=True)
    return market.accuracy(
        market.spread_residuals(logs, odds), ["bookmaker_key"]
    ).orderBy(F.desc("n"), "bookmaker_key")


def market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide spread error, the benchmark a margin model has to beat."""
    return market.market_benchmark(_load_residuals(spark, data_dir))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote per game and bookmaker."""
    return nullify_non_finite(quotes.latest_quotes(read_table(spark, data_dir, "odds")))


def spread_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the residual between each game's actual margin and each bookmaker's latest spread."""
    return _load_residuals(spark, data_dir).drop("opp")


def qualified_bookmakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookmakers that meet the minimum game count, ranked by bias."""
    return market.qualified_bookmakers(_load_residuals(spark, data_dir))


def calibration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points, axis range and MAE for a plot of spread against actual margin."""
    return market.calibration_points(_load_residuals(spark, data_dir))


def sample_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 residuals for inspection."""
    return market.sample_residuals(spread_residuals(spark, data_dir))


def spread_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean actual margin and home cover rate per spread bucket."""
    return market.spread_calibration(_load_residuals(spark, data_dir))


def team_cover_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record against the market spread by season."""
    return market.team_cover_rates(*read_tables(spark, data_dir, "game_logs", "odds"))


def large_market_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each bookmaker's spread bias towards large-market teams."""
    return market.large_market_bias(
        _load_residuals(spark, data_dir), read_table(spark, data_dir, "teams")
    )


def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each bookmaker's residuals."""
    return market.residual_quantiles(_load_residuals(spark, data_dir))


def graded_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each pregame quote against the actual margin and the closing line."""
    return lines.grade_quotes(*read_tables(spark, data_dir, "odds", "game_logs"))


def closing_line_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening and closing spread errors per bookmaker and season."""
    return lines.compute_closing_line_accuracy(
        *read_tables(spark, data_dir, "odds", "game_logs")
    )


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise spread movement from opening to tip-off per game and bookmaker."""
    return lines.compute_line_movement(read_table(spark, data_dir, "odds"))


def consensus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median spread and each side's best line and bookmaker per game snapshot."""
    return lines.compute_consensus_lines(read_table(spark, data_dir, "odds"))


def bookmaker_juice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the juice (overround) in each bookmaker's two-sided prices."""
    return lines.compute_bookmaker_juice(read_table(spark, data_dir, "season_odds"))


def _load_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.spread_residuals(*read_tables(spark, data_dir, "game_logs", "odds"))
