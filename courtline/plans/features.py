"""Point-in-time feature queries, based on the data available before each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators import by_stat, features, form, matchups, ratings
from courtline.sources.tables import read_table, read_tables


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide training table: one row per complete game, with its label and 138 features."""
    return features.build_training_table(read_table(spark, data_dir, "game_logs"))


def team_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every game log with 83 added columns for the team's rest and its rolling and all-time form."""
    return form.team_form(read_table(spark, data_dir, "game_logs"))


def game_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's home log with 166 added columns for both teams' form, with no minimum history."""
    return form.compute_game_form(read_table(spark, data_dir, "game_logs"))


def game_features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the training table of complete pre-holdout games to one row per game and stat."""
    return by_stat.unpivot_features(model_matrix(spark, data_dir))


def upcoming_game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model features for games with odds but no result, unpivoted to one row per game and stat."""
    staged_odds, logs = read_tables(spark, data_dir, "odds_staging", "game_logs")
    return by_stat.unpivot_features(
        features.build_upcoming_table(
            features.find_upcoming_games(staged_odds, logs), logs
        )
    )


def team_prior_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rest and its rolling and all-time form, unpivoted to one row per game log and stat."""
    return by_stat.unpivot_team_form(team_form_table(spark, data_dir))


def game_features_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' form with no minimum history, unpivoted to one row per game and stat."""
    return by_stat.unpivot_game_form(game_form_table(spark, data_dir))


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rest days, a back-to-back flag and recent schedule density for each team and game."""
    return features.build_schedule_features(read_table(spark, data_dir, "game_logs"))


def season_to_date_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season-to-date record, margin and net rating before each game."""
    return form.compute_season_to_date(read_table(spark, data_dir, "game_logs"))


def head_to_head_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the two teams' previous head-to-head results for each game."""
    return matchups.build_head_to_head_features(
        read_table(spark, data_dir, "game_logs")
    )


def common_opponent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's teams by their results against common opponents earlier in the season."""
    return matchups.build_common_opponent_features(
        read_table(spark, data_dir, "game_logs")
    )


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rating per season from its margins, adjusted for strength of schedule."""
    return ratings.compute_adjusted_ratings(read_table(spark, data_dir, "game_logs"))
