"""Queries over player statistics and injury reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.jobs import players as player_jobs
from courtline.operators import injuries, players
from courtline.sources.responses import parse_player_responses
from courtline.sources.tables import read_table, read_tables
from courtline.storage.scratch import scratch_folder


def consolidate_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the saved player statistics across seasons and teams and export them as JSON records."""
    responses = read_table(spark, data_dir, "api_responses")
    return player_jobs.consolidate_player_stats(
        responses, scratch_folder(spark, "player-stats")
    )


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved player pages into typed box scores with player names and export them as JSON records."""
    pages, player_ids = read_tables(spark, data_dir, "stat_pages", "player_ids")
    return player_jobs.export_box_scores(
        pages, player_ids, scratch_folder(spark, "box-scores")
    )


def lookup_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``ref_id`` and ``stats_id`` for each distinct player name in the saved statistics."""
    responses, player_ids = read_tables(spark, data_dir, "api_responses", "player_ids")
    player_names = (
        players.extract_player_records(parse_player_responses(responses))
        .select("player_name")
        .dropna()
        .distinct()
    )
    return players.with_player_ids(player_names, player_ids)


def consolidate_injury_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each injury report's fragments into one row per cell, trimming headers and dropping empty columns."""
    return injuries.consolidate_reports(read_table(spark, data_dir, "injury_fragments"))


def injury_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players listed and ruled out in the latest injury report for each team and game."""
    return injuries.count_injuries(
        *read_tables(spark, data_dir, "injury_fragments", "teams", "game_logs")
    )
