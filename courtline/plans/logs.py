"""Queries that extract, conform, export and validate game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.functions.times import leading_date
from courtline.operators import game_logs, integrity, profiling, team_pages
from courtline.schemas import LOG_COLUMNS, LOG_KEY
from courtline.sources.pages import all_page_tables, page_tables, table_cells
from courtline.sources.tables import read_table, read_tables
from courtline.storage.exports import export_game_logs, read_game_log_export
from courtline.storage.scratch import scratch_folder


def extract_html_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every cell of the statistics table on each saved page, with unambiguous column names."""
    cells = table_cells(page_tables(read_table(spark, data_dir, "stat_pages")))
    return cells.select("page_id", "row_no", "col_no", "column_name", "cell_text")


def clean_team_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved team pages into typed game logs, without deduplicating repeated fetches of a game."""
    parsed = team_pages.parse_team_pages(read_table(spark, data_dir, "stat_pages"))
    return team_pages.page_logs(parsed).select(*team_pages.PAGE_ORDER, *LOG_COLUMNS)


def skipped_team_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved team pages that yield no game logs, with the reason each was skipped."""
    return team_pages.skipped_pages(
        team_pages.parse_team_pages(read_table(spark, data_dir, "stat_pages"))
    )


def page_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table header on the saved pages and when it was seen, to track schema drift on the site."""
    return profiling.summarise_table_layouts(
        all_page_tables(read_table(spark, data_dir, "stat_pages"))
    )


def page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a usable page was saved for each team, season and phase, so that gaps can be refetched."""
    return team_pages.page_coverage(
        *read_tables(spark, data_dir, "stat_pages", "teams")
    )


def conform_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the exported game log rows to the stored table's schema and deduplicate them."""
    return game_logs.conform_game_logs(read_table(spark, data_dir, "game_log_csv"))


def export_game_logs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the game logs as CSV files by season and read them back."""
    export_dir = scratch_folder(spark, "game-log-export")
    export_game_logs(read_table(spark, data_dir, "game_logs"), export_dir)
    return read_game_log_export(spark, export_dir)


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each game log to the modelling or holdout split, or mark it as invalid."""
    logs_with_split = game_logs.with_split(read_table(spark, data_dir, "game_logs"))
    return logs_with_split.select(
        *LOG_KEY, "game_date", "opp", "home", "home_margin", "split"
    )


def home_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one labelled row per game, numbered in the chronological order used for time-based splits."""
    logs = read_table(spark, data_dir, "game_logs")
    game_logs.require_side(logs, home=True)
    result_cols = ["game_date", "team", "opp", "tm_score", "opp_score", "home_margin"]
    ordered = game_logs.with_game_order(
        game_logs.home_games(logs).select("game_id", *result_cols)
    )
    return ordered.select("game_id", "game_order", *result_cols)


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that do not have exactly one home log and one away log."""
    return integrity.find_unpaired_games(read_table(spark, data_dir, "game_logs"))


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether game dates are non-decreasing in row order across the full exported history."""
    raw_logs = read_table(spark, data_dir, "game_log_csv")
    return integrity.summarise_date_order(
        raw_logs.withColumn("game_date", leading_date("game_date")), "row_id"
    )


def game_log_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scores and stats that differ between the export and the stored game logs."""
    return game_logs.find_revisions(
        conform_game_logs(spark, data_dir), read_table(spark, data_dir, "game_logs")
    )
