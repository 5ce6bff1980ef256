"""Queries over the raw odds feeds: landing, decoding, flattening and profiling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.jobs import landing, season_odds
from courtline.operators import profiling, quotes, snapshots
from courtline.schemas import EVENT_COLUMNS, FEED_TIMES, OUTCOME_COLUMNS, SNAPSHOT_TIMES
from courtline.sources.tables import read_table, read_tables, scan_table
from courtline.storage.scratch import scratch_folder

_GAME_SUMMARY = [
    "event_id",
    "sport_key",
    "commence_time",
    "home_team",
    "away_team",
    "n_bookmakers",
]


def land_live_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the saved live responses as CSV files and return the games that were written."""
    games = landing.land_live(
        read_table(spark, data_dir, "api_responses"),
        scratch_folder(spark, "live-snapshots"),
    )
    return games.select(
        "response_id", "line_no", "file_name", *_GAME_SUMMARY, *SNAPSHOT_TIMES
    )


def land_historical_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the saved historical responses as daily CSV files and return the envelopes that were written."""
    responses = read_table(spark, data_dir, "api_responses")
    envelopes = landing.land_historical(
        responses, scratch_folder(spark, "historical-snapshots")
    )
    return envelopes.select(
        "response_id", "file_name", *FEED_TIMES, "n_games", *SNAPSHOT_TIMES
    )


def build_season_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the historical snapshots into CSV files per season and phase, and return the flat odds."""
    historical = read_table(spark, data_dir, "historical_snapshots")
    return season_odds.build_season_odds(
        historical, scratch_folder(spark, "season-odds")
    )


def select_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2026, 4, 7),
    until: date = date(2026, 4, 13),
) -> DataFrame:
    """List all raw snapshot files, flagging those whose file name date falls within the backfill window."""
    historical, live = (
        scan_table(spark, data_dir, name)
        for name in ("historical_snapshots", "live_snapshots")
    )
    files = _union_with_source(
        snapshots.summarise_snapshot_files(historical, since, until),
        snapshots.summarise_snapshot_files(live, since, until),
    )
    return files.select(
        "source", "file_name", "league", "file_day", "file_time", "selected", "n_rows"
    )


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nested payload's status (``ok``, ``empty``, ``undecodable`` or ``missing``) and item count."""
    historical, live = read_tables(
        spark, data_dir, "historical_snapshots", "live_snapshots"
    )
    columns = ["file_name", "line_no", "status", "n_items"]
    # Deduplicate redelivered rows after decoding, when each is a few bytes rather than a full payload.
    return _union_with_source(
        snapshots.decode_historical(historical)
        .withColumn("line_no", F.lit(1))
        .select(columns),
        snapshots.decode_live(live).select(columns).distinct(),
    )


def unnest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode historical snapshots to one row per game; a snapshot with no games yields one row with ``game_no`` 0."""
    games = snapshots.explode_games(
        snapshots.decode_historical(read_table(spark, data_dir, "historical_snapshots"))
    )
    games_with_counts = games.withColumn("n_bookmakers", F.array_size("books"))
    return games_with_counts.select(
        "file_name", "game_no", "feed_time", *SNAPSHOT_TIMES, *_GAME_SUMMARY
    )


def flatten_live_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the live snapshots to one row per game, bookmaker, market and outcome."""
    flat_odds = snapshots.flatten_live(read_table(spark, data_dir, "live_snapshots"))
    return flat_odds.select(
        "file_name",
        "line_no",
        *EVENT_COLUMNS,
        *SNAPSHOT_TIMES,
        *OUTCOME_COLUMNS,
        "unique_key",
    )


def flatten_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source after each explode, to show that no level drops rows."""
    historical, live = read_tables(
        spark, data_dir, "historical_snapshots", "live_snapshots"
    )
    return _union_with_source(
        snapshots.count_rows_by_level(snapshots.flatten_historical(historical)),
        snapshots.count_rows_by_level(snapshots.flatten_live(live)),
    )


def prepare_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the season odds to typed home-side quotes with the game id used by the game logs."""
    return quotes.prepare_quotes(
        *read_tables(spark, data_dir, "season_odds", "teams"), keep=["row_id"]
    )


def lookup_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the code and id of every team name in the odds feeds; both are null for unknown names."""
    feeds = [
        scan_table(spark, data_dir, name) for name in ("season_odds", "live_snapshots")
    ]
    return quotes.count_team_names(feeds, read_table(spark, data_dir, "teams"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null and distinct counts for each column of the season odds."""
    return profiling.compute_exact_profile(read_table(spark, data_dir, "season_odds"))


def approx_profile_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for each column of the stored odds."""
    return profiling.compute_approx_profile(read_table(spark, data_dir, "odds"))


def odds_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of tip-off times and the number of fetch days in each season odds file."""
    return profiling.summarise_odds_coverage(read_table(spark, data_dir, "season_odds"))


def _union_with_source(historical: DataFrame, live: DataFrame) -> DataFrame:
    tagged_historical = historical.select(F.lit("historical").alias("source"), "*")
    return tagged_historical.unionByName(live.withColumn("source", F.lit("live")))
