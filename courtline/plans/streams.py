"""Queries that run a streaming job over all available rows of a table and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.concurrency import run_steps_concurrently
from courtline.jobs.training import train_margin_model
from courtline.plans.workspace import scratch_warehouse
from courtline.schemas import LOG_COLUMNS, QUOTE_COLUMNS, STAGED_QUOTE
from courtline.sources.tables import read_table, stream_table
from courtline.storage.scratch import scratch_folder
from courtline.storage.table import Table
from courtline.streaming import boards, ingest, signals
from courtline.streaming.ledger import BetLedger


def stream_odds_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, prepare and stage the live snapshots as they arrive, and return the staging table."""
    staged_quotes = spark.read.schema(ingest.LISTED_QUOTE).parquet(
        _stage_live_snapshots(spark, data_dir)
    )
    return staged_quotes.select("file_name", "line_no", *QUOTE_COLUMNS)


def stream_bet_signals(
    spark: SparkSession, data_dir: str, threshold: float = signals.SIGNAL_THRESHOLD
) -> DataFrame:
    """Stage incoming live snapshots, score their quotes with the saved margin model, and return the signals."""
    return (
        _build_signal_table(spark, data_dir, threshold)
        .read()
        .select(signals.SIGNAL.names)
    )


def settle_bet_signals(
    spark: SparkSession, data_dir: str, threshold: float = signals.SIGNAL_THRESHOLD
) -> DataFrame:
    """Return a ledger of one bet per game and bookmaker from the live signals, settled against incoming results."""
    ledger = _build_bet_ledger(spark, data_dir, threshold)
    ledger.report()
    return ledger.read()


def live_bet_performance(
    spark: SparkSession, data_dir: str, threshold: float = signals.SIGNAL_THRESHOLD
) -> DataFrame:
    """Report live bet outcomes, hit rate, mean edge and mean line value per bookmaker and month."""
    return _build_bet_ledger(spark, data_dir, threshold).report()


def stream_dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged quotes, keeping the first occurrence regardless of how late duplicates arrive."""
    warehouse = scratch_warehouse(spark, data_dir)
    quotes = stream_table(spark, data_dir, "odds_staging")
    ingest.dedupe_quotes(quotes, warehouse, _checkpoint(spark)).awaitTermination()
    return warehouse.distinct_quotes.read().select(STAGED_QUOTE.names)


def stream_refresh_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert recent results from incoming pages into a copy of the game logs, and return the inserted rows."""
    return (
        _refresh_log_table(spark, data_dir)
        .read()
        .filter("page_id IS NOT NULL")
        .select(*LOG_COLUMNS, "page_id")
    )


def stream_promote_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer streaming quotes until the matching game log arrives, and return the promoted quotes."""
    warehouse = scratch_warehouse(spark, data_dir)
    quotes = stream_table(spark, data_dir, "odds_staging")
    logs = stream_table(spark, data_dir, "game_logs")
    ingest.promote_quotes(
        quotes, logs, warehouse, _checkpoint(spark)
    ).awaitTermination()
    return warehouse.odds.read().select(QUOTE_COLUMNS)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest line per game and bookmaker from the quote stream."""
    return _run_summary_stream(
        boards.LatestQuotes, stream_table(spark, data_dir, "odds_staging")
    )


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed quotes per Pacific date and bookmaker for monitoring."""
    return _run_summary_stream(
        boards.DailyCounts, stream_table(spark, data_dir, "odds_staging")
    )


def stream_line_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event each time a bookmaker changes its spread before tip-off."""
    return _run_summary_stream(boards.LineMoves, stream_table(spark, data_dir, "odds"))


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each team's rolling ten-game averages as results arrive."""
    return _run_summary_stream(
        boards.TeamForm, stream_table(spark, data_dir, "game_logs")
    )


def _build_signal_table(spark: SparkSession, data_dir: str, threshold: float) -> Table:
    logs = read_table(spark, data_dir, "game_logs")
    model_dir = scratch_folder(spark, "margin-model")
    _, staging_dir = run_steps_concurrently(
        spark,
        lambda: train_margin_model(logs, model_dir),
        lambda: _stage_live_snapshots(spark, data_dir),
    )
    staged_quotes = ingest.stream_staged(spark, staging_dir)
    signal_table = signals.signal_table(spark, scratch_folder(spark, "signals"))
    signals.generate_signals(
        staged_quotes,
        lambda: logs,
        model_dir,
        signal_table,
        _checkpoint(spark),
        threshold,
    ).awaitTermination()
    return signal_table


def _refresh_log_table(spark: SparkSession, data_dir: str) -> Table:
    warehouse = scratch_warehouse(spark, data_dir, "game_logs")
    pages = stream_table(spark, data_dir, "stat_pages")
    ingest.refresh_game_logs(pages, warehouse, _checkpoint(spark)).awaitTermination()
    return warehouse.game_logs


def _build_bet_ledger(
    spark: SparkSession, data_dir: str, threshold: float
) -> BetLedger:
    """Build the ledger, scoring against the pre-refresh logs so a quote is not dropped if its result arrives first."""
    signal_table, log_table = run_steps_concurrently(
        spark,
        lambda: _build_signal_table(spark, data_dir, threshold),
        lambda: _refresh_log_table(spark, data_dir),
    )
    ledger = BetLedger(spark, scratch_folder(spark, "bet-ledger"))
    ledger.follow(
        signal_table.stream(), log_table.stream().filter("page_id IS NOT NULL")
    ).awaitTermination()
    return ledger


def _stage_live_snapshots(spark: SparkSession, data_dir: str) -> str:
    snapshots = stream_table(spark, data_dir, "live_snapshots")
    teams = read_table(spark, data_dir, "teams")
    staging_dir = scratch_folder(spark, "staging")
    ingest.stage_snapshots(
        snapshots, teams, staging_dir, _checkpoint(spark)
    ).awaitTermination()
    return staging_dir


def _checkpoint(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream-checkpoint")


def _run_summary_stream(
    kind: type[boards.SummaryTable], stream: DataFrame
) -> DataFrame:
    summary_table = kind(
        stream.sparkSession, scratch_folder(stream.sparkSession, "board")
    )
    summary_table.follow(stream).awaitTermination()
    return summary_table.read()
