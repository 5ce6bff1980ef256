"""Initial warehouse load from season odds files and the game logs they reference."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.concurrency import run_steps_concurrently
from courtline.jobs.odds_loads import NothingToLoadError, QuoteLoadResult, load_quotes
from courtline.jobs.quarantine import quarantine
from courtline.operators.game_logs import conform_game_logs
from courtline.operators.quotes import (
    prepare_quotes,
    tip_off_date,
    filter_by_tip_off_date,
)
from courtline.operators.rejects import audit_log_lines, audit_season_odds
from courtline.schemas import require_columns
from courtline.sources.feed_files import read_game_log_lines, read_season_odds_lines
from courtline.storage.table import Load
from courtline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BulkLoadResult:
    """The game date range covered by the odds, and the load results for game logs and quotes."""

    first_day: date
    last_day: date
    logs: Load
    quotes: QuoteLoadResult


def bulk_load(
    season_odds: DataFrame,
    log_lines: DataFrame,
    teams: DataFrame,
    warehouse: Warehouse,
    since: date | None = None,
    until: date | None = None,
) -> BulkLoadResult:
    """Load the game logs for the date range of the odds, then the quotes with a matching game log.

    ``since`` and ``until`` filter games by date. Parent rows are written first and both loads skip
    existing keys, so a partial run is safe to retry. Lines rejected during cleaning are written to the
    ``discarded_records`` report regardless of their date.
    """
    require_columns(season_odds, ["commence_time", "row_id"], "season odds")
    require_columns(log_lines, ["game_date"], "game-log lines")
    filtered_odds = filter_by_tip_off_date(season_odds, since, until)
    first_day, last_day = filtered_odds.agg(
        F.min(tip_off_date()), F.max(tip_off_date())
    ).first()
    if first_day is None:
        raise NothingToLoadError("the odds hold no game inside the chosen dates")

    def load_logs_and_quotes() -> tuple[Load, QuoteLoadResult]:
        logs_result = warehouse.game_logs.insert_if_absent(
            conform_game_logs(log_lines, first_day, last_day)
        )
        return logs_result, load_quotes(
            prepare_quotes(filtered_odds, teams, keep=["row_id"]),
            warehouse,
            ["row_id"],
            insist=True,
        )

    def quarantine_rejects() -> int:
        return quarantine(
            warehouse,
            "bulk-load",
            audit_season_odds(season_odds, teams),
            audit_log_lines(log_lines),
        )

    (logs_result, quotes_result), _ = run_steps_concurrently(
        warehouse.spark, load_logs_and_quotes, quarantine_rejects
    )
    log.info(
        "loaded %d game logs and %d quotes",
        logs_result.rows,
        quotes_result.inserted.rows,
    )
    return BulkLoadResult(first_day, last_day, logs_result, quotes_result)


def bulk_load_files(
    odds_folder: str,
    game_logs_path: str,
    teams: DataFrame,
    warehouse: Warehouse,
    since: date | None = None,
    until: date | None = None,
) -> BulkLoadResult:
    """Run :func:`bulk_load` on a folder of ``odds*.csv`` files and a game-log CSV export."""
    spark = warehouse.spark
    season_odds = read_season_odds_lines(spark, odds_folder)
    log_lines = read_game_log_lines(spark, game_logs_path)
    return bulk_load(season_odds, log_lines, teams, warehouse, since, until)
