"""Backfill the warehouse from raw live snapshots."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.concurrency import run_steps_concurrently
from courtline.functions.columns import within
from courtline.functions.naming import snapshot_file_day
from courtline.jobs.odds_loads import QuoteLoadResult, load_quotes
from courtline.jobs.quarantine import quarantine
from courtline.operators.game_logs import conform_game_logs
from courtline.operators.quotes import prepare_quotes
from courtline.operators.rejects import (
    audit_live,
    audit_log_lines,
    audit_team_pages,
    decode_for_audit,
    parse_for_audit,
)
from courtline.operators.relational import union_by_name
from courtline.operators.snapshots import (
    LISTING_ORDER,
    summarise_snapshot_files,
    explode_outcomes,
)
from courtline.operators.team_pages import PAGE_ORDER, page_logs
from courtline.sources.feed_files import read_game_log_lines, read_snapshots
from courtline.storage.scratch import materialize
from courtline.storage.table import Load
from courtline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The last date fully covered by the game-log export.
EXPORT_CUTOFF = date(2026, 4, 6)


class NoSnapshotFilesError(FileNotFoundError):
    """Raised when no snapshot files fall within the backfill date range."""


@dataclass(frozen=True)
class BackfillResult:
    """The snapshot file count and the load results for game logs and quotes."""

    files: int
    logs: Load
    quotes: QuoteLoadResult


def backfill(
    snapshots: DataFrame,
    log_lines: DataFrame,
    pages: DataFrame,
    teams: DataFrame,
    warehouse: Warehouse,
    since: date | None = None,
    until: date | None = None,
    cutoff: date = EXPORT_CUTOFF,
) -> BackfillResult:
    """Insert missing game logs from ``since`` through ``until``, then load quotes from those dates' snapshot files.

    Omitted bounds default to the earliest and latest file dates. Game logs come from the export through
    ``cutoff`` and from the saved pages after it. The job is idempotent, so an interrupted run is safe to retry.
    Snapshot lines, log lines and pages that produce no rows are written to the ``discarded_records`` report.
    """
    selected_df = summarise_snapshot_files(snapshots, since, until).filter("selected")
    n_files, first_day, last_day = selected_df.agg(
        F.count("*"), F.min("file_day"), F.max("file_day")
    ).first()
    if not n_files:
        raise NoSnapshotFilesError(
            f"no snapshot file is dated from {since or 'any day'} to {until or 'any day'}"
        )
    since, until = since or first_day, until or last_day

    def load_logs() -> tuple[DataFrame, Load]:
        game_date = F.col("game_date")
        exported_df = conform_game_logs(log_lines).filter(game_date <= cutoff)
        parsed_pages = materialize(parse_for_audit(pages))
        scraped_df = page_logs(parsed_pages).filter(game_date > cutoff)
        incoming_df = materialize(
            union_by_name([exported_df, scraped_df]).filter(
                game_date.between(since, until)
            )
        )
        # Exported rows have null page columns, so they sort first.
        return parsed_pages, warehouse.game_logs.insert_if_absent(
            incoming_df, PAGE_ORDER
        )

    def decode_lines() -> DataFrame:
        return materialize(
            decode_for_audit(
                snapshots.filter(within(snapshot_file_day("file_name"), since, until))
            )
        )

    (parsed_pages, logs_result), decoded_lines = run_steps_concurrently(
        warehouse.spark, load_logs, decode_lines
    )
    prepared_quotes = prepare_quotes(
        explode_outcomes(decoded_lines), teams, keep=LISTING_ORDER
    )
    audits = (
        audit_live(decoded_lines, teams),
        audit_log_lines(log_lines),
        audit_team_pages(parsed_pages),
    )
    quotes_result, _ = run_steps_concurrently(
        warehouse.spark,
        lambda: load_quotes(prepared_quotes, warehouse, LISTING_ORDER),
        lambda: quarantine(warehouse, "backfill", *audits),
    )
    log.info("prepared %d quotes from %d files", quotes_result.offered, n_files)
    log.info(
        "inserted %d game logs and %d quotes",
        logs_result.rows,
        quotes_result.inserted.rows,
    )
    return BackfillResult(n_files, logs_result, quotes_result)


def backfill_from_files(
    snapshot_dir: str,
    game_logs_path: str,
    pages: DataFrame,
    teams: DataFrame,
    warehouse: Warehouse,
    since: date | None = None,
    until: date | None = None,
    cutoff: date = EXPORT_CUTOFF,
) -> BackfillResult:
    """Run :func:`backfill` on a directory of live snapshot CSV files and a game-log CSV export."""
    snapshots = read_snapshots(warehouse.spark, snapshot_dir, since, until).live
    log_lines = read_game_log_lines(warehouse.spark, game_logs_path)
    return backfill(snapshots, log_lines, pages, teams, warehouse, since, until, cutoff)
