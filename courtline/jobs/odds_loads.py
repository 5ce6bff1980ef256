"""Strategies for loading quotes into the odds table. All of them preserve key uniqueness."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.integrity import (
    find_key_violations_by_batch,
    deduplicate_quotes,
    key_violation_reason,
    filter_matched_quotes,
)
from courtline.operators.quotes import filter_by_snapshot_time
from courtline.operators.relational import first_per_key, join_aggregate
from courtline.operators.snapshots import snapshot_day
from courtline.operators.timeline import number_rows
from courtline.schemas import LOG_KEY, QUOTE_KEY
from courtline.storage.reports import Reports
from courtline.storage.scratch import materialize, materialize_with_metrics
from courtline.storage.table import Load, Table
from courtline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

IfExists = Literal["append", "replace", "fail"]


class NothingToLoadError(ValueError):
    """Raised when no quote can be loaded, usually because the odds and game logs cover different dates."""


@dataclass(frozen=True)
class QuoteLoadResult:
    """Counts of input quotes, games without a log and rejected keys, plus the insert result."""

    offered: int
    games_without_log: int
    rejected_keys: int
    inserted: Load


@dataclass(frozen=True)
class StrictAppendResult:
    """A per-batch summary (``n_rows``, ``n_clashes``, ``accepted``) and the load result for accepted batches."""

    batches: DataFrame
    appended: Load


@dataclass(frozen=True)
class PromotionResult:
    """The count of staged rows with a matching game log, including duplicates, and the load result for new rows."""

    eligible: int
    promoted: Load


def load_quotes(
    quotes: DataFrame,
    warehouse: Warehouse,
    order_by: Sequence[str],
    *,
    insist: bool = False,
) -> QuoteLoadResult:
    """Insert quotes with a matching game log and a new key; ``order_by`` determines which duplicate is kept.

    The rest are reported in ``games_without_log`` and ``rejected_keys``. If ``insist`` is set, raise when no
    quote has a game log. Each key is validated once, and that result drives both the reports and the write.
    """
    quotes = materialize(deduplicate_quotes(quotes, order_by))
    log_keys = warehouse.game_logs.read_near(quotes).select(
        *LOG_KEY, F.lit(True).alias("has_log")
    )
    existing_keys = warehouse.odds.read_near(quotes).select(
        *QUOTE_KEY, F.lit(True).alias("is_stored")
    )
    flagged = quotes.join(log_keys, LOG_KEY, "left").join(
        existing_keys, QUOTE_KEY, "left"
    )
    flagged, metrics = materialize_with_metrics(
        flagged, offered=F.sum("copies"), valid=F.count("has_log")
    )

    unmatched_games = (
        flagged.filter(F.isnull("has_log"))
        .groupBy(LOG_KEY)
        .agg(F.sum("copies").alias("n_quotes"))
    )
    games_without_log = warehouse.reports.write("games_without_log", unmatched_games)
    if insist and not metrics["valid"]:
        raise NothingToLoadError(
            f"no quote has a game log; the logs lack {games_without_log} quoted games"
        )
    matched = (
        flagged.filter("has_log")
        .withColumnRenamed("copies", "n_rows")
        .withColumn("reason", key_violation_reason(QUOTE_KEY))
    )
    key_violations = matched.select(*QUOTE_KEY, "n_rows", "reason").dropna(
        subset=["reason"]
    )
    return QuoteLoadResult(
        offered=metrics["offered"] or 0,
        games_without_log=games_without_log,
        rejected_keys=warehouse.reports.write("rejected_keys", key_violations),
        inserted=warehouse.odds.append(
            matched.filter(F.isnull("is_stored")).dropna(subset=QUOTE_KEY)
        ),
    )


def with_stage_ids(
    quotes: DataFrame, arrival_order: Sequence[str], last_id: int
) -> DataFrame:
    """Assign sequential ``stage_id`` values after ``last_id`` to materialized quotes, sorted by ``arrival_order``."""
    # Redelivered lines tie in arrival order. A unique tiebreaker lets their numbering be spread across tasks.
    with_tiebreaker = quotes.withColumn("copy_no", F.monotonically_increasing_id())
    numbered = number_rows(with_tiebreaker, [*arrival_order, "copy_no"], "stage_id")
    return numbered.withColumn("stage_id", F.col("stage_id") + last_id)


def stage_and_promote(
    quotes: DataFrame, warehouse: Warehouse, run_name: str, resumed: bool
) -> dict[str, DataFrame]:
    """Idempotently stage materialized quotes that have stage IDs, and promote those with a matching game log.

    Returns the quotes counted by ``n_staged``, ``n_eligible`` and ``n_promoted``, as read back from the tables.
    These include rows written by earlier attempts with the same ``run_name``.
    """
    staging = warehouse.odds_staging
    odds = warehouse.odds
    load_id = uuid.uuid5(uuid.NAMESPACE_URL, run_name).hex
    staging_load = staging.append(
        staging.absent(quotes) if resumed else quotes, load_id
    )
    eligible = materialize(
        filter_matched_quotes(
            quotes, warehouse.game_logs.read_near(quotes).select(LOG_KEY)
        )
    )
    odds_load = odds.append(odds.absent(eligible, ["stage_id"]), load_id)
    deduplicated = first_per_key(eligible, QUOTE_KEY, ["stage_id"])
    return {
        "n_staged": quotes.join(
            staging.read_load(staging_load), "stage_id", "left_semi"
        ),
        "n_eligible": eligible,
        "n_promoted": deduplicated.join(
            odds.read_load(odds_load), QUOTE_KEY, "left_semi"
        ),
    }


def mark_ingested(lines: DataFrame, warehouse: Warehouse) -> None:
    """Mark the snapshots of these raw lines as ingested, so that incremental runs do not stage them again."""
    ledger = warehouse.ingested_snapshots
    ledger.append(
        lines.withColumn("run_day", snapshot_day()).select(ledger.key).distinct()
    )


def append_strict(
    df: DataFrame,
    table: Table,
    reports: Reports,
    batch: str = "file_name",
    if_exists: IfExists = "append",
) -> StrictAppendResult:
    """Write each batch in full or not at all, rejecting any batch with a key violation.

    A violation is a key that contains a null, already exists, or is duplicated in ``df``, even across batches,
    so batch order does not affect the result. Violations are written to the ``clashing_keys`` report.
    ``if_exists`` controls whether to append, replace or fail when the table already exists.
    """
    if if_exists not in get_args(IfExists):
        raise ValueError(
            f"if_exists must be one of {get_args(IfExists)}, got {if_exists!r}"
        )
    if if_exists == "fail" and table.exists():
        raise FileExistsError(f"the table {table.folder} already exists")
    df = materialize(df)
    existing = table.read_near(df) if if_exists == "append" else table.read().limit(0)
    keys = materialize(find_key_violations_by_batch(df, existing, table.key, batch))
    is_violation = F.col("reason").isNotNull()
    reports.write("clashing_keys", keys.filter(is_violation))

    n_violations = F.sum(F.when(is_violation, F.col("n_rows")).otherwise(0))
    batches = keys.groupBy(batch).agg(
        F.sum("n_rows").alias("n_rows"),
        n_violations.alias("n_clashes"),
        (n_violations == 0).alias("accepted"),
    )
    accepted = join_aggregate(
        df, batches.filter("accepted").select(batch), [batch], "left_semi"
    )
    return StrictAppendResult(
        batches,
        table.replace(accepted) if if_exists == "replace" else table.append(accepted),
    )


def promote_staged(
    staged: DataFrame,
    logs: DataFrame,
    odds: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    load_id: str | None = None,
) -> PromotionResult:
    """Copy staged quotes with a snapshot time in ``[start, end)`` and a matching game log into ``odds``.

    Staging is not modified. Rows that share a new key are deduplicated, keeping the lowest ``stage_id``.
    """
    eligible = materialize(
        filter_matched_quotes(filter_by_snapshot_time(staged, start, end), logs)
    )
    result = PromotionResult(
        eligible.count(), odds.insert_if_absent(eligible, ["stage_id"], load_id)
    )
    log.info(
        "%d staged quotes were eligible, %d were promoted",
        result.eligible,
        result.promoted.rows,
    )
    return result
