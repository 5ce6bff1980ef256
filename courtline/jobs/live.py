"""Incremental ingestion: refresh recent game logs, stage each day's quotes and promote those with a matching log.

Multiple days are backfilled in one pass, with the same result as running them sequentially. A day affects
later days only through the logs it inserts, so tracking the first fetch date of each new log is sufficient.
Rerunning a day is safe: each run processes only the snapshots that no earlier run completed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.concurrency import run_steps_concurrently
from courtline.functions.columns import within
from courtline.functions.times import PACIFIC, day_bounds, local_date
from courtline.jobs.odds_loads import mark_ingested, with_stage_ids
from courtline.jobs.quarantine import quarantine
from courtline.operators.integrity import deduplicate_quotes
from courtline.operators.quotes import prepare_quotes
from courtline.operators.rejects import (
    audit_live,
    audit_team_pages,
    decode_for_audit,
    parse_for_audit,
)
from courtline.operators.relational import (
    join_aggregate,
    create_small_dataframe,
    union_by_name,
)
from courtline.operators.snapshots import LISTING_ORDER, snapshot_day, explode_outcomes
from courtline.operators.team_pages import (
    PAGE_ORDER,
    check_look_back,
    page_logs,
    recent_logs,
)
from courtline.schemas import LOG_KEY
from courtline.storage.scratch import materialize, materialize_with_metrics
from courtline.storage.warehouse import INGEST_COUNTERS, Warehouse

LOOK_BACK_DAYS = 2

# The first of these counters that is zero determines a day's odds outcome.
_ZERO_COUNT_OUTCOMES = {
    "odds_rows_raw": "no_odds_returned",
    "staged_odds_rows": "odds_prep_empty",
    "fk_eligible_odds_rows": "staged_only_fk_missing",
}


@dataclass
class _RunProgress:
    """Tracks the days in a run and the counter increments from its completed steps."""

    days: set[date]
    tallies: list[DataFrame] = field(default_factory=list)

    def take(self, df: DataFrame) -> DataFrame:
        """Materialize an input DataFrame and add its ``run_day`` values to the tracked days."""
        df, metrics = materialize_with_metrics(df, days=F.collect_set("run_day"))
        self.days.update(metrics["days"])
        return df

    def tally(self, df: DataFrame, day: Column, counter: Column | str) -> None:
        """Count each row toward ``counter`` for its day, weighted by ``copies`` if that column exists."""
        copies = F.col("copies") if "copies" in df.columns else F.lit(1)
        self.tallies.append(
            df.select(
                day.alias("day"),
                F.lit(counter).alias("counter"),
                copies.alias("copies"),
            )
        )

    def statuses(self, error: Exception | None) -> Iterator[dict[str, object]]:
        """Yield each day's counters and outcome, aggregating all counters in one pass."""
        count_rows = (
            union_by_name(self.tallies).groupBy("day", "counter").sum().collect()
            if self.tallies
            else []
        )
        totals = {(day, counter): count for day, counter, count in count_rows}
        # Emit a status record even if the run failed before its days were determined.
        for day in self.days or ([None] if error else []):
            counts = {
                name: totals.get((day, name), 0)
                for name in [*INGEST_COUNTERS, "waiting_odds_rows"]
            }
            counts["odds_rows_fk_missing"] = max(
                0, counts["staged_odds_rows"] - counts["fk_eligible_odds_rows"]
            )
            odds_outcome = next(
                (
                    outcome
                    for name, outcome in _ZERO_COUNT_OUTCOMES.items()
                    if not counts[name]
                ),
                "promoted",
            )
            outcomes = {"outcome": "success", "odds_outcome": odds_outcome}
            if error:
                outcomes = {
                    "outcome": "error",
                    "odds_outcome": "error",
                    "message": f"{type(error).__name__}: {error}",
                }
            yield {"run_day": day, **counts, **outcomes}


def ingest_days(
    snapshots: DataFrame,
    pages: DataFrame,
    teams: DataFrame,
    warehouse: Warehouse,
    days: Iterable[date] | None = None,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Ingest the given Pacific dates, or all dates with input, and return their status records.

    A status record is written for every day even if the run fails. A failed run can be retried:
    staging may then contain duplicate quotes, but the game log and odds tables never get duplicates. Snapshot
    lines and pages that produce no rows are quarantined in the warehouse. For a day with new quotes,
    ``waiting_odds_rows`` counts all of its staged rows that still have no matching game log.
    """
    check_look_back(look_back_days)
    spark = warehouse.spark
    progress = _RunProgress(set(days or ()))

    def load_logs_and_quotes(parsed_pages: DataFrame, lines: DataFrame) -> None:
        new_logs = _refresh_logs(parsed_pages, warehouse, look_back_days, progress)
        if days_with_quotes := _stage_quotes(lines, teams, warehouse, progress):
            _promote_quotes(days_with_quotes, new_logs, warehouse, progress)

    try:
        day_filter = (
            F.isnotnull("run_day")
            if days is None
            else F.col("run_day").isin(progress.days)
        )
        # Filter on the raw timestamp so that predicate pushdown can skip pages from other days.
        bounds = day_bounds(
            min(progress.days, default=None), max(progress.days, default=None), PACIFIC
        )
        pages = pages.withColumn("run_day", local_date("fetched_at", PACIFIC)).filter(
            within("fetched_at", *bounds)
        )
        snapshots = snapshots.withColumn("run_day", snapshot_day())
        snapshots = _get_unprocessed_lines(
            snapshots.filter(day_filter), warehouse, progress.days
        )
        parsed_pages, lines = run_steps_concurrently(
            spark,
            lambda: progress.take(parse_for_audit(pages.filter(day_filter))),
            lambda: progress.take(decode_for_audit(snapshots)),
        )
        run_steps_concurrently(
            spark,
            lambda: load_logs_and_quotes(parsed_pages, lines),
            lambda: quarantine(
                warehouse,
                "live-ingest",
                audit_live(lines, teams),
                audit_team_pages(parsed_pages),
            ),
        )
        mark_ingested(lines, warehouse)
    except Exception as error:
        _record(progress, warehouse, look_back_days, error)
        raise
    return _record(progress, warehouse, look_back_days, None)


def _get_unprocessed_lines(
    snapshots: DataFrame, warehouse: Warehouse, days: set[date]
) -> DataFrame:
    """Return the lines of snapshots that no earlier run completed. Duplicates within this run are kept."""
    ledger = warehouse.ingested_snapshots
    if not ledger.exists():
        return snapshots
    months = {day.replace(day=1) for day in days}
    processed = ledger.read().filter(
        within("run_month", min(months, default=None), max(months, default=None))
    )
    return snapshots.join(processed, ledger.key, "left_anti")


def _refresh_logs(
    parsed_pages: DataFrame,
    warehouse: Warehouse,
    look_back_days: int,
    progress: _RunProgress,
) -> DataFrame:
    """Insert missing recent game logs, and return their keys and first fetch dates."""
    candidate_logs = materialize(recent_logs(page_logs(parsed_pages), look_back_days))
    new_logs = materialize(
        warehouse.game_logs.absent(candidate_logs, ["fetch_day", *PAGE_ORDER])
    )
    warehouse.game_logs.append(new_logs)
    progress.tally(new_logs, F.col("fetch_day"), "inserted_game_logs_rows")
    return new_logs.select(*LOG_KEY, "fetch_day")


def _stage_quotes(
    lines: DataFrame, teams: DataFrame, warehouse: Warehouse, progress: _RunProgress
) -> list[date]:
    """Append the quotes in ``lines`` to staging, and return the days that had quotes."""
    arrival_order = ["run_day", *LISTING_ORDER]
    quotes = prepare_quotes(explode_outcomes(lines), teams, keep=arrival_order)
    quotes, metrics = materialize_with_metrics(
        quotes, count=F.count("*"), days=F.collect_set("run_day")
    )
    progress.tally(lines, F.col("run_day"), "odds_rows_raw")
    progress.tally(quotes, F.col("run_day"), "odds_rows_prepped")
    if metrics["count"]:
        quotes_with_ids = with_stage_ids(
            quotes, arrival_order, warehouse.stage_ids.reserve(metrics["count"])
        )
        # ID assignment already range-partitioned the quotes evenly by day, splitting large days and combining small ones.
        warehouse.odds_staging.append(quotes_with_ids, arranged=True)
    progress.tally(quotes, F.col("run_day"), "staged_odds_rows")
    return metrics["days"]


def _promote_quotes(
    days: list[date], new_logs: DataFrame, warehouse: Warehouse, progress: _RunProgress
) -> None:
    """Promote all staged rows for ``days`` whose game log was available as of their snapshot day."""
    staged = warehouse.odds_staging.read().filter(F.col("snapshot_day").isin(days))
    logs = (
        warehouse.game_logs.read_near(staged)
        .select(LOG_KEY)
        .join(new_logs, LOG_KEY, "left")
    )
    logs = logs.withColumn("is_stored", F.isnull("fetch_day"))
    has_log = F.coalesce(
        F.col("is_stored") | (F.col("fetch_day") <= F.col("snapshot_day")), F.lit(False)
    )
    joined = materialize(
        join_aggregate(
            deduplicate_quotes(staged, ["stage_id"]), logs, LOG_KEY
        ).withColumn("has_log", has_log)
    )
    counter = F.when(F.col("has_log"), "fk_eligible_odds_rows").otherwise(
        "waiting_odds_rows"
    )
    progress.tally(joined, F.col("snapshot_day"), counter)

    promoted = warehouse.odds.read_load(
        warehouse.odds.insert_if_absent(joined.filter("has_log"), ["stage_id"])
    )
    progress.tally(
        promoted, local_date("snapshot_time_pacific", PACIFIC), "promoted_odds_rows"
    )


def _record(
    progress: _RunProgress,
    warehouse: Warehouse,
    look_back_days: int,
    error: Exception | None,
) -> DataFrame:
    table = warehouse.ingest_status
    run_metadata = {
        "finished_at": datetime.now(timezone.utc),
        "look_back_days": look_back_days,
    }
    records = (status | run_metadata for status in progress.statuses(error))
    return table.read_load(
        table.append(
            create_small_dataframe(warehouse.spark, records, table.layout.schema)
        )
    )
