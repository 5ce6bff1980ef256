"""Incremental odds ingestion from an inbox of saved responses: land, stage and promote each fetch exactly once.

A run first *claims* the responses missing from the ledger, and commits them to it once all steps succeed.
A run that finds an uncommitted claim resumes it under the same run number before processing new responses. Landed
files and stored rows are tagged with the run number, so each step can detect writes from an interrupted attempt.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.concurrency import run_steps_concurrently
from courtline.jobs import landing
from courtline.jobs.odds_loads import mark_ingested, stage_and_promote, with_stage_ids
from courtline.jobs.quarantine import quarantine
from courtline.operators.pruning import prune_to_batch
from courtline.operators.quotes import prepare_quotes
from courtline.operators.rejects import (
    audit_fetches,
    audit_response_lines,
    decode_for_audit,
)
from courtline.operators.relational import create_small_dataframe, union_by_name
from courtline.operators.snapshots import LISTING_ORDER, explode_outcomes
from courtline.schemas import INT, LIVE_SNAPSHOT, LONG, STRING, TIMESTAMP, make_struct
from courtline.sources.feed_files import read_snapshots
from courtline.sources.responses import LIVE_ENDPOINT, parse_live_odds_responses
from courtline.storage.counters import Counter
from courtline.storage.filesystem import join_path, glob_paths
from courtline.storage.quarantine import Quarantine
from courtline.storage.scratch import materialize, materialize_with_metrics
from courtline.storage.table import TableSpec, Table
from courtline.storage.warehouse import Warehouse

COUNT_COLUMNS = ["n_landed", "n_staged", "n_eligible", "n_promoted"]
LEDGER_LAYOUT = TableSpec(
    make_struct(
        response_id=LONG,
        run_no=INT,
        **dict.fromkeys(COUNT_COLUMNS, LONG),
        outcome=STRING,
    ),
    ["response_id"],
)
RUNS_LAYOUT = TableSpec(
    make_struct(
        run_no=INT,
        finished_at=TIMESTAMP,
        error=STRING,
        n_responses=LONG,
        **dict.fromkeys(COUNT_COLUMNS, LONG),
    ),
    ["run_no", "finished_at"],
)
_CLAIM_LAYOUT = TableSpec(make_struct(response_id=LONG), ["response_id"])
_ARRIVAL_ORDER = ["response_id", *LISTING_ORDER[1:]]
# The first of these counts that is zero determines a response's outcome.
_ZERO_COUNT_OUTCOMES = {
    "n_landed": "no_odds_returned",
    "n_staged": "odds_prep_empty",
    "n_eligible": "staged_only_fk_missing",
}

# Takes the run number, the parsed responses and whether the run is resumed; returns the ledger rows.
_BatchProcessor = Callable[[int, DataFrame, bool], DataFrame]


class Inbox:
    """Tracks which live responses have been landed in ``landing_folder``, storing its state in that folder.

    ``ledger`` has one row per processed response. ``runs`` has one per attempt, including failed and empty runs.
    """

    def __init__(self, spark: SparkSession, landing_folder: str) -> None:
        self.spark = spark
        self.landing_folder = landing_folder
        self._folder = join_path(landing_folder, "_inbox")
        self.ledger = Table(spark, join_path(self._folder, "ledger"), LEDGER_LAYOUT)
        self.runs = Table(spark, join_path(self._folder, "runs"), RUNS_LAYOUT)
        self._finished_runs = Counter(spark, join_path(self._folder, "finished_runs"))

    def land(self, responses: DataFrame) -> None:
        """Land new responses as snapshot files for a downstream job to load, with the outcome ``landed``.

        Failed fetches are quarantined in the landing folder.
        """

        def process_batch(run_no: int, parsed: DataFrame, resumed: bool) -> DataFrame:
            self._land(run_no, parsed, resumed)
            if landing.report_failures(parsed, self.landing_folder):
                Quarantine(self.spark, self.landing_folder).add(
                    _audit_failed_fetches(responses, parsed), "land-live", run_no
                )
            return _build_ledger_rows(
                parsed, [], {"n_landed": _ZERO_COUNT_OUTCOMES["n_landed"]}, "landed"
            )

        self._run(responses, process_batch)

    def ingest(
        self, responses: DataFrame, teams: DataFrame, warehouse: Warehouse
    ) -> None:
        """Land new responses, stage their quotes and promote those with a matching game log.

        Failed fetches and lines that produce no quote, such as those with an unknown team, are quarantined in the
        warehouse, where :mod:`~courtline.jobs.replay` can reprocess them later.
        """

        def quarantine_rejects(
            run_no: int, parsed: DataFrame, lines: DataFrame
        ) -> None:
            failures = (
                [_audit_failed_fetches(responses, parsed)]
                if landing.report_failures(parsed, self.landing_folder)
                else []
            )
            quarantine(
                warehouse,
                "ingest-odds",
                *failures,
                audit_response_lines(lines, teams),
                run_no=run_no,
            )

        def process_batch(run_no: int, parsed: DataFrame, resumed: bool) -> DataFrame:
            lines = materialize(
                decode_for_audit(
                    landing.format_snapshot_lines(landing.explode_live_games(parsed))
                )
            )
            count_dfs, *_ = run_steps_concurrently(
                self.spark,
                lambda: self._load(run_no, lines, teams, warehouse, resumed),
                lambda: self._land(run_no, parsed, resumed),
                lambda: quarantine_rejects(run_no, parsed, lines),
            )
            mark_ingested(lines, warehouse)
            return _build_ledger_rows(
                parsed, count_dfs, _ZERO_COUNT_OUTCOMES, "promoted"
            )

        self._run(responses, process_batch)

    def _run(self, responses: DataFrame, process_batch: _BatchProcessor) -> None:
        live_responses = responses.filter(F.col("endpoint") == LIVE_ENDPOINT)
        run_no = self._finished_runs.last() + 1
        claim = Table(
            self.spark, join_path(self._folder, "claims", str(run_no)), _CLAIM_LAYOUT
        )
        resumed = claim.exists()
        metrics = dict.fromkeys(["n_responses", *COUNT_COLUMNS], 0)
        try:
            if (
                resumed
                or claim.replace(
                    live_responses.join(self.ledger.read(), "response_id", "left_anti")
                ).rows
            ):
                parsed = materialize(
                    parse_live_odds_responses(
                        live_responses.join(claim.read(), "response_id", "left_semi")
                    )
                )
                ledger_rows = process_batch(run_no, parsed, resumed).withColumn(
                    "run_no", F.lit(run_no)
                )
                sum_exprs = {name: F.sum(name) for name in COUNT_COLUMNS}
                ledger_rows, metrics = materialize_with_metrics(
                    ledger_rows, n_responses=F.count("*"), **sum_exprs
                )
                self.ledger.append(
                    self.ledger.absent(ledger_rows) if resumed else ledger_rows
                )
        except Exception as error:
            self._record(run_no, {"error": f"{type(error).__name__}: {error}"})
            raise
        self._record(run_no, metrics)
        self._finished_runs.reserve(1)
        if resumed:
            self._run(responses, process_batch)

    def _record(self, run_no: int, status: dict[str, object]) -> None:
        row = {"run_no": run_no, "finished_at": datetime.now(timezone.utc), **status}
        self.runs.append(create_small_dataframe(self.spark, [row], RUNS_LAYOUT.schema))

    def _land(self, run_no: int, parsed: DataFrame, resumed: bool) -> None:
        prefix = f"live-run{run_no}"
        lines = landing.format_snapshot_lines(landing.explode_live_games(parsed))
        if resumed and glob_paths(
            self.spark, self.landing_folder, f"day=*/{prefix}-*.csv"
        ):
            landed = read_snapshots(
                self.spark, self.landing_folder, pattern=f"{prefix}-*.csv"
            ).live
            lines = materialize(
                lines.select(LIVE_SNAPSHOT.names).replace("", None).exceptAll(landed)
            )
        landing.write_live_lines(lines, self.landing_folder, prefix)

    def _load(
        self,
        run_no: int,
        lines: DataFrame,
        teams: DataFrame,
        warehouse: Warehouse,
        resumed: bool,
    ) -> list[DataFrame]:
        """Stage and promote the quotes in ``lines``, and return DataFrames to aggregate into per-response counts."""
        quotes = prepare_quotes(explode_outcomes(lines), teams, keep=_ARRIVAL_ORDER)
        quotes, metrics = materialize_with_metrics(quotes, count=F.count("*"))
        # Persist the stage ID offset before using it, so a retry assigns each quote the same ID.
        reserve_ids = partial(warehouse.stage_ids.reserve, metrics["count"])
        id_offset = Counter(
            self.spark, join_path(self._folder, "stage_ids", str(run_no)), reserve_ids
        )
        quotes_with_ids = materialize(
            with_stage_ids(quotes, _ARRIVAL_ORDER, id_offset.reserve(0))
        )
        quotes_by_metric = stage_and_promote(
            quotes_with_ids, warehouse, join_path(self._folder, str(run_no)), resumed
        )
        return [
            df.select("response_id", F.lit(1).alias(name))
            for name, df in quotes_by_metric.items()
        ]


def _audit_failed_fetches(responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Audit the failed fetches, re-reading their bodies to avoid retaining the body of every response."""
    failed_ids = parsed.filter(landing.is_failed_fetch()).select("response_id")
    return audit_fetches(
        prune_to_batch(responses, failed_ids, "response_id").join(
            failed_ids, "response_id", "left_semi"
        )
    )


def _build_ledger_rows(
    parsed: DataFrame,
    count_dfs: list[DataFrame],
    zero_count_outcomes: dict[str, str],
    success_outcome: str,
) -> DataFrame:
    responses = parsed.select(
        "response_id",
        landing.is_failed_fetch().alias("failed"),
        F.array_size("records").alias("n"),
    )
    responses = responses.withColumns(
        dict.fromkeys(COUNT_COLUMNS, F.lit(0)) | {"n_landed": F.coalesce("n", F.lit(0))}
    )
    sum_exprs = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    totals = (
        union_by_name([responses, *count_dfs])
        .groupBy("response_id")
        .agg(F.bool_or("failed").alias("failed"), *sum_exprs)
    )
    outcome = F.when(F.col("failed"), "fetch_failed")
    for name, zero_count_outcome in zero_count_outcomes.items():
        outcome = outcome.when(F.col(name) == 0, zero_count_outcome)
    return totals.withColumn("outcome", outcome.otherwise(success_outcome))
