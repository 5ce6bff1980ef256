"""Reprocess quarantined snapshot lines that are now valid, usually because an alias was added to the team table.

A replay needs no source files, as the quarantine stores each raw line. It first persists its plan: the quotes with
their stage IDs, and the validation results. A replay that finds an unfinished plan completes it first, so no line
is staged twice, regardless of where an attempt stopped or how the team table has changed since.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.jobs.odds_loads import stage_and_promote, with_stage_ids
from courtline.operators.quotes import prepare_quotes
from courtline.operators.rejects import decode_rejected, judge_lines
from courtline.operators.relational import union_by_name
from courtline.operators.snapshots import LISTING_ORDER, explode_outcomes
from courtline.schemas import STAGED_QUOTE, concat_structs, make_string_struct
from courtline.storage.counters import Counter
from courtline.storage.filesystem import join_path
from courtline.storage.scratch import materialize_with_metrics
from courtline.storage.table import TableSpec, Table
from courtline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_QUOTES_LAYOUT = TableSpec(
    concat_structs(make_string_struct("record_id"), STAGED_QUOTE), ["stage_id"]
)
_OUTCOMES_LAYOUT = TableSpec(
    make_string_struct("record_id", "open_reason", "open_team_name"), ["record_id"]
)
_ARRIVAL_ORDER = ["response_id", *LISTING_ORDER]
_COUNT_COLUMNS = ["n_staged", "n_promoted"]


@dataclass(frozen=True)
class ReplayResult:
    """Counts of lines recovered, quotes staged and quotes promoted to the odds table."""

    n_recovered: int = 0
    n_staged: int = 0
    n_promoted: int = 0


def replay_rejects(warehouse: Warehouse, teams: DataFrame) -> ReplayResult:
    """Revalidate the unresolved snapshot lines in the quarantine, then stage and promote the recovered quotes.

    Existing odds are never updated, and recovered quotes are deduplicated by key, keeping the earliest arrival.
    Nothing is written if no rejection reason has changed. The counts exclude any earlier replay that was resumed.
    """
    finished_replays = Counter(
        warehouse.spark, join_path(warehouse.quarantine.folder, "finished_replays")
    )
    while True:
        plan = _ReplayPlan(warehouse, finished_replays.last() + 1)
        resumed = plan.verdicts.exists()
        if not resumed and not plan.make(teams):
            return ReplayResult()
        result = plan.carry_out(resumed)
        finished_replays.reserve(1)
        log.info("replay %d: %s", plan.replay_no, result)
        if not resumed:
            return result


class _ReplayPlan:
    """The planned writes for one replay. The plan is committed once its ``verdicts`` table is written."""

    def __init__(self, warehouse: Warehouse, replay_no: int) -> None:
        self.replay_no = replay_no
        self._warehouse = warehouse
        self._folder = join_path(warehouse.quarantine.folder, "replays", str(replay_no))
        self.quotes = Table(
            warehouse.spark, join_path(self._folder, "quotes"), _QUOTES_LAYOUT
        )
        self.verdicts = Table(
            warehouse.spark, join_path(self._folder, "verdicts"), _OUTCOMES_LAYOUT
        )

    def make(self, teams: DataFrame) -> bool:
        """Build and persist the plan. Return ``False`` without writing if no rejection reason has changed."""
        unresolved = self._warehouse.quarantine.read().dropna(subset=["open_reason"])
        revalidated = judge_lines(
            decode_rejected(unresolved, keep=["record_id", "open_reason"]), teams
        )
        changed = revalidated.filter(~F.col("reason").eqNullSafe(F.col("open_reason")))
        changed, metrics = materialize_with_metrics(changed, count=F.count("*"))
        if not metrics["count"]:
            return False
        outcomes = explode_outcomes(changed.filter(F.isnull("reason")))
        quotes = prepare_quotes(outcomes, teams, keep=["record_id", *_ARRIVAL_ORDER])
        quotes, metrics = materialize_with_metrics(quotes, count=F.count("*"))
        self.quotes.replace(
            with_stage_ids(
                quotes,
                _ARRIVAL_ORDER,
                self._warehouse.stage_ids.reserve(metrics["count"]),
            )
        )
        self.verdicts.replace(
            changed.selectExpr(
                "record_id", "reason AS open_reason", "team_name AS open_team_name"
            )
        )
        return True

    def carry_out(self, resumed: bool) -> ReplayResult:
        """Execute the plan, skipping rows that have already been written."""
        quotes_by_metric = stage_and_promote(
            self.quotes.read(), self._warehouse, self._folder, resumed
        )
        count_dfs = (
            quotes_by_metric[name].select("record_id", F.lit(1).alias(name))
            for name in _COUNT_COLUMNS
        )
        reviews = (
            union_by_name([self.verdicts.read(), *count_dfs])
            .groupBy("record_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in _OUTCOMES_LAYOUT.schema.names[1:]
                ),
                *(F.count(name).alias(name) for name in _COUNT_COLUMNS),
                F.lit(self.replay_no).alias("replay_no"),
            )
        )
        sum_exprs = {name: F.sum(name) for name in _COUNT_COLUMNS}
        reviews, metrics = materialize_with_metrics(
            reviews, n_recovered=F.count_if(F.isnull("open_reason")), **sum_exprs
        )
        table = self._warehouse.quarantine.reviews
        table.append(table.absent(reviews) if resumed else reviews)
        return ReplayResult(**metrics)
