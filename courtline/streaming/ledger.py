"""Live betting performance: one bet per game and bookmaker, opened by streaming signals and settled by game results.

The ledger stores only min and max aggregates: a line's earliest signal, its latest quote and a game's first
result. It is therefore unaffected by arrival order, redeliveries and replayed batches. State is kept in keyed
tables rather than a watermarked state store, so a bet stays open however late its result arrives.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.naming import extract_game_date
from courtline.models.edges import cover_margin
from courtline.operators.lines import LINE_KEY, SNAPSHOT_TIME_COLUMN
from courtline.operators.relational import join_aggregate, union_by_name
from courtline.schemas import (
    DOUBLE,
    GAME_LOG,
    LABEL,
    LONG,
    STRING,
    TIMESTAMP,
    make_struct,
)
from courtline.storage.filesystem import join_path
from courtline.storage.reports import Reports
from courtline.storage.scratch import materialize
from courtline.storage.table import TableSpec
from courtline.storage.warehouse import BY_SEASON
from courtline.streaming.runner import start
from courtline.streaming.upserts import UpsertTable

PERFORMANCE = "bet_performance"

_MARGIN = GAME_LOG[LABEL].dataType
_LINE_STATE = make_struct(
    game_id=STRING,
    bookmaker_key=STRING,
    bet=make_struct(
        snapshot_time_pacific=TIMESTAMP, side=STRING, point=DOUBLE, edge=DOUBLE
    ),
    closing=make_struct(snapshot_time_pacific=TIMESTAMP, point=DOUBLE),
    home_margin=_MARGIN,
)
_RESULT_STATE = make_struct(
    game_id=STRING, result=make_struct(page_id=LONG, home_margin=_MARGIN)
)


class BetLedger:
    """A bet ledger stored in ``folder`` together with its streaming checkpoint."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._lines = UpsertTable(
            spark,
            join_path(folder, "lines"),
            TableSpec(_LINE_STATE, LINE_KEY, BY_SEASON),
        )
        self._results = UpsertTable(
            spark,
            join_path(folder, "results"),
            TableSpec(_RESULT_STATE, ["game_id"], BY_SEASON),
        )
        self._checkpoint = join_path(folder, "checkpoint")
        self._reports = Reports(spark, folder)

    def follow(
        self, signals: DataFrame, logs: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query that updates the ledger from streams of scored quotes and game logs.

        A game's result is the non-null margin with the lowest ``page_id`` across both teams' logs.
        """
        bet = F.struct(
            SNAPSHOT_TIME_COLUMN, F.col("signal").alias("side"), "point", "edge"
        )
        bet = F.when(F.col("signal").isin("home", "away"), bet)
        quotes = signals.select(
            *LINE_KEY,
            bet.alias("bet"),
            F.struct(SNAPSHOT_TIME_COLUMN, "point").alias("closing"),
        )
        results = logs.dropna(subset=[LABEL]).select(
            "game_id", F.struct("page_id", LABEL).alias("result")
        )
        events = union_by_name([quotes, results])
        return start(
            events.writeStream.foreachBatch(self._add_batch), self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return all bets with their current ``outcome``: ``open``, ``win``, ``loss`` or ``push``.

        ``line_value`` is the closing line value: the points by which the bet's line beats the closing line for its side.
        """
        bets = self._lines.read().filter(F.isnotnull("bet"))
        bets = bets.select(
            *LINE_KEY, "bet.*", F.col("closing.point").alias("closing_point"), LABEL
        )
        point = F.col("point")
        closing_point = F.col("closing_point")
        margin = cover_margin()
        line_value = F.when(F.col("side") == "home", point - closing_point).otherwise(
            closing_point - point
        )
        outcome = (
            F.when(margin > 0, "win")
            .when(margin < 0, "loss")
            .when(margin == 0, "push")
            .otherwise("open")
        )
        return bets.select(
            *bets.columns[:-1],
            line_value.alias("line_value"),
            LABEL,
            outcome.alias("outcome"),
        )

    def report(self) -> DataFrame:
        """Write the current :func:`bet_performance` metrics to the ``bet_performance`` report and return it."""
        self._reports.write(PERFORMANCE, bet_performance(self.read()), logging.INFO)
        return self._reports.read(PERFORMANCE)

    def _add_batch(self, events: DataFrame, batch_id: int) -> None:
        """Merge a batch into the previous state of its games. Other games are not read."""
        agg_exprs = (
            F.min("bet").alias("bet"),
            F.max("closing").alias("closing"),
            F.min("result").alias("result"),
        )
        updates = materialize(events.groupBy(LINE_KEY).agg(*agg_exprs))
        previous_states = (
            table.read_before(batch_id, updates, ["game_id"])
            for table in (self._lines, self._results)
        )
        # Result rows have a null bookmaker key, so each game's result forms a separate group.
        merged = materialize(
            union_by_name([updates, *previous_states]).groupBy(LINE_KEY).agg(*agg_exprs)
        )
        results = merged.filter(F.isnotnull("result")).select(_RESULT_STATE.names)
        lines = join_aggregate(
            merged.filter(F.isnotnull("closing")).drop("result"), results, ["game_id"]
        )
        self._lines.upsert(lines.withColumn(LABEL, F.col("result")[LABEL]), batch_id)
        self._results.upsert(results, batch_id)


def bet_performance(bets: DataFrame) -> DataFrame:
    """Compute outcome counts, hit rate, mean absolute edge and mean line value per bookmaker and game month.

    The hit rate counts only wins and losses, and is null if there are none.
    """
    month = F.date_format(extract_game_date("game_id"), "yyyy-MM").alias("month")
    wins, losses, pushes, open_bets = (
        F.count_if(F.col("outcome") == name) for name in ("win", "loss", "push", "open")
    )
    return bets.groupBy("bookmaker_key", month).agg(
        F.count("*").alias("bets"),
        open_bets.alias("open_bets"),
        wins.alias("wins"),
        losses.alias("losses"),
        pushes.alias("pushes"),
        F.try_divide(wins, wins + losses).alias("hit_rate"),
        F.avg(F.abs("edge")).alias("mean_edge"),
        F.avg("line_value").alias("mean_line_value"),
    )
