"""Streaming jobs that maintain summary tables: latest lines, daily counts, line moves and team form.

Each batch is pre-aggregated per key before the shuffle and per-key state has a fixed size, so a hot game,
bookmaker or team does not cause skew. There are no watermarks, because rows must be processed however late they are.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.numbers import finite_or_null
from courtline.functions.times import PACIFIC, local_date
from courtline.operators.features import DIFFERENCED_STATS
from courtline.operators.game_logs import GAME_ORDER, has_date_and_opponent
from courtline.operators.lines import (
    LINE_KEY,
    SNAPSHOT_TIME_COLUMN,
    with_previous_quote,
)
from courtline.operators.quotes import filter_pregame_quotes
from courtline.operators.relational import first_per_key
from courtline.schemas import (
    DATE,
    DOUBLE,
    LONG,
    QUOTE_KEY,
    STRING,
    TIMESTAMP,
    concat_structs,
    make_struct,
    make_string_struct,
)
from courtline.storage.filesystem import join_path
from courtline.storage.scratch import materialize
from courtline.storage.table import TableSpec, Table
from courtline.storage.warehouse import BY_SEASON
from courtline.streaming.runner import start
from courtline.streaming.upserts import UpsertTable


class SummaryTable(ABC):
    """Base class for a summary table stored in the same folder as its streaming checkpoint."""

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec) -> None:
        self._table = UpsertTable(spark, join_path(folder, "current"), spec)
        self._checkpoint = join_path(folder, "checkpoint")

    @abstractmethod
    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that updates the summary."""

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._table.read()

    def _follow_aggregate(
        self, aggregate: DataFrame, interval: str | None
    ) -> StreamingQuery:
        writer = aggregate.writeStream.outputMode("update").foreachBatch(
            self._table.upsert
        )
        return start(writer, self._checkpoint, interval)


class LatestQuotes(SummaryTable):
    """The latest quote per game and bookmaker. A late-arriving older quote never overwrites a newer one."""

    _KEY = [*LINE_KEY, "team"]
    _QUOTE = make_struct(
        stage_id=LONG, snapshot_time_pacific=TIMESTAMP, price=DOUBLE, point=DOUBLE
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            TableSpec(
                concat_structs(make_string_struct(*self._KEY), self._QUOTE),
                self._KEY,
                BY_SEASON,
            ),
        )

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Upsert the latest quotes from a stream of staged quotes."""
        quote = F.struct(
            "stage_id",
            SNAPSHOT_TIME_COLUMN,
            finite_or_null("price").alias("price"),
            finite_or_null("point").alias("point"),
        )
        newest_then_first_staged = F.struct(
            SNAPSHOT_TIME_COLUMN, F.bitwise_not("stage_id")
        )
        quotes_by_key = stream.dropna(subset=QUOTE_KEY).groupBy(self._KEY)
        latest_quotes = quotes_by_key.agg(
            F.max_by(quote, newest_then_first_staged).alias("quote")
        )
        return self._follow_aggregate(
            latest_quotes.select(*self._KEY, "quote.*"), interval
        )


class DailyCounts(SummaryTable):
    """Quote count, missing-point count and first and last snapshot times per Pacific day and bookmaker."""

    _SCHEMA = make_struct(
        snapshot_day=DATE,
        bookmaker_key=STRING,
        n_quotes=LONG,
        n_no_point=LONG,
        first_snapshot=TIMESTAMP,
        last_snapshot=TIMESTAMP,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark, folder, TableSpec(self._SCHEMA, ["snapshot_day", "bookmaker_key"])
        )

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Update the counts from a stream of staged quotes."""
        counts = (
            stream.dropna(subset=["bookmaker_key", SNAPSHOT_TIME_COLUMN])
            .groupBy(
                local_date(SNAPSHOT_TIME_COLUMN, PACIFIC).alias("snapshot_day"),
                "bookmaker_key",
            )
            .agg(
                F.count("*").alias("n_quotes"),
                F.count_if(finite_or_null("point").isNull()).alias("n_no_point"),
                F.min(SNAPSHOT_TIME_COLUMN).alias("first_snapshot"),
                F.max(SNAPSHOT_TIME_COLUMN).alias("last_snapshot"),
            )
        )
        return self._follow_aggregate(counts, interval)


class LineMoves(SummaryTable):
    """Change events for pregame spreads. The latest quote of each line is kept as state between batches.

    A quote older than the stored one would require rewriting events that were already emitted, so it produces
    no move and is written to ``late_quotes`` instead.
    """

    _POINT = make_struct(
        game_id=STRING,
        bookmaker_key=STRING,
        snapshot_time_pacific=TIMESTAMP,
        point=DOUBLE,
    )
    _MOVE = concat_structs(
        _POINT,
        make_struct(
            previous_time=TIMESTAMP, previous_point=DOUBLE, point_change=DOUBLE
        ),
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, TableSpec(self._POINT, LINE_KEY, BY_SEASON))
        self._moves = Table(
            spark,
            join_path(folder, "moves"),
            TableSpec(self._MOVE, QUOTE_KEY, BY_SEASON),
        )
        self.late_quotes = Table(
            spark,
            join_path(folder, "late_quotes"),
            TableSpec(self._POINT, QUOTE_KEY, BY_SEASON),
        )

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Detect line moves in a stream of quotes and append them to the moves table."""
        quotes = filter_pregame_quotes(stream).select(self._POINT.names)
        return start(
            quotes.writeStream.foreachBatch(self._add_batch), self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return all recorded line moves."""
        return self._moves.read().select(self._MOVE.names)

    def _add_batch(self, quotes: DataFrame, batch_id: int) -> None:
        """Detect moves by comparing consecutive quotes in a batch, starting from each line's previous state."""
        previous_state = materialize(self._table.read_before(batch_id, quotes))
        joined = quotes.join(
            previous_state.select(
                *LINE_KEY, F.col(SNAPSHOT_TIME_COLUMN).alias("reached")
            ),
            LINE_KEY,
            "left",
        )
        if batch_id:
            self.late_quotes.insert_if_absent(
                joined.filter(F.col(SNAPSHOT_TIME_COLUMN) < F.col("reached"))
            )
        new_quotes = joined.filter(
            F.isnull("reached") | (F.col(SNAPSHOT_TIME_COLUMN) > F.col("reached"))
        ).drop("reached")
        lines = materialize(
            new_quotes.withColumn("is_new", F.lit(True)).unionByName(
                previous_state, allowMissingColumns=True
            )
        )
        self._moves.insert_if_absent(
            materialize(
                with_previous_quote(lines).filter("is_new AND point_change <> 0")
            )
        )
        latest_quotes = lines.groupBy(LINE_KEY).agg(
            F.max_by("point", SNAPSHOT_TIME_COLUMN).alias("point"),
            F.max(SNAPSHOT_TIME_COLUMN).alias(SNAPSHOT_TIME_COLUMN),
        )
        self._table.upsert(latest_quotes, batch_id)


class TeamForm(SummaryTable):
    """Rolling means over each team's most recent games. Late-arriving results are ordered by game date."""

    _GAME = make_struct(
        game_date=DATE, game_id=STRING, **dict.fromkeys(DIFFERENCED_STATS, DOUBLE)
    )

    def __init__(self, spark: SparkSession, folder: str, games: int = 10) -> None:
        schema = make_struct(
            team=STRING, games_played=LONG, recent=ArrayType(self._GAME)
        )
        super().__init__(spark, folder, TableSpec(schema, ["team"]))
        self._games = games

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Update team form from a stream of game logs. Assumes each log arrives exactly once."""
        stats = [
            finite_or_null(F.col(stat).cast("double")).alias(stat)
            for stat in DIFFERENCED_STATS
        ]
        results = stream.filter(has_date_and_opponent()).select(
            "team", *GAME_ORDER, *stats
        )
        return start(
            results.writeStream.foreachBatch(self._add_batch),
            self._checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        """Return current team form. A mean is null unless the window is full and every game in it has that stat."""

        def rolling_mean(stat: str) -> Column:
            total = F.aggregate(
                f"recent.{stat}", F.lit(0.0), lambda acc, value: acc + value
            )
            return F.when(
                F.array_size("recent") == self._games, total / self._games
            ).alias(f"{stat}_roll{self._games}")

        last_date = F.array_max("recent.game_date").alias("last_game_date")
        return self._table.read().select(
            "team", "games_played", last_date, *map(rolling_mean, DIFFERENCED_STATS)
        )

    def _add_batch(self, results: DataFrame, batch_id: int) -> None:
        """Merge a batch of results into each team's stored game count and recent games."""
        previous_state = materialize(self._table.read_before(batch_id, results))
        counts = (
            results.select("team", F.lit(1).alias("games_played"))
            .unionByName(previous_state.drop("recent"))
            .groupBy("team")
            .agg(F.sum("games_played").alias("games_played"))
        )
        candidates = results.unionByName(
            previous_state.select("team", F.inline("recent"))
        )
        latest_games = first_per_key(
            candidates, ["team"], [F.desc(name) for name in GAME_ORDER], self._games
        )
        recent = F.sort_array(F.collect_list(F.struct(*self._GAME.names))).alias(
            "recent"
        )
        self._table.upsert(
            counts.join(latest_games.groupBy("team").agg(recent), "team"), batch_id
        )
