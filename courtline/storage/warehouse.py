"""Warehouse tables maintained by the load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions.naming import extract_game_date
from courtline.functions.times import PACIFIC, local_date, season_of
from courtline.schemas import (
    DATE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    concat_structs,
    make_struct,
)
from courtline.storage.counters import Counter
from courtline.storage.filesystem import join_path
from courtline.storage.quarantine import Quarantine
from courtline.storage.reports import Reports
from courtline.storage.table import TableSpec, Partitioning, Table

# Derived from the game ID, which is part of every key, so that key lookups can prune other seasons.
BY_SEASON = Partitioning("season", INT, lambda: season_of(extract_game_date("game_id")))
BY_SNAPSHOT_DAY = Partitioning(
    "snapshot_day",
    DATE,
    lambda: local_date("snapshot_time_pacific", PACIFIC),
    many_values=True,
)

INGEST_COUNTERS = [
    "inserted_game_logs_rows",
    "odds_rows_raw",
    "odds_rows_prepped",
    "staged_odds_rows",
    "fk_eligible_odds_rows",
    "promoted_odds_rows",
    "odds_rows_fk_missing",
]

GAME_LOGS = TableSpec(
    concat_structs(schemas.GAME_LOG, make_struct(page_id=LONG)),
    schemas.LOG_KEY,
    BY_SEASON,
    optional=["page_id"],
)
ODDS = TableSpec(schemas.QUOTE, schemas.QUOTE_KEY, BY_SEASON)
ODDS_STAGING = TableSpec(schemas.STAGED_QUOTE, ["stage_id"], BY_SNAPSHOT_DAY)
DISTINCT_QUOTES = TableSpec(
    schemas.STAGED_QUOTE, schemas.QUOTE_KEY, BY_SEASON, optional=["stage_id"]
)
INGEST_STATUS = TableSpec(
    make_struct(
        run_day=DATE,
        finished_at=TIMESTAMP,
        look_back_days=INT,
        outcome=STRING,
        message=STRING,
        **dict.fromkeys(INGEST_COUNTERS, LONG),
        odds_outcome=STRING,
        waiting_odds_rows=LONG,
    ),
    ["run_day", "finished_at"],
)
INGESTED_SNAPSHOTS = TableSpec(
    make_struct(run_day=DATE, file_name=STRING, snapshot_time_pacific=STRING),
    ["run_day", "file_name", "snapshot_time_pacific"],
    Partitioning("run_month", DATE, lambda: F.trunc("run_day", "month")),
)


class Warehouse:
    """The warehouse tables stored under one root folder.

    ``game_logs``
        One row per team and game; ``page_id`` identifies the source page, if any.
    ``odds``
        Home-side quotes, each with a matching game log.
    ``odds_staging``
        Every live quote in arrival order, with no key checks.
    ``distinct_quotes``
        The streaming jobs' staging table, deduplicated to the first arrival of each quote.
    ``ingest_status``
        One record per live ingest run.
    ``ingested_snapshots``
        Snapshots already processed by either of the recurring ingest jobs.
    ``quarantine``
        Rejected raw records from all load runs.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.game_logs = Table(spark, join_path(root, "game_logs"), GAME_LOGS)
        self.odds = Table(spark, join_path(root, "odds"), ODDS)
        self.odds_staging = Table(spark, join_path(root, "odds_staging"), ODDS_STAGING)
        self.distinct_quotes = Table(
            spark, join_path(root, "distinct_quotes"), DISTINCT_QUOTES
        )
        self.ingest_status = Table(
            spark, join_path(root, "ingest_status"), INGEST_STATUS
        )
        self.ingested_snapshots = Table(
            spark, join_path(root, "ingested_snapshots"), INGESTED_SNAPSHOTS
        )
        self.reports = Reports(spark, root)
        self.quarantine = Quarantine(spark, root)
        self.stage_ids = Counter(
            spark, join_path(root, "_stage_ids"), self._last_stage_id
        )

    def staged_quotes(self) -> DataFrame:
        """Return the union of the quotes staged by the batch and streaming jobs."""
        batch_quotes_df, streamed_quotes_df = (
            table.read().select(schemas.STAGED_QUOTE.names)
            for table in self._staging_tables()
        )
        return batch_quotes_df.union(streamed_quotes_df)

    def stream_staged_quotes(self) -> DataFrame:
        """Return :meth:`staged_quotes` as a streaming DataFrame."""
        batch_quotes_df, streamed_quotes_df = (
            table.stream() for table in self._staging_tables()
        )
        return batch_quotes_df.union(streamed_quotes_df)

    def _staging_tables(self) -> tuple[Table, Table]:
        return self.odds_staging, self.distinct_quotes

    def _last_stage_id(self) -> int:
        return self.odds_staging.read().agg(F.max("stage_id")).first()[0] or 0
