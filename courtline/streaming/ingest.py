"""Streaming ingestion into the warehouse tables.

A quote can be replayed, or wait for its game log, for any length of time, so no watermark is safe here.
These jobs keep their state in the keyed tables themselves. Inserting by key makes every batch
idempotent, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.times import PACIFIC, local_date
from courtline.jobs.live import LOOK_BACK_DAYS
from courtline.jobs.odds_loads import promote_staged
from courtline.operators.quotes import prepare_quotes
from courtline.operators.relational import (
    join_aggregate,
    create_small_dataframe,
    union_by_name,
)
from courtline.operators.snapshots import LISTING_ORDER, flatten_live
from courtline.operators.team_pages import (
    PAGE_ORDER,
    check_look_back,
    page_logs,
    parse_team_pages,
    recent_logs,
)
from courtline.schemas import (
    DATE,
    INT,
    LOG_KEY,
    LONG,
    QUOTE,
    STRING,
    concat_structs,
    make_struct,
)
from courtline.storage.filesystem import join_path
from courtline.storage.scratch import materialize
from courtline.storage.table import TableSpec
from courtline.storage.warehouse import Warehouse
from courtline.streaming.runner import start
from courtline.streaming.upserts import UpsertTable

# Output schema of :func:`stage_snapshots`: each quote with its position in the source snapshot file.
LISTED_QUOTE = concat_structs(
    make_struct(file_name=STRING, **dict.fromkeys(LISTING_ORDER[1:], INT)), QUOTE
)

_PROMOTION_COUNTS = TableSpec(
    make_struct(batch=LONG, staged=LONG, eligible=LONG, promoted=LONG), ["batch"]
)
# AQE splits a day's partition further by compressed size, which underestimates days with many redelivered rows.
_WRITERS_PER_PARTITION = 16


def stage_snapshots(
    snapshots: DataFrame,
    teams: DataFrame,
    staging_folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Flatten and prepare incoming live snapshots into a Parquet table partitioned by Pacific ``snapshot_day``.

    Rows are not deduplicated by key. The file sink's commit log ensures each batch is written exactly once.
    """
    quotes = prepare_quotes(flatten_live(snapshots), teams, keep=LISTING_ORDER)
    quotes_with_day = quotes.withColumn(
        "snapshot_day", local_date("snapshot_time_pacific", PACIFIC)
    )
    salted = quotes_with_day.withColumn(
        "salt", F.spark_partition_id() % _WRITERS_PER_PARTITION
    )
    rebalanced = salted.hint("rebalance", "snapshot_day", "salt").drop("salt")
    writer = rebalanced.writeStream.format("parquet").partitionBy("snapshot_day")
    return start(writer.option("path", staging_folder), checkpoint, interval)


def stream_staged(spark: SparkSession, staging_folder: str) -> DataFrame:
    """Read the output of :func:`stage_snapshots` as a stream."""
    return spark.readStream.schema(
        concat_structs(LISTED_QUOTE, make_struct(snapshot_day=DATE))
    ).parquet(staging_folder)


def dedupe_quotes(
    quotes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate quotes into ``distinct_quotes``, keeping the first occurrence however late a duplicate arrives."""

    def insert_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.distinct_quotes.insert_if_absent(batch, ["stage_id"])

    return start(quotes.writeStream.foreachBatch(insert_batch), checkpoint, interval)


def refresh_game_logs(
    pages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    look_back_days: int = LOOK_BACK_DAYS,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert recent results from incoming team pages. Invalid pages are skipped and existing logs are never updated."""
    check_look_back(look_back_days)

    def insert_batch(batch: DataFrame, _batch_id: int) -> None:
        warehouse.game_logs.insert_if_absent(materialize(batch), PAGE_ORDER)

    candidate_logs = recent_logs(page_logs(parse_team_pages(pages)), look_back_days)
    return start(
        candidate_logs.writeStream.foreachBatch(insert_batch), checkpoint, interval
    )


def promotion_counts(warehouse: Warehouse) -> UpsertTable:
    """Return the table of ``staged``, ``eligible`` and ``promoted`` counts per batch of :func:`promote_quotes`."""
    return UpsertTable(
        warehouse.spark,
        join_path(warehouse.root, "promotion_counts"),
        _PROMOTION_COUNTS,
    )


def promote_quotes(
    quotes: DataFrame,
    logs: DataFrame | None,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage incoming quotes in ``distinct_quotes`` and promote them to ``odds`` once their game log exists.

    Quotes and logs can arrive in either order. Each batch processes only the games it has a quote or a log for,
    so its cost does not grow with the backlog of pending quotes.

    ``quotes`` must have a ``stage_id`` or come from :func:`stage_snapshots`. ``logs`` are stored as they
    arrive; if ``logs`` is ``None``, the job streams the logs that another job writes to the warehouse.
    """
    arrival_order = ["stage_id"] if "stage_id" in quotes.columns else LISTING_ORDER
    counts_table = promotion_counts(warehouse)
    is_quote = F.col("is_quote")

    def promote_batch(batch: DataFrame, batch_id: int) -> None:
        # A deterministic load id lets a replayed batch record the same counts even though it inserts no rows.
        load_id = uuid.uuid5(
            uuid.NAMESPACE_URL, join_path(checkpoint, str(batch_id))
        ).hex
        batch = materialize(batch)
        if logs is not None:
            warehouse.game_logs.insert_if_absent(batch.filter(~is_quote))
        staged = warehouse.distinct_quotes.insert_if_absent(
            batch.filter(is_quote), arrival_order, load_id
        )
        batch_keys = batch.select(LOG_KEY).distinct()
        candidate_quotes = join_aggregate(
            warehouse.distinct_quotes.read_near(batch), batch_keys, LOG_KEY, "left_semi"
        )
        promotion = promote_staged(
            candidate_quotes,
            warehouse.game_logs.read_near(batch),
            warehouse.odds,
            load_id=load_id,
        )
        counts = {
            "staged": staged.rows,
            "eligible": promotion.eligible,
            "promoted": promotion.promoted.rows,
        }
        counts_table.upsert(
            create_small_dataframe(
                warehouse.spark,
                [{"batch": batch_id, **counts}],
                _PROMOTION_COUNTS.schema,
            ),
            batch_id,
        )

    log_stream = warehouse.game_logs.stream().select(LOG_KEY) if logs is None else logs
    events = union_by_name(
        [
            quotes.withColumn("is_quote", F.lit(True)),
            log_stream.withColumn("is_quote", F.lit(False)),
        ]
    )
    return start(events.writeStream.foreachBatch(promote_batch), checkpoint, interval)
