"""Land saved odds responses as snapshot CSV files, partitioned by Pacific date.

Landing is append-only, so hourly runs accumulate in a daily partition. Landing a response twice duplicates its lines;
:mod:`courtline.jobs.inbox` tracks which responses are new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.naming import format_snapshot_file_name
from courtline.functions.nested import python_literal
from courtline.functions.times import (
    PACIFIC,
    format_iso_timestamp,
    make_local_timestamp,
    truncate_to_seconds,
)
from courtline.operators.snapshots import snapshot_day
from courtline.schemas import (
    GAME_FIELDS,
    HISTORICAL_SNAPSHOT,
    LIVE_SNAPSHOT,
    SNAPSHOT_TIMES,
)
from courtline.sources.responses import (
    parse_historical_odds_responses,
    parse_live_odds_responses,
)
from courtline.storage.exports import append_csv
from courtline.storage.reports import Reports
from courtline.storage.scratch import materialize

# Historical odds are requested as of this hour, Pacific time.
HISTORICAL_SNAPSHOT_HOUR = 9


def land_live(responses: DataFrame, output_path: str) -> DataFrame:
    """Write one line per game in each live response, with its fetch timestamp, and return the games.

    Responses that are not a list of games are written to the ``failed_fetches`` report.
    """
    parsed = materialize(parse_live_odds_responses(responses))
    report_failures(parsed, output_path)
    games = explode_live_games(parsed)
    write_live_lines(format_snapshot_lines(games), output_path)
    return games


def explode_live_games(parsed: DataFrame) -> DataFrame:
    """Explode parsed live responses into one row per game, with the fetch timestamp."""
    exploded = parsed.select(
        "response_id",
        "league",
        "fetched_at",
        F.posexplode("records").alias("place", "game"),
    )
    return exploded.select(
        "response_id",
        (F.col("place") + 1).alias("line_no"),
        format_snapshot_file_name("league", "fetched_at").alias("file_name"),
        F.col("game.id").alias("event_id"),
        *(f"game.{name}" for name in GAME_FIELDS),
        python_literal("game.bookmakers").alias("bookmakers"),
        F.coalesce(F.json_array_length("game.bookmakers"), F.lit(0)).alias(
            "n_bookmakers"
        ),
        F.col("fetched_at").alias("snapshot_time_pacific"),
        truncate_to_seconds("fetched_at").alias("snapshot_time_utc"),
    )


def format_snapshot_lines(games: DataFrame) -> DataFrame:
    """Format :func:`explode_live_games` output as snapshot lines, keeping ``response_id`` and ``n_bookmakers``."""
    timestamp_exprs = {
        name: format_iso_timestamp(name, zone)
        for name, zone in zip(SNAPSHOT_TIMES, (PACIFIC, "UTC"))
    }
    return games.withColumns(timestamp_exprs).select(
        "response_id", "n_bookmakers", *LIVE_SNAPSHOT.names
    )


def write_live_lines(lines: DataFrame, output_path: str, prefix: str = "live") -> None:
    """Append snapshot lines to their Pacific date partitions, in files whose names start with ``prefix``."""
    _write_by_day(
        lines.select(*LIVE_SNAPSHOT.names, snapshot_day().alias("day")),
        output_path,
        prefix,
    )


def land_historical(responses: DataFrame, output_path: str) -> DataFrame:
    """Write one envelope line per historical response that has games, and return the envelopes.

    Other responses are written to the ``failed_fetches`` and ``days_without_games`` reports.
    """
    status = F.when(F.isnull("request_day"), "no_request_day").otherwise(
        F.col("status")
    )
    parsed = materialize(
        parse_historical_odds_responses(responses).withColumn("status", status)
    )
    report_failures(parsed, output_path)
    empty_responses = parsed.filter(F.col("status") == "empty").select(
        "response_id", "league", "request_day"
    )
    Reports(responses.sparkSession, output_path).write(
        "days_without_games", empty_responses
    )

    snapshot_time = make_local_timestamp(
        "request_day", PACIFIC, HISTORICAL_SNAPSHOT_HOUR
    )
    envelopes = parsed.filter(F.col("status") == "ok").select(
        "response_id",
        F.col("request_day").alias("day"),
        format_snapshot_file_name("league", snapshot_time).alias("file_name"),
        F.col("envelope.timestamp").alias("feed_time"),
        F.col("envelope.previous_timestamp").alias("previous_feed_time"),
        F.col("envelope.next_timestamp").alias("next_feed_time"),
        python_literal("envelope.data").alias("payload"),
        "n_games",
        format_iso_timestamp(snapshot_time, PACIFIC).alias("snapshot_time_pacific"),
        format_iso_timestamp(snapshot_time, "UTC").alias("snapshot_time_utc"),
    )
    _write_by_day(
        envelopes.select(*HISTORICAL_SNAPSHOT.names, "day"), output_path, "historical"
    )
    return envelopes


def is_failed_fetch() -> Column:
    """Return a predicate that matches failed fetches among parsed responses."""
    return ~F.col("status").isin("ok", "empty")


def report_failures(parsed: DataFrame, output_path: str) -> int:
    """Write the failed fetches in ``parsed`` to the ``failed_fetches`` report and return their count."""
    failed = parsed.filter(is_failed_fetch()).select(
        "response_id", "league", "fetched_at", "status"
    )
    return Reports(parsed.sparkSession, output_path).write("failed_fetches", failed)


def _write_by_day(lines: DataFrame, output_path: str, prefix: str) -> None:
    # Rebalance so that small partitions get one file and large ones several, instead of one file per task.
    append_csv(lines.hint("rebalance", "day"), output_path, ["day"], prefix)
