"""Player season statistics, box scores and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.numbers import (
    decimal_number,
    finite_or_null,
    integer_or_null,
    whole_number,
)
from courtline.functions.text import empty_to_null, trimmed
from courtline.functions.times import calendar_date
from courtline.operators.relational import first_per_key, join_aggregate, parse_columns
from courtline.sources.pages import cell, page_tables, table_rows
from courtline.sources.responses import PLAYER_COUNTS, PLAYER_RATES

# The numeric cells of a player's game row, in page order.
BOX_SCORE_STATS = [
    "gs",
    "mp",
    "ts_pct",
    "efg_pct",
    "orb_pct",
    "drb_pct",
    "trb_pct",
    "ast_pct",
    "stl_pct",
    "blk_pct",
    "tov_pct",
    "usg_pct",
    "ortg",
    "drtg",
    "gmsc",
    "bpm",
]
_RANK = 1
_DATE = 3
_TEAM = 5
_VENUE = 6
_OPPONENT = 7
_RESULT = 8
_FIRST_STAT = 9


def extract_player_records(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed statistics responses into one row per player. Missing fields are null."""
    records = parsed_responses.select(
        "response_id", "endpoint", F.posexplode("records").alias("place", "player")
    )
    return records.select(
        "response_id",
        (F.col("place") + 1).alias("record_no"),
        "endpoint",
        F.col("player.playerName").alias("player_name"),
        "player.team",
        *(
            integer_or_null(f"player.{name}", "int").alias(name)
            for name in PLAYER_COUNTS
        ),
        *(finite_or_null(f"player.{name}").alias(name) for name in PLAYER_RATES),
    )


def box_scores(pages: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Parse saved player pages into one typed row per game. Pages without the table produce no rows."""
    rows = table_rows(page_tables(pages.filter(F.col("kind") == "player"))).filter(
        ~cell(_RANK).eqNullSafe("Rk")
    )
    player_names = first_per_key(
        player_ids.dropna(subset=["ref_id"]), ["ref_id"], [F.desc("row_id")]
    )
    with_names = join_aggregate(
        rows.withColumnRenamed("subject", "ref_id"),
        player_names.select("ref_id", "player_name"),
        ["ref_id"],
    )

    venue, result = cell(_VENUE), cell(_RESULT)
    is_venue_blank = venue.isNull() & (F.array_size("cells") >= _VENUE)
    raw_stats = F.transform(
        F.sequence(F.lit(0), F.lit(len(BOX_SCORE_STATS) - 1)),
        lambda offset: cell(_FIRST_STAT + offset),
    )
    return parse_columns(with_names, raw_stats, decimal_number, BOX_SCORE_STATS).select(
        "page_id",
        "row_no",
        "ref_id",
        "player_name",
        "season",
        whole_number(cell(_RANK), "int").alias("rk"),
        calendar_date(cell(_DATE)).alias("game_date"),
        cell(_TEAM).alias("team"),
        F.when(is_venue_blank, "Home")
        .when(venue == "@", "Away")
        .otherwise(venue)
        .alias("home_away"),
        cell(_OPPONENT).alias("opp"),
        empty_to_null(trimmed(F.substring_index(result, "(", 1))).alias("result"),
        decimal_number(F.regexp_extract(result, r"\(([^)]*)", 1)).alias("margin"),
        *BOX_SCORE_STATS,
    )


def with_player_ids(players: DataFrame, player_ids: DataFrame) -> DataFrame:
    """Add ``found``, ``ref_id`` and ``stats_id`` using a case-insensitive lookup on ``player_name``.

    Duplicate names resolve to the last row of the id file. Most stats ids have a trailing ``.0``, a
    spreadsheet artifact, which is stripped.
    """
    keyed_ids = player_ids.dropna(subset=["player_name"]).withColumn(
        "_name", F.lower("player_name")
    )
    id_lookup = first_per_key(keyed_ids, ["_name"], [F.desc("row_id")]).select(
        "_name",
        F.lit(True).alias("found"),
        "ref_id",
        F.regexp_replace("stats_id", r"\.0\z", "").alias("stats_id"),
    )
    joined = join_aggregate(
        players.withColumn("_name", F.lower("player_name")), id_lookup, ["_name"]
    )
    return joined.drop("_name").fillna(False, ["found"])
