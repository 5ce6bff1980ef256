"""Readers for the pipeline's CSV files: raw snapshots, flattened season odds and exported game logs."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schemas
from courtline.functions.columns import within
from courtline.functions.naming import snapshot_file_day
from courtline.functions.numbers import decimal_number
from courtline.functions.times import calendar_date
from courtline.sources.csv_files import find_layouts, read_layouts
from courtline.storage.versions import current_partitions, current_version

log = logging.getLogger(__name__)

SEASON_PARTITIONS = ["season", "playoffs"]

# Column aliases for files written with the odds feed's original field names.
FEED_ALIASES = {
    "timestamp": "feed_time",
    "previous_timestamp": "previous_feed_time",
    "next_timestamp": "next_feed_time",
    "data": "payload",
    "id": "event_id",
    "name": "outcome_name",
}
# Column aliases for game-log exports written with the headers of the results pages.
GAME_LOG_ALIASES = {
    "Game": "game",
    "Date": "game_date",
    "Home": "home",
    "Opp": "opp",
    "Tm_Score": "tm_score",
    "Opp_Score": "opp_score",
    "OT": "ot",
    **{header: stat for stat, header in schemas.TEAM_STAT_HEADERS.items()},
    "Opp_eFG%": "opp_efg_pct",
    "Opp_TOV%": "opp_tov_pct",
    "Opp_ORB%": "opp_orb_pct",
    "Opp_FT/FGA": "opp_ft_fga",
    "Home_Margin": "home_margin",
    "Team": "team",
    "Game_ID": "game_id",
}


class Snapshots(NamedTuple):
    """Raw odds snapshots in both formats: one row per file (historical) or per game (live)."""

    historical: DataFrame
    live: DataFrame


def read_snapshots(
    spark: SparkSession,
    folder: str,
    since: date | None = None,
    until: date | None = None,
    *,
    recursive: bool = True,
    pattern: str = "*.csv",
) -> Snapshots:
    """Read a folder of snapshot files, classifying each as historical or live by its header.

    If ``since`` or ``until`` is set, a file is opened only if the date in its name, or else in its
    ``day=`` landing folder, is within that range. ``pattern`` filters the files by name.
    """
    folder_date = calendar_date(
        F.regexp_extract("_metadata.file_path", r"/day=([^/]*)/", 1)
    )
    snapshot_date = F.coalesce(snapshot_file_day("_metadata.file_name"), folder_date)
    date_filter = within(snapshot_date, since, until) if since or until else None
    layouts = find_layouts(
        spark, [folder], pattern, FEED_ALIASES, recursive=recursive, wanted=date_filter
    )
    historical = [layout for layout in layouts if "payload" in layout.header]
    live = [layout for layout in layouts if "bookmakers" in layout.header]
    for layout in layouts:
        if layout not in historical + live:
            log.warning(
                "skipping %d files such as %s: not a snapshot header",
                len(layout.paths),
                layout.paths[0],
            )
    return Snapshots(
        read_layouts(spark, historical, schemas.HISTORICAL_SNAPSHOT),
        read_layouts(spark, live, schemas.LIVE_SNAPSHOT),
    )


def stream_live_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Stream live snapshots from the landing folder. A file with a mismatched header fails the stream."""
    reader = spark.readStream.schema(schemas.LIVE_SNAPSHOT).options(
        pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return reader.csv(
        folder,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        lineSep="\n",
    )


def read_season_odds_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``odds*.csv`` files as raw strings, unioned by column name."""
    folders = current_partitions(spark, folder, SEASON_PARTITIONS) or [folder]
    layouts = find_layouts(spark, folders, "odds*.csv", FEED_ALIASES)
    if not layouts:
        raise FileNotFoundError(f"no odds*.csv file in {folder}")
    for layout in layouts:
        layout.require("commence_time")
    return read_layouts(spark, layouts, schemas.SEASON_ODDS_LINE)


def read_season_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Read odds with :func:`read_season_odds_lines` and parse ``price``, ``point`` and ``fetch_date``."""
    return read_season_odds_lines(spark, folder).withColumns(
        {
            "price": decimal_number("price"),
            "point": decimal_number("point"),
            "fetch_date": calendar_date("fetch_date"),
        }
    )


def read_game_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported game-log file, or a folder of them, into one DataFrame of raw strings."""
    layouts = find_layouts(
        spark, [current_version(spark, path) or path], "*.csv", GAME_LOG_ALIASES
    )
    if not layouts:
        raise FileNotFoundError(f"no CSV file at {path}")
    for layout in layouts:
        layout.require("game_date", *schemas.LOG_KEY)
    return read_layouts(spark, layouts, schemas.GAME_LOG_LINE)
