"""Formatting and parsing of game ids and snapshot file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.columns import ColumnOrName, as_column
from courtline.functions.text import empty_to_null
from courtline.functions.times import PACIFIC, calendar_date, to_local_timestamp_ntz

_GAME_ID_PATTERN = r"^\d{4}-\d{2}-\d{2}-([^-]+)-([^-]+)\z"
_SNAPSHOT_FILE_PATTERN = r"(?s)^(.*)odds_(\d{4}-\d{2}-\d{2})_(\d{4})\.csv\z"


def game_id(game_date: ColumnOrName, home: ColumnOrName, away: ColumnOrName) -> Column:
    """Build ``yyyy-MM-dd-HOME-AWAY``, the join key between quotes and game logs; null if any part is null."""
    separator = F.lit("-")
    return F.concat(
        as_column(game_date).cast("string"), separator, home, separator, away
    )


def extract_game_date(identifier: ColumnOrName) -> Column:
    """Extract the date prefix of a game id; null if it is not a valid date."""
    return calendar_date(F.substring(identifier, 1, len("yyyy-MM-dd")))


def extract_game_teams(identifier: ColumnOrName) -> tuple[Column, Column]:
    """Extract the home and away team codes from a game id; both are null if the id is malformed."""
    return tuple(
        empty_to_null(F.regexp_extract(identifier, _GAME_ID_PATTERN, group))
        for group in (1, 2)
    )


def format_snapshot_file_name(
    league: ColumnOrName, snapshot_ts: ColumnOrName
) -> Column:
    """Build the file name ``<league>odds_yyyy-MM-dd_HHmm.csv`` using Pacific time."""
    local_ts = to_local_timestamp_ntz(snapshot_ts, PACIFIC)
    file_date = local_ts.cast("date").cast("string")
    return F.format_string(
        "%sodds_%s_%02d%02d.csv",
        league,
        file_date,
        F.hour(local_ts),
        F.minute(local_ts),
    )


def snapshot_file_day(file_name: ColumnOrName) -> Column:
    """Extract the date from a snapshot file name; null for non-matching names such as backups and copies."""
    return calendar_date(F.regexp_extract(file_name, _SNAPSHOT_FILE_PATTERN, 2))


def parse_snapshot_file_name(file_name: ColumnOrName) -> dict[str, Column]:
    """Parse a snapshot file name into ``league``, ``file_day`` and ``file_time``; all null for an invalid name."""
    file_date = snapshot_file_day(file_name)
    return {
        "league": F.when(
            file_date.isNotNull(),
            F.regexp_extract(file_name, _SNAPSHOT_FILE_PATTERN, 1),
        ),
        "file_day": file_date,
        "file_time": F.when(
            file_date.isNotNull(),
            F.regexp_extract(file_name, _SNAPSHOT_FILE_PATTERN, 3),
        ),
    }
